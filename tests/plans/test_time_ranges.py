import json
import secrets
from collections import Counter
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ferrybook import Response
from ferrybook.plans.extraction import ranges
from ferrybook.plans.extraction.changing import IncompleteExtractError
from ferrybook.plans.extraction.ranges import split_span_evenly, sync_time_range
from ferrybook.session import temporarily
from ferrybook.sources.listing import ListingClient, Span
from tests.support import RecordingTransport, at, row_multiset, collect_rows

RECORD_SCHEMA = "id int, updated timestamp_ntz, v string"
BOUNDARY_TIME = at("2024-02-01")
RECORDS = [
    {
        "id": n,
        "updated": f"2024-01-{1 + n // 3:02}T00:00:00" if n % 7 else None,
        "v": "old",
    }
    for n in range(60)
]


class MutatingFakeService:
    """Fake API that expires tokens after two requests and updates records with IDs ending in 1 once they are listed."""

    def __init__(self, records, broken_after=None):
        self.records = records
        self.broken_after = broken_after
        self.uses = Counter()

    def __call__(self, request):
        self.uses[request.access_token] += 1
        if self.uses[request.access_token] > 2:
            return Response(401)
        range_filter, (last_updated, _, last_id) = request.params[
            "filter[updated]"
        ], request.params["page[after]"].partition(",")
        if last_id == self.broken_after:
            return Response(500)
        start, end = ("", "0") if range_filter == "null" else range_filter.split("..")
        sorted_entries = sorted(
            (record["updated"] or "", record["id"], record) for record in self.records
        )
        matches = [
            entry
            for entry in sorted_entries
            if start <= entry[0] < (end or "9") and (entry[0] or range_filter == "null")
        ]
        page = [
            record
            for *sort_key, record in matches
            if not last_id or sort_key > [last_updated, int(last_id)]
        ][:4]
        self.records = [
            changed(record) if record in page else record for record in self.records
        ]
        return Response(200, json.dumps({"data": page}))


def changed(record):
    return (
        {**record, "updated": "2024-02-02T00:00:00", "v": "new"}
        if record["id"] % 10 == 1
        else record
    )


@pytest.fixture
def sync(warehouse):
    def run_sync(transport, start, end, run_no):
        client = ListingClient("items", transport)
        span = Span("updated", start, end)
        options = {
            "slices": 4,
            "open_width": timedelta(days=7),
            "stamps": {"run_no": run_no},
        }
        synced_df = sync_time_range(
            client,
            RECORD_SCHEMA,
            span,
            warehouse.table("items"),
            "id",
            secrets.token_hex,
            **options,
        )
        return collect_rows(synced_df, "id", "v", "run_no")

    return run_sync


def test_records_updated_during_pagination_cause_no_gaps_and_sync_on_next_run(sync):
    assert sync(MutatingFakeService(RECORDS), None, BOUNDARY_TIME, 1) == row_multiset(
        *[(n, "old", 1) for n in range(60)]
    )
    expected = row_multiset(
        *[(n, "new", 2) if n % 10 == 1 else (n, "old", 1) for n in range(60)]
    )
    assert (
        sync(MutatingFakeService(list(map(changed, RECORDS))), BOUNDARY_TIME, None, 2)
        == expected
    )


def test_failed_slice_aborts_load_and_restart_resumes_only_that_slice(
    sync, warehouse, tmp_path
):
    with pytest.raises(IncompleteExtractError, match="1 slices"):
        sync(MutatingFakeService(RECORDS, broken_after="21"), None, BOUNDARY_TIME, 1)
    assert not warehouse.table("items").exists()
    transport = RecordingTransport(MutatingFakeService(RECORDS), tmp_path)
    assert sync(transport, None, BOUNDARY_TIME, 1) == row_multiset(
        *[(n, "old", 1) for n in range(60)]
    )
    assert {request.params["page[after]"] for request in transport.requests()} == {
        ",21",
        ",49",
        ",56",
    }


def test_pages_of_skewed_slice_are_parsed_by_multiple_tasks(spark, sync, monkeypatch):
    skewed_records = [
        {"id": 2 * n, "updated": "2024-01-20T00:00:00", "v": "old"} for n in range(120)
    ]
    monkeypatch.setattr(
        ranges, "last_row_per_key", dedup_spy := Mock(wraps=ranges.last_row_per_key)
    )
    # AQE would otherwise coalesce this small input into a single partition.
    with temporarily(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sync(
            MutatingFakeService(skewed_records), None, BOUNDARY_TIME, 1
        ) == row_multiset(*[(2 * n, "old", 1) for n in range(120)])
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in dedup_spy.call_args.args[0]
            .select(F.spark_partition_id())
            .collect()
        )
    assert max(partition_sizes.values()) < len(skewed_records) / 2


def test_slices_are_contiguous_and_within_span_bounds():
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    assert [
        subspan.statement()
        for subspan in split_span_evenly(Span("t", end=BOUNDARY_TIME), 2, day)
    ] == [
        "..2024-01-31T00:00:00",
        "2024-01-31T00:00:00..2024-02-01T00:00:00",
    ]
    narrow_slices = split_span_evenly(
        Span("t", BOUNDARY_TIME, BOUNDARY_TIME + 3 * microsecond), 5, day
    )
    assert [subspan.sides() for subspan in narrow_slices] == [
        (BOUNDARY_TIME + n * microsecond, BOUNDARY_TIME + (n + 1) * microsecond)
        for n in range(3)
    ]
    with pytest.raises(ValueError, match="a start or an end"):
        split_span_evenly(Span("t"), 2, day)
