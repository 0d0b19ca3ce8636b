import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from ferrybook.plans.extraction import balanced
from ferrybook.plans.extraction.balanced import extract_balanced, plan_slices
from ferrybook.plans.extraction.changing import IncompleteExtractError
from ferrybook.sources.listing import ListingClient
from tests.support import (
    FakeListing,
    RecordingTransport,
    assert_balanced_slices,
    at,
    row_multiset,
    collect_rows,
)

RECORD_SCHEMA = "id int, updated_at timestamp_ntz"


def make_skewed_timestamps() -> list[datetime | None]:
    """Return skewed timestamps: a sparse year, a one-second burst, bulk-update ties, nulls and min/max values."""
    rng = random.Random(1)
    year_start = at("2024-01-01")
    sparse = [year_start + timedelta(days=rng.uniform(0, 365)) for _ in range(80)]
    burst = [
        year_start + timedelta(microseconds=rng.randrange(10**6)) for _ in range(120)
    ]
    return [
        *sparse,
        *burst,
        *[year_start] * 45,
        *[None] * 17,
        datetime.min,
        *[datetime.max] * 11,
    ]


def make_records(timestamps):
    return [
        {"id": record_id, "updated_at": ts and ts.isoformat()}
        for record_id, ts in enumerate(timestamps)
    ]


@pytest.mark.parametrize("parts_per_cut", [64, 3])
def test_balances_skewed_timestamps_and_extracts_each_record_once(
    warehouse, monkeypatch, parts_per_cut
):
    monkeypatch.setattr(balanced, "PARTS_PER_CUT", parts_per_cut)
    client = ListingClient(
        "items", FakeListing(make_records(make_skewed_timestamps())), 4
    )
    landing_table = warehouse.table("landed")
    extracted_df = extract_balanced(
        client, RECORD_SCHEMA, "updated_at", 10, landing_table
    )
    assert collect_rows(extracted_df, "id", "updated_at") == row_multiset(
        *enumerate(make_skewed_timestamps())
    )
    assert_balanced_slices(extracted_df, size=10, least_mean=4)
    slices = landing_table.sibling("slices").read().orderBy("start").collect()
    assert (slices[0].start, slices[-1].end) == (None, None)
    assert all(left.end == right.start for left, right in pairwise(slices))


def test_restart_reuses_slices_fetches_only_missing_pages_and_fully_reads_grown_slice(
    warehouse, tmp_path
):
    timestamps = make_skewed_timestamps()
    landing_table = warehouse.table("landed")

    def should_fail(request):
        is_null_slice = request.params["filter[updated_at]"] == "null"
        return is_null_slice or request.params["page[offset]"] == 40

    with pytest.raises(IncompleteExtractError, match="2 slices lack"):
        failing_client = ListingClient(
            "items", FakeListing(make_records(timestamps), refuses=should_fail), 4
        )
        extract_balanced(failing_client, RECORD_SCHEMA, "updated_at", 10, landing_table)
    transport = RecordingTransport(
        FakeListing(make_records([*timestamps, *[None] * 4])), tmp_path
    )
    extracted_df = extract_balanced(
        ListingClient("items", transport, 4),
        RECORD_SCHEMA,
        "updated_at",
        10,
        landing_table,
    )
    assert collect_rows(extracted_df, "id") == row_multiset(
        *zip(range(len(timestamps) + 4))
    )
    null_slice_flags = [
        request.params["filter[updated_at]"] == "null"
        for request in transport.requests()
    ]
    assert Counter(null_slice_flags) == {True: 6, False: 1}


def test_empty_source_yields_one_unbounded_slice_and_no_records(spark, warehouse):
    client = ListingClient("items", FakeListing([]))
    assert extract_balanced(
        client, RECORD_SCHEMA, "updated_at", 10, warehouse.table("landed")
    ).isEmpty()
    assert collect_rows(warehouse.table("landed_slices").read()) == row_multiset(
        ("..", None, None, 0)
    )
    with pytest.raises(ValueError, match="at least 1"):
        plan_slices(spark, client, "updated_at", 0)
