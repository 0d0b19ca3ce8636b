from datetime import timedelta
from itertools import count

import pytest

from ferrybook.sources.listing import ListingClient
from ferrybook.sources.service_table import ServiceTable
from ferrybook.streaming.history import sync_history
from ferrybook.streaming.live_table import StreamingUpsertTable
from tests.support import (
    FakeListing,
    RecordingTransport,
    row_multiset,
    collect_rows,
    stopped_at,
)

RECORD_SCHEMA = "id bigint, landed timestamp_ntz, text string"
HISTORY = [
    (1, "01", "first"),
    (1, "01", "first"),
    (2, "02", None),
    (3, "10", "on the border"),
    (1, "15", "changed"),
]
RECORDS = [
    {"id": record_id, "landed": f"2024-01-{day}T00:00:00", "text": text}
    for record_id, day, text in HISTORY
]


@pytest.fixture
def start(spark, warehouse, tmp_path):
    """Provide a helper that runs the stream as of a day in January and returns the table rows and requested ranges."""
    run_counter = count(1)

    def run_sync(day, lag=timedelta()):
        run_no = next(run_counter)
        transport = RecordingTransport(
            FakeListing(RECORDS, f"2024-01-{day:02}T00:00:00Z"), tmp_path / str(run_no)
        )
        source = ServiceTable(
            spark, ListingClient("log", transport, 2), RECORD_SCHEMA, ["landed"]
        )
        target = warehouse.table("log")
        checkpoint = warehouse.path("checkpoint")
        result_df = sync_history(
            source, "landed", target, ["id"], checkpoint, {"start_no": run_no}, lag
        )
        page_requests = [
            request.params
            for request in transport.requests()
            if request.params["page[limit]"] > 1
        ]
        assert all(page_requests.count(params) == 1 for params in page_requests)
        requested_ranges = {params["filter[landed]"] for params in page_requests}
        return collect_rows(result_df, "id", "text", "start_no"), {
            time_range.replace("T00:00:00", "") for time_range in requested_ranges
        }

    return run_sync


def test_each_run_requests_only_unprocessed_range(start):
    assert start(10) == (row_multiset((1, "first", 1), (2, None, 1)), {"..2024-01-10"})
    expected = row_multiset((1, "changed", 2), (2, None, 1), (3, "on the border", 2))
    assert start(21, lag=timedelta(days=1)) == (expected, {"2024-01-10..2024-01-20"})
    assert start(25) == (expected, set())


def test_restart_replays_uncommitted_range_then_catches_up(start):
    start(2)
    with stopped_at(StreamingUpsertTable, "upsert"):
        start(11)
    expected = row_multiset((1, "changed", 3), (2, None, 3), (3, "on the border", 3))
    assert start(20) == (expected, {"2024-01-02..2024-01-11", "2024-01-11..2024-01-20"})
