import math
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from ferrybook import Response
from ferrybook.functions.times import in_range
from ferrybook.operators.filters import FieldFilter
from ferrybook.sources.listing import (
    ListingClient,
    ListingError,
    Span,
    records_to_arrow_batch,
)
from ferrybook.sources.service_table import ServiceTable
from tests.support import (
    FakeListing,
    RecordingTransport,
    at,
    row_multiset,
    make_frame,
    collect_rows,
)

RECORD_SCHEMA = "id bigint, seen timestamp_ntz, day date, name string, team string"
ROWS = [
    (
        n,
        None if n % 10 == 3 else at("2024-01-01") + timedelta(hours=n),
        date(2024, 1, 1 + n % 28),
        f"name {n % 4}",
    )
    + (["a,b", "é", None][n % 3],)
    for n in range(120)
]
RECORDS = [
    {
        "id": n,
        "seen": seen and seen.isoformat(),
        "day": str(day),
        "name": name,
        "team": team,
    }
    for n, seen, day, name, team in ROWS
]


@pytest.fixture
def service(spark, tmp_path):
    session = spark.newSession()
    transport = RecordingTransport(FakeListing(RECORDS), tmp_path)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    table = ServiceTable(
        session,
        ListingClient("people", transport, page_size=7),
        RECORD_SCHEMA,
        ["seen", "id", "day", "team"],
    )
    return table, transport, session


def get_requested_filters(transport) -> set:
    """Return the filters sent with page requests, ignoring single-record requests, which only fetch the count."""
    page_requests = [
        request.params
        for request in transport.requests()
        if request.params["page[limit]"] > 1
    ]
    return {
        tuple(item for item in params.items() if "filter" in item[0])
        for params in page_requests
    }


@pytest.mark.parametrize(
    ("condition", "sent"),
    [
        (
            "seen >= '2024-01-04' AND name = 'name 1'",
            {"filter[seen]": "2024-01-04T00:00:00.."},
        ),
        (
            "seen > '2024-01-02' AND seen <= '2024-01-03' AND seen < '2025-01-01'",
            {"filter[seen]": "2024-01-02T00:00:00.000001..2024-01-03T00:00:00.000001"},
        ),
        ("id IN (5, 9) AND day < '2024-01-20'", {"filter[id]": "5..10"}),
        ("id > 4 AND day = '2024-01-06'", {"filter[day]": "2024-01-06..2024-01-07"}),
        (
            "team IN ('é', 'a,b', 'x', NULL) AND team IN ('é', 'a,b', 'y')",
            {"filter[team]": '["a,b", "é"]'},
        ),
        ("seen < '2024-01-02' OR seen IS NULL", {}),
        ("id <> 7 AND name >= 'name 2' AND team IS NULL AND hour(seen) = 2", {}),
    ],
)
def test_supported_predicates_are_pushed_down_without_changing_results(
    service, condition, sent
):
    table, transport, session = service
    expected_df = make_frame(session, RECORD_SCHEMA, *ROWS).where(condition)
    assert (
        collect_rows(table.read().where(condition).drop("announced"))
        == collect_rows(expected_df)
        != row_multiset()
    )
    assert get_requested_filters(transport) == {tuple(sent.items())}


@pytest.mark.parametrize(
    ("condition", "sent"),
    [
        (FieldFilter("team", "=", "é").condition, ("filter[team]", '["é"]')),
        (FieldFilter("id", "between", ["2", "30"]).condition, ("filter[id]", "2..31")),
        (
            lambda df: in_range(df["seen"], "2024-01-02T05:30+05:30", "2024-01-03")
            & (df["team"] > "b"),
            ("filter[seen]", "2024-01-02T00:00:00..2024-01-03T00:00:00"),
        ),
    ],
)
def test_field_and_time_range_filters_are_pushed_down(service, condition, sent):
    table, transport, session = service
    remote_df = table.read().drop("announced")
    local_df = make_frame(session, RECORD_SCHEMA, *ROWS)
    assert (
        collect_rows(remote_df.where(condition(remote_df)))
        == collect_rows(local_df.where(condition(local_df)))
        != row_multiset()
    )
    assert get_requested_filters(transport) == {(sent,)}


def test_each_page_is_requested_once_within_task_limit(service):
    table, transport, _ = service
    rows = (
        table.read()
        .selectExpr("id", "announced", "spark_partition_id() AS task")
        .collect()
    )
    assert [row[:2] for row in rows] == [(n, 120) for n in range(120)] and {
        row.task for row in rows
    } == {0, 1, 2}
    offsets = [
        request.params["page[offset]"]
        for request in transport.requests()
        if request.params["page[limit]"] > 1
    ]
    assert sorted(offsets) == list(range(0, 120, 7))


def test_pushed_filters_do_not_leak_between_queries_on_shared_source(service):
    table, _, session = service
    shared_df = table.read()
    queries = shared_df.where("id < 10"), shared_df, shared_df.where("name = 'name 0'")
    assert [df.count() for df in queries] == [10, 120, 30]
    table.expose("people")
    union_df = session.sql(
        "SELECT id FROM people WHERE id < 2 UNION ALL SELECT id FROM people WHERE id BETWEEN 50 AND 51"
    )
    assert collect_rows(union_df) == row_multiset((0,), (1,), (50,), (51,))


def test_empty_range_sends_no_requests(service):
    table, transport, _ = service
    assert (
        table.read().where("id >= 9 AND id < 3").collect() == []
        and transport.requests() == []
    )


def test_http_error_fails_query_and_unknown_filter_column_is_rejected(spark):
    client = ListingClient(
        "people",
        FakeListing(
            RECORDS, refuses=lambda request: request.params["page[offset]"] == 100
        ),
    )
    with pytest.raises(Exception, match="HTTP 503 Try again later"):
        ServiceTable(spark, client, RECORD_SCHEMA).read().collect()
    with pytest.raises(ValueError, match="'other' is no integer"):
        ServiceTable(spark, client, RECORD_SCHEMA, ["other"])


@pytest.mark.parametrize("tasks", [1, 4, 500])
def test_partitions_cover_each_record_once_despite_short_pages(tasks):
    client = ListingClient("people", FakeListing(RECORDS, longest_page=3), page_size=7)
    partitions = client.stretches(Span("id", 11), lambda _: tasks)
    assert len(partitions) == min(tasks, math.ceil(109 / 7))
    assert [
        record
        for partition in partitions
        for page in client.pages(partition)
        for record in page.records
    ] == RECORDS[11:]


@pytest.mark.parametrize(
    "body", [None, "<html>", "[]", '{"data": {}, "meta": {"count": 1}}', '{"data": []}']
)
def test_malformed_response_raises(body):
    with pytest.raises(ListingError, match="people answered"):
        ListingClient("people", lambda _: Response(200, body)).count(None)


def test_listing_shorter_than_reported_count_raises():
    client = ListingClient(
        "people", lambda _: Response(200, '{"data": [], "meta": {"count": 5}}')
    )
    with pytest.raises(ListingError, match="after 0 of 5"):
        list(client.pages(*client.stretches(None, lambda _: 1)))


def test_values_incompatible_with_schema_become_null():
    types = [
        pa.int32(),
        pa.timestamp("us"),
        pa.decimal128(5, 2),
        pa.bool_(),
        pa.string(),
        pa.float64(),
    ]
    valid_record = dict(
        zip(
            "abcdef",
            [
                "7",
                "2024-01-01T05:30:00+05:30",
                Decimal("1.5"),
                True,
                12,
                Decimal("0.25"),
            ],
        )
    )
    invalid_record = dict(
        zip("abcdef", [2**40, "soon", 12345, "yes", {"nested": 1}, []])
    )
    assert records_to_arrow_batch(
        [valid_record, invalid_record, "no object"], pa.schema(zip("abcdef", types))
    ).to_pylist() == [
        dict(zip("abcdef", [7, at("2024-01-01"), Decimal("1.50"), True, "12", 0.25])),
        dict.fromkeys("abcdef"),
        dict.fromkeys("abcdef"),
    ]
