"""Streaming job tests with out-of-order micro-batches, a mid-batch crash and a restart."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from ferrybook import Table
from ferrybook.plans import dry_run
from ferrybook.sinks.outcomes import Attempt
from ferrybook.sources.endpoints import PROSPECTS
from ferrybook.streaming import failures, totals, upserts
from ferrybook.streaming.expected_sql import PUBLISHED_UPDATE_STATUSES
from ferrybook.streaming.live_table import StreamingUpsertTable
from ferrybook.streaming.publishing import publish_stream
from ferrybook.streaming.queries import stream_push
from ferrybook.streaming.slices import backfill_stream, process_available_batches
from tests.support import (
    RecordingTransport,
    assert_matches_sql,
    at,
    row_multiset,
    landed,
    response,
    collect_rows,
    stopped_at,
    collect_values,
)

NOTIFICATIONS_SCHEMA = "notification_id int, account_id bigint, event_name string, sent_at timestamp_ntz, failed boolean"


@pytest.fixture
def stream_of(spark, tmp_path):
    """Return a factory for streams with one micro-batch per DataFrame, in the given order."""

    def make_stream(*batches):
        for batch_number, batch_df in enumerate(batches, 1):
            batch_df.coalesce(1).write.parquet(f"{tmp_path}/in/{batch_number}")
            for path in (tmp_path / "in" / str(batch_number)).iterdir():
                os.utime(path, (batch_number, batch_number))
        options = {"maxFilesPerTrigger": 1, "recursiveFileLookup": True}
        return (
            spark.readStream.schema(batches[0].schema)
            .options(**options)
            .parquet(f"{tmp_path}/in")
        )

    return make_stream


def crash_and_restart(job):
    """Crash the job after its second micro-batch is written but before it is committed, then rerun to completion."""
    original_put_partition = Table.put_partition

    def crash_after_second_batch(table, df, partition):
        if should_crash := partition["slice_no"] == 1:
            original_put_partition(table, df, partition)
        return should_crash

    with stopped_at(Table, "put_partition", crash_after_second_batch):
        job()
    return job()


def test_late_rows_never_overwrite_newer_ones(frame, warehouse, stream_of):
    schema = "id int, at int, name string"
    target = warehouse.table("t").replace(
        frame(schema, (1, 5, "stored"), (2, 5, "stored"))
    )
    on_time = [(1, 9, None), (3, 1, "new")]
    late = [(1, 7, "late"), (2, None, "undated"), (None, 1, "keyless")]
    stream = stream_of(frame(schema, *on_time), frame(schema, *late))
    result = crash_and_restart(
        lambda: upserts.upsert_stream(
            stream, target, ["id"], ["at"], warehouse.path("checkpoint")
        )
    )
    assert collect_rows(result) == row_multiset(
        (1, 9, None), (2, 5, "stored"), (3, 1, "new")
    )
    assert target.sibling("rejects").read().count() == 1


def test_resource_sync_orders_by_updated_at_and_quarantines_malformed_pages(
    frame, warehouse, stream_of
):
    def make_page(page_id, updated_at):
        return (
            "prospects",
            {"data": [{"id": 1, "attributes": {"updatedAt": updated_at}}]},
            {"page_id": page_id},
        )

    # The truncated body is synthetic test data.
    stream = stream_of(
        landed(frame, "api_pages", make_page(5, "2024-01-01T10:00:00Z")),
        landed(
            frame,
            "api_pages",
            make_page(6, "2024-01-01T11:00:00+05:00"),
            make_page(7, "soon"),
            ("prospects", "{"),
        ),
    )
    target = warehouse.table("t")
    checkpoint = warehouse.path("checkpoint")
    result = crash_and_restart(
        lambda: upserts.sync_resource_stream(
            stream, PROSPECTS, "updatedAt timestamp_ntz", target, checkpoint
        )
    )
    assert collect_rows(result) == row_multiset((1, at("2024-01-01 10:00"), 5, 1))
    assert collect_values(target.sibling("rejects").read(), "reason") == [
        "unreadable_body"
    ]


def test_no_usage_file_is_counted_twice(frame, warehouse, stream_of):
    files = [
        ("a", "1|2024-01-05|seats|2\n|||\n"),
        ("b", "1|2024-01-31|seats|3\n|||\nshort\n"),
        ("c", ""),
    ]
    stream = stream_of(
        *[frame("landed_files", (key, at("2024-01-01"), text)) for key, text in files]
    )
    target = warehouse.table("t")
    result = crash_and_restart(
        lambda: totals.update_usage_totals(stream, target, warehouse.path("checkpoint"))
    )
    assert collect_rows(result) == row_multiset(
        (1, date(2024, 1, 1), "seats", 2, 5), (None, None, None, 2, 0)
    )
    assert collect_rows(
        target.sibling("set_aside").read(), "object_key", "line"
    ) == row_multiset(("b", "short"))


def test_answer_counts_retract_edited_responses_and_ignore_stale_versions(
    frame, warehouse, stream_of
):
    def make_run_pages(run_id, *responses):
        return landed(
            frame,
            "survey_pages",
            ("responses", {"data": responses}, {"run_id": run_id}),
        )

    stream = stream_of(
        make_run_pages(2, response("a", (1, 10, 11), (2, 20)), response("b", (1,))),
        make_run_pages(3, response("a", (1, 10))),
        make_run_pages(1, response("a", (3, 30))),
    )
    result = crash_and_restart(
        lambda: totals.update_answer_counts(
            stream, warehouse.table("t"), warehouse.path("checkpoint")
        )
    )
    assert collect_rows(
        result, "question_id", "responses", "answered", "choices"
    ) == row_multiset((1, 2, 1, 1))


@pytest.fixture
def notifications(frame, stream_of):
    """Return a stream where the January 2 failure is late, duplicated, and exactly one day from both adjacent failures."""

    def make_notification(notification_id, day, failed=True):
        return notification_id, 1, None, at(f"2024-01-{day}"), failed

    return stream_of(
        frame(
            NOTIFICATIONS_SCHEMA,
            make_notification(1, "01"),
            make_notification(2, "03"),
            make_notification(3, "04 00:00:01"),
            make_notification(4, "02", False),
        ),
        frame(
            NOTIFICATIONS_SCHEMA,
            make_notification(5, "02"),
            make_notification(1, "01"),
            make_notification(6, "09", None),
        ),
        frame(
            NOTIFICATIONS_SCHEMA, make_notification(5, "02"), (7, 1, None, None, True)
        ),
    )


def test_late_failure_merges_two_episodes(warehouse, notifications):
    target = warehouse.table("t")
    result = crash_and_restart(
        lambda: failures.update_failure_episodes(
            notifications, target, warehouse.path("checkpoint")
        )
    )
    isolated_failure_at = at("2024-01-04 00:00:01")
    assert collect_rows(result) == row_multiset(
        (1, at("2024-01-01"), at("2024-01-03"), 3),
        (1, isolated_failure_at, isolated_failure_at, 1),
    )


def test_daily_rates_count_each_email_once(warehouse, notifications):
    target = warehouse.table("t")
    result = crash_and_restart(
        lambda: failures.update_daily_failure_rates(
            notifications, target, warehouse.path("checkpoint")
        )
    )
    assert collect_rows(
        result, F.day("window_start"), "sent", "failure_rate"
    ) == row_multiset((1, 1, 1.0), (2, 2, 0.5), (3, 1, 1.0), (4, 1, 1.0), (9, 1, None))


def test_update_with_stored_outcome_is_not_resent(
    frame, warehouse, stream_of, tmp_path
):
    schema = "id int, email string, full_name string"
    valid_row = (1, "a@x.example", "A")
    invalid_row = (2, "nobody", "B")
    stream = stream_of(
        frame(schema, valid_row, valid_row, invalid_row),
        frame(schema, valid_row, (3, "c@x.example", "C")),
    )
    initial_transport = RecordingTransport(dry_run.marketing_service, tmp_path / "sent")
    with stopped_at(Attempt, "outcomes"):
        publish_stream(
            stream,
            ["id"],
            initial_transport,
            warehouse.table("t"),
            warehouse.path("checkpoint"),
        )
    restart_transport = RecordingTransport(
        dry_run.marketing_service, tmp_path / "resent"
    )
    outcomes = publish_stream(
        stream,
        ["id"],
        restart_transport,
        warehouse.table("t"),
        warehouse.path("checkpoint"),
    )
    assert collect_rows(outcomes, "id", "status") == row_multiset(
        (1, "ok"), (2, "failed"), (3, "ok")
    )
    assert [
        "c@x.example" in request.body for request in restart_transport.requests()
    ] == [True]


def test_edge_case_updates_are_deduplicated_by_first_arrival(
    frame, warehouse, stream_of
):
    # The contacts are synthetic test data.
    schema = "id int, contact int, email string, full_name string"
    null_id_row = (None, 7, "n@x.example", None)
    stream = stream_of(
        frame(schema, (1, 5, "a@x.example", "A")),
        frame(schema),
        frame(
            schema,
            null_id_row,
            null_id_row,
            (1, 6, "changed", "A"),
            (2, None, None, "B"),
        ),
        frame(schema, null_id_row, (3, 5, "", ""), (4, 5, "d@x.example", "L" * 81)),
    )
    outcomes = publish_stream(
        stream,
        ["id", "contact"],
        dry_run.marketing_service,
        warehouse.table("t"),
        warehouse.path("checkpoint"),
    )
    assert collect_rows(
        outcomes, "id", "contact", "status", F.col("route") == "rejected"
    ) == row_multiset(
        (1, 5, "ok", False),
        (None, 7, "ok", False),
        (2, None, "failed", True),
        (3, 5, "failed", True),
        (4, 5, "failed", False),
    )


def test_published_update_statuses_match_expected_sql(spark, data_root):
    outcomes = stream_push(spark, str(data_root / "sf0.01"))
    assert_matches_sql(
        outcomes.drop("route"), PUBLISHED_UPDATE_STATUSES, data_root / "sf0.01"
    )


def test_upsert_table_is_current_between_merges_and_rejects_mismatched_checkpoint(
    frame, warehouse
):
    table = warehouse.table("t").create("key int, n bigint")

    def reopen_table():
        return StreamingUpsertTable(
            table,
            ["key"],
            lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
            slices_per_merge=2,
        )

    for batch_id in (0, 1, 1):
        reopen_table().upsert(
            frame("key int, n bigint", (None, 1), (batch_id, 1)), batch_id
        )
    assert table.read().isEmpty()
    with stopped_at(Table, "drop_partitions"):
        reopen_table().upsert(frame("key int, n bigint", (None, 1)), 2)
    reopen_table().upsert(frame("key int, n bigint", (None, 1)), 2)
    assert (
        collect_rows(reopen_table().read())
        == collect_rows(reopen_table().settle())
        == row_multiset((None, 3), (0, 1), (1, 1))
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        reopen_table().upsert(frame("key int, n bigint"), 0)


@pytest.mark.parametrize(("count", "sizes"), [(0, []), (90, [30, 30, 30])])
def test_backfill_splits_table_into_micro_batches(spark, warehouse, count, sizes):
    source_df = spark.range(0, count, 1, 1).selectExpr(
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS landed_at"
    )
    batch_sizes = []
    stream = backfill_stream(source_df, "landed_at", warehouse.path("in"))
    process_available_batches(
        stream,
        warehouse.path("checkpoint"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert batch_sizes == sizes
