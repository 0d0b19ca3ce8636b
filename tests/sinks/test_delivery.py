import os
import time

import pytest
from pyspark.sql import functions as F

from ferrybook import OutcomeLog, Response
from ferrybook.operators.ordering import assign_batches
from ferrybook.operators.waves import split_into_waves
from ferrybook.session import temporarily
from ferrybook.sinks.delivery import send_batches, send_each, send_in_order
from ferrybook.sinks.outcomes import Outcome, idempotency_key, log_outcome_counts
from tests.support import (
    RecordingTransport,
    row_multiset,
    get_executed_plan,
    collect_rows,
    collect_values,
)

REQUESTS_SCHEMA = "account string, step int, method string, path string, body string, idempotency_key string"


@pytest.fixture
def log(warehouse):
    return OutcomeLog(warehouse.table("outcomes"), "run 1")


def make_requests_df(frame, **step_counts):
    steps = [
        (account, step)
        for account, count in step_counts.items()
        for step in range(count, 0, -1)
    ]
    return frame(
        REQUESTS_SCHEMA,
        *[
            (key, step, "POST", f"{key}{step}", "{}", f"{key}-{step}")
            for key, step in steps
        ],
    )


def make_rejecting_transport(*rejected_paths):
    return lambda request: (
        Response(400, "no") if request.path in rejected_paths else Response(200)
    )


def test_restart_retries_only_failures_and_reading_outcomes_does_not_resend(
    frame, log, tmp_path
):
    requests_df = make_requests_df(frame, a=3)
    transport = RecordingTransport(make_rejecting_transport("a2"), tmp_path / "1")
    retry_transport = RecordingTransport(make_rejecting_transport(), tmp_path / "2")
    outcomes_df = send_each(requests_df, ["step"], transport, log)
    assert collect_rows(outcomes_df, "step", "error") == row_multiset(
        (1, None), (2, "HTTP 400 no"), (3, None)
    )
    assert log_outcome_counts(outcomes_df, "steps") == {
        ("single", "ok"): 2,
        ("single", "failed"): 1,
    }
    assert sorted(request.idempotency_key for request in transport.requests()) == [
        "a-1",
        "a-2",
        "a-3",
    ]

    assert (
        collect_values(send_each(requests_df, ["step"], retry_transport, log), "status")
        == ["ok"] * 3
    )
    assert [request.path for request in retry_transport.requests()] == ["a2"]


def test_new_run_sharing_outcome_table_resends_requests(frame, log, tmp_path):
    transport = RecordingTransport(make_rejecting_transport(), tmp_path)
    for run_log in (log, OutcomeLog(log.table, "run 2")):
        assert (
            send_each(
                make_requests_df(frame, a=2), ["step"], transport, run_log
            ).count()
            == 2
        )
    assert len(transport.requests()) == 4


def test_unsent_avoids_shuffle_unless_run_has_prior_outcomes(spark, frame, log):
    requests_df = make_requests_df(frame, a=3)
    send_each(requests_df, ["step"], make_rejecting_transport("a2"), log)
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_run_df, resumed_df = (
            run_log.begin().unsent(requests_df)
            for run_log in (OutcomeLog(log.table, "run 2"), log)
        )
        assert "Exchange" not in get_executed_plan(new_run_df)
        assert collect_rows(new_run_df) == collect_rows(requests_df)
        assert collect_values(resumed_df, "path") == ["a2"]


def test_new_run_sends_all_rows_with_null_or_duplicate_keys_and_reports_each_key_once(
    frame, log, tmp_path
):
    send_each(make_requests_df(frame, a=1), ["step"], make_rejecting_transport(), log)
    requests_df = frame(
        REQUESTS_SCHEMA,
        *[("a", 1, "POST", "a1", "{}", "a-1"), (None, None, "POST", "", None, None)]
        * 2,
    )
    transport = RecordingTransport(make_rejecting_transport(), tmp_path)
    outcomes_df = send_each(
        requests_df, ["step"], transport, OutcomeLog(log.table, "run 2")
    )
    assert collect_rows(outcomes_df, "step", "status") == row_multiset(
        (1, "ok"), (None, "ok")
    )
    assert len(transport.requests()) == 4


def test_completed_task_outcomes_survive_worker_crash(frame, log, warehouse, tmp_path):
    requests_df = make_requests_df(frame, a=30)
    outcomes_dir = f"{warehouse.folder.removeprefix('file:')}/tables/outcomes"

    def crash_after_another_task_completes(request):
        deadline = time.monotonic() + 60
        while request.path == "a1" and time.monotonic() < deadline:
            if any(name.startswith("part-") for name in os.listdir(outcomes_dir)):
                os._exit(1)
        return Response(200)

    with pytest.raises(Exception, match="Python worker"):
        send_each(requests_df, ["step"], crash_after_another_task_completes, log)
    recorded_paths = set(collect_values(log.history(), "path"))

    transport = RecordingTransport(make_rejecting_transport(), tmp_path)
    assert send_each(requests_df, ["step"], transport, log).count() == 30
    assert recorded_paths and recorded_paths.isdisjoint(
        request.path for request in transport.requests()
    )


@pytest.mark.parametrize("steps_per_pass", [100, 3])
def test_ordered_delivery_stops_at_and_resumes_from_failed_step(
    frame, log, tmp_path, steps_per_pass
):
    requests_df = make_requests_df(frame, a=7, b=5, c=1)

    def deliver(*rejected_paths):
        def send(request):
            with open(tmp_path / request.path[0], "a") as trace_file:
                trace_file.write(request.path[1:])
            return make_rejecting_transport(*rejected_paths)(request)

        outcomes_df = send_in_order(
            requests_df, "account", "step", send, log, steps_per_pass=steps_per_pass
        )
        return collect_values(outcomes_df.orderBy("account", "step"), "status")

    assert deliver("a2") == ["ok", "failed", *["skipped"] * 5, *["ok"] * 6]
    assert deliver() == ["ok"] * 13
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "a": "12234567",
        "b": "12345",
        "c": "1",
    }


def test_outcomes_align_with_rows_across_arrow_batch_boundaries(spark, log):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    batched_df = assign_batches(session.range(95), ["id"], 10).withColumn(
        "idempotency_key", idempotency_key("id")
    )

    def echo(batch):
        return [
            Outcome(f"batch of {len(batch)}", "ok", str(row_id)) for (row_id,) in batch
        ]

    outcomes_df = send_batches(batched_df, ["id"], 10, ["id"], echo, log)
    assert collect_rows(
        outcomes_df.where("error = string(id)").groupBy("route").count()
    ) == row_multiset(("batch of 10", 90), ("batch of 5", 5))


@pytest.mark.parametrize("rows_per_task", ["100", "5"])
def test_key_expression_batches_and_resumes_like_key_column(
    spark, frame, log, rows_per_task
):
    rows = [(n, "text") for n in range(16)] + [
        (1, "text"),
        (1, ""),
        (None, "text"),
        (None, None),
        (None, None),
    ]
    df = frame("id int, body string", *rows).coalesce(1)
    key_expr = idempotency_key("id", "body")
    other_log = OutcomeLog(log.table, "run 2")

    def echo(batch):
        return [Outcome(str(batch), "ok")] * len(batch)

    with temporarily(spark, {"spark.ferrybook.rowsPerServiceTask": rows_per_task}):
        send_batches(
            df.withColumn("idempotency_key", key_expr),
            ["id"],
            3,
            ["id", "body"],
            echo,
            log,
        )
        for run_log in (log, other_log):
            send_batches(df, ["id"], 3, ["id", "body"], echo, run_log, key_expr)
    assert collect_rows(log.history(), "id", "body") == row_multiset(*rows)
    assert collect_rows(
        other_log.history(), "idempotency_key", "route"
    ) == collect_rows(log.history(), "idempotency_key", "route")


def test_concurrency_limit_splits_rows_into_waves_of_small_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.ferrybook.serviceTasks", "2")
    session.conf.set("spark.ferrybook.rowsPerServiceTask", "10")
    wave_dfs = [
        wave.rows
        for wave in split_into_waves(
            session.range(60).withColumn("key", F.col("id") % 20), ["key"]
        )
    ]
    files = [path for df in wave_dfs for path in df.inputFiles()]
    assert len(set(files)) == len(files) >= 3
    assert [df.rdd.getNumPartitions() for df in wave_dfs] == [2, 2, 2]
    assert sorted(
        row for df in wave_dfs for row in df.groupBy("key").count().collect()
    ) == [(k, 3) for k in range(20)]


def test_partition_size_is_bounded_without_concurrency_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.ferrybook.serviceTasks", "0")
    [wave] = split_into_waves(session.range(2_000_000), ["id"])
    assert (
        max(collect_values(wave.rows.groupBy(F.spark_partition_id()).count(), "count"))
        < 21_000
    )


def test_idempotency_keys_do_not_collide_on_shifted_field_boundaries_or_nulls(frame):
    df = frame(
        "a string, b string",
        ("1", "23"),
        ("12", "3"),
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("null", "x"),
    )
    assert len(set(collect_values(df, idempotency_key("a", "b")))) == 6
