"""Send rows to a service from the executors: individually, in batches, or in order per key.

Spark builds the payloads up front; Python only makes the calls. Each function records one outcome
per row in an ``OutcomeLog`` and returns the persisted outcomes. Rows are counted before they are
sent, so materialize inputs that are expensive to compute.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ferrybook.operators.batch_apply import iter_arrow_rows, chunks
from ferrybook.operators.joins import exclude_keys, keep_keys
from ferrybook.operators.waves import split_into_waves, iter_materialized_batches
from ferrybook.service import Request, Response, Transport, send_request
from ferrybook.session import materialize
from ferrybook.sinks.outcomes import FAILED, OK, SKIPPED, Attempt, Outcome, OutcomeLog

ResponseClassifier = Callable[[Response], Outcome]
PartitionHandler = Callable[[Iterator[tuple]], Iterator[Outcome]]

BATCH = "batch"
SINGLE = "single"
UNSENT = "unsent"
REQUEST_COLUMNS = ("method", "path", "body", "idempotency_key")
STEPS_PER_PASS = 20_000

_SINGLE_OK = Outcome(SINGLE, OK)
_SKIPPED = Outcome(UNSENT, SKIPPED, "An earlier step failed")


def judge_status(response: Response) -> Outcome:
    """Classify a 2xx response as a success and any other as a failure."""
    return _SINGLE_OK if response.ok else Outcome(SINGLE, FAILED, response.describe())


def send_each(
    requests: DataFrame,
    keys: Sequence[str],
    transport: Transport,
    log: OutcomeLog,
    classify: ResponseClassifier = judge_status,
) -> DataFrame:
    """Send one request per row, built from ``REQUEST_COLUMNS``. A failed request doesn't stop the rest."""

    def send_partition(rows: Iterator[tuple]) -> Iterator[Outcome]:
        return (classify(_send(transport, *row)) for row in rows)

    attempt = log.begin()
    _send_and_record(
        attempt,
        attempt.unsent(requests),
        "idempotency_key",
        None,
        REQUEST_COLUMNS,
        send_partition,
    )
    return attempt.outcomes(keys)


def send_batches(
    rows: DataFrame,
    keys: Sequence[str],
    batch_size: int,
    columns: Sequence[str],
    send_batch: Callable[[list[tuple]], Iterable[Outcome]],
    log: OutcomeLog,
    request_key: Column | None = None,
) -> DataFrame:
    """Send rows with an ``idempotency_key`` column in parallel batches.

    ``send_batch`` receives the ``columns`` of one batch and returns one outcome per row. Batch assignments
    from ``assign_batches`` are preserved, including in a resumed run. Otherwise each task batches the rows
    in its own partition, which avoids sorting the table.

    Alternatively, pass the idempotency key as ``request_key``, a deterministic expression. The sending
    tasks then compute it, which avoids shuffling hashes that compress poorly.
    """
    has_assigned_batches = "batch_no" in rows.columns

    def send_partition(partition_rows: Iterator[tuple]) -> Iterator[Outcome]:
        if has_assigned_batches:
            batches = (
                [row[1:] for row in batch]
                for _, batch in groupby(partition_rows, itemgetter(0))
            )
        else:
            batches = chunks(partition_rows, batch_size)
        return chain.from_iterable(map(send_batch, batches))

    attempt = log.begin()
    request_key = F.col("idempotency_key") if request_key is None else request_key
    unsent_df = attempt.unsent(
        rows.withColumn("_request_key", request_key), "_request_key"
    ).drop("_request_key")
    if has_assigned_batches:
        _send_and_record(
            attempt,
            unsent_df,
            "batch_no",
            "slot",
            ["batch_no", *columns],
            send_partition,
            idempotency_key=request_key,
        )
    else:
        _send_and_record(
            attempt,
            unsent_df,
            request_key,
            None,
            columns,
            send_partition,
            idempotency_key=request_key,
        )
    return attempt.outcomes(keys)


def send_in_order(
    requests: DataFrame,
    key: str,
    step_column: str,
    transport: Transport,
    log: OutcomeLog,
    classify: ResponseClassifier = judge_status,
    steps_per_pass: int = STEPS_PER_PASS,
) -> DataFrame:
    """Send each key's requests sequentially by ``step_column``, skipping its remaining steps after a failure.

    Requests are built from ``REQUEST_COLUMNS``, and keys are independent. Steps are sent in passes, so a task
    handles at most ``steps_per_pass`` rows per key and progress on a hot key is persisted after each pass.
    Each pass reads only its own steps and outcomes. ``requests`` should be a persisted table.
    """

    def send_partition(rows: Iterator[tuple]) -> Iterator[Outcome]:
        for _, steps in groupby(rows, itemgetter(0)):
            outcome = _SINGLE_OK
            for _, *request in steps:
                outcome = (
                    classify(_send(transport, *request))
                    if outcome.status == OK
                    else _SKIPPED
                )
                yield outcome

    attempt = log.begin()
    unsent_df = attempt.unsent(requests)
    min_step, max_step = unsent_df.agg(
        F.zeroifnull(F.min(step_column)), F.zeroifnull(F.max(step_column))
    ).first()
    pass_no = F.expr(f"(`{step_column}` - {min_step}) DIV {steps_per_pass}")
    send_pass = partial(
        _send_and_record,
        attempt,
        group=key,
        place=step_column,
        columns=[key, *REQUEST_COLUMNS],
        work=send_partition,
    )
    if max_step - min_step < steps_per_pass:
        send_pass(unsent_df)
        return attempt.outcomes([key, step_column])

    skipped_outcome = {name: F.lit(value) for name, value in _SKIPPED._asdict().items()}
    failed_keys_df = unsent_df.select(key).limit(0)
    for pass_df in iter_materialized_batches(unsent_df, pass_no):
        attempt.record(
            keep_keys(pass_df, failed_keys_df, [key]).withColumns(skipped_outcome)
        )
        existing_files = log.table.files()
        send_pass(exclude_keys(pass_df, failed_keys_df, [key]))
        new_failures_df = log.table.read_since(existing_files).where(
            F.col("status") == FAILED
        )
        failed_keys_df = materialize(
            failed_keys_df.union(new_failures_df.select(key)).distinct()
        )
    return attempt.outcomes([key, step_column])


def _send(
    transport: Transport, method: str, path: str, body: str | None, idempotency_key: str
) -> Response:
    return send_request(
        transport, Request(method, path, body, idempotency_key=idempotency_key)
    )


def _send_and_record(
    attempt: Attempt,
    rows: DataFrame,
    group: Column | str,
    place: str | None,
    columns: Sequence[str],
    work: PartitionHandler,
    **derived: Column,
) -> None:
    """Send rows partitioned by ``group`` and record the outcomes. If ``place`` is set, sort each group by it.

    The ``derived`` columns are added after the shuffle.
    """
    for wave_df, _ in split_into_waves(rows, [group]):
        ordered_df = wave_df.sortWithinPartitions(group, place) if place else wave_df
        attempt.record(_with_outcomes(ordered_df.withColumns(derived), columns, work))


def _with_outcomes(
    rows: DataFrame, columns: Sequence[str], work: PartitionHandler
) -> DataFrame:
    """Stream each partition's ``columns`` through ``work`` and append its outcomes, one per row, as columns."""
    columns = list(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: deque[pa.RecordBatch] = deque()

        def iter_rows() -> Iterator[tuple]:
            for batch in filter(len, batches):
                pending_batches.append(batch)
                yield from iter_arrow_rows(batch.select(columns))

        outcomes = work(iter_rows())
        for first_outcome in outcomes:
            batch = pending_batches.popleft()
            for name, values in zip(
                Outcome._fields, zip(first_outcome, *islice(outcomes, len(batch) - 1))
            ):
                batch = batch.append_column(name, pa.array(values, pa.string()))
            yield batch

    outcome_fields = [StructField(name, StringType()) for name in Outcome._fields]
    return rows.mapInArrow(
        process_partition, StructType([*rows.schema, *outcome_fields]).toNullable()
    )
