"""Streaming aggregations of usage files and survey responses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.times import month_start
from ferrybook.plans.reports.bulk_load import (
    UNQUOTED_PIPE_FORMAT,
    USAGE_COLUMNS,
    set_aside,
)
from ferrybook.plans.surveys.answers import RESPONSE_KEY
from ferrybook.plans.surveys.tallies import group_answers_by_question
from ferrybook.session import run_concurrently, materialize
from ferrybook.sinks.table import Table
from ferrybook.sources.files import FileTable
from ferrybook.sources.pages import RECORD_ORDER_COLUMNS, last_copy
from ferrybook.streaming.live_table import StreamingUpsertTable
from ferrybook.streaming.slices import process_available_batches

_USAGE_KEY = ("account_id", "usage_month", "metric")
_USAGE_TOTALS_SCHEMA = (
    "account_id bigint, usage_month date, metric string, lines bigint, quantity bigint"
)
_QUESTION_KEY = ("survey_id", "question_id")
_ANSWER_COUNTS_SCHEMA = "survey_id bigint, question_id bigint, responses bigint, answered bigint, choices bigint"


def update_usage_totals(files: DataFrame, target: Table, checkpoint: str) -> DataFrame:
    """Aggregate incoming usage files into monthly totals per account and metric, and return the target.

    ``files`` has the columns of a ``FileTable``. Malformed lines are quarantined in ``<target>_set_aside``.
    """
    sum_usage = partial(_sum_by_key, keys=_USAGE_KEY)
    totals_table = StreamingUpsertTable(
        target.create_keyed(_USAGE_TOTALS_SCHEMA, "account_id"), _USAGE_KEY, sum_usage
    )
    quarantine_table = target.sibling("set_aside")
    schema = StructType.fromDDL(USAGE_COLUMNS)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        parsed_df = UNQUOTED_PIPE_FORMAT.parse(FileTable(rows), schema)
        usage_df = parsed_df.where("fault IS NULL").select(
            "account_id",
            month_start(F.col("usage_date")).alias("usage_month"),
            "metric",
            F.lit(1).alias("lines"),
            F.zeroifnull("quantity").alias("quantity"),
        )
        run_concurrently(
            rows.sparkSession,
            partial(
                quarantine_table.put_partition,
                set_aside(parsed_df),
                {"slice_no": batch_id},
            ),
            partial(totals_table.upsert, sum_usage(usage_df), batch_id),
        )

    process_available_batches(files, checkpoint, process_batch)
    return totals_table.settle()


def update_answer_counts(pages: DataFrame, target: Table, checkpoint: str) -> DataFrame:
    """Incrementally update the response, answer and choice counts per question, and return the target.

    ``<target>_responses`` stores the version of each response that was counted, clustered by ID so that a micro-batch
    reads only the ranges it needs. A newer version retracts the previous version's counts; an older one is ignored.
    """
    empty_pages_df = target.spark.createDataFrame([], pages.schema)
    responses_ddl = (
        group_answers_by_question(empty_pages_df).schema.toNullable().toDDL()
    )
    state_table = target.sibling("responses").create_keyed(responses_ddl, "response_id")
    responses_table = StreamingUpsertTable(
        state_table, RESPONSE_KEY, partial(last_copy, keys=RESPONSE_KEY)
    )
    counts_table = StreamingUpsertTable(
        target.create(_ANSWER_COUNTS_SCHEMA),
        _QUESTION_KEY,
        lambda rows: _sum_by_key(rows, _QUESTION_KEY).where("responses > 0"),
    )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(group_answers_by_question(rows))
        record_order = F.struct(*RECORD_ORDER_COLUMNS)
        previous_df = responses_table.lookup(incoming_df, batch_id).select(
            *RESPONSE_KEY,
            record_order.alias("former_place"),
            F.col("replies").alias("former_replies"),
        )
        updates_df = materialize(
            incoming_df.join(previous_df, list(RESPONSE_KEY), "left").where(
                F.isnull("former_place") | (record_order > F.col("former_place"))
            )
        )
        deltas_df = _compute_count_deltas(updates_df, "replies", 1).union(
            _compute_count_deltas(updates_df, "former_replies", -1)
        )
        run_concurrently(
            rows.sparkSession,
            partial(responses_table.upsert, updates_df, batch_id),
            partial(
                counts_table.upsert, _sum_by_key(deltas_df, _QUESTION_KEY), batch_id
            ),
        )

    process_available_batches(pages, checkpoint, process_batch)
    return run_concurrently(target.spark, counts_table.settle, responses_table.settle)[
        0
    ]


def _compute_count_deltas(
    responses_df: DataFrame, replies_col: str, sign: int
) -> DataFrame:
    return responses_df.select("survey_id", F.inline(replies_col)).selectExpr(
        *_QUESTION_KEY,
        f"{sign} AS responses",
        f"IF(has_text OR size(options) > 0, {sign}, 0) AS answered",
        f"{sign} * size(options) AS choices",
    )


def _sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )
