"""Monitor billing email failures. Each ``notification_id`` is counted once, even if it is late or duplicated."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.times import epoch_seconds
from ferrybook.operators.intervals import merge_intervals
from ferrybook.sinks.table import Table
from ferrybook.streaming.live_table import StreamingUpsertTable
from ferrybook.streaming.slices import process_deduplicated_batches

EPISODE_GAP = timedelta(hours=24)

_DAILY_RATE_KEY = ("window_start", "event_name")
_RATES_SCHEMA = """
    window_start timestamp_ntz, event_name string, sent bigint, failures bigint, unreported bigint,
    failure_rate double"""
_EPISODES_SCHEMA = "account_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, failures bigint"


def update_daily_failure_rates(
    notifications_df: DataFrame, target: Table, checkpoint: str
) -> DataFrame:
    """Update the sent, failed and unreported email counts per UTC day and event name, and return the target."""
    sink = StreamingUpsertTable(
        target.create(_RATES_SCHEMA), _DAILY_RATE_KEY, _aggregate_failure_rates
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.selectExpr(
            "CAST(CAST(sent_at AS DATE) AS TIMESTAMP_NTZ) AS window_start",
            "event_name",
            "1 AS sent",
            "IF(failed, 1, 0) AS failures",
            "IF(failed IS NULL, 1, 0) AS unreported",
        )
        sink.upsert(_aggregate_failure_rates(counts_df), batch_id)

    valid_df = notifications_df.dropna(subset="sent_at").select(
        "notification_id", "sent_at", "event_name", "failed"
    )
    process_deduplicated_batches(valid_df, checkpoint, process_batch)
    return sink.settle()


def update_failure_episodes(
    notifications_df: DataFrame,
    target: Table,
    checkpoint: str,
    gap: timedelta = EPISODE_GAP,
) -> DataFrame:
    """Sessionize each account's failures into episodes with at most ``gap`` between failures, and return the target.

    A late failure can merge two episodes. Failures in the same tumbling window of length ``gap`` always share
    an episode, so each micro-batch is pre-aggregated to one row per account and window, regardless of email volume.
    """
    failures_df = (
        notifications_df.where("failed")
        .select("notification_id", "account_id", "sent_at")
        .dropna()
    )
    merge_episodes = partial(
        merge_intervals,
        keys=["account_id"],
        start="started_at",
        end="ended_at",
        gap=gap,
        sums=["failures"],
    )
    sink = StreamingUpsertTable(
        target.create_keyed(_EPISODES_SCHEMA, "account_id"),
        ["account_id"],
        merge_episodes,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        period = F.floor(epoch_seconds(F.col("sent_at")) / gap.total_seconds())
        intervals_df = batch_df.groupBy("account_id", period.alias("period")).agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("failures"),
        )
        sink.upsert(intervals_df, batch_id)

    process_deduplicated_batches(failures_df, checkpoint, process_batch)
    return sink.settle()


def _aggregate_failure_rates(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy(*_DAILY_RATE_KEY).agg(
        *[F.sum(name).alias(name) for name in ("sent", "failures", "unreported")]
    )
    return totals_df.withColumn(
        "failure_rate", F.expr("try_divide(failures, sent - unreported)")
    )
