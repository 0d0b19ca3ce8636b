"""Merge time intervals and compute peak concurrency."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.running import OrderedGroups, preceding_max, preceding_sum
from ferrybook.session import materialize


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta = timedelta(0),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap, are adjacent or are at most ``gap`` apart.

    Columns in ``sums`` are summed. The output has the same structure as the input, so it can be merged
    incrementally with later intervals.
    """
    agg_exprs = [F.max(end).alias(end), *[F.sum(name).alias(name) for name in sums]]
    by_start_df = materialize(intervals.groupBy(*keys, start).agg(*agg_exprs))
    is_within_gap = F.col(start) <= F.col("_reached") + F.make_dt_interval(
        secs=F.lit(gap.total_seconds())
    )
    with_boundaries = (
        OrderedGroups.of(by_start_df, keys, [start])
        .with_running(_reached=preceding_max(F.col(end)))
        .with_columns(_opens_at=F.when(is_within_gap, None).otherwise(F.col(start)))
        .with_running(_opened_at=preceding_max(F.col("_opens_at")))
    )
    return with_boundaries.rows.groupBy(
        *keys, F.coalesce("_opens_at", "_opened_at").alias(start)
    ).agg(*agg_exprs)


def peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return each key's ``peak`` number of concurrent half-open intervals and when it first occurs (``peak_at``)."""
    deltas = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("instant", "move")
    net_deltas = (
        intervals.select(*keys, deltas)
        .groupBy(*keys, "instant")
        .agg(F.sum("move").alias("move"))
    )
    concurrency = (
        OrderedGroups.of(materialize(net_deltas), keys, ["instant"])
        .with_running(earlier=preceding_sum(F.col("move")))
        .with_columns(level=F.col("earlier") + F.col("move"))
    )
    return concurrency.rows.groupBy(*keys).agg(
        F.max("level").alias("peak"),
        F.min_by("instant", F.struct(-F.col("level"), "instant")).alias("peak_at"),
    )
