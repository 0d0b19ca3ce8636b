"""Skew-tolerant window functions: running totals, running maxima, lag and lead.

A window processes all rows of a key in one task. To avoid skew, hot keys are first split into contiguous slices.
The window is evaluated per slice, then combined with carry-over values from one summary row per other slice.
Other keys are not sliced, and without hot keys the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ferrybook.session import materialize, get_shuffle_partitions, get_tuning_setting

_SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1
# Slices are hash-partitioned, so several small slices per partition balance better than one large slice.
_SLICES_PER_PARTITION = 3


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed by combining per-slice results."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def preceding_sum(value: Column) -> SlicedWindowFunction:
    """Compute the sum over the key's preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, _: F.sum(column),
        combine=lambda slice_sum, carryover: F.coalesce(slice_sum, F.lit(0))
        + F.coalesce(carryover, F.lit(0)),
    )


def preceding_count() -> SlicedWindowFunction:
    """Count the key's preceding rows."""
    return preceding_sum(F.lit(1))


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over the key's preceding rows, or null if there are none."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def lag_value(value: Column) -> SlicedWindowFunction:
    """Get the value from the key's previous row. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lag(column).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Get the value from the key's next row. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key in ascending ``order``, which must have no ties. Chained operations share one shuffle."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect and slice hot keys. This evaluates ``df``, so materialize expensive input first."""
        is_hot = _hot_key_predicate(df, keys)
        if is_hot is None:
            return cls(df, keys, order, sliced=False)
        num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.where(is_hot).repartitionByRange(num_slices, *keys, *order)
        # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
        hot_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )
        unsliced_df = df.where(~is_hot).withColumn(_SLICE_COLUMN, F.lit(_UNSLICED_ID))
        return cls(unsliced_df.unionByName(hot_df), keys, order, sliced=True)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE_COLUMN)

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        return replace(self, frame=self.frame.withColumns(columns))

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, frame=self.frame.where(condition))

    def with_running(self, **functions: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        partition_cols = [*self.keys, _SLICE_COLUMN] if self.sliced else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.frame.withColumns(
            {name: f.over(f.value, window) for name, f in functions.items()}
        )
        if self.sliced:
            carryover_df = F.broadcast(materialize(self._inheritances(functions)))
            df = df.join(
                carryover_df, F.struct(*partition_cols) == F.col("_heir"), "left"
            )
        result_cols = {
            name: f.combine(
                F.col(name), F.col(f"_inherited.{name}") if self.sliced else F.lit(None)
            )
            for name, f in functions.items()
        }
        return replace(
            self, frame=df.withColumns(result_cols).drop("_heir", "_inherited")
        )

    def _inheritances(self, functions: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute each slice's carry-over values from the other slices of the same key.

        Only the first and last keys of a slice can span multiple slices, so the result has at most
        two rows per slice. The number of slices is independent of the data.
        """
        sort_key = F.struct(*self.order)
        summary_df = (
            self.frame.where(F.col(_SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *[
                    f.summarize(f.value, sort_key).alias(name)
                    for name, f in functions.items()
                ]
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carryover_cols = [
            f.over(F.col(name), slice_window).alias(name)
            for name, f in functions.items()
        ]
        return (
            summary_df.select(
                F.struct(*self.keys, _SLICE_COLUMN).alias("_heir"),
                F.struct(*carryover_cols).alias("_inherited"),
                F.count("*").over(Window.partitionBy(*self.keys)).alias("_slices"),
            )
            .where("_slices > 1")
            .drop("_slices")
        )


def _hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    The number of hot keys is capped at the shuffle partition count. Any remaining key is smaller than these,
    so it has fewer rows than an average partition and is safe in a plain window.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    hot_keys_df = (
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .where(F.col("count") > get_tuning_setting(spark, "hotKeyRows"))
    )
    top_keys = hot_keys_df.orderBy(F.desc("count")).take(get_shuffle_partitions(spark))
    return key_hash.isin([row.key_hash for row in top_keys]) if top_keys else None
