"""Deduplication to the latest row or batch per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.joins import keep_keys


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first), along with any additional aggregates.

    Partial aggregation means that a hot key shuffles only one row per task.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last"), *aggregates
    )
    output_cols = [name if name in keys else f"_last.{name}" for name in rows.columns]
    return latest_df.select(*output_cols, *latest_df.columns[len(keys) + 1 :])


def get_latest_batch_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all rows for each key from the latest batch that contains it, with batches sorted by ``order``.

    This is equivalent to each batch overwriting its keys in sequence. Rows with a null key are always kept.
    """
    non_null_df = rows.dropna(subset=list(keys))
    latest_batches_df = last_row_per_key(non_null_df.select(*keys, *order), keys, order)
    latest_df = keep_keys(
        non_null_df, latest_batches_df, [*keys, *order], match_null=True
    )
    return latest_df.unionByName(rows.where(has_null_key(keys)))


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when any key column is null."""
    return F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
