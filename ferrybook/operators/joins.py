"""Joins between large tables and lookup tables with one row per key.

Adaptive query execution (AQE) can only split a skewed partition when both sides come directly from a shuffle,
which is not the case for an aggregate already partitioned by the join key. Null-safe equality uses different
partitioning expressions than the aggregate, forcing a reshuffle of the small side so that AQE can handle the skew.

These joins leave planning to Spark. ``KeySet`` measures the keys first to avoid shuffling the large table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from ferrybook.operators.fields import quoted
from ferrybook.session import get_tuning_setting

Key = Column | str

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 16


def broadcast_size(rows: DataFrame, columns: Sequence[Key]) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``columns`` in bytes."""
    sizes = [F.lit(_BYTES_PER_ROW + _BYTES_PER_VALUE * len(columns))]
    for column, field in zip(columns, rows.select(*columns).schema):
        if not isinstance(field.dataType, (NumericType, DatetimeType, BooleanType)):
            value = F.col(column) if isinstance(column, str) else column
            sizes.append(F.zeroifnull(F.octet_length(value.cast("string"))))
    return F.zeroifnull(F.sum(sum(sizes)))


def broadcast_if_small(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a materialized DataFrame, with a broadcast hint if it fits the threshold, and its row count.

    Spark only has a size estimate for materialized data, and would shuffle the other side of a join before
    discovering that a broadcast was possible.
    """
    row_count, size_bytes = rows.agg(
        F.count("*"), broadcast_size(rows, list(map(quoted, rows.columns)))
    ).first()
    return (
        F.broadcast(rows)
        if size_bytes <= get_tuning_setting(rows.sparkSession, "broadcastBytes")
        else rows
    ), row_count


def is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Check Spark's size estimate against the broadcast threshold without running a job. Use only to choose a plan."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= get_tuning_setting(
        rows.sparkSession, "broadcastBytes"
    )


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup``, which must have at most one row per key. Null keys never match."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.dropna(subset=list(keys)).withColumnsRenamed(aliases)
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup, join_condition, how).drop(*aliases.values())


def keep_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[Key], match_null: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``others`` (semi join). Duplicates in ``others`` do not duplicate rows."""
    return _filter_by_keys(rows, others, keys, match_null, "left_semi")


def exclude_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[Key], match_null: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``others`` (anti join)."""
    return _filter_by_keys(rows, others, keys, match_null, "left_anti")


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[Key], match_null: bool, how: str
) -> DataFrame:
    aliases = {
        f"_key_{index}": F.col(key) if isinstance(key, str) else key
        for index, key in enumerate(keys)
    }
    keys_df = others.select(*[key.alias(alias) for alias, key in aliases.items()])
    if not match_null:
        keys_df = keys_df.dropna()
    return rows.join(
        keys_df.distinct(),
        [key.eqNullSafe(F.col(alias)) for alias, key in aliases.items()],
        how,
    )
