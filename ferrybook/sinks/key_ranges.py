"""Range partitioning on a merge key, so that a batch's keys alone determine which partitions it affects.

The partition column is ``<key>__from`` and holds the range's lower bound. The catalog's partition list therefore
defines the ranges, and no extra metadata is needed. Non-integer keys are range-partitioned by their hash.
A range that exceeds ``rowsPerKeyRange`` is split by the merge that rewrites it.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from ferrybook.operators.joins import is_estimated_broadcastable
from ferrybook.session import get_tuning_setting

RANGE_SUFFIX = "__from"

# Lower bound of the first range, which also holds the null keys.
_MIN_RANGE_START = -(2**63)
_MIN_RANGES = 4
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)


@dataclass(frozen=True)
class KeyRanges:
    """A key column, its data type and the lower bounds of its range partitions."""

    key: str
    key_type: DataType
    starts: Sequence[int] = ()

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyRanges":
        """Compute ranges that split ``df`` about evenly, targeting at most ``rowsPerKeyRange`` rows each."""
        full_range = cls(key, df.schema[key].dataType)
        num_ranges = (
            1
            if is_estimated_broadcastable(df)
            else math.ceil(
                df.count() / get_tuning_setting(df.sparkSession, "rowsPerKeyRange")
            )
        )
        return full_range.split_at(
            full_range._quantiles(df, max(num_ranges, _MIN_RANGES))
        )

    @classmethod
    def for_new_table(
        cls, schema: StructType, keys: Sequence[str]
    ) -> "KeyRanges | None":
        """Return a single range over the first integer or string key named by a simple identifier, or ``None``."""
        for key in filter(_IDENTIFIER_PATTERN.fullmatch, keys):
            key_type = schema[key].dataType if key in schema.names else None
            if isinstance(key_type, IntegralType) or key_type == StringType():
                return cls(key, key_type)
        return None

    @property
    def column(self) -> str:
        return self.key + RANGE_SUFFIX

    def cuts_for(self, df: DataFrame) -> list[int]:
        """Return split points for oversized ranges, targeting at most half of ``rowsPerKeyRange`` per new range.

        Rows with the same key stay in one range. Input estimated to be small enough to broadcast is not counted.
        """
        if is_estimated_broadcastable(df):
            return []
        max_rows = get_tuning_setting(df.sparkSession, "rowsPerKeyRange")
        oversized_ranges = dict(
            df.groupBy(self.start()).count().where(F.col("count") > max_rows).collect()
        )
        if not oversized_ranges:
            return []
        return self._quantiles(
            df.where(self.start().isin(*oversized_ranges)),
            math.ceil(2 * sum(oversized_ranges.values()) / max_rows),
        )

    def split_at(self, split_points: Sequence[int]) -> "KeyRanges":
        return KeyRanges(self.key, self.key_type, [*self.starts, *split_points])

    def start(self) -> Column:
        """Return an expression that finds the lower bound of each row's key range by binary search."""
        lower_bounds = sorted({_MIN_RANGE_START, *self.starts})
        bounds_sql = f"array({', '.join(f'{bound}L' for bound in lower_bounds)})"
        step_sizes = ", ".join(
            str(1 << bit) for bit in reversed(range(len(lower_bounds).bit_length()))
        )
        search_step_sql = f"(_at, _step) -> IF(get({bounds_sql}, _at + _step) <= {self._position()}, _at + _step, _at)"
        return F.expr(
            f"get({bounds_sql}, aggregate(array({step_sizes}), 0, {search_step_sql}))"
        )

    def _quantiles(self, df: DataFrame, num_ranges: int) -> list[int]:
        percentiles = ", ".join(f"{i / num_ranges}D" for i in range(1, num_ranges))
        return (
            df.selectExpr(
                f"percentile_approx({self._position()}, array({percentiles}), {20 * num_ranges})"
            ).first()[0]
            or []
        )

    def _position(self) -> str:
        key_sql = f"CAST(`{self.key}` AS {self.key_type.simpleString()})"
        return (
            key_sql
            if isinstance(self.key_type, IntegralType)
            else f"xxhash64({key_sql})"
        )
