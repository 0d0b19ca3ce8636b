"""Select rows around a range of ranks without sorting or shuffling the table.

Pivots are sampled on either side of the target range, and one scan computes the exact rank of each pivot. Each
iteration keeps only the rows between the two nearest pivots, about 1% or less, so a trillion rows take only a few
iterations. See Floyd and Rivest, "Expected Time Bounds for Selection" (1975).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType

from ferrybook.operators.fields import quoted
from ferrybook.session import materialize

SAMPLE_ROWS = 20_000

_PIVOTS_PER_SIDE = 8
# Pivots span this many standard deviations of the sample rank on either side of each target rank.
_DEVIATIONS = 4


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort last in both directions."""

    name: str
    descending: bool = False

    @property
    def column(self) -> Column:
        return F.col(quoted(self.name))

    def ordering(self) -> Column:
        return (
            self.column.desc_nulls_last()
            if self.descending
            else self.column.asc_nulls_last()
        )

    def precedes(self, value: Column | None) -> Column:
        """Return a predicate for rows that sort before ``value`` (None means null). It never evaluates to null."""
        if value is None:
            return self.column.isNotNull()
        return self.column.isNotNull() & (
            self.column > value if self.descending else self.column < value
        )


@dataclass(frozen=True)
class _SortBoundary:
    """A boundary in the sort order: the number of preceding rows and a predicate that matches them."""

    rank: int
    is_before: Column


def narrow_to_row_range(
    rows: DataFrame, order: Sequence[SortKey], start: int, end: int, enough: int
) -> tuple[DataFrame, int]:
    """Filter to a contiguous range of the sort order that covers the 0-based ranks ``[start, end)``.

    Returns the unsorted rows and the number of rows preceding them. The result has at most ``enough`` extra rows,
    unless ties or a nested sort column prevent further filtering. ``rows`` is scanned several times, mostly just its
    sort columns, and each filter is a simple comparison with literals that can be pushed down to the scan.
    """
    total, skipped = rows.count(), 0
    if start >= total:
        return rows.limit(0), start
    if not all(isinstance(rows.schema[key.name].dataType, AtomicType) for key in order):
        return rows, 0
    for step in count():
        if total <= end - start + enough:
            break
        rows = materialize(rows) if step else rows
        predicates = [
            _sorts_before(order, pivot)
            for pivot in _sample_pivots(
                rows, order, total, start - skipped, end - skipped, step
            )
        ]
        ranks = rows.agg(F.count("*"), *map(F.count_if, predicates)).first()
        boundaries = [
            _SortBoundary(0, F.lit(False)),
            *map(_SortBoundary, ranks, [F.lit(True), *predicates]),
        ]
        lower = max(
            (b for b in boundaries if b.rank <= start - skipped), key=lambda b: b.rank
        )
        upper = min(
            (b for b in boundaries if b.rank >= min(end - skipped, total)),
            key=lambda b: b.rank,
        )
        rows, skipped = (
            rows.where(upper.is_before & ~lower.is_before),
            skipped + lower.rank,
        )
        if 2 * (upper.rank - lower.rank) > total:
            break
        total = upper.rank - lower.rank
    return rows, skipped


def _sample_pivots(
    rows: DataFrame,
    order: Sequence[SortKey],
    total: int,
    start: int,
    end: int,
    seed: int,
) -> list[list[Column | None]]:
    """Sample pivot rows near ranks ``start`` and ``end``, and return their sort values as literals.

    Values are collected as strings. A lossy round trip is safe because each pivot's rank is still computed exactly.
    """
    fraction, pivot_ranks = min(SAMPLE_ROWS / total, 1.0), set()
    for target_rank in (start, end):
        margin = _DEVIATIONS * math.sqrt(target_rank * fraction * (1 - fraction)) + 1
        offsets = (
            2 * index / (_PIVOTS_PER_SIDE - 1) - 1 for index in range(_PIVOTS_PER_SIDE)
        )
        pivot_ranks |= {
            max(round(target_rank * fraction + margin * offset), 1)
            for offset in offsets
        }
    sort_exprs = [key.ordering() for key in order]
    dtypes = [rows.schema[key.name].dataType for key in order]
    sample_df = rows.sample(fraction, seed).orderBy(*sort_exprs).limit(max(pivot_ranks))
    values = [
        key.column.cast("binary" if dtype == BinaryType() else "string")
        for key, dtype in zip(order, dtypes)
    ]
    ranked_df = sample_df.select(
        F.row_number().over(Window.orderBy(*sort_exprs)).alias("rank"),
        F.struct(*values),
    )
    return [
        [
            None if value is None else F.lit(value).cast(dtype)
            for value, dtype in zip(pivot, dtypes)
        ]
        for _, pivot in ranked_df.where(F.col("rank").isin(pivot_ranks)).collect()
    ]


def _sorts_before(order: Sequence[SortKey], pivot: Sequence[Column | None]) -> Column:
    """Return a predicate for rows that sort before the pivot."""
    key, value = order[0], pivot[0]
    if len(order) == 1:
        return key.precedes(value)
    return key.precedes(value) | (
        key.column.eqNullSafe(value) & _sorts_before(order[1:], pivot[1:])
    )
