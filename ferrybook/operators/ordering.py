"""Global sorting, row numbering, pagination and batching."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrybook.operators.fields import require_columns
from ferrybook.operators.selection import SortKey, narrow_to_row_range
from ferrybook.session import materialize

Order = Sequence[Column | SortKey | str]

# Pages that end within this many rows use a top-k scan. Deeper pages are prefiltered to a row range first.
TOP_K_ROWS = 5_000

# `monotonically_increasing_id` stores the row's position in this many low bits and the partition ID above them.
_PLACE_BITS = 33


def parse_sort_order(
    rows: DataFrame, statement: str, tie_breakers: Sequence[str] = ()
) -> list[SortKey]:
    """Parse a sort specification such as ``-balance,due_date``. A leading minus means descending; nulls sort last."""
    terms = [term.strip() for term in statement.split(",")] + list(tie_breakers)
    require_columns(rows, [term.removeprefix("-") for term in terms])
    return [
        SortKey(term.removeprefix("-"), descending=term.startswith("-"))
        for term in terms
    ]


def number_rows(rows: DataFrame, order: Order, name: str = "row_no") -> DataFrame:
    """Add a global 1-based row number by ``order``, which should have no ties.

    Rows are range-partitioned and sorted in parallel. Each partition numbers its own rows, offset by the
    sizes of the preceding partitions, so only one count per partition is collected.
    """
    order = [key.ordering() if isinstance(key, SortKey) else key for key in order]
    sorted_df = materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _PLACE_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    first_row_no = F.get(
        F.expr(f"array({', '.join(f'{start}L' for start in starts)})"), partition_id
    )
    return sorted_df.withColumn(
        name, first_row_no + F.col(name).bitwiseAND((1 << _PLACE_BITS) - 1)
    )


def get_page(
    rows: DataFrame, order: Sequence[SortKey | str], offset: int, size: int
) -> DataFrame:
    """Return ``size`` rows after skipping ``offset``, each with its global ``row_no``.

    Plain column names sort ascending with nulls last. Only rows near the page are sorted, regardless of the offset.
    """
    if offset < 0 or size < 1:
        raise ValueError(
            "A page needs an offset of at least 0 and a size of at least 1"
        )
    sort_keys = [SortKey(key) if isinstance(key, str) else key for key in order]
    skipped = 0
    if offset + size > TOP_K_ROWS:
        rows, skipped = narrow_to_row_range(
            rows, sort_keys, offset, offset + size, enough=TOP_K_ROWS // 2
        )
    if offset - skipped + size > TOP_K_ROWS:
        numbered_df = number_rows(rows, sort_keys).withColumn(
            "row_no", F.col("row_no") + skipped
        )
        return numbered_df.where(F.col("row_no").between(offset + 1, offset + size))
    sort_exprs = [key.ordering() for key in sort_keys]
    page_df = rows.orderBy(*sort_exprs).offset(offset - skipped).limit(size)
    return page_df.withColumn(
        "row_no",
        F.row_number().over(Window.orderBy(*sort_exprs)).cast("bigint") + offset,
    )


def assign_batches(rows: DataFrame, order: Order, size: int) -> DataFrame:
    """Split the sorted rows into batches of ``size``, adding 1-based ``batch_no`` and ``slot`` columns."""
    if size < 1:
        raise ValueError("A batch needs a size of at least 1")
    return (
        number_rows(rows, order, "_row_no")
        .withColumn("batch_no", F.expr(f"(_row_no - 1) DIV {size} + 1"))
        .withColumn("slot", F.expr(f"CAST((_row_no - 1) % {size} + 1 AS INT)"))
        .drop("_row_no")
    )
