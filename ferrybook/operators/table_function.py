"""Expose a batch function as a Spark SQL table function (UDTF), with deterministic batching by sort order.

Once registered, the UDTF accepts any table argument and batches the rows within each of its partitions:

    SELECT * FROM score(TABLE(SELECT ...) PARTITION BY account_id ORDER BY invoice_date)

Batching across a whole table would require ``WITH SINGLE PARTITION``, which runs in a single task. Instead, write

    SELECT * FROM score(IN_BATCHES(SELECT <columns> FROM <table or CTE> ORDER BY <columns>))

``with_batches`` rewrites this to a plain subquery that numbers the rows in parallel. The sort is ascending with nulls
first and should have no ties; negate a column to sort it in descending order.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferrybook.operators.batch_apply import DEFAULT_BATCH_SIZE, BatchFunction, chunks
from ferrybook.session import configure, get_shuffle_partitions

_NAMES = r"[\w.]+(?:\s*,\s*[\w.]+)*"
_IN_BATCHES = re.compile(
    rf"\bIN_BATCHES\s*\(\s*SELECT\s+(?P<columns>{_NAMES})\s+FROM\s+(?P<rows>[\w.]+)"
    rf"\s+ORDER\s+BY\s+(?P<order>{_NAMES})\s*\)",
    re.IGNORECASE,
)
_HELPER_COLUMNS = ("_run_no", "_row_no")
_RANGES_PER_PARTITION = 8
# Batches with the same `_run_no` are processed by the same task.
_BATCHES_PER_RUN = 10

# Hash-sampled pivots split the sort order into ranges (`_stretch`), and a binary search assigns each row to one. Row
# numbers are offset by the sizes of preceding ranges. The partition count bounds the number of pivots and range sizes.
_NUMBERED_ROWS_SQL = """TABLE(
    WITH _placed AS (SELECT struct({order}) AS _place, struct({columns}) AS _row FROM {rows}),
    _pivots AS (
        SELECT sort_array(collect_list(_place))
        FROM (
            SELECT _place FROM _placed
            WHERE pmod(xxhash64(_place), (SELECT count(*) DIV {pivots} + 1 FROM _placed)) = 0
            ORDER BY xxhash64(_place) LIMIT {pivots}
        )
    ),
    _stretched AS (
        SELECT _place, _row,
            aggregate(array({steps}), 0, (_at, _by) -> IF(get(_cuts, _at + _by - 1) <= _place, _at + _by, _at))
                AS _stretch
        FROM (SELECT *, (FROM _pivots) AS _cuts FROM _placed)
    ),
    _starts AS (
        SELECT _stretch, sum(count(*)) OVER (ORDER BY _stretch) - count(*) AS _start FROM _stretched GROUP BY _stretch
    )
    SELECT _row.*, _row_no DIV {run_size} AS _run_no, _row_no
    FROM (
        SELECT /*+ BROADCAST(_starts) */ _row,
            _start + row_number() OVER (PARTITION BY _stretch ORDER BY _place) - 1 AS _row_no
        FROM _stretched JOIN _starts USING (_stretch)
    )
) PARTITION BY _run_no ORDER BY _row_no"""


def register_batch_function(
    spark: SparkSession,
    name: str,
    batch_fn: BatchFunction,
    schema: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Register a UDTF that calls ``batch_fn({"input": [[...], ...]})`` and returns the results as rows of ``schema``.

    Infinite values are passed as 0 because JSON cannot represent them. Every action on a result repeats the calls.
    """
    if batch_size < 1:
        raise ValueError("A batch needs a size of at least 1")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    class BatchUDTF:
        def __init__(self) -> None:
            self._waiting: list[list] = []

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            columns = (
                values
                for name, values in zip(rows.schema.names, rows.columns)
                if name not in _HELPER_COLUMNS
            )
            self._waiting += map(
                list,
                zip(
                    *(_replace_inf_with_zero(values).to_pylist() for values in columns)
                ),
            )
            return self._answers(len(self._waiting) - len(self._waiting) % batch_size)

        def terminate(self) -> Iterator[pa.Table]:
            return self._answers(len(self._waiting))

        def _answers(self, num_rows: int) -> Iterator[pa.Table]:
            to_flush, self._waiting = self._waiting[:num_rows], self._waiting[num_rows:]
            if results := [
                result
                for batch in chunks(to_flush, batch_size)
                for result in batch_fn({"input": batch})
            ]:
                yield pa.Table.from_pylist(results, arrow_schema)

    configure(spark).udtf.register(name, F.arrow_udtf(BatchUDTF, returnType=schema))


def with_batches(
    spark: SparkSession, sql: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> str:
    """Rewrite each ``IN_BATCHES`` in the query as a table argument for a UDTF with the given ``batch_size``."""
    num_pivots = _RANGES_PER_PARTITION * get_shuffle_partitions(configure(spark)) - 1
    search_steps = ", ".join(
        str(1 << bit) for bit in reversed(range(num_pivots.bit_length()))
    )
    template_params = {
        "pivots": num_pivots,
        "steps": search_steps,
        "run_size": _BATCHES_PER_RUN * batch_size,
    }
    return _IN_BATCHES.sub(
        lambda match: _NUMBERED_ROWS_SQL.format(**match.groupdict(), **template_params),
        sql,
    )


def _replace_inf_with_zero(values: pa.Array) -> pa.Array:
    return (
        pc.if_else(pc.is_inf(values), 0, values)
        if pa.types.is_floating(values.type)
        else values
    )
