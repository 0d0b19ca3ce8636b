"""Apply a user-supplied function, such as a scoring service call, to batches of rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferrybook.session import configure

BatchFunction = Callable[[Mapping[str, list[list[Any]]]], Iterable[Mapping[str, Any]]]

DEFAULT_BATCH_SIZE = 100
_RESULTS_PER_TRANSFER = 10_000


def batch_apply(
    rows: DataFrame,
    func: BatchFunction,
    schema: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Call ``func({"input": [[...], ...]})`` on batches of at most ``batch_size`` rows, each a list of values.

    ``func`` returns any number of mappings, which become rows of ``schema``. Batches are formed within each
    partition, so there is no shuffle. Every action on the result repeats the calls.
    """
    if batch_size < 1:
        raise ValueError("A batch needs a size of at least 1")
    configure(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inputs = (list(row) for batch in batches for row in iter_arrow_rows(batch))
        results = (
            result
            for chunk in chunks(inputs, batch_size)
            for result in func({"input": chunk})
        )
        for chunk in chunks(results, _RESULTS_PER_TRANSFER):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def iter_arrow_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def iter_arrow_runs(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """Split an Arrow batch into runs of consecutive rows with equal values in ``columns``."""
    run_ends = {
        end
        for name in columns
        for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
    }
    return (batch[start:end] for start, end in pairwise([0, *sorted(run_ends)]))


def chunks(values: Iterable, size: int) -> Iterator[list]:
    """Yield consecutive lists of ``size`` values; the last may be shorter."""
    values = iter(values)
    while chunk := list(islice(values, size)):
        yield chunk
