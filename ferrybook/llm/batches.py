"""Helpers for UDFs that process whole texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ferrybook.llm.arrays import lengths_to_offsets, run_starts
from ferrybook.session import configure

T = TypeVar("T")

BatchFunction = Callable[[pa.Array], pa.Array]

# Keep batches small: intermediate arrays use dozens of times as much memory as the input text.
BATCH_BYTES = 2 * 2**20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so all operators get consistent input."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most ``BATCH_BYTES`` bytes or list elements, not counting their last value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    batch_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // BATCH_BYTES
    for start, end in pairwise([*np.flatnonzero(run_starts(batch_ids)), len(values)]):
        yield slice(start, end)


def make_batched_udf(
    make_batch_fn: Callable[[], BatchFunction], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``make_batch_fn`` once per task and applies the result to size-bounded batches."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for batch_slice in bounded_slices(batch):
                yield batch_fn(batch[batch_slice])

    configure(SparkSession.active())
    return F.arrow_udf(apply, result_type)


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size, including its classes, and return a loader for tasks to call."""
    broadcast = configure(spark).sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(broadcast.value)
