"""Approximate aggregations that use constant memory regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first, as sketches skip empty strings."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def distinct_estimate(sketch: Column) -> Column:
    """Return the approximate distinct count from a sketch.

    A merged sketch is estimated from its registers alone, so merging it with itself makes the result
    independent of row order and partitioning.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column as a string: row, null and empty counts, maximum length and approximate distinct count."""
    profiles = []
    for name in columns:
        string_col = F.col(name).cast("string")
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("total_rows"),
                F.count_if(string_col.isNull()).alias("null_rows"),
                F.count_if(string_col == "").alias("empty_rows"),
                F.max(F.length(string_col)).alias("max_length"),
                distinct_estimate(distinct_sketch(string_col)).alias("distinct_values"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
