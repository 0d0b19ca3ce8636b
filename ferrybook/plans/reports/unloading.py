"""Unload stored query results to files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ferrybook.sinks.unload import (
    PIPE_DELIMITED,
    TextFormat,
    unload,
    unload_with_header,
)
from ferrybook.sources.stored_sql import StoredQuery


def unload_query(
    spark: SparkSession,
    query: StoredQuery,
    output_path: str,
    text_format: TextFormat = PIPE_DELIMITED,
    labels: Sequence[str] = (),
    overwrite: bool = False,
) -> StructType:
    """Write a query result under ``output_path`` and return the schema needed to read it back.

    If ``labels`` is given, write a report with a header and a single ordered body. Otherwise, write part
    files in parallel.
    """
    df = query.run(spark)
    if labels:
        unload_with_header(df, output_path, labels, text_format, overwrite)
    else:
        unload(df, output_path, text_format, overwrite)
    return df.schema
