"""Upsert delimited files into a keyed table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.text import PASSTHROUGH, TextProfile, apply_profile
from ferrybook.operators.joins import attach
from ferrybook.session import run_concurrently, materialize
from ferrybook.sinks.loads import Target, append_new, upsert_batches
from ferrybook.sources.files import (
    FILE_COLUMNS,
    open_files,
    parse_columns,
    read_csv_by_position,
)


def sync_files(
    location: str,
    delimiter: str,
    target: Target,
    key: str,
    prefix: str = "",
    profile: TextProfile = PASSTHROUGH,
) -> DataFrame:
    """Upsert each file as one batch, ordered by modification time and then name, and return the target's rows.

    Files have a header row, and their fields map to the target's columns by position. An ``object_key`` column,
    if present, stores the file name. If any value cannot be parsed as its column's type, the entire file is
    rejected and recorded in ``<target>_rejected_files``.
    """
    schema = StructType(
        [
            column
            for column in target.schema()
            if column.name.lower() not in FILE_COLUMNS
        ]
    )
    raw_rows = read_csv_by_position(
        open_files(target.spark, location, prefix), delimiter, schema.names
    )
    cleaned_rows = raw_rows.withColumns(
        {name: apply_profile(F.col(name), profile) for name in schema.names}
    )
    parsed_rows = materialize(parse_columns(cleaned_rows, schema))
    rejected_files = (
        parsed_rows.dropna(subset="fault")
        .groupBy(*FILE_COLUMNS)
        .agg(F.min("fault").alias("reason"), F.count("*").alias("faulty_rows"))
    )
    accepted_rows = attach(parsed_rows, rejected_files, ["object_key"], "left_anti")
    run_concurrently(
        target.spark,
        partial(
            append_new, target.sibling("rejected_files"), rejected_files, FILE_COLUMNS
        ),
        partial(
            upsert_batches,
            target,
            accepted_rows,
            [key],
            "object_key",
            order=["modified_at"],
        ),
    )
    return target.read()
