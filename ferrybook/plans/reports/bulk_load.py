"""Bulk load delimited files into a table in append mode."""

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.delimited import split_unquoted
from ferrybook.functions.evaluation import prevent_pushdown
from ferrybook.sinks.table import Table
from ferrybook.sources.files import Files, open_files, parse_columns

logger = logging.getLogger(__name__)

USAGE_COLUMNS = "account_id bigint, usage_date date, metric string, quantity bigint"
LOAD_COLUMN = "load_no"


@dataclass(frozen=True)
class LineFormat:
    """Delimited file format: unquoted with no header by default; ``csv`` adds a header and optional double quotes."""

    delimiter: str = "|"
    null_marker: str = ""
    csv: bool = False

    def parse(self, files: Files, schema: StructType) -> DataFrame:
        """Parse each non-empty ``line`` into the schema's columns, recording any parse error in ``fault``."""
        if self.csv:
            lines = files.records(self.delimiter).withColumn(
                "line", F.array_join("fields", self.delimiter)
            )
        else:
            lines = files.lines().withColumn(
                "fields", split_unquoted(F.col("line"), self.delimiter)
            )
        raw_columns = {
            name: F.nullif(F.get("fields", index), F.lit(self.null_marker))
            for index, name in enumerate(schema.names)
        }
        field_count = F.array_size("fields")
        count_error = F.when(
            field_count != len(schema),
            F.concat(field_count, F.lit(f" fields instead of {len(schema)}")),
        )
        parsed = parse_columns(
            lines.withColumn("fields", prevent_pushdown(F.col("fields"))).withColumns(
                raw_columns
            ),
            schema,
        )
        return parsed.select(
            "object_key",
            "line",
            *schema.names,
            F.coalesce(count_error, "fault").alias("fault"),
        )


UNQUOTED_PIPE_FORMAT = LineFormat()


def set_aside(parsed: DataFrame) -> DataFrame:
    """Return malformed lines with their source file and rejection reason."""
    return parsed.dropna(subset="fault").selectExpr(
        "object_key", "line", "fault AS reason"
    )


def copy_into(
    table: Table,
    location: str,
    prefix: str = "",
    pattern: str = "",
    line_format: LineFormat = UNQUOTED_PIPE_FORMAT,
) -> bool:
    """Append the files at ``location`` to the table using its schema. Return whether any files were found.

    Malformed lines are quarantined in ``<table>_set_aside``. If the table is partitioned by ``load_no``, each
    load is published atomically as a new partition; otherwise its files become visible as the job commits.
    """
    files = open_files(table.spark, location, prefix, pattern)
    if files.is_empty():
        logger.warning(
            "No file %s at %s; %s is unchanged", prefix, location, table.name
        )
        return False
    schema = table.read().drop(LOAD_COLUMN).schema
    parsed = line_format.parse(files, schema)
    load_no = _next_load_number(table)
    _append_load(table.sibling("set_aside"), set_aside(parsed), load_no)
    _append_load(table, parsed.where("fault IS NULL"), load_no)
    return True


def copy_into_with_format(
    table: Table, path: str, format_name: str, **options: str
) -> bool:
    """Load a path or glob in any Spark format. Like ``copy_into``, but a malformed record fails the whole load."""
    reader = table.spark.read.schema(table.read().drop(LOAD_COLUMN).schema).option(
        "mode", "FAILFAST"
    )
    try:
        df = reader.load(path, format_name, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        logger.warning("No file at %s; %s is unchanged", path, table.name)
        return False
    _append_load(table, df, _next_load_number(table))
    return True


def _next_load_number(table: Table) -> int | None:
    if table.partition_columns() != [LOAD_COLUMN]:
        return None
    return 1 + max(
        (int(partition[LOAD_COLUMN]) for partition in table.partitions()), default=0
    )


def _append_load(table: Table, df: DataFrame, load_no: int | None) -> None:
    if load_no is None:
        table.append(df)
    else:
        table.put_partition(df, {LOAD_COLUMN: load_no})
