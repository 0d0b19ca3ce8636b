"""Export directories of CSV or JSON files for downstream tools."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ferrybook.functions.text import strip_newlines
from ferrybook.operators.fields import map_columns
from ferrybook.session import materialize_with_metrics

logger = logging.getLogger(__name__)

CSV = "csv"
JSON_ARRAY = "json"
JSON_LINES = "ndjson"
FORMATS = (CSV, JSON_ARRAY, JSON_LINES)
RECORDS_PER_ARRAY = 4_096

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_RESULT_OPTIONS = {**_CSV_OPTIONS, "sep": "|"}
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def resolve_format(name: str) -> str:
    """Validate a case-insensitive format name and return it in lowercase."""
    if name.lower() not in FORMATS:
        raise ValueError(f"Unknown format {name!r}; use one of {FORMATS}")
    return name.lower()


def write_export(df: DataFrame, output_dir: str, format_name: str) -> None:
    """Write ``df`` to a new directory of self-contained files.

    ``csv`` files have a header and no line feeds inside values. ``ndjson`` files contain one object per
    line and ``json`` files a single array of objects; both preserve null fields.
    """
    file_format = resolve_format(format_name)
    if file_format == CSV:
        single_line_df = map_columns(df, StringType, strip_newlines)
        single_line_df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(output_dir)
    elif file_format == JSON_LINES:
        df.write.options(**_JSON_OPTIONS).json(output_dir)
    else:
        file_no = F.expr(
            f"monotonically_increasing_id() DIV {RECORDS_PER_ARRAY}"
        ).alias("file_no")
        records_by_file = df.select(file_no, F.struct("*").alias("record")).groupBy(
            "file_no"
        )
        json_arrays_df = records_by_file.agg(
            F.to_json(F.collect_list("record"), _JSON_OPTIONS)
        ).drop("file_no")
        json_arrays_df.write.option("maxRecordsPerFile", 1).text(output_dir)


def read_export(
    spark: SparkSession, input_dir: str, format_name: str, schema: StructType
) -> DataFrame:
    """Read a directory written by ``write_export``."""
    if resolve_format(format_name) == CSV:
        return spark.read.options(**_CSV_OPTIONS).csv(input_dir, schema)
    return spark.read.json(input_dir, schema)


def write_results(df: DataFrame, output_dir: str, overwrite: bool = False) -> int:
    """Write a directory of pipe-delimited files with headers and return the row count.

    Rows are materialized and counted in one job. Empty input logs a warning and leaves ``output_dir`` untouched.
    """
    df, metrics = materialize_with_metrics(df, count=F.count("*"))
    if row_count := metrics["count"]:
        df.write.options(**_RESULT_OPTIONS).csv(
            output_dir, mode="overwrite" if overwrite else "error"
        )
        logger.info("Wrote %d results to %s", row_count, output_dir)
    else:
        logger.warning("No results; %s is left as it was", output_dir)
    return row_count


def read_results(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read a directory written by ``write_results``."""
    return spark.read.options(**_RESULT_OPTIONS, multiLine=True).csv(input_dir, schema)
