"""Catalog the fields of CRM objects and export their records to files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.documents import extract_fields, field, items
from ferrybook.functions.times import Instant, epoch_seconds, parse_time, time_literal
from ferrybook.operators.fields import lower_case_names
from ferrybook.session import materialize
from ferrybook.sinks.exports import resolve_format, read_export, write_export
from ferrybook.sources.endpoints import CRM_DESCRIBE, CRM_QUERY
from ferrybook.sources.pages import deduplicate_pages

logger = logging.getLogger(__name__)

TIME_TYPES = ("date", "datetime")

# Downstream consumers of the exports depend on this column name.
FETCH_TIME_COLUMN = "time_fetched_from_salesforce"


@dataclass(frozen=True)
class Export:
    """Metadata for a written export, including the time columns that could not be converted from strings."""

    folder: str
    format_name: str
    schema: StructType
    unconverted: Sequence[str]

    def read(self, spark: SparkSession) -> DataFrame:
        return read_export(spark, self.folder, self.format_name, self.schema)


def build_field_catalog(pages: DataFrame) -> DataFrame:
    """Return each object's fields, numbered by their position in its latest describe response."""
    latest_df = CRM_DESCRIBE.latest_documents(pages, ["request_key"])
    fields_df = latest_df.select(
        "request_key", F.posexplode(items("document", "fields")).alias("place", "entry")
    )
    return fields_df.select(
        F.col("request_key").alias("object_name"),
        (F.col("place") + 1).alias("field_no"),
        field("entry", "name").alias("field_name"),
        field("entry", "type").alias("field_type"),
    ).withColumns(
        {
            "column_name": F.lower("field_name"),
            "is_time": F.col("field_type").isin(*TIME_TYPES).eqNullSafe(True),
        }
    )


def parse_object_records(pages: DataFrame, fields: str) -> DataFrame:
    """Parse records from landed query pages using the DDL schema ``fields``, e.g. ``Id string, Amount double``."""
    columns = extract_fields("record", fields)
    return (
        CRM_QUERY.records(deduplicate_pages(CRM_QUERY.own(pages)))
        .select(*columns.values())
        .toDF(*columns)
    )


def to_epoch_seconds(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Convert ISO date and timestamp strings to epoch seconds; return the result and the unconverted column names.

    A column with any unparseable value is left as a string to avoid silent data loss.
    """
    if not columns:
        return df, []
    parsed = {name: parse_time(F.col(name)) for name in columns}
    invalid_counts = df.agg(
        *[F.count_if((F.col(name) != "") & ts.isNull()) for name, ts in parsed.items()]
    ).first()
    unconverted = [name for name, count in zip(parsed, invalid_counts) if count]
    converted = {
        name: epoch_seconds(parsed[name]).cast("decimal(17,3)")
        for name in parsed
        if name not in unconverted
    }
    return df.withColumns(converted), unconverted


def with_fetch_time(df: DataFrame, fetched_at: Instant) -> DataFrame:
    return df.withColumn(
        FETCH_TIME_COLUMN, epoch_seconds(time_literal(fetched_at)).cast("bigint")
    )


def export_object(
    pages: DataFrame,
    object_name: str,
    fields: str,
    folder: str,
    format_name: str = "csv",
    times_as_epoch: bool = False,
    fetched_at: Instant | None = None,
    all_pages: bool = False,
) -> Export:
    """Export the records from an object's query pages to a new folder as ``csv``, ``json`` or ``ndjson``.

    Column names are lowercased. ``times_as_epoch`` converts fields typed as date or datetime in the object's
    describe response. ``fetched_at`` is added to every record in epoch seconds. Pages are filtered to those whose
    request key is ``object_name``, unless ``all_pages`` is set.
    """
    format_name = resolve_format(format_name)
    object_pages = (
        pages if all_pages else pages.where(F.col("request_key") == object_name)
    )
    df = lower_case_names(parse_object_records(object_pages, fields))
    unconverted: list[str] = []
    if times_as_epoch:
        df, unconverted = to_epoch_seconds(
            materialize(df), _get_time_columns(pages, object_name, df)
        )
        for name in unconverted:
            logger.warning(
                "%s.%s holds values that are no dates, so it stays text",
                object_name,
                name,
            )
    if fetched_at is not None:
        df = with_fetch_time(df, fetched_at)
    write_export(df, folder, format_name)
    return Export(folder, format_name, df.schema, unconverted)


def _get_time_columns(pages: DataFrame, object_name: str, df: DataFrame) -> list[str]:
    string_columns = [name for name, type_name in df.dtypes if type_name == "string"]
    catalog = build_field_catalog(pages.where(F.col("request_key") == object_name))
    time_fields = catalog.where(
        F.col("is_time") & F.col("column_name").isin(string_columns)
    )
    return sorted({row.column_name for row in time_fields.collect()})
