"""Export CRM objects using schemas derived from their describe metadata."""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ferrybook.functions.documents import field, members
from ferrybook.operators.joins import keep_keys
from ferrybook.operators.waves import iter_materialized_batches
from ferrybook.plans.crm.export import Export, build_field_catalog
from ferrybook.session import materialize
from ferrybook.sinks.exports import JSON_LINES, resolve_format, write_export
from ferrybook.sources.endpoints import CRM_QUERY
from ferrybook.sources.pages import deduplicate_pages

logger = logging.getLogger(__name__)

# Spark type for each CRM field type. All other types, including dates and times, remain strings.
COLUMN_TYPES = {
    "int": "bigint",
    "double": "double",
    "currency": "double",
    "percent": "double",
    "boolean": "boolean",
}


@dataclass(frozen=True)
class DescribedExports:
    """Exports and field catalog rows by object name, plus record counts for objects without describe metadata."""

    exports: Mapping[str, Export]
    fields: Mapping[str, Sequence[Row]]
    undescribed: Mapping[str, int]


def export_described(
    pages: DataFrame,
    destination: str,
    format_name: str = JSON_LINES,
    objects: Collection[str] | None = None,
) -> DescribedExports:
    """Export each object that has records to a new folder under ``destination``, limited to ``objects`` if given.

    Columns are the named fields in the object's latest describe metadata, lowercased. If lowercased names collide,
    the first field is kept. Objects with records but no field metadata are logged and reported in the result instead
    of being written. Only object-level metadata is collected to the driver, and each export reads only its own records.
    """
    format_name = resolve_format(format_name)
    if objects is not None:
        pages = pages.where(F.col("request_key").isin(list(objects)))
    query_records = CRM_QUERY.records(
        deduplicate_pages(CRM_QUERY.own(pages).dropna(subset="request_key"))
    )
    records = materialize(
        query_records.selectExpr("request_key AS object_name", "record")
    )
    record_counts = dict(records.groupBy("object_name").count().collect())
    fields = _deduplicate_fields(
        keep_keys(
            build_field_catalog(pages).where("field_name <> ''"),
            records,
            ["object_name"],
        )
    )
    undescribed = {
        name: count for name, count in record_counts.items() if name not in fields
    }
    for name, count in undescribed.items():
        logger.warning(
            "%s has %d records but no description, so it is not exported", name, count
        )

    exports = {}
    batch_number = F.array_position(
        F.lit(list(fields)).cast("array<string>"), F.col("object_name")
    )
    for name, object_records in zip(
        fields, iter_materialized_batches(records.where(batch_number > 0), batch_number)
    ):
        columns = [
            field(
                F.try_element_at("members", F.lit(entry.field_name)),
                "",
                COLUMN_TYPES.get(entry.field_type, "string"),
            )
            for entry in fields[name]
        ]
        typed_df = object_records.select(members("record").alias("members")).select(
            *columns
        )
        df = typed_df.toDF(*[entry.column_name for entry in fields[name]])
        folder = f"{destination}/{_folder_name(name)}"
        write_export(df, folder, format_name)
        exports[name] = Export(folder, format_name, df.schema, unconverted=[])
    return DescribedExports(exports, fields, undescribed)


def _deduplicate_fields(catalog: DataFrame) -> dict[str, list[Row]]:
    fields = defaultdict(dict)
    for entry in sorted(catalog.collect()):
        fields[entry.object_name].setdefault(entry.column_name, entry)
    return {name: list(columns.values()) for name, columns in fields.items()}


def _folder_name(object_name: str) -> str:
    """Return the object name if it is a plain identifier, otherwise a hashed name to prevent path traversal."""
    is_identifier = re.fullmatch(r"[A-Za-z]\w{0,199}", object_name, re.ASCII)
    return (
        object_name
        if is_identifier
        else f"object-{hashlib.sha256(object_name.encode()).hexdigest()}"
    )
