"""Flatten JSON:API resources and upsert them into a keyed table."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.documents import field, items, members, part
from ferrybook.functions.text import (
    PASSTHROUGH,
    TextProfile,
    apply_profile,
    empty_to_null,
    join_list,
)
from ferrybook.session import run_concurrently
from ferrybook.sinks.loads import append_new, upsert_batches
from ferrybook.sinks.table import Table
from ferrybook.sources.pages import REJECT_KEY, Endpoint


def sync_resource_table(
    pages: DataFrame,
    resource: str,
    target: Table,
    key: str,
    fields: Sequence[str],
    profile: TextProfile = PASSTHROUGH,
    links: Collection[str] = (),
    progress: int | None = None,
) -> DataFrame:
    """Upsert a resource's records in run order, one batch per run, and return the target's contents.

    ``fields`` are extracted by ``flatten_resources`` and mapped by position to the target's leading columns; a
    ``run_id`` column receives the run ID. Invalid pages are written to ``<target>_rejects``. ``progress`` is
    committed together with the rows.
    """
    flatten = partial(
        flatten_resources,
        fields=fields,
        columns=target.read().schema,
        profile=profile,
        links=links,
    )
    records, rejected_pages = Endpoint(resource, "data").screen(
        pages, flatten, with_text=True
    )
    run_concurrently(
        target.spark,
        partial(append_new, target.sibling("rejects"), rejected_pages, REJECT_KEY),
        partial(upsert_batches, target, records, [key], "run_id", progress=progress),
    )
    return target.read()


def flatten_resources(
    records: DataFrame,
    fields: Sequence[str],
    columns: StructType,
    profile: TextProfile = PASSTHROUGH,
    links: Collection[str] = (),
) -> DataFrame:
    """Extract ``fields`` from each record and add them as ``columns``, matched by position.

    Fields match attribute names case-insensitively, and ``id`` falls back to the resource ID. For a field in
    ``links``, the ID from the last relationship with exactly that resource *type* takes precedence. String arrays
    are joined with commas; empty strings and arrays become null.
    """
    if len(fields) > len(columns):
        raise ValueError(
            f"The columns {columns.names} cannot hold the fields {list(fields)}"
        )
    attributes = F.map_entries(
        F.coalesce(members("record", "attributes"), F.expr("map()"))
    )
    id_entry = F.array(
        F.struct(F.lit("id").alias("key"), part("record", "id").alias("value"))
    )
    with_entries = records.withColumns(
        {
            "_own": F.concat(attributes, id_entry),
            "_related": F.reverse(_extract_related_ids()),
        }
    )
    with_lookup_keys = with_entries.withColumn(
        "_names", F.transform("_own.key", lambda name: F.lower(name))
    )

    def find_entry(entries_column: str, keys_column: str, name: str) -> Column:
        return F.get(
            entries_column, F.array_position(keys_column, name).cast("int") - 1
        )

    raw_columns, typed_columns = {}, {}
    for name, column in zip(fields, columns):
        related_entries = (
            [find_entry("_related", "_related.key", name)] if name in links else []
        )
        raw_columns[column.name] = F.coalesce(
            *related_entries, find_entry("_own", "_names", name.lower())
        )["value"]
        typed_columns[column.name] = _cast_field(
            F.col(column.name), column.dataType.simpleString(), profile
        )
    return (
        with_lookup_keys.withColumns(raw_columns)
        .drop("_own", "_related", "_names")
        .withColumns(typed_columns)
    )


def _extract_related_ids() -> Column:
    """Return the type and ID of each relationship's first item as ``key``/``value`` structs, in document order."""

    def get_first_item(relationship: Column) -> Column:
        link_schema = "struct<type: string, id: variant>"
        return F.coalesce(
            part(relationship, "data[0]", link_schema),
            part(relationship, "data", link_schema),
        )

    json_strings = F.map_values(
        F.from_json("record_text", "relationships map<string,string>")["relationships"]
    )
    relationships = F.transform(
        F.coalesce(json_strings, F.array()), lambda text: F.try_parse_json(text)
    )
    typed_items = F.filter(
        F.transform(relationships, get_first_item), lambda item: item["type"] != ""
    )
    return typed_items.cast("array<struct<key: string, value: variant>>")


def _cast_field(value: Column, type_name: str, profile: TextProfile) -> Column:
    if type_name != "string":
        return field(value, "", type_name)
    joined = join_list(F.transform(items(value), lambda item: field(item)))
    return apply_profile(F.coalesce(joined, empty_to_null(field(value))), profile)
