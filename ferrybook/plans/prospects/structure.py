"""Extract the relationships and undeclared attributes that flattening a resource would lose."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field, items, json_type, members, part
from ferrybook.sources.endpoints import PROSPECTS
from ferrybook.sources.pages import (
    RECORD_ORDER_COLUMNS,
    Endpoint,
    deduplicate_pages,
    last_copy,
)


def build_relationship_bridge(
    pages: DataFrame, endpoint: Endpoint = PROSPECTS
) -> DataFrame:
    """Build a bridge table from each record's latest version, with one row per relationship item that has a type."""
    versions = endpoint.records(pages).select(
        field("record", "id", "bigint").alias("id"),
        part("record", "relationships").alias("relationships"),
        *RECORD_ORDER_COLUMNS,
    )
    relationships = last_copy(versions, ["id"]).select(
        "id", F.explode(members("relationships")).alias("relationship", "link")
    )
    related_items = F.coalesce(items("link", "data"), F.array(part("link", "data")))
    links = relationships.select(
        "id", "relationship", F.posexplode(related_items).alias("place", "item")
    ).select(
        "id",
        "relationship",
        (F.col("place") + 1).alias("item_no"),
        field("item", "type").alias("related_type"),
        field("item", "id", "bigint").alias("related_id"),
    )
    return links.where("related_type <> ''")


def profile_attribute_types(
    pages: DataFrame, declared_names: Collection[str], endpoint: Endpoint = PROSPECTS
) -> DataFrame:
    """Return the record count, first and last fetch times and ``declared`` flag per attribute and JSON type."""
    attributes = endpoint.records(deduplicate_pages(pages)).select(
        "fetched_at",
        F.explode(members("record", "attributes")).alias("attribute", "value"),
    )
    type_stats = attributes.groupBy(
        "attribute", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return type_stats.withColumn("declared", F.col("attribute").isin(*declared_names))
