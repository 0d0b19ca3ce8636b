"""Prospect jobs that run against a directory of the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ferrybook.functions import text
from ferrybook.functions.documents import part
from ferrybook.plans.prospects.structure import (
    profile_attribute_types,
    build_relationship_bridge,
)
from ferrybook.plans.prospects.sync import flatten_resources, sync_resource_table
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.endpoints import PROSPECTS
from ferrybook.sources.pages import deduplicate_pages
from ferrybook.warehouse import Warehouse

ATTRIBUTES = ("name", "title", "emails", "tags", "score", "optedOut", "updatedAt")
RELATIONSHIPS = ("account", "user", "task", "stage")
FIELDS = ("id", *ATTRIBUTES, *RELATIONSHIPS)
COLUMNS = """
    id bigint, name string, title string, emails string, tags string, score double, optedout boolean,
    updatedat timestamp_ntz, account_id bigint, user_id bigint, task_id bigint, stage_id bigint, run_id bigint"""


def sync_resource(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten and upsert all ingested runs into a prospect table and return its contents."""
    pages = Dataset(spark, sf_dir)["api_pages"]
    target = Warehouse.scratch(spark).table("prospects").create_keyed(COLUMNS, "id")
    return sync_resource_table(
        pages, "prospects", target, "id", FIELDS, text.STRICT_300, RELATIONSHIPS
    )


def flatten_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each prospect's related resources by relationship name."""
    return build_relationship_bridge(
        Dataset(spark, sf_dir)["api_pages"]
    ).withColumnRenamed("id", "prospect_id")


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile incoming prospect attributes and their types, flagging the attributes that the sync declares."""
    return profile_attribute_types(Dataset(spark, sf_dir)["api_pages"], ATTRIBUTES)


def flatten_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten every ingested prospect version into a row without sanitizing its text."""
    records = PROSPECTS.records(
        deduplicate_pages(Dataset(spark, sf_dir)["api_pages"]), with_text=True
    )
    schema = StructType.fromDDL(COLUMNS)
    return flatten_resources(records, FIELDS, schema, links=RELATIONSHIPS).select(
        *schema.names
    )


def join_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the emails and tags of every ingested prospect version as comma-separated strings."""
    records = PROSPECTS.records(deduplicate_pages(Dataset(spark, sf_dir)["api_pages"]))
    joined_columns = [
        text.join_list(part("record", f"attributes.{name}", "array<string>")).alias(
            name
        )
        for name in ("emails", "tags")
    ]
    return records.select("page_id", "record_no", *joined_columns)
