"""Marketing jobs that run against a directory of the standard tables."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.payloads import contact_property_values
from ferrybook.plans import dry_run
from ferrybook.plans.contacts.feed import TRACKED_FIELDS, get_latest_versions
from ferrybook.plans.marketing.engagement import count_engagement
from ferrybook.plans.marketing.lists import (
    compute_membership_changes,
    find_unmatched_members,
)
from ferrybook.plans.marketing.publish import (
    delete_contacts,
    publish_query,
    upsert_contacts,
)
from ferrybook.sinks.outcomes import OutcomeLog
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.stored_sql import StoredQuery
from ferrybook.warehouse import Warehouse

CONTACTS_QUERY = StoredQuery(Path(__file__).parent / "stored" / "contacts.sql")


def publish_contacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish contacts in a dry run and return each contact's batch, route, status and encoded dates."""
    Dataset(spark, sf_dir).expose("contacts")
    outcome_log = OutcomeLog(Warehouse.scratch(spark).table("contact_outcomes"))
    outcomes = publish_query(
        CONTACTS_QUERY, ["contact_id"], dry_run.marketing_service, outcome_log
    )
    properties = F.from_json(
        "body", "properties array<struct<property: string, value: string>>"
    )["properties"]
    return outcomes.withColumn("sent", F.map_from_entries(properties)).select(
        "contact_id",
        "batch_no",
        "route",
        "status",
        *[
            F.col("sent")[name].cast("bigint").alias(f"{name}_ms")
            for name in ("signup_date", "last_seen")
        ],
    )


def contact_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one numbered row per contact property, encoded for the marketing service."""
    Dataset(spark, sf_dir).expose("contacts")
    contacts = CONTACTS_QUERY.run(spark)
    values = contact_property_values(contacts.drop("contact_id", "email").schema)
    properties = F.create_map(
        *[
            column
            for name, value in values.items()
            for column in (F.lit(name), value.cast("string"))
        ]
    )
    return contacts.select("contact_id", "email", F.posexplode(properties)).selectExpr(
        "contact_id", "pos + 1 AS property_no", "email", "key AS property", "value"
    )


def push_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dry-run outcomes of deleting list members that no longer match a contact."""
    dataset = Dataset(spark, sf_dir)
    outcome_log = OutcomeLog(Warehouse.scratch(spark).table("deletion_outcomes"))
    unmatched_members = find_unmatched_members(
        dataset["api_pages"], dataset["contacts"]
    )
    return delete_contacts(
        unmatched_members, dry_run.marketing_deletions, outcome_log
    ).select("vid", "lists", "status")


def list_membership_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the members who joined or left each marketing list between extraction runs."""
    return compute_membership_changes(Dataset(spark, sf_dir)["api_pages"])


def contact_engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each contact's webinar registrations, webinars attended and list memberships."""
    dataset = Dataset(spark, sf_dir)
    return count_engagement(
        dataset["contacts"], dataset["webinar_pages"], dataset["api_pages"]
    )


def push_with_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest version of each changed contact in a dry run and return its batch, route and status."""
    outcome_log = OutcomeLog(Warehouse.scratch(spark).table("contact_outcomes"))
    latest_contacts = get_latest_versions(
        Dataset(spark, sf_dir)["contact_updates"]
    ).select("contact_id", *TRACKED_FIELDS)
    outcomes = upsert_contacts(
        latest_contacts, ["contact_id"], dry_run.marketing_service, outcome_log
    )
    return outcomes.select("contact_id", "batch_no", "route", "status")
