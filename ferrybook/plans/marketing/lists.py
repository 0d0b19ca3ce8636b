"""Marketing list membership and change detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field, items
from ferrybook.functions.text import normalize_email
from ferrybook.operators.joins import attach
from ferrybook.operators.running import OrderedGroups, lead_value
from ferrybook.session import materialize
from ferrybook.sources.endpoints import LIST_CONTACTS

EMAIL_PATH = "properties.email.value"


def find_unmatched_members(pages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return list members with no email matching a contact, with each member's list count in ``lists``."""
    memberships = LIST_CONTACTS.records(pages).select(
        field("record", "vid", "bigint").alias("vid"),
        normalize_email(field("record", EMAIL_PATH)).alias("email"),
        "request_key",
    )
    known_emails = contacts.select(
        normalize_email(F.col("email")).alias("email"), F.lit(True).alias("known")
    ).distinct()
    members = (
        attach(memberships.dropna(subset="vid"), known_emails, ["email"])
        .groupBy("vid")
        .agg(
            F.count_distinct("request_key").alias("lists"),
            (F.count("email") > 0).alias("has_email"),
            F.count("known").alias("matches"),
        )
    )
    return members.where("matches = 0").drop("matches")


def compute_membership_changes(pages: DataFrame) -> DataFrame:
    """Return the members who ``joined`` or ``left`` each list between consecutive complete snapshots.

    Snapshots with a page that was never read successfully are ignored, so failures aren't reported as removals.
    To avoid a self-join between snapshots, each member is emitted twice: as present in its own run and as
    expected in the next. A member that is only present or only expected in a run is a change.
    """
    parsed = LIST_CONTACTS.documents(pages).dropna(subset="request_key")
    vids = F.transform(
        items("document", LIST_CONTACTS.records_path),
        lambda member: field(member, "vid", "bigint"),
    )
    list_pages = materialize(
        parsed.select(
            F.col("request_key").alias("list_key"),
            "run_id",
            "page_token",
            F.isnotnull("document").alias("good"),
            vids.alias("vids"),
        )
    )
    snapshot_keys = ["list_key", "run_id"]
    requests = list_pages.groupBy(*snapshot_keys, "page_token").agg(
        F.bool_or("good").alias("answered")
    )
    complete_runs = materialize(
        requests.groupBy(*snapshot_keys)
        .agg(F.bool_and("answered").alias("complete"))
        .where("complete")
    )
    snapshots = OrderedGroups.of(complete_runs, ["list_key"], ["run_id"]).with_running(
        next_run=lead_value(F.col("run_id"))
    )

    members = attach(list_pages, snapshots.rows, snapshot_keys, "inner").withColumn(
        "vid", F.explode("vids")
    )
    membership_flags = members.selectExpr(
        "list_key", "vid", "stack(2, run_id, true, next_run, false) AS (run_id, seen)"
    )
    return (
        membership_flags.dropna()
        .groupBy(*snapshot_keys, "vid")
        .agg(
            F.bool_or("seen").alias("present"),
            F.bool_or(~F.col("seen")).alias("expected"),
        )
        .where("present <> expected")
        .selectExpr(*snapshot_keys, "vid", "IF(present, 'joined', 'left') AS change")
    )
