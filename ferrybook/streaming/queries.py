"""Run the streaming jobs on a directory of the standard tables, replayed as a stream of several micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.plans import dry_run
from ferrybook.plans.contacts import feed
from ferrybook.plans.contacts.queries import FEED_COLUMNS, create_contact_copy
from ferrybook.plans.marketing.publish import REJECTED
from ferrybook.plans.reports.attachments import BODY_PATTERN
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.endpoints import PROSPECTS, RESPONSES
from ferrybook.streaming import failures, totals, upserts
from ferrybook.streaming.publishing import publish_stream
from ferrybook.streaming.slices import backfill_stream
from ferrybook.warehouse import Warehouse

PROSPECT_ATTRIBUTES = (
    "name string, title string, score double, optedOut boolean, updatedAt timestamp_ntz"
)


def stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the stream of contact updates into a copy of the contacts table."""
    updates_df, warehouse = _replay_as_stream(
        Dataset(spark, sf_dir)["contact_updates"], "landed_at"
    )
    target = create_contact_copy(spark, sf_dir, *FEED_COLUMNS, update_id="bigint")
    return upserts.upsert_stream(
        updates_df,
        target,
        feed.CONTACT_KEY,
        feed.VERSION_ORDER,
        warehouse.path("checkpoint"),
    )


def stream_push(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the stream of contact updates in a dry run and return the outcome of each."""
    updates_df, warehouse = _replay_as_stream(
        Dataset(spark, sf_dir)["contact_updates"], "landed_at"
    )
    outcomes_df = publish_stream(
        updates_df.select("update_id", *FEED_COLUMNS),
        ["update_id", "contact_id"],
        dry_run.marketing_service,
        warehouse.table("outcomes"),
        warehouse.path("checkpoint"),
    )
    status = F.when(F.col("route") == REJECTED, REJECTED).otherwise(F.col("status"))
    return outcomes_df.select(
        "update_id", "contact_id", status.alias("status"), "route"
    )


def stream_resource_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the prospects table from the stream of landed API pages."""
    pages_df, warehouse = _replay_as_stream(
        PROSPECTS.own(Dataset(spark, sf_dir)["api_pages"]), "fetched_at"
    )
    target = warehouse.table("prospects")
    checkpoint = warehouse.path("checkpoint")
    return upserts.sync_resource_stream(
        pages_df, PROSPECTS, PROSPECT_ATTRIBUTES, target, checkpoint
    ).drop("record_no")


def stream_file_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly usage per account as report body files land."""
    is_report_body = F.col("object_key").startswith("reports/") & F.col(
        "object_key"
    ).rlike(BODY_PATTERN)
    files_df, warehouse = _replay_as_stream(
        Dataset(spark, sf_dir)["landed_files"].where(is_report_body), "modified_at"
    )
    return totals.update_usage_totals(
        files_df, warehouse.table("usage_totals"), warehouse.path("checkpoint")
    )


def stream_survey_tallies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update answer counts per question as response pages arrive."""
    pages_df, warehouse = _replay_as_stream(
        RESPONSES.own(Dataset(spark, sf_dir)["survey_pages"]), "fetched_at"
    )
    return totals.update_answer_counts(
        pages_df, warehouse.table("tallies"), warehouse.path("checkpoint")
    )


def stream_failure_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the billing email failure rate per day and event name."""
    notifications_df, warehouse = _build_notification_stream(spark, sf_dir)
    return failures.update_daily_failure_rates(
        notifications_df, warehouse.table("failure_rates"), warehouse.path("checkpoint")
    )


def stream_failure_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each account's failed billing emails into episodes."""
    notifications_df, warehouse = _build_notification_stream(spark, sf_dir)
    return failures.update_failure_episodes(
        notifications_df, warehouse.table("episodes"), warehouse.path("checkpoint")
    )


def _build_notification_stream(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Warehouse]:
    return _replay_as_stream(
        Dataset(spark, sf_dir)["notifications"].drop("to_email", "error_text"),
        "landed_at",
    )


def _replay_as_stream(
    df: DataFrame, arrival_column: str
) -> tuple[DataFrame, Warehouse]:
    warehouse = Warehouse.scratch(df.sparkSession)
    return backfill_stream(df, arrival_column, warehouse.path("arrivals")), warehouse
