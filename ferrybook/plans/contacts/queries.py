"""Contact jobs that run on a directory containing the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions import text
from ferrybook.operators import fields
from ferrybook.operators.key_set import KeySet
from ferrybook.operators.sketches import profile_columns
from ferrybook.plans.contacts import feed
from ferrybook.plans.contacts.files import sync_files
from ferrybook.plans.contacts.identity import build_identity_clusters
from ferrybook.session import temporarily
from ferrybook.sinks.gathered import BufferedTable
from ferrybook.sinks.ledger import LEDGER_COUNTS
from ferrybook.sinks.loads import refresh, upsert
from ferrybook.sinks.snapshots import SnapshotHistory
from ferrybook.sinks.table import Table
from ferrybook.sources.database import read_query, get_scratch_database
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.files import open_files, read_csv_by_position
from ferrybook.warehouse import Warehouse

FEED_TEXT_COLUMNS = ("email", "external_id__c", "full_name", "phone", "account__r")
FEED_COLUMNS = ("contact_id", *FEED_TEXT_COLUMNS, "updated_at")
FILE_FIELDS = ("contact_id", "email", "full_name", "phone", "notes", "signup_date")


def create_contact_copy(
    spark: SparkSession, sf_dir: str, *columns: str, **extra_column_types: str
) -> Table:
    """Create a scratch table for a job to modify, with the selected contact columns plus extra null columns."""
    null_columns = [
        F.lit(None).cast(type_name).alias(name)
        for name, type_name in extra_column_types.items()
    ]
    contacts = Dataset(spark, sf_dir)["contacts"].select(*columns, *null_columns)
    return Warehouse.scratch(spark).table("contacts").lay_out(contacts, "contact_id")


def read_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Dataset(spark, sf_dir)["contact_updates"]


def sync_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert every landed contact file in order and return the contacts."""
    target = create_contact_copy(spark, sf_dir, *FILE_FIELDS, object_key="string")
    location = Dataset(spark, sf_dir).path("landed_files")
    return sync_files(
        location, "|", target, "contact_id", prefix="contacts/", profile=text.QUOTE_300
    )


def upsert_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the entire change feed as one batch and return the contacts."""
    target = create_contact_copy(spark, sf_dir, *FEED_COLUMNS, update_id="bigint")
    upsert(target, read_updates(spark, sf_dir), feed.CONTACT_KEY)
    return target.read()


def upsert_large_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``upsert_by_key`` on the Bloom filter path, used when a batch has too many keys to broadcast."""
    with temporarily(spark, {"spark.ferrybook.broadcastBytes": "0"}):
        return upsert_by_key(spark, sf_dir)


def gathered_contacts_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the change feed in three loads (before, during and after December 2024) and return the SQL view.

    The large first load is merged into the table. The others remain buffered as long as they are small.
    """
    target = BufferedTable(
        create_contact_copy(spark, sf_dir, *FEED_COLUMNS, update_id="bigint"),
        feed.CONTACT_KEY,
    )
    month = F.trunc("landed_at", "month")
    december = F.lit("2024-12-01").cast("date")
    for batch_filter in (month < december, month == december, month > december):
        upsert(
            target, read_updates(spark, sf_dir).where(batch_filter), feed.CONTACT_KEY
        )
    return spark.table(target.view)


def update_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update phone numbers and access expiry times from the change feed and return the contacts."""
    target = create_contact_copy(
        spark,
        sf_dir,
        "contact_id",
        "email",
        "phone",
        "updated_at",
        expires_at="timestamp_ntz",
    )
    return feed.grant_access(
        target, read_updates(spark, sf_dir), ["phone"], run_time="2025-01-01 06:30:00"
    )


def replay_daily_upserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every daily load and return the contacts."""
    target = create_contact_copy(
        spark, sf_dir, *FEED_COLUMNS, update_id="bigint", load_date="date"
    )
    return feed.replay_days(target, read_updates(spark, sf_dir))


def load_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the change feed and return the daily audit counts recorded during the load."""
    target = create_contact_copy(
        spark, sf_dir, *FEED_COLUMNS, update_id="bigint", load_date="date"
    )
    return feed.load_pending_days(target, read_updates(spark, sf_dir)).select(
        "load_date", *LEDGER_COUNTS
    )


def snapshot_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the contacts before and after loading the change feed and return both snapshots."""
    columns = ("contact_id", "email", "full_name", "phone")
    target = create_contact_copy(spark, sf_dir, *columns)
    history = SnapshotHistory(target.sibling("history"))
    tags = {"reason": "load"}
    history.take(target.read(), "contacts", "before_load", "2025-01-01 00:00:00", tags)
    upsert(target, read_updates(spark, sf_dir), feed.CONTACT_KEY)
    history.take(target.read(), "contacts", "after_load", "2025-01-01 01:00:00", tags)
    return history.read().selectExpr(
        "snapshot_id",
        "source",
        "snapshot_type",
        "created_at",
        "tags.reason AS tag_reason",
        *columns
    )


def last_row_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each contact in the change feed, with its version count."""
    return feed.get_latest_versions_with_counts(
        read_updates(spark, sf_dir).select(*FEED_COLUMNS, "update_id")
    )


def contact_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each contact, with one row per validity period."""
    return feed.build_validity_periods(read_updates(spark, sf_dir))


def contact_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster contacts linked by email or external ID and flag the survivor of each cluster."""
    return build_identity_clusters(Dataset(spark, sf_dir)["contacts"])


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the change feed's string columns: null counts, lengths and approximate distinct counts."""
    return profile_columns(read_updates(spark, sf_dir), FEED_TEXT_COLUMNS)


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean each contact's notes with every lossy text profile and count the code points removed."""
    notes = F.col("notes")
    pairs = [
        (F.lit(name), text.clean_text(notes, profile))
        for name, profile in text.LOSSY_PROFILES.items()
    ]
    cleaned = F.explode(
        F.create_map(*[column for pair in pairs for column in pair])
    ).alias("profile", "cleaned")
    df = Dataset(spark, sf_dir)["contacts"].select("contact_id", "notes", cleaned)
    return df.withColumn(
        "lost", F.zeroifnull(F.length("notes") - F.length("cleaned"))
    ).drop("notes")


def read_delimited(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the fields of all landed contact files as strings."""
    files = open_files(spark, Dataset(spark, sf_dir).path("landed_files"), "contacts/")
    return read_csv_by_position(files, "|", FILE_FIELDS).drop("modified_at")


def conform_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the change feed to the contact schema, dropping extra columns and filling missing ones with null."""
    dataset = Dataset(spark, sf_dir)
    return fields.conform(dataset["contact_updates"], dataset["contacts"].schema)


def cast_like(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename and cast the change feed's access grant columns by position to match a target schema."""
    grants = read_updates(spark, sf_dir).select(
        "contact_id", "updated_at", "expires_in"
    )
    return fields.cast_like(
        grants, StructType.fromDDL("holder string, granted_on date, lifetime double")
    )


def replace_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full refresh from the change feed and return the contacts. Contacts absent from the feed are dropped."""
    target = create_contact_copy(spark, sf_dir, *FEED_COLUMNS)
    refresh(target, feed.get_latest_versions(read_updates(spark, sf_dir)))
    return target.read()


def exclude_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contacts with no matching key in the change feed."""
    contacts = Dataset(spark, sf_dir)["contacts"].select(*FEED_COLUMNS)
    return KeySet.of(read_updates(spark, sf_dir), feed.CONTACT_KEY).exclude_in_place(
        contacts
    )
