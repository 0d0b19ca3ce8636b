"""Preview each conversion on the standard tables before using it to load or publish data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from ferrybook.functions import text, times
from ferrybook.operators import fields
from ferrybook.sources.dataset import Dataset


def empty_to_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace empty strings in the billing accounts with null."""
    return fields.empty_values_to_null(Dataset(spark, sf_dir)["billing_accounts"])


def strip_newlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip newlines from invoice memos, as a CSV export does."""
    memos = Dataset(spark, sf_dir)["invoices"].select("invoice_id", "memo")
    return fields.map_columns(memos, StringType, text.strip_newlines)


def finite_or_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace infinite contact reply ratios with zero for scoring."""
    return fields.infinities_to_zero(
        Dataset(spark, sf_dir)["contacts"].select("contact_id", "reply_ratio")
    )


def utc_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each payment method's last transaction time as a UTC string with second precision."""
    formatted = times.format_utc(times.parse_time(F.col("last_transaction_at")))
    return Dataset(spark, sf_dir)["payment_methods"].select(
        "payment_method_id", formatted.alias("last_transaction_utc")
    )


def iso_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format contact timestamps as ISO 8601 strings for the CRM."""
    contacts = Dataset(spark, sf_dir)["contacts"].select(
        "contact_id", "last_seen", "updated_at"
    )
    return fields.map_columns(contacts, TimestampNTZType, times.iso_text)


def epoch_millis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert contact dates and timestamps to epoch milliseconds for the marketing service."""
    contacts = Dataset(spark, sf_dir)["contacts"].select(
        "contact_id", "signup_date", "last_seen", "updated_at"
    )
    return fields.map_columns(
        contacts, (DateType, TimestampNTZType), times.epoch_millis
    )


def expiry_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the expiry time of the access granted by each contact update."""
    expiry = times.expiry_time(F.col("updated_at"), F.col("expires_in"))
    return Dataset(spark, sf_dir)["contact_updates"].select(
        "update_id", "contact_id", expiry.alias("expires_at")
    )
