"""Query billing email history and check delivery to accounts that are about to be cancelled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.times import Instant, in_range
from ferrybook.operators.joins import attach
from ferrybook.session import materialize

WARNING_EVENTS = ("Payment Declined", "Invoice Past Due")


def notifications_between(
    notifications: DataFrame, start: Instant, end: Instant, failures_only: bool = False
) -> DataFrame:
    """Return the deduplicated emails sent from ``start`` (inclusive) to ``end`` (exclusive)."""
    sent = notifications.where(in_range(F.col("sent_at"), start, end))
    return (sent.where("failed") if failures_only else sent).distinct()


def check_notices(accounts: DataFrame, notifications: DataFrame) -> DataFrame:
    """Summarize payment warnings per account: count, last delivery time, failures since then and delivery status."""
    accounts = materialize(accounts.select("account_id"))
    sent = notifications.where(F.col("event_name").isin(*WARNING_EVENTS)).dropna(
        subset=["sent_at", "failed"]
    )
    warnings = (
        attach(sent, accounts, ["account_id"], "left_semi")
        .select("account_id", "sent_at", "notification_id", "failed")
        .distinct()
        .withColumn("place", F.struct("sent_at", "notification_id"))
    )
    last_delivered = (
        warnings.where("NOT failed")
        .groupBy("account_id")
        .agg(F.max("place").alias("delivered"))
    )
    summaries = (
        attach(warnings, last_delivered, ["account_id"])
        .groupBy("account_id")
        .agg(
            F.count("*").alias("warnings"),
            F.max("delivered.sent_at").alias("last_delivered_at"),
            F.count_if(F.expr("delivered IS NULL OR place > delivered")).alias(
                "failed_since"
            ),
        )
    )
    delivery_status = (
        F.when(F.col("warnings") == 0, "never_sent")
        .when(F.isnull("last_delivered_at"), "never_reached")
        .when(F.col("failed_since") > 0, "lost_contact")
        .otherwise("reached")
    )
    account_summaries = accounts.join(summaries, "account_id", "left").fillna(
        {"warnings": 0, "failed_since": 0}
    )
    return account_summaries.withColumn("verdict", delivery_status)
