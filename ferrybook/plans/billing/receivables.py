"""Accounts receivable reports: aging and unpaid balance percentiles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.times import month_start
from ferrybook.operators.joins import attach
from ferrybook.plans.billing.delinquency import (
    DEFAULT_RULE,
    DelinquencyRule,
    with_default_method,
)
from ferrybook.plans.billing.waterfall import MONEY_TOTAL_TYPE, filter_posted

# Maximum days overdue (inclusive) for each aging bucket.
AGING_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "over 90"

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _filter_unpaid(invoices: DataFrame) -> DataFrame:
    return filter_posted(invoices).where("balance > 0")


def age_receivables(
    invoices: DataFrame,
    accounts: DataFrame,
    payment_methods: DataFrame,
    as_of: date,
    rule: DelinquencyRule = DEFAULT_RULE,
) -> DataFrame:
    """Return unpaid invoice counts, account counts and balances by customer type, payment failure and aging bucket."""
    days_overdue = F.date_diff(F.lit(as_of), F.coalesce("due_date", "invoice_date"))
    bucket = F.coalesce(
        *[F.when(days_overdue <= days, name) for name, days in AGING_BUCKETS.items()],
        F.lit(OLDEST_BUCKET)
    )
    account_totals = (
        _filter_unpaid(invoices)
        .groupBy("account_id", bucket.alias("bucket"))
        .agg(F.count("*").alias("invoices"), F.sum("balance").alias("balance"))
    )
    return (
        account_totals.join(
            with_default_method(accounts, payment_methods), "account_id", "left"
        )
        .groupBy(
            "customer_type",
            rule.is_failing().eqNullSafe(True).alias("failing"),
            "bucket",
        )
        .agg(
            F.sum("invoices").alias("invoices"),
            F.count("*").alias("accounts"),
            F.sum("balance").cast(MONEY_TOTAL_TYPE).alias("balance"),
        )
    )


def balance_percentiles(
    invoices: DataFrame, accounts: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate ``PERCENTILES`` of unpaid balances per customer type and month, without interpolation."""
    estimates = F.percentile_approx(
        "balance", list(PERCENTILES.values()), int(1 / rank_error)
    )
    monthly_stats = (
        attach(
            _filter_unpaid(invoices),
            accounts.select("account_id", "customer_type"),
            ["account_id"],
        )
        .groupBy(
            "customer_type", month_start(F.col("invoice_date")).alias("invoice_month")
        )
        .agg(F.count("*").alias("invoices"), estimates.alias("estimates"))
    )
    percentile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    return monthly_stats.withColumns(percentile_columns).drop("estimates")
