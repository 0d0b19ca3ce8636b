"""Entry points that run the billing jobs on a directory of the standard tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.documents import field
from ferrybook.functions.text import QUOTE
from ferrybook.operators.joins import attach
from ferrybook.operators.key_set import KeySet
from ferrybook.plans import dry_run
from ferrybook.plans.billing import (
    bill_runs,
    delinquency,
    exports,
    ledger,
    notices,
    receivables,
    sync,
    waterfall,
)
from ferrybook.plans.billing.delinquency import BILLING_TABLE_NAMES, BillingTables
from ferrybook.plans.billing.live_settlement import cancel_then_settle, with_bookings
from ferrybook.plans.billing.requests import WRITE_OFF, send_actions
from ferrybook.session import run_concurrently, temporarily
from ferrybook.sinks.gathered import BufferedTable
from ferrybook.sinks.outcomes import OutcomeLog
from ferrybook.sinks.table import Table
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.endpoints import (
    INVOICE_QUERY,
    SUBSCRIPTION_FIELDS,
    SUBSCRIPTION_SOAP,
)
from ferrybook.sources.pages import RECORD_ORDER_COLUMNS, deduplicate_pages
from ferrybook.warehouse import Warehouse

INVOICE_FIELDS = (
    "Id",
    "AccountId",
    "InvoiceNumber",
    "Status",
    "Amount",
    "Balance",
    "InvoiceDate",
    "Memo",
    "UpdatedDate",
)


def read_billing_tables(spark: SparkSession, sf_dir: str) -> BillingTables[DataFrame]:
    return BillingTables(
        *[Dataset(spark, sf_dir)[name] for name in BILLING_TABLE_NAMES]
    )


def create_invoice_copy(spark: SparkSession, sf_dir: str) -> Table:
    """Copy the invoices to a scratch table with a null ``run_id``, for use as a sync target."""
    invoices = Dataset(spark, sf_dir)["invoices"].drop("due_date", "bill_run_id")
    initial_df = invoices.withColumn("run_id", F.lit(None).cast("bigint"))
    return Warehouse.scratch(spark).table("invoices").lay_out(initial_df, "invoice_id")


def create_subscription_copy(spark: SparkSession, sf_dir: str) -> Table:
    """Copy the subscriptions to a scratch table with a null ``run_id``, for use as a sync target."""
    subscriptions = Dataset(spark, sf_dir)["subscriptions"].drop("monthly_amount")
    initial_df = subscriptions.withColumn("run_id", F.lit(None).cast("bigint"))
    return (
        Warehouse.scratch(spark)
        .table("subscriptions")
        .lay_out(initial_df, "subscription_id")
    )


def delinquency_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return the plan of cancellations, credit adjustments, write-offs and closures for non-payment."""
    plan = delinquency.store_plan(
        read_billing_tables(spark, sf_dir),
        Warehouse.scratch(spark).table("planned_actions"),
    )
    return plan.select(
        "account_id", "step", "action", "object_id", "amount", "effective_date"
    )


def push_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dry-run outcome of each planned action: accepted, rejected, or skipped after a rejection."""
    warehouse = Warehouse.scratch(spark)
    plan = delinquency.store_plan(
        read_billing_tables(spark, sf_dir), warehouse.table("planned_actions")
    )
    outcomes = send_actions(
        plan, dry_run.billing_system, OutcomeLog(warehouse.table("action_outcomes"))
    )
    return outcomes.select(
        "account_id", "step", "action", "object_id", "status", "idempotency_key"
    )


def settle_after_cancellation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outcome of every action in a dry run of the live job, which settles only after cancelling.

    Invoices and credit changes generated by the cancellations are reloaded from ``cancellation_invoices``.
    """
    tables = read_billing_tables(spark, sf_dir)
    bookings = Dataset(spark, sf_dir)["cancellation_invoices"]
    reload_fn = partial(with_bookings, tables, bookings)
    outcomes = cancel_then_settle(
        tables,
        dry_run.billing_system,
        reload_fn,
        Warehouse.scratch(spark),
        "2025-01-01",
    )
    return outcomes.select(
        "account_id",
        "step",
        "action",
        "object_id",
        "amount",
        "effective_date",
        "status",
    )


def apply_settlement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the settlement to copies of the billing tables and return every account's position."""
    source_dfs = vars(read_billing_tables(spark, sf_dir))
    warehouse = Warehouse.scratch(spark)
    widened_credit = F.col("credit_balance").cast(waterfall.MONEY_TOTAL_TYPE)
    source_dfs["accounts"] = source_dfs["accounts"].withColumn(
        "credit_balance", widened_credit
    )
    copy_tasks = [
        partial(warehouse.table(name).lay_out, df, df.columns[0])
        for name, df in source_dfs.items()
    ]
    tables = BillingTables(*run_concurrently(spark, *copy_tasks))
    ledger_table = warehouse.table("settlement_ledger")
    ledger.apply_settlement(tables, ledger_table)
    return ledger.account_positions(tables, ledger_table)


def credit_waterfall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview how each account's credit would be allocated across its open invoices."""
    tables = read_billing_tables(spark, sf_dir)
    return waterfall.preview_waterfall(tables.invoices, tables.accounts)


def bill_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actions that start due bill runs and credit the negative invoices of finished runs."""
    dataset = Dataset(spark, sf_dir)
    table = Warehouse.scratch(spark).table("bill_run_actions")
    actions = bill_runs.run_billing(dataset["bill_runs"], dataset["invoices"], table)
    return actions.select("bill_run_id", "action", "invoice_id", "amount")


def bill_run_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per request field for every due bill run."""
    due_runs = bill_runs.check_schedules(Dataset(spark, sf_dir)["bill_runs"]).where(
        "due"
    )
    fields = F.explode(F.from_json("body", "map<string,string>")).alias(
        "field", "value"
    )
    return bill_runs.build_bill_run_requests(due_runs).select("bill_run_id", fields)


def sync_billing_rest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all landed JSON query results into a copy of the invoice table and return its rows."""
    pages = Dataset(spark, sf_dir)["api_pages"]
    target = create_invoice_copy(spark, sf_dir)
    return sync.sync_billing_object(
        pages, INVOICE_QUERY, target, "invoice_id", INVOICE_FIELDS, QUOTE
    )


def sync_billing_gathered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the same rows as ``sync_billing_rest``, buffering upserts until they reach half the table's size."""
    pages = Dataset(spark, sf_dir)["api_pages"]
    target = BufferedTable(
        create_invoice_copy(spark, sf_dir), ["invoice_id"], settle_share=0.5
    )
    return sync.sync_billing_object(
        pages, INVOICE_QUERY, target, "invoice_id", INVOICE_FIELDS, QUOTE
    )


def unnotified_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the invoices of accounts with no delivered billing email, simulating a key set too large to broadcast."""
    dataset = Dataset(spark, sf_dir)
    with temporarily(spark, {"spark.ferrybook.broadcastBytes": "0"}):
        return KeySet.of(
            dataset["notifications"].where("NOT failed"), ["account_id"]
        ).exclude_in_place(dataset["invoices"])


def sync_billing_soap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all landed XML query results into a copy of the subscription table and return its rows."""
    pages = Dataset(spark, sf_dir)["api_pages"]
    target = create_subscription_copy(spark, sf_dir)
    return sync.sync_billing_object(
        pages, SUBSCRIPTION_SOAP, target, "subscription_id", SUBSCRIPTION_FIELDS, QUOTE
    )


def sync_billing_object(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the landed results into a narrow invoice table without cleaning their text, and return its rows."""
    dataset = Dataset(spark, sf_dir)
    initial_df = dataset["invoices"].select("invoice_id", "memo", "status")
    target = (
        Warehouse.scratch(spark)
        .table("invoice_memos")
        .lay_out(initial_df, "invoice_id")
    )
    return sync.sync_billing_object(
        dataset["api_pages"],
        INVOICE_QUERY,
        target,
        "invoice_id",
        ["Id", "Memo", "Status"],
    )


def read_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the landed bulk export of subscriptions into one typed DataFrame."""
    return exports.read_subscription_export(
        spark, Dataset(spark, sf_dir).path("landed_files"), "exports/"
    )


def reconcile_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the subscriptions that differ between the bulk export and the warehouse."""
    return exports.reconcile(
        read_export(spark, sf_dir), Dataset(spark, sf_dir)["subscriptions"]
    )


def notification_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the billing emails that failed from March through August 2024."""
    notifications = Dataset(spark, sf_dir)["notifications"].drop("landed_at")
    return notices.notifications_between(
        notifications, "2024-03-01", "2024-09-01", failures_only=True
    ).drop("failed")


def delinquent_notice_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the accounts about to be cancelled received their payment warnings."""
    accounts = delinquency.find_delinquent_accounts(read_billing_tables(spark, sf_dir))
    return notices.check_notices(accounts, Dataset(spark, sf_dir)["notifications"])


def receivables_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate unpaid invoices into aging buckets as of the end of 2024."""
    tables = read_billing_tables(spark, sf_dir)
    return receivables.age_receivables(
        tables.invoices, tables.accounts, tables.payment_methods, date(2024, 12, 31)
    )


def approx_balance_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of unpaid balances per customer type and month."""
    tables = read_billing_tables(spark, sf_dir)
    return receivables.balance_percentiles(tables.invoices, tables.accounts)


def delinquent_subscriptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active subscriptions of SMB accounts whose default payment method has failed repeatedly."""
    return delinquency.find_delinquent_subscriptions(
        read_billing_tables(spark, sf_dir)
    ).select(
        "account_id",
        "subscription_id",
        "payment_method_id",
        "last_transaction_at",
        "contract_effective_date",
    )


def cancellation_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date on which each subscription would end if it were cancelled for non-payment."""
    tables = read_billing_tables(spark, sf_dir)
    accounts = delinquency.with_default_method(tables.accounts, tables.payment_methods)
    effective_date = delinquency.cancellation_date(
        F.col("last_transaction_at"), F.col("contract_effective_date")
    )
    return attach(tables.subscriptions, accounts, ["account_id"]).select(
        "subscription_id", effective_date.alias("effective_date")
    )


def open_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the open invoices of delinquent accounts, each with its account's credit balance."""
    tables = read_billing_tables(spark, sf_dir)
    accounts = delinquency.find_delinquent_accounts(tables)
    delinquent_invoices = attach(
        waterfall.open_invoices(tables.invoices), accounts, ["account_id"], "inner"
    )
    return delinquent_invoices.select(
        "account_id", "invoice_id", "invoice_number", "balance", "credit_balance"
    )


def write_offs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the amount per invoice that settling the delinquent accounts would write off as bad debt."""
    actions = delinquency.plan_actions(read_billing_tables(spark, sf_dir)).where(
        F.col("action") == WRITE_OFF
    )
    return actions.selectExpr("account_id", "object_id AS invoice_id", "amount")


def run_day_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the local date of every billing schedule trigger, whether it was due, and any validation error."""
    schedule_checks = bill_runs.check_schedules(Dataset(spark, sf_dir)["bill_runs"])
    return schedule_checks.select("bill_run_id", "local_date", "due", "problem")


def negative_invoice_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the credit amounts for the negative invoices of all finished bill runs, scheduled or not."""
    dataset = Dataset(spark, sf_dir)
    credits = bill_runs.negative_invoice_credits(
        dataset["bill_runs"], dataset["invoices"]
    )
    return credits.select("bill_run_id", "invoice_id", "amount")


def read_xml_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the records from all landed XML query results, with their fields as strings."""
    records = SUBSCRIPTION_SOAP.records(
        deduplicate_pages(Dataset(spark, sf_dir)["api_pages"])
    )
    return records.select(
        *RECORD_ORDER_COLUMNS,
        *[field("record", name).alias(name.lower()) for name in SUBSCRIPTION_FIELDS]
    )
