"""Stored query, extract and file transfer jobs that run on a directory of the standard tables."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.times import in_range, time_literal
from ferrybook.operators import ordering
from ferrybook.operators.filters import FieldFilter, match_filters
from ferrybook.plans import dry_run
from ferrybook.plans.reports.attachments import (
    BODY_PATTERN,
    assemble_reports,
    recipients,
)
from ferrybook.plans.reports.bulk_load import LOAD_COLUMN, USAGE_COLUMNS, copy_into
from ferrybook.plans.reports.mailing import MailingConfig, send_query_reports
from ferrybook.plans.reports.unloading import unload_query
from ferrybook.sinks.outcomes import OutcomeLog
from ferrybook.sinks.unload import BODY_SUFFIX, HEADER_SUFFIX, read_unloaded
from ferrybook.sources.database import read_query, get_scratch_database
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.stored_sql import StoredQuery, run_script
from ferrybook.warehouse import Warehouse

STORED_SQL_DIR = Path(__file__).parent / "stored"

INVOICE_FILTERS = {
    "large": FieldFilter("balance", ">=", "150.00"),
    "unposted": FieldFilter("status", "<>", "Posted"),
    "march": FieldFilter("invoice_date", "between", ["2024-03-01", "2024-03-31"]),
    "void": FieldFilter("status", "in", ["Canceled", "Error"]),
    "undated": FieldFilter("due_date", "is null"),
    "annotated": FieldFilter("memo", "<>", ""),
    "stale": FieldFilter("updated_at", "<", "2024-02-01 00:00:00"),
}
OPEN_INVOICE_MAILING = MailingConfig(
    key="account_id",
    order=["invoice_id"],
    labels=["Invoice", "Due", "Balance"],
    subject="Your open invoices",
    text="The attached report lists the invoices of your account that are not settled.",
)


def sql_file_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return billing totals for the accounts on one plan, using a parameterized stored query."""
    Dataset(spark, sf_dir).expose("subscriptions", "invoices")
    parameters = {"plan": "Broker's Choice", "status": "Active", "since": "2024-04-01"}
    return StoredQuery(STORED_SQL_DIR / "plan_totals.sql", parameters).run(spark)


def sql_script(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the receivables summary with a stored SQL script and return it."""
    Dataset(spark, sf_dir).expose("invoices", "billing_accounts")
    warehouse = Warehouse.scratch(spark)
    table_names = {
        name: warehouse.table(name).name for name in ("open_invoices", "summary")
    }
    run_script(
        spark,
        STORED_SQL_DIR / "rebuild_receivables.sql",
        "Rebuild receivables",
        table_names,
    )
    return warehouse.table("summary").read()


def unload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unload all invoices with their account names to delimited part files and read them back."""
    Dataset(spark, sf_dir).expose("invoices", "billing_accounts")
    output_path = Warehouse.scratch(spark).path("invoices")
    schema = unload_query(
        spark,
        StoredQuery(STORED_SQL_DIR / "invoices_with_accounts.sql"),
        output_path,
        overwrite=True,
    )
    return read_unloaded(spark, output_path, schema)


def unload_with_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unload the open-balance report and return the numbered lines of its header and sorted body."""
    Dataset(spark, sf_dir).expose("invoices")
    output_path = Warehouse.scratch(spark).path("open_balances")
    labels = ["Account", "Open invoices", "Open balance"]
    unload_query(
        spark,
        StoredQuery(STORED_SQL_DIR / "open_balances.sql"),
        output_path,
        labels=labels,
        overwrite=True,
    )

    header_df, body_df = (
        spark.read.text(output_path + suffix, lineSep="\n")
        for suffix in (HEADER_SUFFIX, BODY_SUFFIX)
    )
    sort_key = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    numbered_df = ordering.number_rows(body_df.withColumn("place", sort_key), ["place"])
    return header_df.selectExpr(
        "'header' AS part", "1L AS line_no", "value AS line"
    ).union(numbered_df.selectExpr("'query'", "row_no", "value"))


def assemble_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an attachment for each landed report and return the attachment lines."""
    source_path = Dataset(spark, sf_dir).path("landed_files")
    output_path = Warehouse.scratch(spark).path("attachments")
    return assemble_reports(spark, source_path, output_path, "csv", prefix="reports/")


def recipient_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered recipients of each account's report."""
    return recipients(
        Dataset(spark, sf_dir)["billing_accounts"],
        "account_id",
        "email_to",
        "email_cc",
        "email_bcc",
    )


def mail_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Email each account's open-invoice report in a dry run and return the message metadata and delivery status."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    dataset.expose("invoices")
    recipients_df = dataset["billing_accounts"].selectExpr(
        "account_id",
        "account_number AS name",
        "email_to AS to",
        "email_cc AS cc",
        "email_bcc AS bcc",
    )
    query = StoredQuery(STORED_SQL_DIR / "open_invoices_by_account.sql")
    log = OutcomeLog(warehouse.table("outcomes"))
    outcomes = send_query_reports(
        query,
        recipients_df,
        OPEN_INVOICE_MAILING,
        dry_run.mail_server,
        log,
        warehouse.path("attachments"),
    )
    metadata_columns = (
        "filename",
        "attachment_bytes",
        "attachment_sha256",
        "recipients",
        "shown_to",
        "shown_cc",
    )
    return outcomes.select("account_id", *metadata_columns, "status")


def copy_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk load all report bodies into a usage table, attempt to load a missing report, and return the table."""
    source_path = Dataset(spark, sf_dir).path("landed_files")
    usage_table = (
        Warehouse.scratch(spark)
        .table("usage")
        .create(f"{USAGE_COLUMNS}, {LOAD_COLUMN} int", [LOAD_COLUMN])
    )
    copy_into(usage_table, source_path, "reports/", BODY_PATTERN)
    copy_into(usage_table, source_path, "late_reports/", BODY_PATTERN)
    return usage_table.read().drop(LOAD_COLUMN)


def filter_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the matching invoices for each filter in ``INVOICE_FILTERS``."""
    return match_filters(Dataset(spark, sf_dir)["invoices"], INVOICE_FILTERS).select(
        "filter_name", "invoice_id"
    )


def sort_by_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers to all invoices, ordered by descending balance and then by due date."""
    invoices = Dataset(spark, sf_dir)["invoices"].select(
        "invoice_id", "balance", "due_date"
    )
    sort_order = ordering.parse_sort_order(
        invoices, "-balance,due_date", ["invoice_id"]
    )
    return ordering.number_rows(invoices, sort_order).select(
        "row_no", *invoices.columns
    )


def page_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the eleventh page of 100 invoices, most recently updated first."""
    invoices = Dataset(spark, sf_dir)["invoices"].select(
        "invoice_id", "invoice_number", "updated_at"
    )
    sort_order = ordering.parse_sort_order(invoices, "-updated_at", ["invoice_id"])
    return ordering.get_page(invoices, sort_order, offset=1000, size=100).select(
        "row_no", *invoices.columns
    )


def middle_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 100 invoices starting at the midpoint by descending balance and then due date, without a global sort."""
    invoices = Dataset(spark, sf_dir)["invoices"].select(
        "invoice_id", "invoice_number", "balance", "due_date"
    )
    sort_order = ordering.parse_sort_order(
        invoices, "-balance,due_date", ["invoice_id"]
    )
    return ordering.get_page(
        invoices, sort_order, invoices.count() // 2, size=100
    ).select("row_no", *invoices.columns)


def assign_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign deduplicated notifications to batches of 100, ordered by account and send time."""
    columns = ("notification_id", "account_id", "sent_at")
    notifications = Dataset(spark, sf_dir)["notifications"].select(*columns).distinct()
    sort_order = ordering.parse_sort_order(
        notifications, "account_id,sent_at", ["notification_id"]
    )
    return ordering.assign_batches(notifications, sort_order, 100).select(
        "notification_id", "batch_no", "slot"
    )


def filter_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an incremental extract of the invoices updated in the second half of 2024."""
    return Dataset(spark, sf_dir)["invoices"].where(
        in_range(F.col("updated_at"), "2024-07-01", "2025-01-01")
    )
