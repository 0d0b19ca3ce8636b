"""Start the bill runs that are due and transfer their negative invoice balances to account credit."""

import logging
import zoneinfo
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.text import empty_to_null
from ferrybook.operators.fields import union_by_name
from ferrybook.operators.joins import attach
from ferrybook.plans.billing import requests
from ferrybook.service import Transport
from ferrybook.session import run_concurrently
from ferrybook.sinks.delivery import send_each
from ferrybook.sinks.loads import append_new, refresh
from ferrybook.sinks.outcomes import OutcomeLog, idempotency_key
from ferrybook.sinks.table import Table

logger = logging.getLogger(__name__)

DEFAULT_ZONE = "America/New_York"

# Schedule rule keywords, and the statuses of bill runs that are still generating invoices.
EVERY_DAY = "*"
LAST_DAY = "Last Day of Month"
UNFINISHED_STATUSES = ("Pending", "PostInProgress")

_ACTION_KEY = ("bill_run_id", "action", "invoice_id")

# tzdata entries that are not time zones, and the one IANA alias that Java only recognizes by its canonical name.
_EXCLUDED_ZONES = {"Factory", "localtime"}
_ZONE_ALIASES = {"ROC": "Asia/Taipei"}


@cache
def _zone_names_sql() -> str:
    return ", ".join(
        f"'{name}'" for name in sorted(zoneinfo.available_timezones() - _EXCLUDED_ZONES)
    )


def run_day_matches(date: Column, run_day: Column, run_keyword: Column) -> Column:
    """Check whether a date matches a schedule rule, using its day of the month if set and its keyword otherwise."""
    matches_keyword = (run_keyword == EVERY_DAY) | (
        (run_keyword == LAST_DAY) & (date == F.last_day(date))
    )
    matches_rule = F.when(run_day.isNull(), matches_keyword).otherwise(
        run_day == F.dayofmonth(date)
    )
    return date.isNotNull() & matches_rule.eqNullSafe(True)


def check_schedules(bill_runs_df: DataFrame) -> DataFrame:
    """Add each trigger's ``local_date``, a ``due`` flag, and a ``problem`` code for invalid schedules."""
    # A time zone newer than the JVM's tzdata would fail the conversion, so validate it first.
    is_known_zone = f"zone IN ({_zone_names_sql()}) AND try_make_timestamp(2000, 1, 1, 0, 0, 0, zone) IS NOT NULL"
    local_date = F.when(
        F.expr(is_known_zone),
        F.convert_timezone(F.lit("UTC"), F.col("zone"), "triggered_at"),
    )
    is_valid_rule = F.coalesce(
        F.col("run_day").between(1, 31), F.col("run_keyword").isin(EVERY_DAY, LAST_DAY)
    )
    problem = F.when(F.isnull("local_date"), "unknown_zone").when(
        ~is_valid_rule.eqNullSafe(True), "invalid_rule"
    )
    return (
        bill_runs_df.withColumn("zone", F.coalesce("time_zone", F.lit(DEFAULT_ZONE)))
        .replace(_ZONE_ALIASES, subset="zone")
        .withColumn("local_date", local_date.cast("date"))
        .withColumn(
            "due",
            run_day_matches(
                F.col("local_date"), F.col("run_day"), F.col("run_keyword")
            ),
        )
        .withColumn("problem", problem)
        .drop("zone")
    )


def build_bill_run_requests(due_runs_df: DataFrame) -> DataFrame:
    """Build the request that starts each bill run, for either a single account or a batch and bill cycle day."""
    is_multi_account = F.isnull("account_id")
    request = requests.build_request(
        "POST",
        "object/bill-run",
        InvoiceDate=F.col("invoice_date").cast("string"),
        TargetDate=F.col("target_date").cast("string"),
        AutoEmail=F.expr("auto_email IS TRUE"),
        AutoPost=F.expr("auto_post IS TRUE"),
        AutoRenewal=F.expr("auto_renewal IS TRUE"),
        NoEmailForZeroAmountInvoice=F.expr("no_email_for_zero_amount_invoice IS TRUE"),
        AccountId=F.col("account_id").cast("string"),
        Batch=F.when(is_multi_account, F.coalesce("batch", F.lit("AllBatches"))),
        BillCycleDay=F.when(
            is_multi_account, F.coalesce("bill_cycle_day", F.lit("AllBillCycleDays"))
        ),
        ChargeTypeToExclude=empty_to_null(F.col("charge_type_to_exclude")),
    )
    return due_runs_df.select(
        "bill_run_id",
        F.lit(requests.CREATE_BILL_RUN).alias("action"),
        F.inline(F.array(request)),
    )


def negative_invoice_credits(
    bill_runs_df: DataFrame, invoices_df: DataFrame
) -> DataFrame:
    """Build a credit increase request for each negative-balance invoice from a finished bill run."""
    finished_runs_df = bill_runs_df.where(
        ~F.col("status").isin(*UNFINISHED_STATUSES)
    ).select("bill_run_id")
    amount = -F.col("balance")
    request = requests.build_credit_adjustment(
        F.col("invoice_id"), amount, "Increase", requests.STANDARD_REASON
    )
    return attach(
        invoices_df.where("balance < 0"), finished_runs_df, ["bill_run_id"], "left_semi"
    ).select(
        "bill_run_id",
        F.lit(requests.CREDIT_INCREASE).alias("action"),
        "invoice_id",
        amount.alias("amount"),
        F.inline(F.array(request)),
    )


def run_billing(
    bill_runs_df: DataFrame, invoices_df: DataFrame, actions_table: Table
) -> DataFrame:
    """Append requests for due bill runs and credits for finished ones to ``actions_table``, and return its contents.

    The append is idempotent, so the job can be rerun once pending bill runs have finished. Invalid
    schedules are written to ``<actions_table>_invalid_schedules``.
    """
    checked_df = check_schedules(bill_runs_df)
    due_runs_df = checked_df.where("due")
    actions_df = union_by_name(
        [
            negative_invoice_credits(due_runs_df, invoices_df),
            build_bill_run_requests(due_runs_df),
        ]
    )
    actions_df = actions_df.withColumn("idempotency_key", idempotency_key(*_ACTION_KEY))
    invalid_df = checked_df.dropna(subset="problem").select(
        "bill_run_id", "problem", "time_zone", "run_day", "run_keyword"
    )
    invalid_table = actions_table.sibling("invalid_schedules")
    _, invalid_count = run_concurrently(
        actions_table.spark,
        partial(append_new, actions_table, actions_df, _ACTION_KEY),
        partial(refresh, invalid_table, invalid_df, allow_empty=True),
    )
    if invalid_count:
        logger.warning(
            "%d schedules have an invalid rule or zone; see %s",
            invalid_count,
            invalid_table.name,
        )
    return actions_table.read()


def send_billing_actions(actions_table: Table, transport: Transport) -> DataFrame:
    """Send the stored actions that the billing system has not yet accepted, and return the outcomes of all actions."""
    outcome_log = OutcomeLog(actions_table.sibling("outcomes"))
    return send_each(
        actions_table.read(),
        _ACTION_KEY,
        transport,
        outcome_log,
        requests.judge_billing_response,
    )
