"""Run the non-payment job against a live billing system, where cancellations change the balances to settle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.fields import union_by_name
from ferrybook.operators.joins import attach, exclude_keys
from ferrybook.operators.running import OrderedGroups, preceding_count
from ferrybook.plans.billing.delinquency import (
    DEFAULT_RULE,
    NEWLY_BOOKED,
    BillingTables,
    DelinquencyRule,
    find_delinquent_subscriptions,
    build_settlement_steps,
)
from ferrybook.plans.billing.requests import CANCEL, send_actions, with_requests
from ferrybook.plans.billing.waterfall import MONEY_TYPE
from ferrybook.service import Transport
from ferrybook.session import materialize
from ferrybook.sinks.delivery import UNSENT
from ferrybook.sinks.outcomes import OK, SKIPPED, OutcomeLog
from ferrybook.sinks.table import Table
from ferrybook.warehouse import Warehouse

ReloadFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def cancel_then_settle(
    books: BillingTables[DataFrame],
    transport: Transport,
    reload_fn: ReloadFn,
    warehouse: Warehouse,
    run_id: str,
    rule: DelinquencyRule = DEFAULT_RULE,
) -> DataFrame:
    """Cancel the delinquent subscriptions, then settle their accounts using reloaded billing data.

    A cancellation generates a final invoice that an earlier plan would miss, so ``reload_fn`` takes the
    cancelled subscriptions and returns the current accounts and invoices. If a cancellation is rejected,
    that account's settlement is put on hold: its actions are skipped, and a later call replans them.

    Every plan is persisted before it is executed. Calling again with the same ``run_id`` resumes with
    the same subscriptions, even though they are no longer active, and never settles an account twice.
    Returns the latest outcome of every action in the run.
    """
    if not run_id:
        raise ValueError("A run needs an id to be resumed by")
    cohort_table = warehouse.table("nonpayment_cohorts")
    plan_table = warehouse.table("nonpayment_plans")
    outcome_log = OutcomeLog(warehouse.table("nonpayment_outcomes"), run_id)

    if not _count_run_partitions(cohort_table, run_id):
        cohort_table.put_partition(_plan_cancellations(books, rule), {"run_id": run_id})
    cohort = _read_run_rows(cohort_table, run_id)
    outcomes = send_actions(_build_cancel_requests(cohort), transport, outcome_log)

    plan_no = _count_run_partitions(plan_table, run_id)
    if plan_no:
        cohort = exclude_keys(
            cohort, _read_run_rows(plan_table, run_id).where("NOT held"), ["account_id"]
        )
    cancel_results = outcomes.select(
        "account_id", "step", (F.col("status") == OK).alias("cancelled")
    )
    settlements = _build_settlement_requests(
        materialize(attach(cohort, cancel_results, ["account_id", "step"])), reload_fn
    )
    plan_table.put_partition(settlements, {"run_id": run_id, "plan_no": plan_no})

    planned_actions = _read_run_rows(plan_table, run_id)
    held_actions = planned_actions.where(
        F.col("held") & (F.col("plan_no") == plan_no)
    ).drop("held", "plan_no")
    skipped = held_actions.withColumns(
        {"route": F.lit(UNSENT), "status": F.lit(SKIPPED), "run_id": F.lit(run_id)}
    )
    return union_by_name(
        [
            send_actions(
                planned_actions.where("NOT held").drop("held", "plan_no"),
                transport,
                outcome_log,
            ),
            skipped,
        ]
    )


def with_bookings(
    books: BillingTables[DataFrame], bookings: DataFrame, cancelled: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accounts and invoices after applying the ``bookings`` of the cancelled subscriptions.

    ``bookings`` holds the invoices that cancelling would generate, each with its ``credit_change``.
    Bind the first two arguments to use this as a ``ReloadFn``.
    """
    new_invoices = attach(
        bookings,
        cancelled.select("subscription_id", "account_id"),
        ["subscription_id"],
        "inner",
    )
    credit_changes = new_invoices.groupBy("account_id").agg(
        F.sum("credit_change").alias("credit_change")
    )
    new_credit = F.zeroifnull("credit_balance") + F.zeroifnull("credit_change")
    accounts = attach(books.accounts, credit_changes, ["account_id"]).withColumn(
        "credit_balance", new_credit
    )
    return accounts, union_by_name(
        [books.invoices, new_invoices.withColumn(NEWLY_BOOKED, F.lit(True))]
    )


def _plan_cancellations(
    books: BillingTables[DataFrame], rule: DelinquencyRule
) -> DataFrame:
    groups = OrderedGroups.of(
        materialize(find_delinquent_subscriptions(books, rule)),
        ["account_id"],
        ["subscription_id"],
    )
    return groups.with_running(step=preceding_count()).rows.withColumn(
        "step", F.col("step") + 1
    )


def _build_cancel_requests(cohort: DataFrame) -> DataFrame:
    actions = cohort.select(
        "account_id",
        "step",
        F.lit(CANCEL).alias("action"),
        F.col("subscription_id").alias("object_id"),
        F.lit(None).cast(MONEY_TYPE).alias("amount"),
        "effective_date",
    )
    return with_requests(actions)


def _build_settlement_requests(cohort: DataFrame, reload_fn: ReloadFn) -> DataFrame:
    """Build the post-cancellation requests, flagged as ``held`` for accounts with a rejected cancellation."""
    accounts, invoices = reload_fn(cohort.where("cancelled"))
    cohort_accounts = cohort.groupBy("account_id", "payment_method_id").agg(
        (~F.bool_and("cancelled")).alias("held")
    )
    accounts_to_settle = attach(
        cohort_accounts,
        accounts.select("account_id", "credit_balance"),
        ["account_id"],
        "inner",
    )
    steps = build_settlement_steps(cohort, accounts_to_settle, invoices).where(
        F.col("action") != CANCEL
    )
    return attach(
        with_requests(steps), cohort_accounts.drop("payment_method_id"), ["account_id"]
    )


def _count_run_partitions(table: Table, run_id: str) -> int:
    return sum(partition["run_id"] == run_id for partition in table.partitions())


def _read_run_rows(table: Table, run_id: str) -> DataFrame:
    return table.read().where(F.col("run_id") == run_id).drop("run_id")
