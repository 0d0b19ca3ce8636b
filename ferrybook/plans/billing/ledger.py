"""Apply the non-payment settlement to the warehouse's billing tables.

A settlement is first written atomically to a ledger. Each table then commits its changes together with the
settlement number, so an interrupted run can tell exactly which tables still need updating.
"""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.fields import union_by_name
from ferrybook.plans.billing import requests
from ferrybook.plans.billing.delinquency import (
    DEFAULT_RULE,
    BillingTables,
    DelinquencyRule,
    plan_actions,
    with_default_method,
)
from ferrybook.plans.billing.waterfall import MONEY_TOTAL_TYPE, filter_posted
from ferrybook.session import run_concurrently
from ferrybook.sinks.loads import update
from ferrybook.sinks.table import Table


class UnbalancedBooksError(RuntimeError):
    """Raised when a settlement changes the net position of the billing tables."""


def apply_settlement(
    tables: BillingTables[Table], ledger: Table, rule: DelinquencyRule = DEFAULT_RULE
) -> None:
    """Resume an interrupted settlement or plan and apply a new one, then validate the net position.

    Open balances minus credit plus write-offs must be the same before and after. Settled accounts have
    no active subscription left, so a rerun changes no rows.
    """
    latest_partition = max(
        ledger.partitions(), key=lambda entry: int(entry["settlement_no"]), default=None
    )
    settlement_no = int(latest_partition["settlement_no"]) if latest_partition else 0
    if (
        latest_partition
        and min(table.progress() for table in vars(tables).values()) < settlement_no
    ):
        position_before = Decimal(latest_partition["position_before"])
    else:
        settlement_no += 1
        position_before = _net_position(tables, ledger)
        partition = {
            "settlement_no": settlement_no,
            "position_before": str(position_before),
        }
        ledger.put_partition(plan_actions(_read(tables), rule), partition)

    _post_actions(
        tables,
        ledger.read().where(F.col("settlement_no") == settlement_no),
        settlement_no,
    )
    position_after = _net_position(tables, ledger)
    if position_after != position_before:
        raise UnbalancedBooksError(
            f"Settlement {settlement_no} moved the books from {position_before} to {position_after}"
        )


def account_positions(tables: BillingTables[Table], ledger: Table) -> DataFrame:
    """Summarize each account's active subscriptions, open balance, credit, payment method status and write-offs."""
    dfs = _read(tables)
    metric_dfs = [
        dfs.subscriptions.where("status = 'Active'").select(
            "account_id", "subscription_id"
        ),
        filter_posted(dfs.invoices).select("account_id", "balance"),
        _read_write_offs(ledger).select("account_id", "amount"),
    ]
    totals = (
        union_by_name(metric_dfs)
        .groupBy("account_id")
        .agg(
            F.count("subscription_id").alias("active"),
            F.sum("balance").alias("open"),
            F.sum("amount").alias("lost"),
        )
    )
    accounts = with_default_method(dfs.accounts, dfs.payment_methods).join(
        totals, "account_id", "left"
    )
    return accounts.select(
        "account_id",
        F.zeroifnull("active").alias("active_subscriptions"),
        F.zeroifnull("open").cast(MONEY_TOTAL_TYPE).alias("open_balance"),
        F.col("credit_balance").cast(MONEY_TOTAL_TYPE),
        "method_status",
        F.zeroifnull("lost").cast(MONEY_TOTAL_TYPE).alias("written_off"),
    )


def _post_actions(
    tables: BillingTables[Table], actions: DataFrame, settlement_no: int
) -> None:
    def select_object_ids(key_col: str, *action_names: str) -> DataFrame:
        return (
            actions.where(F.col("action").isin(*action_names))
            .select(F.col("object_id").alias(key_col))
            .distinct()
        )

    def update_if_pending(
        table: Table, changes: DataFrame, assignments: Mapping[str, Column]
    ) -> None:
        if table.progress() < settlement_no:
            update(
                table, changes, changes.columns[:1], assignments, progress=settlement_no
            )

    def sum_amounts(action: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("action") == action, F.col("amount"))))

    credit_changes = actions.groupBy("account_id").agg(
        (
            sum_amounts(requests.CREDIT_INCREASE)
            - sum_amounts(requests.CREDIT_DECREASE)
        ).alias("move")
    )
    new_credit = F.zeroifnull("credit_balance") + F.col("change.move")
    closed_ids = select_object_ids("payment_method_id", requests.CLOSE_PAYMENT_METHOD)
    cancelled_ids = select_object_ids("subscription_id", requests.CANCEL)
    settled_ids = select_object_ids(
        "invoice_id",
        requests.CREDIT_INCREASE,
        requests.CREDIT_DECREASE,
        requests.WRITE_OFF,
    )
    run_concurrently(
        actions.sparkSession,
        partial(
            update_if_pending,
            tables.accounts,
            credit_changes,
            {"credit_balance": new_credit},
        ),
        partial(
            update_if_pending,
            tables.payment_methods,
            closed_ids,
            {"status": F.lit("Closed")},
        ),
        partial(
            update_if_pending,
            tables.subscriptions,
            cancelled_ids,
            {"status": F.lit("Cancelled")},
        ),
        partial(update_if_pending, tables.invoices, settled_ids, {"balance": F.lit(0)}),
    )


def _net_position(tables: BillingTables[Table], ledger: Table) -> Decimal:
    amounts = [
        filter_posted(tables.invoices.read()).selectExpr("balance AS amount"),
        tables.accounts.read().selectExpr("-credit_balance AS amount"),
    ]
    if ledger.exists():
        amounts.append(_read_write_offs(ledger).select("amount"))
    return union_by_name(amounts).agg(F.zeroifnull(F.sum("amount"))).first()[0]


def _read_write_offs(ledger: Table) -> DataFrame:
    return ledger.read().where(F.col("action") == requests.WRITE_OFF)


def _read(tables: BillingTables[Table]) -> BillingTables[DataFrame]:
    return BillingTables(*[table.read() for table in vars(tables).values()])
