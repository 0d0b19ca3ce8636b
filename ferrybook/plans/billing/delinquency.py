"""Find subscriptions to cancel for non-payment and plan the settlement of their accounts."""

from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.times import parse_date
from ferrybook.operators.fields import union_by_name
from ferrybook.operators.joins import attach, keep_keys
from ferrybook.operators.running import OrderedGroups, preceding_sum
from ferrybook.plans.billing import requests
from ferrybook.plans.billing.waterfall import open_invoices, allocate_credit
from ferrybook.session import materialize
from ferrybook.sinks.table import Table

T = TypeVar("T", DataFrame, Table)

# The standard names of the tables in `BillingTables`.
BILLING_TABLE_NAMES = (
    "billing_accounts",
    "payment_methods",
    "subscriptions",
    "invoices",
)

# Optional tie-breaker column: an invoice with it set sorts after others with the same number and id.
NEWLY_BOOKED = "newly_booked"

# Phases that define the sort order of an account's entries.
_OPENING, _CANCELLING, _SETTLING, _CLOSING = range(4)


@dataclass(frozen=True)
class BillingTables(Generic[T]):
    """The four billing tables, either as DataFrames or as stored tables."""

    accounts: T
    payment_methods: T
    subscriptions: T
    invoices: T


@dataclass(frozen=True)
class DelinquencyRule:
    """Criteria for cancellation: accounts of ``customer_type`` with at least ``min_failures`` failed payments."""

    min_failures: int = 4
    customer_type: str = "SMB"

    def is_failing(self) -> Column:
        return F.col("consecutive_failures") >= self.min_failures


DEFAULT_RULE = DelinquencyRule()


def with_default_method(accounts: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """Add the id, ``method_status``, failure count and last transaction of each account's default payment method."""
    methods = payment_methods.selectExpr(
        "payment_method_id",
        "status AS method_status",
        "consecutive_failures",
        "last_transaction_at",
    )
    return accounts.join(
        methods,
        F.col("default_payment_method_id") == F.col("payment_method_id"),
        "left",
    )


def cancellation_date(last_transaction_at: Column, contract_start: Column) -> Column:
    """Return the later of the last failed payment date (without time zone conversion) and the contract start."""
    return F.greatest(
        parse_date(F.substring(last_transaction_at, 1, 10)), contract_start
    )


def find_delinquent_accounts(
    tables: BillingTables[DataFrame], rule: DelinquencyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the accounts that match the rule and still have an active subscription."""
    return keep_keys(
        _find_failing_accounts(tables, rule),
        _filter_active(tables.subscriptions),
        ["account_id"],
    )


def find_delinquent_subscriptions(
    tables: BillingTables[DataFrame], rule: DelinquencyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the active subscriptions to cancel, with their account's payment method and the ``effective_date``."""
    effective_date = cancellation_date(
        F.col("last_transaction_at"), F.col("contract_effective_date")
    )
    subscriptions = _filter_active(tables.subscriptions).select(
        "subscription_id", "account_id", "contract_effective_date"
    )
    return subscriptions.join(
        _find_failing_accounts(tables, rule), "account_id"
    ).withColumn("effective_date", effective_date)


def plan_actions(
    tables: BillingTables[DataFrame], rule: DelinquencyRule = DEFAULT_RULE
) -> DataFrame:
    """Plan all actions for the delinquent accounts, in the order defined by ``build_settlement_steps``."""
    cancellations = materialize(find_delinquent_subscriptions(tables, rule))
    accounts = cancellations.select(
        "account_id", "credit_balance", "payment_method_id"
    ).distinct()
    return build_settlement_steps(cancellations, accounts, tables.invoices)


def store_plan(
    tables: BillingTables[DataFrame],
    plan_table: Table,
    rule: DelinquencyRule = DEFAULT_RULE,
) -> DataFrame:
    """Overwrite ``plan_table`` with the actions and their requests, so they can be approved before execution."""
    return plan_table.replace(requests.with_requests(plan_actions(tables, rule))).read()


def build_settlement_steps(
    cancellations: DataFrame, accounts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Build each account's steps: cancel, settle open invoices in number order, then close the payment method.

    ``step`` starts at 1 for each account.
    ``accounts`` has one row per account to settle, with its ``credit_balance`` and ``payment_method_id``.
    """
    tiebreaker_cols = [NEWLY_BOOKED] if NEWLY_BOOKED in invoices.columns else []
    phase_dfs = [
        accounts.selectExpr(
            "account_id", f"{_OPENING} AS phase", "credit_balance AS opening_credit"
        ),
        cancellations.selectExpr(
            "account_id",
            f"{_CANCELLING} AS phase",
            "subscription_id AS object_id",
            "effective_date",
        ),
        attach(
            open_invoices(invoices), accounts, ["account_id"], "left_semi"
        ).selectExpr(
            "account_id",
            f"{_SETTLING} AS phase",
            "invoice_id AS object_id",
            "invoice_number",
            "balance",
            *tiebreaker_cols,
        ),
        accounts.selectExpr(
            "account_id", f"{_CLOSING} AS phase", "payment_method_id AS object_id"
        ),
    ]
    entries = materialize(union_by_name(phase_dfs))
    numbered = (
        allocate_credit(
            OrderedGroups.of(
                entries,
                ["account_id"],
                ["phase", "invoice_number", "object_id", *tiebreaker_cols],
            )
        )
        .with_columns(actions=_build_entry_actions())
        .with_running(earlier_steps=preceding_sum(F.array_size("actions")))
    )
    return numbered.rows.select(
        "*", F.posexplode("actions").alias("place", "planned")
    ).selectExpr(
        "account_id",
        "earlier_steps + place + 1 AS step",
        "planned.action",
        "object_id",
        "planned.amount",
        "effective_date",
    )


def _build_entry_actions() -> Column:
    def build_action(name: str, condition: Column, amount: Column) -> Column:
        return F.when(
            condition, F.struct(F.lit(name).alias("action"), amount.alias("amount"))
        )

    amounts_by_action = {
        requests.CREDIT_INCREASE: F.col("increase"),
        requests.CREDIT_DECREASE: F.col("decrease"),
        requests.WRITE_OFF: F.col("write_off"),
    }
    return F.array_compact(
        F.array(
            build_action(requests.CANCEL, F.col("phase") == _CANCELLING, F.lit(None)),
            *[
                build_action(name, amount > 0, amount)
                for name, amount in amounts_by_action.items()
            ],
            build_action(
                requests.CLOSE_PAYMENT_METHOD, F.col("phase") == _CLOSING, F.lit(None)
            ),
        )
    )


def _find_failing_accounts(
    tables: BillingTables[DataFrame], rule: DelinquencyRule
) -> DataFrame:
    return (
        with_default_method(tables.accounts, tables.payment_methods)
        .where((F.col("customer_type") == rule.customer_type) & rule.is_failing())
        .select(
            "account_id", "credit_balance", "payment_method_id", "last_transaction_at"
        )
    )


def _filter_active(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.where(F.col("status") == "Active")
