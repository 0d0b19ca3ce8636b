"""Allocate an account's credit balance across its open invoices.

Invoices are processed in order: a negative invoice adds credit, and a positive one consumes any available
positive credit, with the remainder written off. This recurrence has a closed form (Lindley, "The theory of
queues with a single server", 1952): the cumulative write-off at each invoice is the running maximum of the
*shortfall*, defined as cumulative charges minus cumulative available credit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.running import OrderedGroups, preceding_max, preceding_sum

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def filter_posted(invoices: DataFrame) -> DataFrame:
    return invoices.where(F.col("status") == "Posted")


def open_invoices(invoices: DataFrame) -> DataFrame:
    """Return posted invoices with a non-zero balance."""
    return filter_posted(invoices).where(F.col("balance") != 0)


def allocate_credit(entries: OrderedGroups) -> OrderedGroups:
    """Add ``increase``, ``decrease``, ``write_off`` and ``credit_after`` to each account's ordered entries.

    An entry has an invoice's ``balance``, the account's ``opening_credit``, or neither. Passing the opening
    credit as the first entry avoids joining every invoice to its account.
    """
    return (
        entries.with_columns(
            charge=F.expr("greatest(balance, 0)"),
            increase=F.expr("greatest(-balance, 0)"),
        )
        .with_columns(funding=F.expr("coalesce(opening_credit, increase)"))
        .with_running(
            charged=preceding_sum(F.col("charge")),
            funded=preceding_sum(F.col("funding")),
        )
        .with_columns(
            charged=F.expr("charged + charge"), funded=F.expr("funded + funding")
        )
        .with_columns(shortfall=F.expr("charged - greatest(funded, 0)"))
        .with_running(worst_shortfall=preceding_max(F.col("shortfall")))
        .with_columns(written_off=F.expr("greatest(shortfall, worst_shortfall, 0)"))
        .with_columns(
            write_off=F.expr("written_off - greatest(worst_shortfall, 0)").cast(
                MONEY_TYPE
            )
        )
        .with_columns(
            decrease=F.expr("charge - write_off").cast(MONEY_TYPE),
            credit_after=F.expr("funded - charged + written_off").cast(
                MONEY_TOTAL_TYPE
            ),
        )
    )


def preview_waterfall(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each open invoice's settlement and the credit before and after it, allocating in invoice number order."""
    entries = (
        open_invoices(invoices)
        .select("account_id", "invoice_number", "invoice_id", "balance")
        .unionByName(
            accounts.selectExpr("account_id", "credit_balance AS opening_credit"),
            allowMissingColumns=True,
        )
    )
    allocations = allocate_credit(
        OrderedGroups.of(entries, ["account_id"], ["invoice_number", "invoice_id"])
    )
    return allocations.rows.dropna(subset="balance").select(
        "invoice_id",
        "account_id",
        "balance",
        F.expr("credit_after + decrease - increase")
        .cast(MONEY_TOTAL_TYPE)
        .alias("credit_before"),
        "increase",
        "decrease",
        "write_off",
        "credit_after",
    )
