"""Build and send the API requests for billing actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.payloads import json_object
from ferrybook.service import Response, Transport
from ferrybook.sinks.delivery import SINGLE, judge_status, send_in_order
from ferrybook.sinks.outcomes import FAILED, Outcome, OutcomeLog, idempotency_key

CANCEL = "cancel"
CREDIT_INCREASE = "credit_increase"
CREDIT_DECREASE = "credit_decrease"
WRITE_OFF = "write_off"
CLOSE_PAYMENT_METHOD = "close_payment_method"
CREATE_BILL_RUN = "create_bill_run"

# Reason and accounting codes, as configured in the billing system.
NONPAYMENT_REASON = "Cancel - Nonpayment"
STANDARD_REASON = "Standard Adjustment"
WRITE_OFF_REASON = "Write-off"
CASH_ON_ACCOUNT_CODE = "Customer Cash On Account"
BAD_DEBT_CODE = "Financing Expenses:Bad Debt Expense"


def build_request(method: str, path: Column | str, **fields: Column) -> Column:
    """Build a struct of ``method``, ``path`` and a JSON ``body`` that omits null fields."""
    return F.struct(
        F.lit(method).alias("method"),
        F.lit(path).alias("path"),
        json_object(fields).alias("body"),
    )


def build_credit_adjustment(
    invoice_id: Column, amount: Column, direction: str, reason: str
) -> Column:
    """Build a request to transfer an amount between an invoice and its account's credit balance.

    ``direction`` specifies whether the credit balance increases or decreases.
    """
    return build_request(
        "POST",
        "object/credit-balance-adjustment",
        SourceTransactionId=invoice_id.cast("string"),
        Amount=amount,
        Type=F.lit(direction),
        ReasonCode=F.lit(reason),
        AccountingCode=F.lit(CASH_ON_ACCOUNT_CODE),
    )


def with_requests(actions: DataFrame) -> DataFrame:
    """Add the ``method``, ``path``, ``body`` and ``idempotency_key`` of each non-payment action.

    The key is derived from the action's content rather than its step number, so it is stable across replanning.
    """
    object_id = F.col("object_id")
    amount = F.col("amount")
    requests = {
        CANCEL: build_request(
            "PUT",
            F.format_string("subscriptions/%s/cancel", object_id),
            cancellationPolicy=F.lit("SpecificDate"),
            cancellationEffectiveDate=F.col("effective_date").cast("string"),
            invoiceCollect=F.lit(True),
        ),
        CREDIT_INCREASE: build_credit_adjustment(
            object_id, amount, "Increase", NONPAYMENT_REASON
        ),
        CREDIT_DECREASE: build_credit_adjustment(
            object_id, amount, "Decrease", NONPAYMENT_REASON
        ),
        WRITE_OFF: build_request(
            "POST",
            "object/invoice-adjustment",
            InvoiceId=object_id.cast("string"),
            Amount=amount,
            Type=F.lit("Credit"),
            ReasonCode=F.lit(WRITE_OFF_REASON),
            AccountingCode=F.lit(BAD_DEBT_CODE),
        ),
        CLOSE_PAYMENT_METHOD: build_request(
            "PUT",
            F.format_string("object/payment-method/%s", object_id),
            PaymentMethodStatus=F.lit("Closed"),
        ),
    }
    action_request = F.coalesce(
        *[
            F.when(F.col("action") == action, request)
            for action, request in requests.items()
        ]
    )
    key = idempotency_key(
        "account_id", "action", "object_id", "amount", "effective_date"
    )
    return actions.select(
        "*", F.inline(F.array(action_request)), key.alias("idempotency_key")
    )


def judge_billing_response(response: Response) -> Outcome:
    """Classify a response. The billing system can also report failure with HTTP 200 and a false success flag."""
    body = response.json()
    if body.get("success", body.get("Success")) is False:
        return Outcome(SINGLE, FAILED, response.describe())
    return judge_status(response)


def send_actions(
    requests: DataFrame, transport: Transport, log: OutcomeLog
) -> DataFrame:
    """Send stored actions in step order per account. If one is rejected, skip that account's remaining steps."""
    return send_in_order(
        requests, "account_id", "step", transport, log, judge_billing_response
    )
