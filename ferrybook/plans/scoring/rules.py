"""Rule-based scorers that implement the scoring service interface, for use when no service is deployed."""

import math
from collections.abc import Iterator, Mapping
from typing import Any

Payload = Mapping[str, list[list[Any]]]

BALANCE_SHARE_RESULT_SCHEMA = "invoice_id bigint, account_id bigint, slot int, first_invoice_id bigint, share double"
ENGAGEMENT_RESULT_SCHEMA = "contact_id bigint, model string, score double"
LEAD_RESULT_SCHEMA = "contact_id bigint, score bigint"
UNPAID_SHARE_RESULT_SCHEMA = (
    "account_id bigint, run_no int, invoices bigint, unpaid bigint, score double"
)


def balance_shares(payload: Payload) -> Iterator[dict[str, Any]]:
    """Yield each positive balance's share of the batch's total positive balance, and its position in the batch."""
    rows = payload["input"]
    total_outstanding = float(sum(balance for _, _, balance in rows if balance > 0))
    for position, (invoice_id, account_id, balance) in enumerate(rows, start=1):
        if balance > 0:
            batch_fields = {"slot": position, "first_invoice_id": rows[0][0]}
            yield {
                "invoice_id": invoice_id,
                "account_id": account_id,
                **batch_fields,
                "share": float(balance) / total_outstanding,
            }


def engagement(payload: Payload) -> Iterator[dict[str, Any]]:
    """Yield an ``activity`` and a ``reply`` score per contact, skipping any score with missing inputs."""
    for contact_id, logins, messages_sent, reply_ratio in payload["input"]:
        if logins is not None and messages_sent is not None:
            yield {
                "contact_id": contact_id,
                "model": "activity",
                "score": logins + 0.5 * messages_sent,
            }
        if reply_ratio is not None and not math.isnan(reply_ratio):
            yield {
                "contact_id": contact_id,
                "model": "reply",
                "score": 100 * reply_ratio,
            }


def lead_points(payload: Payload) -> Iterator[dict[str, Any]]:
    """Yield lead scores: one point per registration, one per list membership and three per webinar attended."""
    for contact_id, registration_count, attendance_count, list_count in payload[
        "input"
    ]:
        yield {
            "contact_id": contact_id,
            "score": registration_count + 3 * attendance_count + list_count,
        }


def unpaid_share(payload: Payload) -> Iterator[dict[str, Any]]:
    """Yield the fraction of each account's invoices that are unpaid."""
    for account_id, run_no, invoice_count, unpaid_count in payload["input"]:
        counts = {
            "account_id": account_id,
            "run_no": run_no,
            "invoices": invoice_count,
            "unpaid": unpaid_count,
        }
        yield {**counts, "score": unpaid_count / invoice_count}
