"""Stateless stub transports that apply each service's validation rules.

Use one as a delivery's transport to see which rows would be rejected and which batches would
fall back to single-record requests, without calling the service.
"""

import json
import re
from collections import Counter
from decimal import Decimal
from typing import Any

from ferrybook.service import Request, Response

MAX_ADJUSTMENT = Decimal("500.00")
MAX_LENGTHS = {"full_name": 80, "memo": 1000}
MAX_RECIPIENTS = 5
VALID_EMAIL = re.compile(r"[^ @]+@[^ @]+")


def billing_system(request: Request) -> Response:
    """Reject cancellations without an effective date and adjustments above the approval threshold."""
    body = json.loads(request.body, parse_float=Decimal)
    if request.path.endswith("/cancel") and "cancellationEffectiveDate" not in body:
        return Response(400, "A cancellation needs an effective date")
    if body.get("Amount", 0) > MAX_ADJUSTMENT:
        return Response(403, f"Adjustments above {MAX_ADJUSTMENT} need approval")
    return Response(200, '{"success": true}')


def crm(request: Request) -> Response:
    """Reject single-record upserts without an external ID and validate field lengths."""
    return (
        Response(404, "The external id is missing")
        if request.path.endswith("/")
        else crm_field_lengths(request)
    )


def crm_field_lengths(request: Request) -> Response:
    """Raise ``ValueError`` if any field in the request exceeds its maximum length."""
    body = json.loads(request.body)
    for record in body if isinstance(body, list) else [body]:
        for name, limit in MAX_LENGTHS.items():
            if len(record.get(name) or "") > limit:
                raise ValueError(f"{name} is longer than {limit} characters")
    return Response(200)


def crm_unique_contacts(request: Request) -> Response:
    """Accept every batch, but reject contacts whose external ID is missing or duplicated within the batch."""
    external_ids = [record["external_id__c"] for record in json.loads(request.body)]
    counts = Counter(external_ids)
    errors = (
        ["MISSING_ID"] if not id_ else ["DUPLICATE_ID"] if counts[id_] > 1 else []
        for id_ in external_ids
    )
    return Response(
        200, json.dumps([{"success": not codes, "errors": codes} for codes in errors])
    )


def marketing_service(request: Request) -> Response:
    """Return a 400 listing any invalid emails, or a 500 if a name exceeds the maximum length."""
    body = json.loads(request.body)
    contacts = body if isinstance(body, list) else [body]
    invalid_emails = [
        contact["email"]
        for contact in contacts
        if not VALID_EMAIL.fullmatch(contact["email"] or "")
    ]
    if invalid_emails:
        return Response(400, json.dumps({"invalidEmails": invalid_emails}))
    if any(
        _is_overlong_name(prop)
        for contact in contacts
        for prop in contact["properties"]
    ):
        return Response(500, "full_name is too long")
    return Response(202 if isinstance(body, list) else 200)


def marketing_deletions(request: Request) -> Response:
    """Raise ``LookupError`` for a contact without an email, and report contacts on multiple lists as not deleted."""
    contact = json.loads(request.body)
    if not contact["has_email"]:
        raise LookupError("The contact has no email")
    return Response(200, json.dumps({"deleted": contact["lists"] <= 1}))


def mail_server(request: Request) -> Response:
    """Reject messages with too many recipients."""
    if len(json.loads(request.body)["recipients"]) > MAX_RECIPIENTS:
        return Response(400, f"A message may have {MAX_RECIPIENTS} recipients")
    return Response(202)


def _is_overlong_name(prop: dict[str, Any]) -> bool:
    return (
        prop["property"] == "full_name"
        and len(prop["value"] or "") > MAX_LENGTHS["full_name"]
    )
