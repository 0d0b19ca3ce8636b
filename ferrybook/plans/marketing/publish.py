"""Upsert contacts to the marketing service by email and delete them by ID."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.payloads import contact_body
from ferrybook.operators.ordering import assign_batches
from ferrybook.service import Request, Response, Transport, send_request
from ferrybook.session import materialize
from ferrybook.sinks.delivery import BATCH, SINGLE, send_batches, send_each
from ferrybook.sinks.outcomes import (
    DELETED,
    FAILED,
    OK,
    Outcome,
    OutcomeLog,
    idempotency_key,
    log_outcome_counts,
)
from ferrybook.sources.stored_sql import StoredQuery

BATCH_SIZE = 100
RETRY, REJECTED = "retry", "rejected"
REFUSED, ERROR = "refused", "error"

# HTTP status codes for an accepted batch, an accepted single contact, and a response listing invalid emails.
BATCH_ACCEPTED = 202
CONTACT_ACCEPTED = 200
BAD_REQUEST = 400

_INVALID_EMAIL = Outcome(REJECTED, FAILED, "The service lists the email as invalid")


def publish_query(
    query: StoredQuery, keys: Sequence[str], send: Transport, outcome_log: OutcomeLog
) -> DataFrame:
    """Upsert a stored query's rows in consecutive batches, log the outcome counts and return the outcomes."""
    outcomes = upsert_contacts(
        query.run(outcome_log.table.spark), keys, send, outcome_log
    )
    log_outcome_counts(outcomes, "contacts")
    return outcomes


def upsert_contacts(
    df: DataFrame,
    keys: Sequence[str],
    send: Transport,
    outcome_log: OutcomeLog,
    batch_size: int = BATCH_SIZE,
    consecutive: bool = True,
) -> DataFrame:
    """Upsert each row by ``email``, sending all other columns except ``keys`` as contact properties.

    If the service reports invalid emails, those contacts are dropped and the batch is retried once. A batch that is
    still not accepted falls back to one request per contact. With ``consecutive``, batches are ordered by ``keys``.
    """
    properties = [column for column in df.schema if column.name not in (*keys, "email")]
    if consecutive:
        df = assign_batches(df, keys, batch_size)
    passthrough_columns = df.drop(*[column.name for column in properties]).columns
    contacts = df.select(
        *passthrough_columns, contact_body(F.col("email"), properties).alias("body")
    )
    request_key = idempotency_key(F.lit(outcome_log.run_id), *keys, "body")
    columns = ["email", "body", "idempotency_key"]
    return send_batches(
        contacts,
        keys,
        batch_size,
        columns,
        partial(_send_contacts, send),
        outcome_log,
        request_key,
    )


def delete_contacts(
    contacts: DataFrame, send: Transport, outcome_log: OutcomeLog
) -> DataFrame:
    """Send one DELETE request per ``vid``, with the source row in the body as the reason for deletion."""
    requests = materialize(contacts).select(
        "*",
        F.lit("DELETE").alias("method"),
        F.concat(F.lit("contact/vid/"), "vid").alias("path"),
        F.to_json(F.struct("*")).alias("body"),
        idempotency_key(F.lit(outcome_log.run_id), "vid").alias("idempotency_key"),
    )
    return send_each(requests, ["vid"], send, outcome_log, _classify_delete_response)


def _send_contacts(send: Transport, contacts: list[tuple]) -> list[Outcome]:
    def post_batch(batch: list[tuple]) -> Response:
        return send_request(
            send,
            Request(
                "POST", "contact/batch/", f"[{','.join(body for _, body, _ in batch)}]"
            ),
        )

    route, response = BATCH, post_batch(contacts)
    invalid_emails = (
        response.json().get("invalidEmails") or []
        if response.status == BAD_REQUEST
        else []
    )
    remaining_contacts = [
        contact for contact in contacts if contact[0] not in invalid_emails
    ]
    if invalid_emails and remaining_contacts:
        route, response = RETRY, post_batch(remaining_contacts)

    def resolve_outcome(email: str | None, body: str, key: str) -> Outcome:
        if email in invalid_emails:
            return _INVALID_EMAIL
        return (
            Outcome(route, OK)
            if response.status == BATCH_ACCEPTED
            else _send_single_contact(send, email, body, key)
        )

    return [resolve_outcome(*contact) for contact in contacts]


def _send_single_contact(
    send: Transport, email: str | None, body: str, key: str
) -> Outcome:
    path = f"contact/createOrUpdate/email/{quote(email or '', safe='@')}"
    response = send_request(send, Request("POST", path, body, idempotency_key=key))
    return (
        Outcome(SINGLE, OK)
        if response.status == CONTACT_ACCEPTED
        else Outcome(SINGLE, FAILED, response.describe())
    )


def _classify_delete_response(response: Response) -> Outcome:
    payload = response.json()
    if payload.get("deleted"):
        return Outcome(SINGLE, DELETED)
    return Outcome(SINGLE, REFUSED if payload else ERROR, response.describe())
