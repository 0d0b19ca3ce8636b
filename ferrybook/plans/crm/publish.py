"""Upsert a DataFrame or stored query result to a CRM object by external ID."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.payloads import crm_fields, json_object, keep_null
from ferrybook.functions.text import encode_path_segment
from ferrybook.operators.ordering import assign_batches
from ferrybook.service import Request, Response, Transport, send_request
from ferrybook.sinks.delivery import (
    BATCH,
    SINGLE,
    judge_status,
    send_batches,
    send_each,
)
from ferrybook.sinks.outcomes import (
    FAILED,
    OK,
    Outcome,
    OutcomeLog,
    idempotency_key,
    log_outcome_counts,
)
from ferrybook.sources.stored_sql import RowSource, resolve_row_source

BULK_BATCH_SIZE = 5_000

_BATCH_COLUMNS = ("batch_no", "slot")


@dataclass(frozen=True)
class CrmObject:
    """A target CRM object, with the ``protected`` fields and ``lookups`` that ``crm_fields`` uses to encode rows."""

    name: str
    id_field: str
    protected: Collection[str] = ()
    lookups: Mapping[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"sobjects/{self.name}/{self.id_field}"


def publish_records(
    source: RowSource,
    target: CrmObject,
    keys: Sequence[str],
    send: Transport,
    log: OutcomeLog,
) -> DataFrame:
    """Upsert each row individually, with its external ID in the URL path, and return the stored outcomes.

    ``keys`` identify rows in the outcomes and are excluded from the payload.
    """
    df = resolve_row_source(source, log.table.spark)
    outcomes = send_each(
        _build_single_requests(df, target, keys, log.run_id),
        keys,
        send,
        log,
        _classify_single_response,
    )
    log_outcome_counts(outcomes, target.name)
    return outcomes


def publish_bulk(
    source: RowSource,
    target: CrmObject,
    keys: Sequence[str],
    send: Transport,
    log: OutcomeLog,
    batch_size: int = BULK_BATCH_SIZE,
) -> DataFrame:
    """Upsert rows in batches ordered by ``keys``, falling back to single-record requests when a batch fails.

    A batch fails if the response status or body reports an error, or if the result count differs from the record
    count. Records rejected within an accepted batch are not retried.
    """
    df = resolve_row_source(source, log.table.spark)
    id_body = json_object({target.id_field.lower(): keep_null(F.col(target.id_field))})
    batched_df = assign_batches(df, keys, batch_size)
    requests = _build_single_requests(
        batched_df, target, keys, log.run_id, *_BATCH_COLUMNS, id_body.alias("id_body")
    )
    columns = ["id_body", "path", "body", "idempotency_key"]
    outcomes = send_batches(
        requests, keys, batch_size, columns, partial(_send_bulk, send, target.path), log
    )
    log_outcome_counts(outcomes, target.name)
    return outcomes


def last_sent_field_names() -> Column:
    """Return the field names in the last payload sent for each ``publish_bulk`` outcome row."""
    body_keys = F.json_object_keys("body")
    return F.when(F.col("route") == SINGLE, body_keys).otherwise(
        F.concat(F.json_object_keys("id_body"), body_keys)
    )


def _build_single_requests(
    df: DataFrame,
    target: CrmObject,
    keys: Sequence[str],
    run_id: str,
    *extra_columns: Column | str,
) -> DataFrame:
    excluded_columns = {
        name.lower() for name in (*keys, *_BATCH_COLUMNS, target.id_field)
    }
    payload_fields = [
        column for column in df.schema if column.name.lower() not in excluded_columns
    ]
    external_id = F.coalesce(
        encode_path_segment(F.col(target.id_field).cast("string")), F.lit("")
    )
    requests = df.select(
        *keys,
        F.lit("PATCH").alias("method"),
        F.concat(F.lit(f"{target.path}/"), external_id).alias("path"),
        json_object(crm_fields(payload_fields, target.protected, target.lookups)).alias(
            "body"
        ),
        *extra_columns,
    )
    return requests.withColumn(
        "idempotency_key", idempotency_key(F.lit(run_id), *keys, "path", "body")
    )


def _merge_json_objects(first: str, second: str) -> str:
    """Merge two serialized JSON objects. The first must not be empty."""
    return first if second == "{}" else f"{first[:-1]},{second[1:]}"


def _send_bulk(send: Transport, path: str, records: list[tuple]) -> list[Outcome]:
    bodies = ",".join(
        _merge_json_objects(id_body, body) for id_body, _, body, _ in records
    )
    response = send_request(send, Request("POST", path, f"[{bodies}]"))
    results = response.json(object)
    if (
        not response.ok
        or _is_rejected(results)
        or (isinstance(results, list) and len(results) != len(records))
    ):
        retries = (
            Request("PATCH", record_path, body, idempotency_key=key)
            for _, record_path, body, key in records
        )
        return [
            _classify_single_response(send_request(send, request))
            for request in retries
        ]
    if not isinstance(results, list):
        return [Outcome(BATCH, OK)] * len(records)
    return [_result_to_outcome(BATCH, result) for result in results]


def _classify_single_response(response: Response) -> Outcome:
    return (
        _result_to_outcome(SINGLE, response.json())
        if response.ok and response.body
        else judge_status(response)
    )


def _result_to_outcome(route: str, result: object) -> Outcome:
    return (
        Outcome(route, FAILED, str(result.get("errors")))
        if _is_rejected(result)
        else Outcome(route, OK)
    )


def _is_rejected(result: object) -> bool:
    return isinstance(result, dict) and result.get("success") is False
