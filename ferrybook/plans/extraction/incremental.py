"""Incremental extract-and-load jobs that process only new runs on each call.

Pages land in ``<target>_pages``. Each run is then recorded in ``<target>_runs`` as ``loaded``, ``empty`` or ``broken``,
partitioned by call number. These entries are only committed once the target's progress reaches that number, so an
interrupted call is always safe to retry. A broken run loads nothing and is never retried, because a later retry could
overwrite newer records; submit a new run instead.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field, item_count, items, soap_fault
from ferrybook.functions.text import PASSTHROUGH, TextProfile
from ferrybook.operators.joins import broadcast_if_small, exclude_keys, keep_keys
from ferrybook.plans.billing.sync import sync_billing_object
from ferrybook.plans.prospects.sync import sync_resource_table
from ferrybook.service import Transport
from ferrybook.session import materialize
from ferrybook.sinks.loads import Target
from ferrybook.sources.endpoints import soap_query
from ferrybook.sources.fetching import fetch_cursor_pages
from ferrybook.sources.pages import Endpoint
from ferrybook.sources.paging import (
    JSON_LOCATOR_PAGINATION,
    OFFSET_PAGINATION,
    XML_LOCATOR_PAGINATION,
    PaginationStrategy,
)

LOADED = "loaded"
EMPTY = "empty"
BROKEN = "broken"


def fetch_and_sync_resource(
    resource: str,
    runs: DataFrame,
    transport: Transport,
    target: Target,
    key: str,
    fields: Sequence[str],
    links: Sequence[str] = (),
    profile: TextProfile = PASSTHROUGH,
    page_size: int = 100,
) -> DataFrame:
    """Page through a JSON:API resource for each new run, upsert with ``sync_resource_table``, and return the target.

    ``runs`` has one row per ``run_id``. All its columns are sent with the run's requests, so each run can specify its
    own filter or sort. If the target has a ``call_no`` column, it is set to the call number.
    """
    call_no = _next_call_number(target)
    endpoint = Endpoint(resource, "data")
    pages = _fetch_new_runs(
        runs, endpoint, OFFSET_PAGINATION, transport, target, {"page[limit]": page_size}
    )
    pages_to_load = _record_run_outcomes(
        pages,
        endpoint,
        target,
        call_no,
        may_end=F.lit(True),
        is_placeholder=F.lit(False),
    )
    return sync_resource_table(
        pages_to_load, resource, target, key, fields, profile, links, progress=call_no
    )


def fetch_and_sync_billing(
    query: str,
    runs: DataFrame,
    transport: Transport,
    target: Target,
    key: str,
    fields: Sequence[str],
    profile: TextProfile = PASSTHROUGH,
    path: str = "query",
    rest: bool = False,
) -> DataFrame:
    """Follow a query's locators for each new run, upsert with ``sync_billing_object``, and return the target.

    Responses are SOAP, or JSON if ``rest`` is set. A run is marked ``broken`` if it hits a fault or ends without a page
    flagged ``done``. See ``fetch_and_sync_resource`` for the format of ``runs``.
    """
    call_no = _next_call_number(target)
    pagination = JSON_LOCATOR_PAGINATION if rest else XML_LOCATOR_PAGINATION
    endpoint = Endpoint(path, "records") if rest else soap_query(path, tuple(fields))
    pages = _fetch_new_runs(
        runs, endpoint, pagination, transport, target, {"queryString": query}
    )
    is_done = field("document", "done", "boolean")
    is_missing_id = (
        F.coalesce(field(F.get(items("document", "records"), 0), "Id"), F.lit("")) == ""
    )
    pages_to_load = _record_run_outcomes(
        pages, endpoint, target, call_no, may_end=is_done, is_placeholder=is_missing_id
    )
    return sync_billing_object(
        pages_to_load, endpoint, target, key, fields, profile, progress=call_no
    )


def get_finished_runs(target: Target) -> DataFrame:
    """Return the runs processed by committed calls, with their ``status``, ``reason``, ``records`` and ``call_no``."""
    return target.sibling("runs").read().where(F.col("call_no") <= target.progress())


def _next_call_number(target: Target) -> int:
    return max(target.progress(), 0) + 1


def _fetch_new_runs(
    runs: DataFrame,
    endpoint: Endpoint,
    pagination: PaginationStrategy,
    transport: Transport,
    target: Target,
    params: Mapping[str, Any],
) -> DataFrame:
    if target.sibling("runs").exists():
        runs = exclude_keys(runs, get_finished_runs(target), ["run_id"])
    scans = materialize(runs.distinct().withColumn("endpoint", F.lit(endpoint.name)))
    landed_pages = fetch_cursor_pages(
        scans, pagination, transport, target.sibling("pages"), params
    )
    # A literal lower bound on run_id lets the scan skip files written by earlier calls.
    recent_pages = landed_pages.where(
        F.col("run_id") >= F.lit(scans.agg(F.min("run_id")).first()[0])
    )
    return keep_keys(
        recent_pages, broadcast_if_small(scans.select("run_id"))[0], ["run_id"]
    )


def _record_run_outcomes(
    pages: DataFrame,
    endpoint: Endpoint,
    target: Target,
    call_no: int,
    may_end: Column,
    is_placeholder: Column,
) -> DataFrame:
    """Record each run's status, and return the successful pages of the runs to load.

    ``may_end`` checks whether a ``document`` is a valid final page. ``is_placeholder`` checks whether its first record
    is a placeholder for an empty result.
    """
    http_error = F.concat(F.lit("no_answer: HTTP "), "http_status")
    error_message = F.coalesce(
        F.concat(F.lit("soap_fault: "), soap_fault(F.col("body"))), http_error
    )
    failure_reason = F.when(~F.col("answered"), error_message).when(
        ~may_end.eqNullSafe(True), "not_done"
    )
    record_count = item_count("document", endpoint.records_path)
    totals = (
        endpoint.documents(pages)
        .groupBy("run_id")
        .agg(
            F.max_by(failure_reason, F.struct("page_no", "answered", "page_id")).alias(
                "reason"
            ),
            F.sum(record_count).alias("records"),
            F.count_if((record_count == 1) & is_placeholder).alias("placeholders"),
        )
    )
    is_empty = F.expr("records <= 1 AND records = placeholders")
    status = (
        F.when(F.isnotnull("reason"), BROKEN).when(is_empty, EMPTY).otherwise(LOADED)
    )
    runs_table = target.sibling("runs")
    runs_table.put_partition(
        totals.select("run_id", status.alias("status"), "reason", "records"),
        {"call_no": call_no},
    )
    runs_to_load = (
        runs_table.read()
        .where((F.col("call_no") == call_no) & (F.col("status") == LOADED))
        .select("run_id")
    )
    successful_pages = pages.where("answered").withColumn("call_no", F.lit(call_no))
    return keep_keys(successful_pages, broadcast_if_small(runs_to_load)[0], ["run_id"])
