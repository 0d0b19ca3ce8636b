"""Queries that run the extraction jobs on a directory of the standard tables by replaying its landed responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.documents import field
from ferrybook.functions.text import QUOTE, STRICT, STRICT_300
from ferrybook.functions.times import time_literal
from ferrybook.operators.latest import last_row_per_key
from ferrybook.plans.billing import queries as billing
from ferrybook.plans.extraction import hierarchies, incremental, scans, webinar_loads
from ferrybook.plans.extraction.audit import audit_loads
from ferrybook.plans.marketing.lists import EMAIL_PATH
from ferrybook.plans.prospects import queries as prospects
from ferrybook.plans.webinars import queries as webinars
from ferrybook.service import Transport
from ferrybook.sinks.table import Table
from ferrybook.sources import endpoints, paging
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.pages import (
    Endpoint,
    lookup_by_endpoint,
    filter_pages_by_endpoint,
)
from ferrybook.sources.replay import build_replay_transport
from ferrybook.warehouse import Warehouse

NUMBERED_ENDPOINTS = (
    endpoints.HOST_WEBINARS,
    endpoints.HOST_REGISTRANTS,
    endpoints.HOST_PARTICIPANTS,
)
LOCATOR_ENDPOINTS = (
    endpoints.INVOICE_QUERY,
    endpoints.SUBSCRIPTION_SOAP,
    endpoints.CRM_QUERY,
)
WEBINAR_TREE_ENDPOINTS = (
    endpoints.WEBINARS,
    endpoints.SESSIONS,
    endpoints.REGISTRANTS,
    endpoints.ATTENDEES,
)
OFFSET_PARAMETERS = {
    "run_id": "run_id",
    "page_token": paging.OFFSET_PAGINATION.token_parameter,
}
LOCATOR_PARAMETERS = {
    "run_id": "run_id",
    "page_token": paging.JSON_LOCATOR_PAGINATION.token_parameter,
}
BOOKING_FIELDS = (
    "profileId string, title string, startsAt timestamp_ntz, cancelled boolean"
)


def fetch_numbered_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outcome of each page-numbered scan of webinars, registrants and participants."""
    pages = filter_pages_by_endpoint(
        Dataset(spark, sf_dir)["webinar_pages"], NUMBERED_ENDPOINTS
    )
    transport, landing = _create_replay_fixtures(
        pages,
        NUMBERED_ENDPOINTS,
        _identity_mapping("run_id", "request_key", "page_number"),
    )
    return scans.scan_numbered(
        pages.select("run_id", "endpoint", "request_key").dropna(),
        NUMBERED_ENDPOINTS,
        transport,
        landing,
    )


def fetch_offset_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's prospects, numbered in offset pagination order."""
    pages = endpoints.PROSPECTS.own(Dataset(spark, sf_dir)["api_pages"])
    transport, landing = _create_replay_fixtures(
        pages, [endpoints.PROSPECTS], OFFSET_PARAMETERS
    )
    options = {
        "page_size": 100,
        "field_filter": ("updatedAt", "neginf..inf"),
        "sort": "id",
    }
    records = scans.scan_offsets(
        pages.select("run_id"), endpoints.PROSPECTS, transport, landing, **options
    )
    return records.withColumn("id", field("record", "id", "bigint")).drop("record")


def fetch_cursor_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each marketing list's members, numbered in cursor pagination order."""
    pages = endpoints.LIST_CONTACTS.own(Dataset(spark, sf_dir)["api_pages"])
    column_to_param = {
        "run_id": "run_id",
        "request_key": "list_key",
        "page_token": paging.CURSOR_PAGINATION.token_parameter,
    }
    transport, landing = _create_replay_fixtures(
        pages, [endpoints.LIST_CONTACTS], column_to_param
    )
    records = scans.scan_lists(
        pages.selectExpr("run_id", "request_key AS list_key"), transport, landing
    )
    members = records.withColumns(
        {"vid": field("record", "vid", "bigint"), "email": field("record", EMAIL_PATH)}
    )
    return members.drop("page_token", "record")


def fetch_locator_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each billing and CRM query returns as many records as its reported total."""
    pages = filter_pages_by_endpoint(
        Dataset(spark, sf_dir)["api_pages"], LOCATOR_ENDPOINTS
    )
    transport, landing = _create_replay_fixtures(
        pages, LOCATOR_ENDPOINTS, LOCATOR_PARAMETERS
    )
    return scans.scan_locators(
        pages.select("run_id", "endpoint"), LOCATOR_ENDPOINTS, transport, landing
    )


def fetch_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the booking for each contact that has a booking key."""
    dataset = Dataset(spark, sf_dir)
    pages = endpoints.BOOKING.own(dataset["api_pages"])
    transport, landing = _create_replay_fixtures(
        pages, [endpoints.BOOKING], {"request_key": "booking_key"}
    )
    contacts = dataset["contacts"].select("contact_id", "booking_key")
    enriched_contacts = scans.enrich_with_documents(
        contacts, "booking_key", endpoints.BOOKING, BOOKING_FIELDS, transport, landing
    )
    return enriched_contacts.withColumnsRenamed(
        {"profileId": "profile_key", "startsAt": "starts_at"}
    )


def fetch_webinar_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request made while traversing from organizers to attendees, and whether it succeeded."""
    pages = filter_pages_by_endpoint(
        Dataset(spark, sf_dir)["webinar_pages"], WEBINAR_TREE_ENDPOINTS
    )
    transport, landing = _create_replay_fixtures(
        pages,
        WEBINAR_TREE_ENDPOINTS,
        _identity_mapping("run_id", "request_key", "session_key"),
    )
    landed_pages = hierarchies.extract_webinars(
        endpoints.WEBINARS.own(pages), "2024-01-01", "2025-01-01", transport, landing
    )
    return landed_pages.select(
        "run_id", "endpoint", "request_key", "session_key", "answered"
    )


def fetch_survey_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request made by a full extract of each run's surveys, and whether it succeeded."""
    pages = Dataset(spark, sf_dir)["survey_pages"]
    transport, landing = _create_replay_fixtures(
        pages,
        endpoints.ENDPOINTS_BY_LANDING_TABLE["survey_pages"],
        _identity_mapping("run_id", "survey_id", "page_number"),
    )
    landed_pages = hierarchies.extract_surveys(pages, transport, landing)
    return landed_pages.select(
        "run_id", "endpoint", "survey_id", "page_number", "answered"
    )


def fetch_and_sync_resource(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a prospect table loaded in two incremental calls: runs started before October 2024, then the rest."""
    pages = endpoints.PROSPECTS.own(Dataset(spark, sf_dir)["api_pages"])
    transport, _ = _create_replay_fixtures(
        pages, [endpoints.PROSPECTS], OFFSET_PARAMETERS
    )
    target = (
        Warehouse.scratch(spark)
        .table("prospects")
        .create_keyed(f"{prospects.COLUMNS}, call_no int", "id")
    )
    cutoff_run_id = (
        pages.where(F.col("fetched_at") < time_literal("2024-10-01"))
        .agg(F.max("run_id"))
        .first()[0]
    )
    runs = pages.select("run_id")
    for run_batch in (runs.where(F.col("run_id") <= F.lit(cutoff_run_id)), runs):
        incremental.fetch_and_sync_resource(
            endpoints.PROSPECTS.name,
            run_batch,
            transport,
            target,
            "id",
            prospects.FIELDS,
            prospects.RELATIONSHIPS,
            STRICT_300,
        )
    return target.read()


def fetch_and_sync_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch every run of the JSON billing query, upsert complete runs into a copy of the invoice table, and return it."""
    endpoint = endpoints.INVOICE_QUERY
    fields = billing.INVOICE_FIELDS
    pages = endpoint.own(Dataset(spark, sf_dir)["api_pages"])
    target = billing.create_invoice_copy(spark, sf_dir)
    transport, _ = _create_replay_fixtures(pages, [endpoint], LOCATOR_PARAMETERS)
    query = f"select {', '.join(fields)} from Invoice"
    runs = pages.select("run_id")
    return incremental.fetch_and_sync_billing(
        query,
        runs,
        transport,
        target,
        "invoice_id",
        fields,
        QUOTE,
        endpoint.name,
        rest=True,
    )


def fetch_and_sync_webinars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch and load webinars from February to November 2024, and return the union of the four webinar tables."""
    pages = filter_pages_by_endpoint(
        Dataset(spark, sf_dir)["webinar_pages"], WEBINAR_TREE_ENDPOINTS
    )
    warehouse = Warehouse.scratch(spark)
    transport, _ = _create_replay_fixtures(
        pages,
        WEBINAR_TREE_ENDPOINTS,
        _identity_mapping("run_id", "request_key", "session_key"),
    )
    organizers = endpoints.WEBINARS.own(pages)
    webinar_loads.fetch_and_sync_webinars(
        organizers, "2024-02-01", "2024-12-01", transport, warehouse, STRICT
    )
    return webinars.union_webinar_tables(warehouse)


def fetch_and_refresh_registrants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's registrants as of its latest fully fetched run."""
    pages = filter_pages_by_endpoint(
        Dataset(spark, sf_dir)["webinar_pages"], NUMBERED_ENDPOINTS[:2]
    )
    transport, _ = _create_replay_fixtures(
        pages,
        NUMBERED_ENDPOINTS[:2],
        _identity_mapping("run_id", "request_key", "page_number"),
    )
    hosts = endpoints.HOST_WEBINARS.own(pages)
    target = Warehouse.scratch(spark).table("registrants")
    return webinar_loads.fetch_and_refresh_host_table(
        hosts,
        endpoints.HOST_REGISTRANTS,
        transport,
        target,
        webinars.REGISTRANT_FIELDS,
        STRICT_300,
    )


def load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the load audit of all landed pages, per endpoint and month."""
    dataset = Dataset(spark, sf_dir)
    audit = audit_loads(
        {name: dataset[name] for name in endpoints.ENDPOINTS_BY_LANDING_TABLE}
    )
    return Warehouse.scratch(spark).table("load_audit").replace(audit).read()


def _identity_mapping(*names: str) -> dict[str, str]:
    return dict(zip(names, names))


def _create_replay_fixtures(
    pages: DataFrame,
    source_endpoints: Sequence[Endpoint],
    column_to_param: Mapping[str, str],
) -> tuple[Transport, Table]:
    """Return a replay transport and a scratch landing table.

    The transport serves the latest valid page for each request, falling back to a "no report" response and then to any
    other error. ``column_to_param`` maps the columns that identify a request to their request parameter names.
    """
    is_valid = lookup_by_endpoint(
        {endpoint: endpoint.value() for endpoint in source_endpoints}
    ).isNotNull()
    priority = F.when(is_valid, 2).when(scans.is_no_report_response(), 1).otherwise(0)
    rank = F.struct(priority, "run_id", "page_id").alias("rank")
    ranked_pages = pages.select(
        "endpoint", *column_to_param, "http_status", "body", rank
    )
    replay_pages = last_row_per_key(
        ranked_pages, ["endpoint", *column_to_param], ["rank"]
    ).withColumnsRenamed(dict(column_to_param))
    warehouse = Warehouse.scratch(pages.sparkSession)
    return build_replay_transport(
        replay_pages, list(column_to_param.values()), warehouse.path("replay")
    ), warehouse.table("landed")
