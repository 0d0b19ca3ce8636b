"""Extractions from paginated APIs. Each takes a transport and lands its pages, so a rerun resumes where it stopped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import (
    JsonFormat,
    XmlFormat,
    extract_fields,
    field,
    item_count,
)
from ferrybook.functions.evaluation import prevent_pushdown
from ferrybook.operators.joins import attach
from ferrybook.operators.running import OrderedGroups, preceding_sum
from ferrybook.service import Transport
from ferrybook.sinks.table import Table
from ferrybook.sources import paging
from ferrybook.sources.endpoints import HOST_PARTICIPANTS, LIST_CONTACTS
from ferrybook.sources.fetching import (
    fetch_each,
    fetch_numbered_pages,
    fetch_cursor_pages,
)
from ferrybook.sources.pages import Endpoint, lookup_by_endpoint

# Error codes the webinar service returns when a webinar has no participant report.
NO_REPORT_CODES = ("403", "3001")


def is_no_report_response() -> Column:
    """Check whether a response indicates that no participant report exists, which is not a failure."""
    error_code = JsonFormat().read(F.col("body"), "code", "string")
    return (
        (F.col("endpoint") == HOST_PARTICIPANTS.name)
        & error_code.isin(*NO_REPORT_CODES)
    ).eqNullSafe(True)


def scan_numbered(
    scans: DataFrame,
    endpoints: Sequence[Endpoint],
    transport: Transport,
    landing: Table,
    count_field: str = "page_count",
    page_size: int = 300,
) -> DataFrame:
    """Fetch numbered pages up to the reported page count. Returns each scan's page and record counts and ``outcome``."""
    landed_pages = fetch_numbered_pages(
        scans, transport, landing, count_field, {"page_size": page_size}
    )
    is_first_page = F.col("page_number") == 1
    totals = landed_pages.groupBy(*scans.columns).agg(
        F.count_if("answered").alias("pages_read"),
        F.sum(
            lookup_by_endpoint(
                {endpoint: endpoint.record_count() for endpoint in endpoints}
            )
        ).alias("records"),
        F.max("page_count").alias("page_count"),
        F.bool_or(is_first_page & ~F.col("answered") & is_no_report_response()).alias(
            "no_report"
        ),
    )
    outcome = (
        F.when(
            F.col("pages_read") == 0,
            F.when(F.col("no_report"), "no_report").otherwise("broken"),
        )
        .when(F.isnull("page_count"), "malformed")
        .when(F.col("pages_read") < F.col("page_count"), "broken")
        .otherwise("complete")
    )
    return totals.select(
        *scans.columns, "pages_read", "records", outcome.alias("outcome")
    )


def scan_offsets(
    scans: DataFrame,
    resource: Endpoint,
    transport: Transport,
    landing: Table,
    page_size: int = 100,
    first_offset: int = 0,
    field_filter: tuple[str, str] | None = None,
    sort: str | None = None,
) -> DataFrame:
    """Follow the next links of a JSON:API resource, and return each ``record`` with its ``record_no`` in its scan.

    ``page_size``, ``field_filter`` (a field name and filter expression) and ``sort`` are sent with every request.
    """
    params: dict[str, object] = {"page[limit]": page_size}
    if field_filter:
        params[f"filter[{field_filter[0]}]"] = field_filter[1]
    if sort:
        params["sort"] = sort
    landed_pages = fetch_cursor_pages(
        _with_endpoint(scans, resource),
        paging.OFFSET_PAGINATION,
        transport,
        landing,
        params,
        str(first_offset),
    )
    return _explode_numbered_records(landed_pages, scans.columns, resource)


def scan_lists(
    scans: DataFrame, transport: Transport, landing: Table, **params: object
) -> DataFrame:
    """Follow the cursor of each marketing list, and return each member's ``record`` with its ``record_no``."""
    landed_pages = fetch_cursor_pages(
        _with_endpoint(scans, LIST_CONTACTS),
        paging.CURSOR_PAGINATION,
        transport,
        landing,
        params,
    )
    return _explode_numbered_records(landed_pages, scans.columns, LIST_CONTACTS)


def scan_locators(
    scans: DataFrame,
    endpoints: Sequence[Endpoint],
    transport: Transport,
    landing: Table,
) -> DataFrame:
    """Follow query locators until done. A finished scan is ``complete`` if its record count matches ``announced``."""
    pagination_by_endpoint = {
        endpoint.name: (
            paging.XML_LOCATOR_PAGINATION
            if isinstance(endpoint.format, XmlFormat)
            else paging.JSON_LOCATOR_PAGINATION
        )
        for endpoint in endpoints
    }
    document = lookup_by_endpoint(
        {endpoint: endpoint.value() for endpoint in endpoints}
    )
    pages = fetch_cursor_pages(
        scans, pagination_by_endpoint, transport, landing
    ).withColumn("document", prevent_pushdown(document))
    expected_count = F.coalesce(
        field("document", "size", "bigint"), field("document", "totalSize", "bigint")
    )
    totals = pages.groupBy(*scans.columns).agg(
        F.count_if("answered").alias("pages_read"),
        F.sum(item_count("document", "records")).alias("records"),
        F.max(F.when(F.col("page_no") == 1, expected_count)).alias("announced"),
        F.bool_or(field("document", "done", "boolean")).alias("done"),
    )
    return totals.withColumn(
        "complete", F.expr("(done AND records = announced) IS TRUE")
    ).drop("done")


def enrich_with_documents(
    df: DataFrame,
    key: str,
    endpoint: Endpoint,
    fields: str,
    transport: Transport,
    landing: Table,
) -> DataFrame:
    """Fetch one document per distinct key, and join its ``fields`` (a DDL schema) and a ``found`` flag onto ``df``.

    Only those fields are requested. Rows with a null key are dropped.
    """
    column_exprs = extract_fields("document", fields)
    keyed_df = df.dropna(subset=key)
    landed_pages = fetch_each(
        _with_endpoint(keyed_df.select(key), endpoint),
        transport,
        landing,
        {"fields": ",".join(column_exprs)},
    )
    parsed_pages = endpoint.documents(landed_pages.where("answered"))
    documents = parsed_pages.select(key, F.lit(True), *column_exprs.values()).toDF(
        key, "found", *column_exprs
    )
    return attach(keyed_df, documents, [key]).fillna({"found": False})


def _with_endpoint(scans: DataFrame, endpoint: Endpoint) -> DataFrame:
    return scans.withColumn("endpoint", F.lit(endpoint.name))


def _explode_numbered_records(
    landed_pages: DataFrame, keys: Sequence[str], endpoint: Endpoint
) -> DataFrame:
    records_array = endpoint.value(endpoint.records_path, "array<variant>").alias(
        "records"
    )
    ordered_pages = OrderedGroups.of(
        landed_pages.where("answered").select(
            *keys, "page_no", "page_token", records_array
        ),
        keys,
        ["page_no"],
    )
    pages_with_offsets = ordered_pages.with_running(
        earlier=preceding_sum(F.array_size("records"))
    ).rows
    records = pages_with_offsets.select(
        "*", F.posexplode("records").alias("place", "record")
    )
    return records.selectExpr(
        *keys, "earlier + place + 1 AS record_no", "page_token", "record"
    )
