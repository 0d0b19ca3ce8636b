"""Audit metrics for extracted pages and records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import item_count
from ferrybook.functions.evaluation import prevent_pushdown
from ferrybook.functions.times import month_start
from ferrybook.operators.fields import union_by_name
from ferrybook.sources.endpoints import (
    ENDPOINTS_BY_LANDING_TABLE,
    SINGLE_RECORD_ENDPOINTS,
)
from ferrybook.sources.pages import Endpoint, lookup_by_endpoint

_GROUP_COLUMNS = ("source_table", "endpoint", "fetch_month")
_GENERIC_JSON_ENDPOINT = Endpoint("")


def audit_loads(page_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count runs, pages, duplicates, failures and records by table, endpoint and month.

    Each response body is reduced to a record count before deduplication to avoid shuffling the bodies.
    """
    source_dfs = (
        df.withColumn("source_table", F.lit(name)) for name, df in page_tables.items()
    )
    counts_df = _count_page_records(union_by_name(source_dfs))
    deduplicated_df = counts_df.groupBy(*counts_df.columns).agg(
        (F.count("*") - 1).alias("copies")
    )
    return deduplicated_df.groupBy(*_GROUP_COLUMNS).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("pages"),
        F.sum("copies").alias("copies"),
        F.count_if(F.expr("http_status <> 200")).alias("failed_pages"),
        F.count_if(F.expr("http_status = 200 AND records IS NULL")).alias(
            "malformed_pages"
        ),
        F.zeroifnull(F.sum("records")).alias("records"),
    )


def _count_page_records(pages: DataFrame) -> DataFrame:
    """Count the ``records`` on each page. The count is null for failed or malformed pages."""
    endpoints = [
        endpoint
        for table_endpoints in ENDPOINTS_BY_LANDING_TABLE.values()
        for endpoint in table_endpoints
    ]
    document = _GENERIC_JSON_ENDPOINT.value()
    for endpoint in endpoints:
        if endpoint.format != _GENERIC_JSON_ENDPOINT.format:
            document = F.when(
                F.col("endpoint") == endpoint.name, endpoint.value()
            ).otherwise(document)
    counts = {endpoint: _record_count(endpoint) for endpoint in endpoints}
    return pages.withColumn("document", prevent_pushdown(document)).select(
        "source_table",
        "endpoint",
        month_start(F.col("fetched_at")).alias("fetch_month"),
        "run_id",
        "page_id",
        "http_status",
        F.when(F.isnotnull("document"), F.zeroifnull(lookup_by_endpoint(counts))).alias(
            "records"
        ),
    )


def _record_count(endpoint: Endpoint) -> Column:
    return (
        F.lit(1)
        if endpoint in SINGLE_RECORD_ENDPOINTS
        else item_count("document", endpoint.records_path)
    )
