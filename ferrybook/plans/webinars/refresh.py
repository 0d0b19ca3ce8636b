"""Full refreshes of each host's webinars, registrants or participants from paginated responses."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.documents import extract_cleaned_field, field
from ferrybook.functions.text import PASSTHROUGH, TextProfile
from ferrybook.operators.joins import attach
from ferrybook.session import materialize
from ferrybook.sinks.loads import upsert_batches
from ferrybook.sinks.table import Table
from ferrybook.sources.endpoints import HOST_WEBINARS
from ferrybook.sources.pages import (
    RECORD_ORDER_COLUMNS,
    Endpoint,
    deduplicate_pages,
    last_copy,
)


def refresh_hosts(
    pages: DataFrame,
    endpoint: Endpoint,
    target: Table,
    fields: str,
    hosts: Sequence[str] | None = None,
    profile: TextProfile = PASSTHROUGH,
) -> DataFrame:
    """Replace the rows of each host (default: all) with its latest non-empty run, and return the target's rows.

    ``fields`` is a DDL string. Rows also get ``host`` and ``run_id``, and child records get ``webinar_id``.
    Unselected hosts and hosts with only empty runs are left unchanged.
    """
    columns = [
        extract_cleaned_field(
            "record", column.name, column.dataType.simpleString(), profile
        ).alias(column.name)
        for column in StructType.fromDDL(fields)
    ]
    records = extract_host_records(pages, endpoint, hosts)
    upsert_batches(
        target,
        materialize(records.select("*", *columns).drop("record")),
        ["host"],
        "run_id",
    )
    return target.read()


def extract_host_records(
    pages: DataFrame, endpoint: Endpoint, hosts: Sequence[str] | None = None
) -> DataFrame:
    """Extract webinars per ``host`` and run, or their child records with the parent ``webinar_id``."""
    host_pages = (
        pages.dropna(subset="request_key")
        if hosts is None
        else pages.where(F.col("request_key").isin(*hosts))
    )
    webinars = _get_records_within_page_count(host_pages, HOST_WEBINARS).selectExpr(
        "request_key AS host", "run_id", "record"
    )
    if endpoint == HOST_WEBINARS:
        return webinars
    webinar_keys = webinars.select(
        "host", "run_id", field("record", "id", "bigint").alias("webinar_id")
    ).distinct()
    parents = webinar_keys.withColumn("request_key", F.col("webinar_id").cast("string"))
    children = attach(
        _get_records_within_page_count(pages, endpoint),
        parents,
        ["run_id", "request_key"],
        "inner",
    )
    return children.select("host", "run_id", "webinar_id", "record")


def select_allowed_fields(
    pages: DataFrame, allowed_fields: Collection[str]
) -> DataFrame:
    """Return the allowed fields present in each webinar's latest version, as text, numbered in document order."""
    ordered_fields = F.from_json("record_text", "map<string,string>")
    versions = HOST_WEBINARS.records(pages, with_text=True).select(
        field("record", "id", "bigint").alias("webinar_id"),
        F.map_filter(ordered_fields, lambda name, _: name.isin(*allowed_fields)).alias(
            "kept"
        ),
        *RECORD_ORDER_COLUMNS,
    )
    fields = last_copy(versions, ["webinar_id"]).select(
        "webinar_id", F.posexplode("kept")
    )
    return fields.selectExpr(
        "webinar_id", "pos + 1 AS field_no", "key AS field", "value"
    )


def _get_records_within_page_count(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Extract records, skipping pages whose page number exceeds their reported page count."""
    exceeds_page_count = F.col("page_number") > field(
        "document", "page_count", "bigint"
    )
    return endpoint.records(
        endpoint.documents(deduplicate_pages(pages)).where(
            ~exceeds_page_count.eqNullSafe(True)
        )
    )
