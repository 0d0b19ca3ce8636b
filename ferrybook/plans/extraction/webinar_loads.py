"""Extract-and-load jobs for the two webinar services. A rerun skips requests that already succeeded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field
from ferrybook.functions.text import PASSTHROUGH, TextProfile
from ferrybook.functions.times import Instant
from ferrybook.operators.joins import exclude_keys
from ferrybook.plans.extraction.hierarchies import extract_hosts, extract_webinars
from ferrybook.plans.extraction.scans import is_no_report_response
from ferrybook.plans.webinars.refresh import refresh_hosts
from ferrybook.plans.webinars.sync import sync_webinar_tables
from ferrybook.service import Transport
from ferrybook.sinks.table import Table
from ferrybook.sources.endpoints import HOST_WEBINARS
from ferrybook.sources.pages import Endpoint
from ferrybook.warehouse import Warehouse


def fetch_and_sync_webinars(
    organizers: DataFrame,
    start: Instant,
    end: Instant,
    transport: Transport,
    warehouse: Warehouse,
    profile: TextProfile = PASSTHROUGH,
) -> dict[str, int]:
    """Land a time range's webinars and their child resources in ``webinar_pages``, and upsert the four tables.

    ``organizers`` has a ``run_id`` and the organizer key in ``request_key``. Upserts never delete rows, so successful
    responses are loaded even if other requests fail; failures are recorded in ``webinar_rejects``. Returns the number
    of records loaded per table.
    """
    pages = extract_webinars(
        organizers, start, end, transport, warehouse.table("webinar_pages")
    )
    return sync_webinar_tables(pages, start, end, warehouse, profile)


def fetch_and_refresh_host_table(
    hosts: DataFrame,
    endpoint: Endpoint,
    transport: Transport,
    target: Table,
    fields: str,
    profile: TextProfile = PASSTHROUGH,
) -> DataFrame:
    """Land each host's webinars, or one child resource, in ``<target>_pages``, then refresh and return the target.

    ``hosts`` has a ``run_id`` and the host key in ``request_key``. Refreshing from a partial extract would delete rows,
    so runs with any gap are skipped. ``<target>_gaps`` holds the gaps from the latest call: failed requests and first
    pages without a page count. A webinar with no participant report does not count as a gap.
    """
    child_endpoints = [] if endpoint == HOST_WEBINARS else [endpoint]
    pages = extract_hosts(hosts, transport, target.sibling("pages"), child_endpoints)
    passes_page_count_check = (F.col("page_number") > 1) | field(
        HOST_WEBINARS.value(), "page_count", "int"
    ).isNotNull()
    is_valid = (F.col("answered") & passes_page_count_check) | is_no_report_response()
    requests = pages.groupBy("run_id", "endpoint", "request_key", "page_number").agg(
        F.bool_or(is_valid).alias("whole")
    )
    gaps = (
        target.sibling("gaps").replace(requests.where("NOT whole").drop("whole")).read()
    )
    pages_to_load = exclude_keys(pages.where("answered"), gaps, ["run_id"])
    return refresh_hosts(pages_to_load, endpoint, target, fields, profile=profile)
