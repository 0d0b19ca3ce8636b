"""Load an update-time range from a live service, where concurrent updates can move records out of the range."""

from collections.abc import Callable, Mapping
from datetime import timedelta
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import extract_fields
from ferrybook.operators.joins import exclude_keys, keep_keys
from ferrybook.operators.latest import last_row_per_key
from ferrybook.plans.extraction.changing import IncompleteExtractError
from ferrybook.service import with_access_token
from ferrybook.sinks.loads import upsert
from ferrybook.sinks.table import Table
from ferrybook.sources.fetching import fetch_cursor_pages
from ferrybook.sources.listing import (
    LIMIT,
    WITHOUT_VALUE,
    ListingClient,
    Span,
    filter_parameter,
)
from ferrybook.sources.pages import Endpoint
from ferrybook.sources.paging import make_keyset_pagination


def sync_time_range(
    client: ListingClient,
    columns: str,
    span: Span,
    target: Table,
    key: str,
    get_access_token: Callable[[], str],
    slices: int = 16,
    open_width: timedelta = timedelta(days=30),
    stamps: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Upsert the records updated within ``span``, using the DDL schema in ``columns``, and return the target.

    A span without a start also includes records with no update time. Its ``slices`` are read in parallel using keyset
    pagination on update time and key, so a concurrently updated record does not shift the others; it just moves into a
    later run's span. ``stamps`` are constant columns added to the loaded rows.

    Expired tokens are refreshed with ``get_access_token``. Pages land in ``<target>_pages``, and nothing is loaded
    unless every slice completes. Rerunning with the same arguments resumes each slice where it stopped.
    """
    slice_filters = [
        time_slice.statement()
        for time_slice in split_span_evenly(span, slices, open_width)
    ]
    slice_filters += [WITHOUT_VALUE] if span.start is None else []
    filter_name = filter_parameter(span.field)
    scans = target.spark.createDataFrame(
        pa.table({filter_name: slice_filters})
    ).withColumn("endpoint", F.lit(client.path))
    params = {LIMIT: client.page_size, "sort": f"{span.field},{key}"}
    transport = with_access_token(client.fetch, get_access_token)
    landing = target.sibling("pages")
    landed_pages = fetch_cursor_pages(
        scans,
        make_keyset_pagination(span.field, key),
        transport,
        landing,
        params,
        first_token="",
    )

    pages = keep_keys(landed_pages.where("answered"), scans, scans.columns)
    if incomplete_count := exclude_keys(
        scans, pages.where("next_token IS NULL"), scans.columns
    ).count():
        raise IncompleteExtractError(
            f"{incomplete_count} slices stopped at a request without answer"
        )
    column_exprs = extract_fields("record", columns) | {
        name: F.lit(value) for name, value in (stamps or {}).items()
    }
    # Rebalance to avoid skew: a slice's pages land together, so one task would otherwise parse an entire large slice.
    rebalanced_pages = pages.hint("rebalance", "page_id")
    records = (
        Endpoint(client.path, "data")
        .records(rebalanced_pages)
        .withColumn("_read", F.struct("page_id", "record_no"))
    )
    versions = (
        records.withColumns(column_exprs)
        .select(*column_exprs, "_read")
        .dropna(subset=key)
    )
    upsert(
        target,
        last_row_per_key(versions, [key], [span.field, "_read"]).drop("_read"),
        [key],
    )
    return target.read()


def split_span_evenly(span: Span, slices: int, open_width: timedelta) -> list[Span]:
    """Split a span into contiguous slices of equal width.

    If one side is unbounded, boundaries are placed at ``open_width`` intervals from the bounded side.
    """
    start, end = span.sides()
    if slices < 1 or span.is_empty() or not (start or end):
        raise ValueError(
            "There must be at least one slice, of a span that has a start or an end and is not empty"
        )
    width = (end - start) / slices if start and end else open_width
    bounds = {
        start + step * width if start else end - step * width
        for step in range(1, slices)
    }
    inner_bounds = sorted(
        bound
        for bound in bounds
        if (not start or start < bound) and (not end or bound < end)
    )
    return [
        Span(span.field, *slice_bounds)
        for slice_bounds in pairwise([start, *inner_bounds, end])
    ]
