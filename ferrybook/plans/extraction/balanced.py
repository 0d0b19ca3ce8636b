"""Extract records from an API in time slices balanced by record count, even when timestamps are skewed.

Fixed-width slices assign a bulk update or a high-volume day to a single reader. This module sizes slices using the
API's record counts instead: oversized ranges are bisected recursively, and small adjacent ranges are merged. Each
task splits a range into a bounded number of parts, and any that are still oversized are split further in parallel,
so the number of passes grows logarithmically with the record count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferrybook.functions.documents import extract_fields, field, item_count
from ferrybook.operators.batch_apply import chunks
from ferrybook.operators.fields import union_by_name
from ferrybook.operators.joins import attach, broadcast_if_small
from ferrybook.operators.ordering import number_rows
from ferrybook.operators.waves import split_into_waves
from ferrybook.plans.extraction.changing import IncompleteExtractError
from ferrybook.session import materialize_with_metrics
from ferrybook.sinks.table import Table
from ferrybook.sources.fetching import fetch_each
from ferrybook.sources.listing import (
    LIMIT,
    OFFSET,
    WITHOUT_VALUE,
    ListingClient,
    Span,
    filter_parameter,
)
from ferrybook.sources.pages import Endpoint

PARTS_PER_CUT = 64

_SLICES = "statement string, start timestamp_ntz, end timestamp_ntz, records bigint"
_SLICES_PER_TRANSFER = 1_000
_PAGES_PER_BLOCK = 1_000

CountedSpan = tuple[Span, int]


def extract_balanced(
    listing: ListingClient,
    columns: str,
    time_field: str,
    slice_size: int,
    landing: Table,
) -> DataFrame:
    """Extract all records using the DDL schema ``columns``, adding ``slice_no`` and the slice's ``announced`` count.

    Records without a timestamp form slice 0; other non-empty slices are numbered chronologically from 1. A slice
    exceeds ``slice_size`` only if all its records share a timestamp. Pages are fetched in parallel, even within a
    slice, so the API must return full pages at the listing's page size.

    The slice plan is saved to ``<landing>_slices`` before any page is fetched, and each page is landed once. If a page
    cannot be fetched, the extraction fails; rerun it with the same landing table to resume.
    """
    plan_table = landing.sibling("slices")
    if not plan_table.exists():
        plan_table.replace(plan_slices(landing.spark, listing, time_field, slice_size))
    null_time_slice = landing.spark.range(0, 1, 1, 1).select(
        F.lit(WITHOUT_VALUE).alias("statement")
    )
    slices = plan_table.read().unionByName(null_time_slice, allowMissingColumns=True)
    resource = Endpoint(listing.path, "data")
    pages, totals = _read_slices(
        slices.select("statement"), listing, resource, time_field, landing
    )

    non_empty_slices = totals.where("announced > 0").join(
        plan_table.read(), "statement"
    )
    numbered_slices = number_rows(non_empty_slices, ["start"], "slice_no").select(
        "statement", "slice_no"
    )
    slice_lookup, _ = broadcast_if_small(
        totals.join(numbered_slices, "statement", "left").fillna(0, "slice_no")
    )
    records = resource.records(attach(pages, slice_lookup, ["statement"], "inner"))
    output_columns = [
        column.alias(name) for name, column in extract_fields("record", columns).items()
    ]
    return records.select(*output_columns, "slice_no", "announced")


def plan_slices(
    spark: SparkSession, listing: ListingClient, time_field: str, slice_size: int
) -> DataFrame:
    """Return contiguous time ranges with their filter ``statement``, ``start``, ``end`` and reported ``records`` count.

    The ranges cover all timestamps regardless of the counts, so records added in the meantime still fall within one.
    """
    if slice_size < 1:
        raise ValueError("A slice needs a size of at least 1")
    schema = to_arrow_schema(StructType.fromDDL(_SLICES))

    def split_range(start: datetime | None, end: datetime | None) -> Iterator[dict]:
        count = listing.count(span := Span(time_field, start, end))
        limit = slice_size
        while limit * PARTS_PER_CUT < count:
            limit *= PARTS_PER_CUT
        for part, record_count in _joined(
            _bisect_span(listing, span, count, limit), limit
        ):
            yield {
                "statement": part.statement(),
                "start": part.start,
                "end": part.end,
                "records": record_count,
            }

    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for bounds in batch.to_pylist()
            for part in split_range(**bounds)
        )
        return (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in chunks(parts, _SLICES_PER_TRANSFER)
        )

    min_timestamp, max_timestamp = (
        F.expr(f"TIMESTAMP_NTZ '{bound}'") for bound in (datetime.min, datetime.max)
    )
    inclusive_end = F.coalesce(F.col("end") - F.lit(datetime.resolution), max_timestamp)
    needs_split = (F.col("records") > slice_size) & (
        F.coalesce("start", min_timestamp) < inclusive_end
    )
    pending, completed = (
        spark.range(0, 1, 1, 1).select(
            F.lit(None).alias("start"), F.lit(None).alias("end")
        ),
        [],
    )
    while True:
        waves = [
            wave.mapInArrow(split_ranges, _SLICES)
            for wave, _ in split_into_waves(pending, ["start"])
        ]
        results = [
            materialize_with_metrics(wave, too_large=F.count_if(needs_split))
            for wave in waves
        ]
        slices = union_by_name(df for df, _ in results)
        completed.append(slices.where(~needs_split))
        if not any(metrics["too_large"] for _, metrics in results):
            return union_by_name(completed)
        pending = slices.where(needs_split).select("start", "end")


def _bisect_span(
    listing: ListingClient, span: Span, count: int, limit: int
) -> Iterator[CountedSpan]:
    """Bisect a span until each part has at most ``limit`` records or covers a single timestamp.

    Parts are yielded in chronological order. Each split costs one count request.
    """
    lower = span.start or datetime.min
    upper = span.end - datetime.resolution if span.end else datetime.max
    if count <= limit or lower == upper:
        yield span, count
        return
    midpoint = lower + (upper - lower) // 2 + datetime.resolution
    left_count = listing.count(replace(span, end=midpoint))
    yield from _bisect_span(listing, replace(span, end=midpoint), left_count, limit)
    yield from _bisect_span(
        listing, replace(span, start=midpoint), max(count - left_count, 0), limit
    )


def _joined(spans: Iterable[CountedSpan], limit: int) -> Iterator[CountedSpan]:
    """Greedily merge adjacent spans up to ``limit`` records, so any two consecutive results together exceed it."""
    spans = iter(spans)
    span, count = next(spans)
    for next_span, next_count in spans:
        if count + next_count > limit:
            yield span, count
            span, count = next_span, next_count
        else:
            span = span.widened(next_span)
            count = count + next_count
    yield span, count


def _read_slices(
    slices: DataFrame,
    listing: ListingClient,
    resource: Endpoint,
    time_field: str,
    landing: Table,
) -> tuple[DataFrame, DataFrame]:
    """Return the successfully fetched pages for each ``statement`` and the ``announced`` count from its first page.

    Pagination uses that count rather than the planned one, so a slice that has grown is still read in full.
    """
    filter_param = filter_parameter(time_field)
    page_size = listing.page_size

    def fetch_pages(df: DataFrame, offset: str) -> DataFrame:
        requests = df.select(F.lit(listing.path), "statement", F.expr(offset)).toDF(
            "endpoint", filter_param, OFFSET
        )
        landed_pages = fetch_each(
            requests, listing.fetch, landing, {LIMIT: page_size}
        ).where("answered")
        return landed_pages.withColumnsRenamed(
            {filter_param: "statement", OFFSET: "offset"}
        )

    reported = field("document", "meta.count", "bigint")
    first_pages = resource.documents(fetch_pages(slices, "0L").where("offset = 0"))
    multi_page_df = first_pages.select("statement", reported.alias("announced")).where(
        F.col("announced") > page_size
    )
    # Generate offsets in blocks to avoid building one huge array for a slice with millions of pages.
    block_size = page_size * _PAGES_PER_BLOCK
    blocks = multi_page_df.withColumn(
        "block", F.expr(f"explode(sequence({page_size}L, announced - 1, {block_size}))")
    )
    pages = fetch_pages(
        blocks,
        f"explode(sequence(block, least(block + {block_size}, announced) - 1, {page_size}))",
    )

    pages_by_slice = resource.documents(pages).groupBy("statement")
    counts = F.min_by(reported, "offset").alias("announced"), F.sum(
        item_count("document", "data")
    ).alias("records")
    totals, metrics = materialize_with_metrics(
        slices.join(pages_by_slice.agg(*counts), "statement", "left"),
        short=F.count_if(F.expr("(records >= announced) IS NOT TRUE")),
    )
    if metrics["short"]:
        raise IncompleteExtractError(
            f"{metrics['short']} slices lack some of their announced records"
        )
    return pages, totals.drop("records")
