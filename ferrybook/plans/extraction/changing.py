"""Extract a resource in full while its records are being updated concurrently."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.documents import field
from ferrybook.functions.times import Instant, as_utc, iso_text, time_literal
from ferrybook.operators.latest import last_row_per_key
from ferrybook.service import Transport, with_access_token
from ferrybook.sinks.table import Table
from ferrybook.sources.fetching import fetch_cursor_pages
from ferrybook.sources.pages import Endpoint
from ferrybook.sources.paging import KEYSET_PAGINATION

# Request parameters for each slice's bounds; an empty string means unbounded.
SLICE_BOUNDS = ("updated_from", "updated_before")


class IncompleteExtractError(RuntimeError):
    """Raised when a slice was not fully read. Rerun the extraction with the same landing table to resume."""


def build_time_slices(
    spark: SparkSession, start: Instant, cutoff: Instant, width: timedelta
) -> DataFrame:
    """Build contiguous time ranges up to ``cutoff``. The first has no lower bound, to cover times before ``start``."""
    if width < timedelta(seconds=1) or as_utc(start) >= as_utc(cutoff):
        raise ValueError(
            "Slices need a width of at least a second and a start before the cutoff"
        )
    num_slices = -((as_utc(start) - as_utc(cutoff)) // width)
    lower, upper = (
        time_literal(start) + F.lit(width) * (F.col("id") + offset) for offset in (0, 1)
    )
    return spark.range(num_slices).select(
        F.when(F.col("id") > 0, iso_text(lower)).otherwise("").alias(SLICE_BOUNDS[0]),
        iso_text(F.least(upper, time_literal(cutoff))).alias(SLICE_BOUNDS[1]),
    )


def extract_mutable_resource(
    resource: Endpoint,
    start: Instant,
    cutoff: Instant,
    slice_width: timedelta,
    fetch: Transport,
    token_provider: Callable[[], str],
    landing: Table,
) -> DataFrame:
    """Read a resource in parallel, sliced by update time, and return the latest ``record`` for each ``id``.

    ``cutoff`` must precede the first extraction attempt and stay the same when resuming. Slices use keyset
    pagination, so updating a record does not shift other records between pages. The updated record moves past
    the cutoff into a final open-ended slice, which is therefore read after all other slices complete.
    """
    transport = with_access_token(fetch, token_provider)
    before_cutoff = build_time_slices(landing.spark, start, cutoff, slice_width)
    since_cutoff = (
        landing.spark.range(1)
        .select(iso_text(time_literal(cutoff)), F.lit(""))
        .toDF(*SLICE_BOUNDS)
    )
    for slices in (before_cutoff, since_cutoff):
        scans = slices.withColumn("endpoint", F.lit(resource.name))
        landed_pages = fetch_cursor_pages(
            scans, KEYSET_PAGINATION, transport, landing, {"sort": "updatedAt,id"}
        )
        _require_complete_slices(
            landed_pages.join(slices, list(SLICE_BOUNDS), "left_semi")
        )

    versions = resource.records(landed_pages.where("answered")).select(
        field("record", "id", "bigint").alias("id"),
        field("record", "attributes.updatedAt", "timestamp_ntz").alias("updated_at"),
        "record",
    )
    return last_row_per_key(
        versions, ["id"], ["updated_at"], F.count("*").alias("versions_read")
    )


def _require_complete_slices(pages: DataFrame) -> None:
    slices = pages.groupBy(*SLICE_BOUNDS).agg(
        F.bool_or(F.expr("answered AND next_token IS NULL")).alias("ended")
    )
    incomplete_count = slices.where("NOT ended").count()
    if incomplete_count:
        raise IncompleteExtractError(
            f"{incomplete_count} slices stopped at a request without answer"
        )
