"""Upsert billing query results into warehouse tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from ferrybook.functions.documents import extract_cleaned_field, field, part
from ferrybook.functions.text import PASSTHROUGH, TextProfile, empty_to_null
from ferrybook.functions.times import whole_seconds
from ferrybook.operators.joins import attach
from ferrybook.session import run_concurrently, materialize
from ferrybook.sinks.loads import Target, append_new, upsert_batches
from ferrybook.sources.pages import REJECT_KEY, Endpoint


def sync_billing_object(
    pages: DataFrame,
    endpoint: Endpoint,
    target: Target,
    key: str,
    fields: Sequence[str],
    profile: TextProfile = PASSTHROUGH,
    progress: int | None = None,
) -> DataFrame:
    """Upsert the records of each run as one batch, in run order, and return the target's rows.

    ``fields`` map to the target's leading columns by position, with timestamps truncated to seconds. A ``run_id``
    column, if present, stores the run ID. An entire run is rejected if any record is missing a field, or if it
    contains only the "no results" placeholder. Rejected runs are recorded in ``<target>_rejected_runs`` and
    invalid pages in ``<target>_rejects``. ``progress`` is committed together with the rows.
    """
    schema = target.schema()
    if len(fields) > len(schema):
        raise ValueError(
            f"{target.name} has fewer columns than the fields {list(fields)}"
        )
    values = {
        column.name: _value(name, column, profile)
        for name, column in zip(fields, schema)
    }
    checks = {
        "_lacks": F.coalesce(
            *[F.when(part("record", name).isNull(), name) for name in fields]
        ),
        "_has_id": empty_to_null(field("record", "Id")).isNotNull(),
    }
    records, rejected_pages = endpoint.screen(
        pages, lambda df: df.withColumns({**values, **checks})
    )
    rejected_runs = materialize(_find_rejected_runs(records))
    accepted_records = attach(records, rejected_runs, ["run_id"], "left_anti")
    run_concurrently(
        target.spark,
        partial(append_new, target.sibling("rejects"), rejected_pages, REJECT_KEY),
        partial(append_new, target.sibling("rejected_runs"), rejected_runs, ["run_id"]),
        partial(
            upsert_batches, target, accepted_records, [key], "run_id", progress=progress
        ),
    )
    return target.read()


def _value(field_name: str, column: StructField, profile: TextProfile) -> Column:
    value = extract_cleaned_field(
        "record", field_name, column.dataType.simpleString(), profile
    )
    return (
        whole_seconds(value) if isinstance(column.dataType, TimestampNTZType) else value
    )


def _find_rejected_runs(records: DataFrame) -> DataFrame:
    is_placeholder_only = (F.count("*") == 1) & ~F.bool_or("_has_id")
    reason = F.when(is_placeholder_only, "no_results").otherwise(
        F.concat(F.lit("missing_field "), F.min("_lacks"))
    )
    runs = records.groupBy("run_id").agg(
        reason.alias("reason"), F.count("*").alias("records")
    )
    return runs.dropna(subset="reason")
