"""Streaming upserts that keep the latest record per key, regardless of arrival order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ferrybook.functions.documents import extract_fields, field
from ferrybook.operators.fields import conform
from ferrybook.operators.latest import has_null_key, last_row_per_key
from ferrybook.session import run_concurrently, materialize
from ferrybook.sinks.table import Table
from ferrybook.sources.pages import Endpoint
from ferrybook.streaming.live_table import StreamingUpsertTable
from ferrybook.streaming.slices import process_available_batches


def upsert_stream(
    updates: DataFrame,
    target: Table,
    keys: Sequence[str],
    order: Sequence[str],
    checkpoint: str,
    read_once: bool = False,
) -> DataFrame:
    """Upsert the latest row per key according to ``order`` (nulls sort lowest), and return the target.

    Rows with a null key are written to ``<target>_rejects``. ``read_once`` materializes each micro-batch first, for
    sources that should not be read twice, such as an external service.
    """
    deduplicate = partial(last_row_per_key, keys=keys, order=order)
    upsert_table = StreamingUpsertTable(target, keys, deduplicate)
    rejects_table = target.sibling("rejects")
    schema = target.read().schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df) if read_once else batch_df
        run_concurrently(
            batch_df.sparkSession,
            partial(
                rejects_table.put_partition,
                batch_df.where(has_null_key(keys)),
                {"slice_no": batch_id},
            ),
            partial(
                upsert_table.upsert,
                deduplicate(conform(batch_df.where(~has_null_key(keys)), schema)),
                batch_id,
            ),
        )

    process_available_batches(updates, checkpoint, process_batch)
    return upsert_table.settle()


def sync_resource_stream(
    pages: DataFrame,
    endpoint: Endpoint,
    attributes: str,
    target: Table,
    checkpoint: str,
) -> DataFrame:
    """Upsert the most recently updated version of each JSON:API record, and return the target.

    ``attributes`` is a DDL string that includes ``updatedAt``; its field names are lowercased to form the column names.
    Ties resolve to the later page, then the later record. Invalid pages are written to ``<target>_rejects``.
    """
    column_exprs = {
        "id": field("record", "id", "bigint"),
        **{
            name.lower(): expr
            for name, expr in extract_fields(
                "record", attributes, "attributes."
            ).items()
        },
    }
    target.create_keyed(
        f"id bigint, {attributes.lower()}, page_id bigint, record_no int", "id"
    )
    deduplicate = partial(
        last_row_per_key, keys=["id"], order=["updatedat", "page_id", "record_no"]
    )
    upsert_table = StreamingUpsertTable(target, ["id"], deduplicate)
    rejects_table = target.sibling("rejects")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df, invalid_pages_df = endpoint.screen(
            batch_df, lambda df: df.withColumns(column_exprs)
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(
                rejects_table.put_partition, invalid_pages_df, {"slice_no": batch_id}
            ),
            partial(
                upsert_table.upsert,
                deduplicate(
                    records_df.dropna(subset="id").select(
                        *column_exprs, "page_id", "record_no"
                    )
                ),
                batch_id,
            ),
        )

    process_available_batches(endpoint.own(pages), checkpoint, process_batch)
    return upsert_table.settle()
