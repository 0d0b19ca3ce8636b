"""Keyed table loads. Upserts, updates and refreshes return their row count; an empty batch is a logged no-op.

Loads are applied in order: a load into a plain table first flushes any loads buffered for that table.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.fields import conform, require_columns
from ferrybook.operators.joins import Key, attach, broadcast_if_small, exclude_keys
from ferrybook.operators.key_set import KeySet
from ferrybook.operators.latest import has_null_key, get_latest_batch_per_key
from ferrybook.sinks.gathered import BufferedTable, flush_buffered_loads
from ferrybook.sinks.table import Table

logger = logging.getLogger(__name__)

Target = Table | BufferedTable


def upsert(target: Target, batch: DataFrame, keys: Sequence[str]) -> int:
    """Delete the target rows that match the batch's keys, then insert the whole batch.

    Duplicate keys within the batch are kept; deduplicate with ``last_row_per_key`` first if needed.
    Null keys never match.
    """
    flush_buffered_loads(target)
    incoming_keys = KeySet.storing(_conform_to_target(target, batch), keys)
    return _merge(target, incoming_keys.batch, keys, incoming_keys)


def upsert_batches(
    target: Target,
    rows: DataFrame,
    keys: Sequence[str],
    batch_column: str,
    order: Sequence[str] = (),
    progress: int | None = None,
) -> int:
    """Upsert multiple batches in one pass, with the same result as upserting them sequentially.

    ``batch_column`` identifies each row's batch. Batches are applied by ``order``, then by batch ID. If the
    target stores that column, a replayed batch also replaces its own null-key rows, making reruns
    idempotent. ``rows`` is read more than once, so it should be materialized or read from storage.
    """
    flush_buffered_loads(target)
    conform_schema = partial(
        conform, schema=target.schema() if target.exists() else rows.schema
    )
    latest_df = conform_schema(
        get_latest_batch_per_key(rows, keys, [*order, batch_column])
    )
    conformed_df = conform_schema(rows)
    if batch_column not in latest_df.columns:
        return _merge(target, latest_df, keys, KeySet.of(conformed_df, keys), progress)
    merge_keys = [*keys, F.when(has_null_key(keys), F.struct(batch_column))]
    return _merge(
        target,
        latest_df,
        merge_keys,
        KeySet.of(conformed_df, merge_keys, match_null=True),
        progress,
    )


def update(
    target: Target,
    changes_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    progress: int | None = None,
) -> int:
    """Apply ``assignments`` to the target rows that match ``changes_df``, which must have one row per key.

    Assignments can reference target columns by name and the change row as the struct ``change``. Changes
    with a null or unmatched key are ignored, so no rows are inserted.
    """
    flush_buffered_loads(target)
    change_keys = KeySet.storing(changes_df, keys)
    changes_df, _ = broadcast_if_small(change_keys.batch)
    existing_df = change_keys.narrow(target.read_around(changes_df.select(*keys)))
    require_columns(existing_df, assignments)
    matched_df = attach(
        existing_df,
        changes_df.select(*keys, F.struct("*").alias("change")),
        keys,
        "inner",
    )
    updated_keys = KeySet.storing(
        _conform_to_target(target, matched_df.withColumns(dict(assignments))), keys
    )
    return _merge(target, updated_keys.batch, keys, updated_keys, progress)


def refresh(target: Table, rows: DataFrame, allow_empty: bool = False) -> int:
    """Overwrite the whole table. Empty input usually means a broken extract, so it requires ``allow_empty``."""
    flush_buffered_loads(target)
    row_count = target.refill(_conform_to_target(target, rows), allow_empty)
    logger.info(
        "%s %s with %d rows",
        "Refreshed" if row_count or allow_empty else "Did not refresh",
        target.name,
        row_count,
    )
    return row_count


def append_new(target: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append only the rows whose key is not already in the table, so reruns are idempotent."""
    if target.exists():
        incoming_keys = KeySet.storing(rows, keys, match_null=True)
        rows = exclude_keys(
            incoming_keys.batch,
            incoming_keys.narrow(target.read()),
            keys,
            match_null=True,
        )
    target.append(rows)


def _conform_to_target(target: Target, batch: DataFrame) -> DataFrame:
    return conform(batch, target.schema()) if target.exists() else batch


def _merge(
    target: Target,
    batch: DataFrame,
    on: Sequence[Key],
    incoming_keys: KeySet,
    progress: int | None = None,
) -> int:
    logger.info("Loading %d rows into %s", incoming_keys.count, target.name)
    if incoming_keys.count or not target.exists():
        target.merge(batch, on, incoming_keys, incoming_keys.match_null, progress)
    elif progress is not None:
        target.mark_progress(progress)
    return incoming_keys.count
