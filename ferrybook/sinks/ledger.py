"""Upserts that record per-batch change metrics in an audit ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrybook.operators.joins import exclude_keys
from ferrybook.operators.key_set import KeySet
from ferrybook.operators.latest import has_null_key
from ferrybook.sinks.gathered import flush_buffered_loads
from ferrybook.sinks.loads import Target, upsert_batches

LEDGER_COUNTS = (
    "rows_sent",
    "keyless_rows",
    "new_keys",
    "replaced_keys",
    "rows_deleted",
    "rows_after",
)


def upsert_with_ledger(
    target: Target, df: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Upsert batches into an existing table in one pass, ordered by ``batch_column``, and return its ledger.

    Each batch gets a row in ``<target>_ledger``: ``rows_sent`` (input rows), ``keyless_rows`` (those with a null key),
    ``new_keys`` and ``replaced_keys`` (keys absent from or present in the target just before the batch),
    ``rows_deleted`` (rows removed for replaced keys) and ``rows_after`` (resulting row count). These are derived from
    the batches and the rows they replace, not verified against the result. Batches already in the ledger are skipped.

    Entries are written first and count as committed only once the target's ``progress`` reaches their load number. The
    table and ledger therefore stay consistent after any interruption, provided no other job sets that progress marker.
    """
    flush_buffered_loads(target)
    ledger = target.sibling("ledger")
    load_no = target.progress() + 1
    if ledger.exists():
        df = exclude_keys(df, read_ledger(target), [batch_column], match_null=True)
    incoming_keys = KeySet.storing(df, keys)
    replaced_df = incoming_keys.keep(
        target.read_around(incoming_keys.batch).select(*keys)
    )
    entries_df = _build_ledger_entries(
        incoming_keys.batch,
        replaced_df,
        keys,
        batch_column,
        rows_before=target.read().count(),
    )
    ledger.put_partition(entries_df, {"load_no": load_no})
    upsert_batches(target, incoming_keys.batch, keys, batch_column, progress=load_no)
    return read_ledger(target)


def read_ledger(target: Target) -> DataFrame:
    """Return the ledger entries for committed batches, each with the ``load_no`` that applied it."""
    return target.sibling("ledger").read().where(F.col("load_no") <= target.progress())


def _build_ledger_entries(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    batch_column: str,
    rows_before: int,
) -> DataFrame:
    """Compute the ledger metrics for each batch.

    For each key, a batch deletes the rows from the previous batch with that key, or else the existing target rows.
    Rows are pre-aggregated by key and batch, so even a hot key adds only one row per batch to its window partition.
    """
    batch_keys_df = incoming_df.select(*keys, F.struct(batch_column).alias("_batch"))
    grouped = batch_keys_df.unionByName(existing_df, allowMissingColumns=True).groupBy(
        *keys, "_batch"
    )
    previous_count = F.when(
        ~has_null_key(keys),
        F.lag("_rows", default=0).over(Window.partitionBy(*keys).orderBy("_batch")),
    )
    changes_df = (
        grouped.agg(F.count("*").alias("_rows"))
        .withColumn("_former", previous_count)
        .where("_batch IS NOT NULL")
    )
    entries_df = changes_df.groupBy(
        F.col("_batch")[batch_column].alias(batch_column)
    ).agg(
        F.sum("_rows").alias("rows_sent"),
        F.expr("sum(IF(_former IS NULL, _rows, 0)) AS keyless_rows"),
        F.expr("count_if(_former = 0) AS new_keys"),
        F.expr("count_if(_former > 0) AS replaced_keys"),
        F.expr("zeroifnull(sum(_former)) AS rows_deleted"),
    )
    cumulative_delta = F.sum(F.expr("rows_sent - rows_deleted")).over(
        Window.orderBy(batch_column)
    )
    return entries_df.withColumn("rows_after", rows_before + cumulative_delta)
