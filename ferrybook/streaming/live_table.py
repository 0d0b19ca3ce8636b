"""Exactly-once streaming upserts into a keyed table, without rewriting it for every micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.key_set import KeySet
from ferrybook.sinks.gathered import flush_buffered_loads
from ferrybook.sinks.table import Table

BATCHES_PER_MERGE = 16


class StreamingUpsertTable:
    """Stages each micro-batch as a partition of ``<table>_pending`` and periodically merges them into the table.

    ``combine`` reduces rows with the table's schema to the rows to store per key, such as the latest record
    or a sum. Staging a batch costs only its own size and is idempotent: a retry overwrites its partition.
    The table's ``progress`` is the last merged batch ID, so the table must be used with a single checkpoint.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        slices_per_merge: int = BATCHES_PER_MERGE,
    ) -> None:
        flush_buffered_loads(table)
        self._table = table
        self._pending = table.sibling("pending")
        self._keys = keys
        self._combine = combine
        self._slices_per_merge = slices_per_merge
        self._merged_through = table.progress()
        self._pending.create(
            table.read().withColumn("slice_no", F.lit(0)).schema, ["slice_no"]
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch, making it immediately visible to ``read``."""
        if batch_id <= self._merged_through:
            raise ValueError(
                f"{self._table.name} already holds slice {batch_id}, so it has another checkpoint"
            )
        # Merge only earlier batches: the stream has committed those and will never replay them.
        if batch_id - self._merged_through > self._slices_per_merge:
            self._merge_through(batch_id - 1)
        self._pending.put_partition(batch_df, {"slice_no": batch_id})

    def read(self) -> DataFrame:
        """Return the current rows, including pending batches."""
        pending_keys = self._keys_in(self._pending_rows())
        return pending_keys.exclude(self._table.read()).unionByName(
            self._combined(pending_keys, pending_keys.batch)
        )

    def lookup(self, keys_df: DataFrame, before_batch_id: int) -> DataFrame:
        """Return the rows matching ``keys_df`` as they were before the given batch, even if that batch is a retry."""
        key_set = self._keys_in(keys_df)
        return self._combined(
            key_set, key_set.keep(self._pending_rows(before_batch_id - 1))
        )

    def settle(self) -> DataFrame:
        """Merge all pending batches and return the table. Call this only after the stream has finished successfully."""
        batch_ids = [
            int(partition["slice_no"]) for partition in self._pending.partitions()
        ]
        if batch_ids:
            self._merge_through(max(batch_ids))
        return self._table.read()

    def _merge_through(self, batch_id: int) -> None:
        if batch_id > self._merged_through:
            pending_keys = self._keys_in(self._pending_rows(batch_id))
            self._table.merge(
                self._combined(pending_keys, pending_keys.batch),
                self._keys,
                pending_keys,
                progress=batch_id,
            )
            self._merged_through = batch_id
        self._pending.drop_partitions(
            partition
            for partition in self._pending.partitions()
            if int(partition["slice_no"]) <= batch_id
        )

    def _keys_in(self, df: DataFrame) -> KeySet:
        return KeySet.of(df, self._keys, match_null=True)

    def _combined(self, key_set: KeySet, pending_df: DataFrame) -> DataFrame:
        return self._combine(
            key_set.keep(self._table.read_around(key_set.batch)).unionByName(pending_df)
        )

    def _pending_rows(self, max_batch_id: int | None = None) -> DataFrame:
        unmerged_df = self._pending.read().where(
            F.col("slice_no") > self._merged_through
        )
        return (
            unmerged_df
            if max_batch_id is None
            else unmerged_df.where(F.col("slice_no") <= max_batch_id)
        ).drop("slice_no")
