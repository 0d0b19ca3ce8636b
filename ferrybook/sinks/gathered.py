"""A write buffer that lets a large keyed table accept small batches without a rewrite for each one.

Even a small batch can have keys in every range partition, so merging it directly would rewrite the whole table.
Instead, each load writes only its own rows, as a partition of ``<table>_gathered``. Pending loads are flushed together
once they exceed a configured fraction of the table, which bounds the amortized write amplification.

Thousands of loads may accumulate before a flush. Tiered compaction combines every few loads into one partition, then
every few of those partitions, and so on. Partition count and rewrites per pending row therefore grow logarithmically.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.operators.fields import quoted
from ferrybook.operators.joins import Key
from ferrybook.operators.key_set import KeySet
from ferrybook.operators.latest import has_null_key, get_latest_batch_per_key
from ferrybook.sinks.table import Table

LOADS_PER_COMPACTION = 16
# Name of the progress counter that tracks the last load flushed to the base table.
COMPACTED = "settled"

_BUFFER_SUFFIX = "gathered"
_VIEW_COMMENT = "The table with its gathered loads"
_LOAD = "pending_no"
_PROGRESS = "pending_progress"


class BufferedTable:
    """A buffered wrapper around an existing ``Table``, for ``upsert``, ``upsert_batches``, ``update`` and the syncs.

    All pending loads must use the same ``keys``. The base table excludes them until they are flushed, so query through
    ``read`` or, in SQL, the ``view`` named ``<table>_current``. Only ``read`` stays consistent during a compaction or
    flush, or after one is interrupted.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        settle_share: float = 0.1,
        loads_per_fold: int = LOADS_PER_COMPACTION,
    ) -> None:
        if loads_per_fold < 2:
            raise ValueError("A fold takes at least two loads")
        self.spark = table.spark
        self.name = table.name
        self.view = f"{table.name}_current"
        self._table, self._keys = table, list(keys)
        self._settle_share = settle_share
        self._loads_per_fold = loads_per_fold
        template_df = table.read().withColumns(
            {_LOAD: F.lit(0), _PROGRESS: F.lit(0).cast("bigint")}
        )
        self._pending = table.sibling(_BUFFER_SUFFIX).create(
            template_df.schema, [_LOAD, _PROGRESS]
        )
        if (stored_keys := self._pending.noted("keys")) != json.dumps(self._keys):
            if self._pending.partitions():
                raise ValueError(
                    f"{self.name} has pending loads on {stored_keys}; settle them first"
                )
            self._create_view()
            self._pending.note("keys", json.dumps(self._keys))

    def exists(self) -> bool:
        return True

    def sibling(self, suffix: str) -> Table:
        return self._table.sibling(suffix)

    def read(self) -> DataFrame:
        """Return the current rows, including pending loads."""
        return self._current(self._table.read())

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the current rows whose key appears in ``keys``."""
        return self._current(self._table.read_around(keys))

    def schema(self) -> StructType:
        return self._table.schema()

    def progress(self) -> int:
        """Return the highest progress marker across pending and flushed loads, or -1 if there is none."""
        return max(
            [
                self._table.progress(),
                *(
                    int(partition[_PROGRESS])
                    for partition in self._pending.partitions()
                ),
            ]
        )

    def mark_progress(self, progress: int) -> None:
        self._table.mark_progress(progress)

    def merge(
        self,
        df: DataFrame,
        on: Sequence[Key],
        deleting: KeySet,
        match_null: bool,
        progress: int | None,
    ) -> None:
        """Upsert ``df``, replacing the rows that match ``deleting``, which must be the key set of ``df``.

        ``progress`` is part of the load's partition name, so it is committed atomically with the data.
        """
        if [key for key in on if isinstance(key, str)] != self._keys:
            raise ValueError(f"{self.name} gathers loads on {self._keys} only")
        # Pending rows supersede others only by key, so replacing a replayed batch's null-key rows needs a direct merge.
        if match_null and self._replaces_keyless_rows(deleting):
            self.settle()
            self._table.merge(df, on, deleting, match_null, progress)
            return
        load_no = (
            max(self._unsettled_loads(), default=self._table.progress(COMPACTED)) + 1
        )
        self._pending.put_partition(
            df, {_LOAD: load_no, _PROGRESS: -1 if progress is None else progress}
        )
        if self._is_worth_settling():
            self.settle()
        else:
            self._fold(load_no)

    def settle(self) -> None:
        """Flush pending loads to the base table. An interruption neither loses nor duplicates a load."""
        if load_numbers := self._unsettled_loads():
            pending_df = self._unsettled()
            self._table.merge(
                self._survivors(pending_df),
                self._keys,
                pending_df,
                progress=max(load_numbers),
                counter=COMPACTED,
            )
        if self._pending.partitions():
            self._table.mark_progress(self.progress())
            self._pending.replace(self._pending.read().limit(0))
        self._pending.note("table_rows", "0")

    def _is_worth_settling(self) -> bool:
        """Return whether the pending rows exceed the flush threshold.

        Counting the base table opens all its files, so recount only when the cached count indicates a flush is due.
        """
        pending_count = self._unsettled().count()
        if pending_count <= self._settle_share * int(
            self._pending.noted("table_rows") or 0
        ):
            return False
        base_count = self._table.read().count()
        self._pending.note("table_rows", str(base_count))
        return pending_count > self._settle_share * base_count

    def _fold(self, last_load_no: int) -> None:
        """Compact the loads in the tier that ``last_load_no`` completes, if any. No other load is rewritten."""
        tier_size = 1
        while (last_load_no + 1) % (tier_size * self._loads_per_fold) == 0:
            tier_size *= self._loads_per_fold
        if tier_size > 1:
            tier_df = self._unsettled().where(F.col(_LOAD) > last_load_no - tier_size)
            partition_values = {
                _LOAD: F.lit(last_load_no),
                _PROGRESS: F.lit(self.progress()).cast("bigint"),
            }
            self._pending.merge(
                self._survivors(tier_df).withColumns(partition_values),
                [_LOAD],
                tier_df.select(_LOAD).distinct(),
            )

    def _create_view(self) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.view)
            and catalog.getTable(self.view).description != _VIEW_COMMENT
        ):
            raise ValueError(
                f"{self.view} exists and is not the view of gathered loads"
            )
        columns, keys = (
            ", ".join(map(quoted, names)) for names in (self.schema().names, self._keys)
        )
        latest_loads_sql = f"(SELECT {keys}, max({_LOAD}) AS {_LOAD} FROM {self._pending.name} GROUP BY {keys}) AS later"
        join_condition = " AND ".join(
            f"own.{key} = later.{key}" for key in map(quoted, self._keys)
        )
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.view} COMMENT '{_VIEW_COMMENT}' AS
            SELECT {columns} FROM {self.name} AS own ANTI JOIN {self._pending.name} AS later ON {join_condition}
            UNION ALL
            SELECT {columns} FROM {self._pending.name} AS own
            ANTI JOIN {latest_loads_sql} ON {join_condition} AND own.{_LOAD} < later.{_LOAD}"""
        )

    def _unsettled_loads(self) -> list[int]:
        last_flushed = self._table.progress(COMPACTED)
        return [
            load_no
            for partition in self._pending.partitions()
            if (load_no := int(partition[_LOAD])) > last_flushed
        ]

    def _unsettled(self) -> DataFrame:
        return self._pending.read().where(
            F.col(_LOAD) > self._table.progress(COMPACTED)
        )

    def _replaces_keyless_rows(self, deleting: KeySet) -> bool:
        if deleting.batch.where(has_null_key(self._keys)).isEmpty():
            return False
        existing_df = self._table.read().unionByName(
            self._unsettled().drop(_LOAD, _PROGRESS)
        )
        return not deleting.keep(existing_df.where(has_null_key(self._keys))).isEmpty()

    def _survivors(self, pending_df: DataFrame) -> DataFrame:
        return get_latest_batch_per_key(pending_df, self._keys, [_LOAD]).drop(
            _LOAD, _PROGRESS
        )

    def _current(self, base_df: DataFrame) -> DataFrame:
        if not self._unsettled_loads():
            return base_df
        pending_df = self._unsettled()
        return (
            KeySet.of(pending_df, self._keys)
            .exclude(base_df)
            .unionByName(self._survivors(pending_df))
        )


def flush_buffered_loads(target: Table | BufferedTable) -> None:
    """Flush a plain table's pending loads before a direct write, so they don't shadow the newer rows."""
    if isinstance(target, Table) and target.spark.catalog.tableExists(
        (buffer_table := target.sibling(_BUFFER_SUFFIX)).name
    ):
        if keys_json := buffer_table.noted("keys"):
            BufferedTable(target, json.loads(keys_json)).settle()
