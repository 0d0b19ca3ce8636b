"""Named, tagged table snapshots, stored as partitions of a history table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.times import Instant, as_utc, format_utc
from ferrybook.sinks.table import Table

logger = logging.getLogger(__name__)

MANUAL, AUTOMATED = "manual", "automated"


@dataclass(frozen=True)
class Snapshot:
    """Metadata that identifies a snapshot. ``snapshot_id`` is unique within its source."""

    source: str
    snapshot_type: str
    created_at: datetime
    snapshot_id: str

    def partition(self) -> dict[str, str]:
        return {**vars(self), "created_at": self.created_at.isoformat(" ")}


@dataclass(frozen=True)
class SnapshotHistory:
    """Snapshots of sources that share a schema. Listing and expiring snapshots does not scan any data."""

    table: Table

    @classmethod
    def starting_with(cls, table: Table, df: DataFrame) -> "SnapshotHistory":
        """Bulk load snapshots into an empty history in one write. Each row must include the ``Snapshot`` fields."""
        if not table.partitions():
            df = df.withColumns(
                {"created_at": format_utc(F.col("created_at")), "tags": _tag_map({})}
            )
            table.create(df.schema, [field.name for field in fields(Snapshot)]).append(
                df
            )
        return cls(table)

    def snapshots(self) -> list[Snapshot]:
        partitions = self.table.partitions()
        return [
            Snapshot(**{**spec, "created_at": as_utc(spec["created_at"])})
            for spec in partitions
        ]

    def take(
        self,
        df: DataFrame,
        source: str,
        snapshot_id: str,
        created_at: Instant,
        tags: Mapping[str, str] | None = None,
        snapshot_type: str = MANUAL,
    ) -> Snapshot:
        """Write a snapshot, visible only once complete. If it already exists, return it unchanged."""
        for existing in self.snapshots():
            if (existing.source, existing.snapshot_id) == (source, snapshot_id):
                logger.info("Snapshot %s of %s already exists", snapshot_id, source)
                return existing
        snapshot = Snapshot(source, snapshot_type, as_utc(created_at), snapshot_id)
        self.table.put_partition(
            df.withColumn("tags", _tag_map(tags or {})), snapshot.partition()
        )
        return snapshot

    def read(self) -> DataFrame:
        """Read the rows of all snapshots. Filters on the ``Snapshot`` fields use partition pruning."""
        return self.table.read().withColumn(
            "created_at", F.col("created_at").cast("timestamp_ntz")
        )

    def expire(
        self, source: str, snapshot_type: str, start: Instant, end: Instant
    ) -> list[Snapshot]:
        """Drop and return the snapshots of a source and type with ``start <= created_at < end``."""
        expired = [
            snapshot
            for snapshot in self.snapshots()
            if (snapshot.source, snapshot.snapshot_type) == (source, snapshot_type)
            and as_utc(start) <= snapshot.created_at < as_utc(end)
        ]
        self.table.drop_partitions(snapshot.partition() for snapshot in expired)
        logger.info(
            "Expired %d %s snapshots of %s", len(expired), snapshot_type, source
        )
        return expired


def _tag_map(tags: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(text) for pair in tags.items() for text in pair]).cast(
        "map<string,string>"
    )
