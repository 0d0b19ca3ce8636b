"""Incrementally sync a table from a paginated API without specifying time ranges manually."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.sinks.table import Table
from ferrybook.sources.service_table import ServiceTable
from ferrybook.streaming.upserts import upsert_stream


def sync_history(
    source: ServiceTable,
    arrival_column: str,
    target: Table,
    keys: Sequence[str],
    checkpoint: str,
    constant_columns: Mapping[str, Any] | None = None,
    lag: timedelta = timedelta(),
) -> DataFrame:
    """Upsert all records that arrived at the service since the offset in ``checkpoint``, and return the target.

    The first run reads the full history, and each run stops once it has caught up. Records are deduplicated by key,
    keeping the latest by ``arrival_column``. ``constant_columns`` are added to the rows loaded by this run.
    If the target doesn't exist, it is created with the source schema plus those columns.
    """
    literals = {name: F.lit(value) for name, value in (constant_columns or {}).items()}
    stream_df = source.stream(arrival_column, lag).withColumns(literals)
    target.create_keyed(stream_df.schema.toNullable().toDDL(), keys[0])
    return upsert_stream(
        stream_df, target, keys, [arrival_column], checkpoint, read_once=True
    )
