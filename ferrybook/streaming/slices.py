"""Helpers for processing a stream in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.times import epoch_seconds
from ferrybook.session import configure, temporarily

BatchHandler = Callable[[DataFrame, int], None]

# Use RocksDB, because state that retains every ID indefinitely doesn't fit on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with ``handler(batch_df, batch_id)``, then stop.

    An interrupted micro-batch is replayed with the same rows and batch ID.
    """

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but the handler's joins need it to mitigate skew.
        with temporarily(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_aqe).outputMode(
        output_mode
    )
    while True:
        with temporarily(configure(stream_df.sparkSession), _STATE_STORE_CONFIG):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        # A Python source yields only one batch per run. addBatch without walCommit means it was a replay, so run again.
        durations = query.lastProgress.durationMs if query.lastProgress else {}
        if "addBatch" not in durations or "walCommit" in durations:
            return


def process_deduplicated_batches(
    stream_df: DataFrame, checkpoint: str, handler: BatchHandler
) -> None:
    """Like ``process_available_batches``, but deduplicate rows across all batches, however late duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation reduces them
    map-side first. A row is new if its earliest and latest batch timestamps are equal.
    """
    batch_timestamp = F.col("_slice_began")
    grouped = stream_df.withColumn("_slice_began", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    flagged_df = grouped.agg(
        (F.min(batch_timestamp) == F.max(batch_timestamp)).alias("_is_new")
    )
    process_available_batches(
        flagged_df.where("_is_new").drop("_is_new"),
        checkpoint,
        handler,
        output_mode="update",
    )


def backfill_stream(
    df: DataFrame, arrival_column: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``df`` as a stream of about ``num_batches`` micro-batches, roughly ordered by ``arrival_column``.

    Rows are written without a shuffle to ``folder``, a new directory on shared storage, so each batch has as many
    files as the input has splits. The stream has the same schema as ``df``.
    """
    arrival_seconds = epoch_seconds(F.col(arrival_column)).cast("double")
    min_seconds, max_seconds = df.agg(
        F.zeroifnull(F.min(arrival_seconds)), F.zeroifnull(F.max(arrival_seconds))
    ).first()
    period = F.width_bucket(
        arrival_seconds, F.lit(min_seconds), F.lit(max_seconds + 1), num_batches
    )
    df.withColumn("period", period).write.partitionBy("period").parquet(folder)

    spark = df.sparkSession
    options = {"recursiveFileLookup": True}
    num_files = len(
        spark.read.schema(df.schema).options(**options).parquet(folder).inputFiles()
    )
    reader = spark.readStream.schema(df.schema).options(
        **options, maxFilesPerTrigger=math.ceil(num_files / num_batches) or 1
    )
    return reader.parquet(folder)
