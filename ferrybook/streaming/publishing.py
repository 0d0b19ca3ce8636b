"""Publish contact updates as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.plans.marketing.publish import upsert_contacts
from ferrybook.service import Transport
from ferrybook.session import materialize
from ferrybook.sinks.outcomes import OutcomeLog
from ferrybook.sinks.table import Table
from ferrybook.streaming.slices import process_available_batches


def publish_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    transport: Transport,
    outcome_table: Table,
    checkpoint: str,
) -> DataFrame:
    """Send each update in the stream to the marketing service once, and return all stored outcomes.

    Updates are deduplicated on ``keys[0]``, the only input column kept in the state store.
    Each micro-batch is logged as a separate run in the outcome table, so a retried batch sends only the rows
    with no recorded outcome.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcome_log = OutcomeLog(
            outcome_table, f"slice {batch_id}", resend_failures=False
        )
        upsert_contacts(
            materialize(batch_df), keys, transport, outcome_log, consecutive=False
        )

    # Deduplicate on a salted key first, so a heavily duplicated update doesn't skew a single task.
    salted_df = updates_df.withColumn("_salt", F.spark_partition_id()).dropDuplicates(
        [keys[0], "_salt"]
    )
    process_available_batches(
        salted_df.drop("_salt").dropDuplicates([keys[0]]), checkpoint, process_batch
    )
    if not outcome_table.exists():
        process_batch(outcome_table.spark.createDataFrame([], updates_df.schema), 0)
    return outcome_table.read()
