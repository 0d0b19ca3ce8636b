"""Score a DataFrame or stored query result with a caller-provided service."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ferrybook.operators.batch_apply import (
    DEFAULT_BATCH_SIZE,
    BatchFunction,
    batch_apply,
)
from ferrybook.operators.fields import infinities_to_zero
from ferrybook.operators.joins import attach
from ferrybook.operators.table_function import register_batch_function, with_batches
from ferrybook.plans.crm.publish import CrmObject, publish_bulk
from ferrybook.service import Transport
from ferrybook.session import materialize
from ferrybook.sinks.exports import read_results, write_results
from ferrybook.sinks.loads import upsert
from ferrybook.sinks.outcomes import OutcomeLog
from ferrybook.sinks.table import Table
from ferrybook.sources.stored_sql import RowSource, StoredQuery, resolve_row_source


def score_rows(
    spark: SparkSession,
    source: RowSource,
    scorer: BatchFunction,
    result_schema: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Replace infinite values with 0 and score the rows. See ``batch_apply`` for how the scorer is called."""
    return batch_apply(
        infinities_to_zero(resolve_row_source(source, spark)),
        scorer,
        result_schema,
        batch_size,
    )


def query_with_scorer(
    spark: SparkSession,
    query: StoredQuery,
    scorer: BatchFunction,
    result_schema: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    function_name: str = "score",
) -> DataFrame:
    """Register the scorer as the table function ``function_name`` and run a stored query that uses its output.

    See ``operators.table_function`` for the call syntax. The result is materialized, so reading it doesn't
    call the scorer again.
    """
    register_batch_function(spark, function_name, scorer, result_schema, batch_size)
    return materialize(
        query.run(spark, partial(with_batches, spark, batch_size=batch_size))
    )


def score_query(
    spark: SparkSession,
    source: RowSource,
    scorer: BatchFunction,
    result_schema: str,
    output_path: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    overwrite: bool = False,
) -> int:
    """Write the scoring results to ``output_path``, pipe-delimited with a header, and return the row count."""
    return write_results(
        score_rows(spark, source, scorer, result_schema, batch_size),
        output_path,
        overwrite,
    )


def score_into_table(
    source: RowSource,
    scorer: BatchFunction,
    result_schema: str,
    staging_path: str,
    target: Table,
    keys: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    overwrite: bool = False,
) -> int:
    """Stage the scoring results as files and upsert them into the target. With ``overwrite``, both steps can be rerun.

    The upsert is skipped if there are no results, so stale files from a previous run are never loaded.
    """
    if not score_query(
        target.spark, source, scorer, result_schema, staging_path, batch_size, overwrite
    ):
        return 0
    return upsert(target, read_results(target.spark, staging_path, result_schema), keys)


def score_and_publish(
    source: RowSource,
    scorer: BatchFunction,
    result_schema: str,
    external_ids: DataFrame,
    target: CrmObject,
    keys: Sequence[str],
    transport: Transport,
    log: OutcomeLog,
) -> DataFrame:
    """Score rows once, bulk upsert the results to a CRM object, and return the stored outcomes.

    The results must include ``keys``, the join keys used to look up the target's ID field in ``external_ids``.
    """
    scores = materialize(score_rows(log.table.spark, source, scorer, result_schema))
    return publish_bulk(
        attach(scores, external_ids.select(*keys, target.id_field), keys),
        target,
        keys,
        transport,
        log,
    )
