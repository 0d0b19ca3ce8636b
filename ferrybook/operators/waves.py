"""Distribute remote service calls across Spark tasks.

Results are persisted as each task finishes, so tasks should be short. A job's task count also caps the number
of concurrent calls. When a service has a concurrency limit, the work is split into sequential jobs (waves).
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.session import make_temp_path, get_tuning_setting


class Wave(NamedTuple):
    """The rows processed by one job and their partition count."""

    rows: DataFrame
    tasks: int


def split_into_waves(df: DataFrame, group: Sequence[Column | str]) -> Iterator[Wave]:
    """Split ``df`` into one or more sequential waves, keeping each ``group`` in a single partition of one wave.

    Each partition has about ``rowsPerServiceTask`` rows. ``df`` is read twice, so materialize expensive input first.
    """
    spark, row_count = df.sparkSession, df.count()
    required_tasks = math.ceil(
        row_count / get_tuning_setting(spark, "rowsPerServiceTask")
    )
    tasks_per_wave = max(
        required_tasks, min(row_count, spark.sparkContext.defaultParallelism), 1
    )
    tasks_per_wave = min(
        tasks_per_wave, get_tuning_setting(spark, "serviceTasks") or tasks_per_wave
    )
    num_waves = math.ceil(required_tasks / tasks_per_wave)
    for wave_df in (
        iter_materialized_batches(df, F.pmod(F.xxhash64(*group), num_waves))
        if num_waves > 1
        else [df]
    ):
        yield Wave(wave_df.repartition(tasks_per_wave, *group), tasks_per_wave)


def iter_materialized_batches(
    df: DataFrame, batch_id_col: Column
) -> Iterator[DataFrame]:
    """Write ``df`` once, partitioned by an integer batch ID, and yield one DataFrame per partition in ID order."""
    spark = df.sparkSession
    temp_path = make_temp_path(spark, "turns")
    batched_df = df.withColumn("turn_no", batch_id_col.cast("bigint"))
    batched_df.hint("rebalance", "turn_no").write.partitionBy("turn_no").parquet(
        temp_path
    )
    batch_ids_df = (
        spark.read.schema(batched_df.schema)
        .parquet(temp_path)
        .select("turn_no")
        .distinct()
    )
    for (batch_id,) in sorted(batch_ids_df.collect()):
        yield spark.read.schema(df.schema).parquet(f"{temp_path}/turn_no={batch_id}")
