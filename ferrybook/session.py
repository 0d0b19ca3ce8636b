"""Spark session setup, default configuration, and the shared directory for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Defaults for the library's `spark.ferrybook.<name>` settings.
TUNING_DEFAULTS = {
    # Maximum number of tasks calling a service concurrently; 0 means limited only by cluster size.
    "serviceTasks": 0,
    # Target number of rows a task sends or fetches before its results are persisted.
    "rowsPerServiceTask": 20_000,
    # Row count above which a hot key is split into slices for running totals.
    "hotKeyRows": 100_000,
    # Maximum measured size at which merge keys are broadcast.
    "broadcastBytes": 64 * 2**20,
    # Maximum broadcast size of the Bloom filter used for key sets above that threshold.
    "bloomFilterBytes": 256 * 2**20,
    # Split size for parsing a directory's files in parallel.
    "pieceBytes": 4 * 2**20,
    # Rows per partition of a table that is range-partitioned by its merge key.
    "rowsPerKeyRange": 20_000_000,
}

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed pages and payloads are small but expensive to process, so keep even small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Otherwise, jobs with many materialized steps retain every step's shuffle files until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows can contain entire pages or documents, so also limit Arrow batches by size in bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Let service-backed data sources push query filters down into their requests.
    "spark.sql.python.filterPushdown.enabled": "true",
    # JSON with duplicate keys is still well-formed; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Passes and slices repeat the same stages, so compile their generated code once and reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

_CONFIGURED_SETTING = "spark.ferrybook.configured"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ferrybook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to an existing session without overriding explicitly set values."""
    if not spark.conf.get(_CONFIGURED_SETTING, None):
        defaults = dict(RUNTIME_SETTINGS)
        if is_local(spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        for name, value in defaults.items():
            spark.conf.set(name, spark.conf.get(name, value))
        # Pickle the Python worker helpers by value so the package need not be installed on executors.
        cloudpickle.register_pickle_by_value(sys.modules[__package__])
        spark.conf.set(_CONFIGURED_SETTING, "true")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ferrybook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], T], **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Run an action that consumes all rows, and return its result with metrics observed in the same job.

    Metrics are exact even with task retries, provided the action itself doesn't shuffle the rows. The action must use
    the given DataFrame directly: Spark reports no metrics for one that is only accessed through a view.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    result = action(rows.observe(observation, *metric_columns))
    return result, observation.get


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics without running an extra job."""
    return run_with_metrics(rows, materialize, **metrics)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_tuning_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a tuning setting, falling back to ``TUNING_DEFAULTS``."""
    return int(spark.conf.get(f"spark.ferrybook.{name}", str(TUNING_DEFAULTS[name])))


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first error."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
