"""Utilities for limiting Spark driver memory usage across a long sequence of jobs."""

import gc
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def release_memory(spark: SparkSession) -> None:
    """Release memory held by completed jobs. Call between pipeline stages in a memory-constrained container.

    Spark cleans up broadcasts, checkpoints and shuffle files only after garbage collection in both Python and the JVM.
    Their allocators still retain the freed pages, which count against the container limit until returned to the OS.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    spark._jvm.System.gc()
    # This command is only available, and only needed, when the JVM runs on glibc.
    with suppress(Py4JError):
        _run_diagnostic_command(spark, "systemTrimNativeHeap")


def _run_diagnostic_command(spark: SparkSession, command: str) -> None:
    """Run a ``jcmd`` command in-process. The MBean server class is inaccessible, so invoke it via its interface."""
    java = spark._jvm.java
    management = spark._jvm.javax.management
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    arguments = spark.sparkContext._gateway.new_array(java.lang.Object, 4)
    arguments[0], arguments[1] = (
        management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        command,
    )
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
