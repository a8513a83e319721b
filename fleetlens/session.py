"""SparkSession setup for the CLI and tests. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which would make casting wide records several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates a few hundred classes, which would be recompiled for each batch at the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With artifact isolation, the codegen compiler queries the application for every class name it tries to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a call site per column expression dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Otherwise, a small dataset spanning many daily partitions is written sequentially by a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Without its native library, Hadoop spawns a process for every local file it creates, including checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Listing a local directory on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``local_cores`` threads, or use the ``spark-submit`` master if None."""
    builder = SparkSession.builder.appName("fleetlens").config(map=RECOMMENDED_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=SINGLE_MACHINE_SETTINGS)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that a small write does not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        # Wrap each action separately, or the threads would share the same Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
