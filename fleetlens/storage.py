"""Shared storage utilities: directory access on the cluster's file system and materialized intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fleetlens.session import run_concurrently

Materializer = Callable[[DataFrame], DataFrame]

# Safe as a delimiter because Hadoop normalizes it out of every path.
_PATH_DELIMITER = "/./"


class Folder:
    """A directory on any Hadoop-compatible file system, for small metadata files and non-recursive listings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = _path_class(spark._jvm)
        self._files, self._root = _resolve_hadoop_path(spark, path)
        if (
            "getRawFileSystem" in dir(self._files)
            and self._files.getUri().getScheme() == "file"
        ):
            # Bypass checksums: a local file and its checksum file cannot be renamed atomically.
            self._files = self._files.getRawFileSystem()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the names of the immediate children, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        joined_paths = _path_joiner(self._spark._jvm)(
            self._files.listStatus(self._root)
        )
        return [
            path.rpartition("/")[2]
            for path in joined_paths.split(_PATH_DELIMITER)
            if path
        ]

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each ``part-*`` file directly in this directory."""
        return [
            status.getLen()
            for status in self._files.globStatus(
                self._hadoop_path(self._root, "part-*")
            )
            or []
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return (
            self._files.getContentSummary(self._root).getLength()
            if self._files.exists(self._root)
            else 0
        )

    def read_text(self, name: str) -> str | None:
        path = self._hadoop_path(self._root, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so an interrupted write leaves either the old or the new content."""
        path, temp_path = (
            self._hadoop_path(self._root, filename)
            for filename in (name, f".{name}.unfinished")
        )
        stream = self._files.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, path)

    def move_files(self, target: Folder) -> None:
        """Move the top-level files to a directory on the same file system. A retry moves any remaining files."""
        target.create()
        for name in self.names():
            self._rename(
                self._hadoop_path(self._root, name),
                self._hadoop_path(target._root, name),
            )

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if self._files.rename(source, target):
            return
        # HDFS and object stores only support overwriting on rename through the newer FileContext API.
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        ).rename(source, target, options)


def new_shared_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``, the folder that outlives any one executor.

    Only a single-machine session may leave the setting unset.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/fleetlens-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage once and return a DataFrame that reads the result.

    The result has no lineage, survives executor loss and has size statistics that Spark uses to plan
    broadcast joins. The returned DataFrame is lazy, so the files are kept until the application exits.
    """
    spark = rows.sparkSession
    temp_path = new_shared_path(spark)
    materialized_df = _materialize_to_parquet(spark, rows, temp_path)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Any], /, **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Run an action that evaluates ``rows`` once, and return its result with metrics observed in the same pass.

    Metrics must be aggregates of bounded size. They may be missing if ``rows`` is empty.
    """
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    try:
        return result, observation.get
    except Py4JJavaError:
        # Spark drops the metrics when it optimizes away an empty plan, and PySpark fails on the missing metrics.
        if observation._jo.getRow().size():
            raise
        return result, {}


def no_string_stats_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable min/max statistics for string columns.

    These statistics are slow to compute and do not enable data skipping on unsorted strings.
    """
    return {
        f"parquet.column.statistics.enabled#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "string"
    }


def read_first_bytes(spark: SparkSession, uri: str, max_bytes: int) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing it if needed."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        if codec := hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
            path
        ):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    temp_path = new_shared_path(spark)
    try:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, f"{temp_path}/{uuid.uuid4().hex}"
        )
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _path_class(jvm: JVMView) -> JavaClass:
    return jvm.org.apache.hadoop.fs.Path


@cache
def _path_joiner(jvm: JVMView) -> Callable[[JavaObject], str]:
    """Return a function that joins a listing's paths into one string in the JVM, avoiding five Py4J calls per entry."""
    to_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
    to_seq = jvm.scala.Predef.genericWrapArray
    return lambda statuses: to_seq(to_paths(statuses)).mkString(_PATH_DELIMITER)


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.options(**no_string_stats_options(rows)).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
