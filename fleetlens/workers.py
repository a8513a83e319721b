"""Helpers for running this package's functions in Python workers without installing it on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.storage import Folder, new_shared_path

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors, then apply ``work`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, module in _iter_modules(
                resources.files("fleetlens"), "fleetlens"
            ):
                archive.writestr(name, module.read_bytes())
        path = new_shared_path(spark)
        name = f"{path.rpartition('/')[2]}.zip"
        Folder(spark, path).write_bytes(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{path}/{name}")
        _shipped_contexts.add(spark.sparkContext)


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
