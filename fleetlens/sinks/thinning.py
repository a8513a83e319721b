"""Copy-on-write row deletion for Parquet files.

Spark locates the rows using only the key columns and distributes the files across tasks. Each task copies its files in
columnar form with Arrow, which for wide tables is much cheaper than converting to rows and back.
"""

from __future__ import annotations

import uuid
from functools import partial
from pathlib import Path
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.workers import Batches, map_batches

_PRIMITIVE_TYPES = {
    "string",
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}
_BATCH_SIZE = 65_536


def can_copy(source_df: DataFrame, uri: str) -> bool:
    """Return whether Arrow can access the files without Hadoop configuration and write Spark-compatible types."""
    return urlparse(uri).scheme == "file" and all(
        data_type in _PRIMITIVE_TYPES for _, data_type in source_df.dtypes
    )


def copy_excluding_keys(source_df: DataFrame, keys_df: DataFrame, uri: str) -> None:
    """Copy each file scanned by ``source_df`` in full, except for rows whose key is in ``keys_df``.

    Each copy is written under ``uri``, in a directory named after the source file's parent directory.
    """
    positions_df = source_df.select(
        *keys_df.columns, "_metadata.file_path", "_metadata.row_index"
    )
    flagged_df = positions_df.join(
        keys_df.withColumn("_leaves", F.lit(True)), keys_df.columns, "left"
    )
    files_df = flagged_df.groupBy("file_path").agg(
        F.collect_list(F.when(F.col("_leaves"), F.col("row_index"))).alias("rows")
    )
    repartitioned_df = files_df.repartition(
        source_df.sparkSession.sparkContext.defaultParallelism
    )
    copied_df = map_batches(
        repartitioned_df,
        partial(_copy_files, uri=uri, job=uuid.uuid4()),
        "file_path string",
    )
    copied_df.write.format("noop").mode("append").save()


def _copy_files(batches: Batches, uri: str, job: uuid.UUID) -> Batches:
    for batch in batches:
        for file_uri, deleted_indices in zip(
            batch["file_path"].to_pylist(), batch["rows"]
        ):
            source = _to_local_path(file_uri)
            target_dir = _to_local_path(uri) / source.parent.name
            target_dir.mkdir(parents=True, exist_ok=True)
            # Each task attempt writes its own temp file and renames it to the same target, so retries are idempotent.
            temp_path = target_dir / f".{uuid.uuid4().hex}.unfinished"
            _copy_file(source, temp_path, deleted_indices.values.to_numpy())
            temp_path.replace(
                target_dir / f"part-{uuid.uuid5(job, file_uri)}.snappy.parquet"
            )
        yield batch.select(["file_path"])


def _copy_file(source: Path, target: Path, deleted_indices: np.ndarray) -> None:
    with pq.ParquetFile(source, coerce_int96_timestamp_unit="us") as reader:
        # Spark writes timestamps as INT96 by default, which Arrow reads as timezone-naive.
        int96_cols = {
            column.name for column in reader.schema if column.physical_type == "INT96"
        }
        source_schema, offset = reader.schema_arrow, 0
        fields = [
            f.with_type(pa.timestamp("us", "UTC")) if f.name in int96_cols else f
            for f in source_schema
        ]
        with pq.ParquetWriter(
            target, pa.schema(fields, source_schema.metadata), compression="snappy"
        ) as writer:
            for batch in reader.iter_batches(_BATCH_SIZE, use_threads=False):
                keep_mask = np.isin(
                    np.arange(offset, offset + len(batch)), deleted_indices, invert=True
                )
                writer.write_batch(
                    batch.filter(pa.array(keep_mask)).cast(writer.schema)
                )
                offset += len(batch)


def _to_local_path(uri: str) -> Path:
    return Path(url2pathname(urlparse(uri).path))
