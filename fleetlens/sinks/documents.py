"""Document sink that writes one named file per document from the executors."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from fleetlens.storage import Folder


def write_documents(parts_df: DataFrame, output_dir: str) -> int:
    """Write text parts ``(path, part_no, text)`` to their paths under a shared directory; return the file count.

    Each document is streamed part by part to a temporary file rather than held in memory. The file is renamed only
    when complete, so task retries and reruns always overwrite the target with a complete document.
    """
    uri = re.sub("^s3[an]:", "s3:", Folder(parts_df.sparkSession, output_dir).uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        file_count = 0
        for path, document_parts in groupby(rows, itemgetter("path")):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"The path {path!r} leaves the output folder")
            target_path = f"{root}/{path}"
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path, compression=None) as file:
                for part in document_parts:
                    file.write(part["text"].encode())
            fs.move(temp_path, target_path)
            file_count += 1
        yield pa.record_batch({"written": [file_count]})

    sorted_df = (
        parts_df.repartition("path")
        .sortWithinPartitions("path", "part_no")
        .select("path", "text")
    )
    return (
        sorted_df.mapInArrow(write_partition, "written bigint")
        .groupBy()
        .sum()
        .first()[0]
        or 0
    )
