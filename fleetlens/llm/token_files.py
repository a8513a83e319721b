"""Read and write a tokenized corpus as compact binary files, ordered by document id.

Token ids are replaced by their frequency rank in the corpus, so the 256 most frequent take one byte and nearly all
others take two. All numbers are little-endian. An output folder contains:

``ranks.u32``
    The lookup table from rank to token id.
``<number>.tok``
    Shards, whose names sort in document order. A shard is a sequence of blocks. Each block has a header (``TOK1``,
    the document, token and data byte counts, and the CRC-32 of the block body), an index (each document's
    id, id validity flag and token count), and the control and data bytes of :mod:`varbyte`.
``manifest``
    A Parquet table of the shards and their starting token offsets. It is written last, so its presence
    marks the output as complete.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import varbyte
from fleetlens.llm.arrays import sizes_to_offsets, from_binary, run_offsets, to_binary
from fleetlens.llm.documents import text_or_empty
from fleetlens.llm.runtime import MEGABYTE, split_batches_by_bytes, steps
from fleetlens.llm.tokens import BATCH_BYTES, DocumentEncoder
from fleetlens.storage import Folder
from fleetlens.workers import Batches, map_batches, get_shuffle_partitions

_RANKS_FILE = "ranks.u32"
_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIQQI")
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCK_BYTES = MEGABYTE // 4


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int
) -> None:
    """Tokenize each document, append ``end_id``, and write the corpus to a new or empty folder in shared storage.

    Null or empty text produces only the end id. Null ids sort first, rows with the same id are ordered by text
    checksum, and duplicate rows are preserved. Ties in token frequency are broken by token id. A very long text
    is tokenized whole by a single task. Empty input produces a folder with no shards, and extra columns are
    ignored.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if any(target.names()):
        raise FileExistsError(f"{folder} is not empty")
    encoder = DocumentEncoder.load(spark, tokenizer_file, end_id)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sorted_texts = texts.orderBy("doc_id", F.crc32("text")).withColumn(
        "position", F.monotonically_increasing_id()
    )
    with steps(spark) as materialize_step:
        tokenized = materialize_step(_tokenize_and_count(sorted_texts, encoder))
        totals = (
            tokenized.filter(F.col("id").isNotNull()).groupBy("id").sum("n").toArrow()
        )
        frequencies = np.zeros(encoder.size, np.int64)
        frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
        rank_to_id = np.argsort(-frequencies, kind="stable")
        target.write_bytes(_RANKS_FILE, rank_to_id.astype("<u4").tobytes())

        tokens = tokenized.filter(F.col("id").isNull()).drop("id", "n")
        shards = materialize_step(
            _write_shards(
                tokens,
                _arrow_uri(target),
                np.argsort(rank_to_id).astype("<u4"),
                encoder.dtype,
            )
        )
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        shards.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as little-endian 32-bit integers. Reading a corrupt shard raises an error.
    """
    uri = _arrow_uri(Folder(spark, folder))

    def read_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        with fs.open_input_stream(f"{root}/{_RANKS_FILE}") as file:
            rank_to_id = np.frombuffer(file.read(), "<u4")
        for shard in (row for batch in batches for row in batch.to_pylist()):
            start = shard["start"]
            with fs.open_input_stream(
                f"{root}/{shard['shard']}", buffer_size=8 * MEGABYTE
            ) as file:
                for index, ranks in read_blocks(file):
                    offsets = sizes_to_offsets(index["n_tokens"])
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                index["doc_id"].copy(), mask=~index["has_id"]
                            ),
                            "start": start + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_binary(rank_to_id.take(ranks), offsets),
                        }
                    )
                    start += len(ranks)
            if start != shard["start"] + shard["n_tokens"]:
                raise ValueError(
                    f"The shard {shard['shard']} is damaged: blocks are missing"
                )

    shards = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(
        shards,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_blocks(shard: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index and token ranks of each block in an open shard. Can also be used outside Spark."""
    while header := shard.read(_HEADER.size):
        magic, n_docs, n_tokens, data_size, checksum = _HEADER.unpack(header)
        if magic != _MAGIC:
            raise ValueError("The shard is damaged: a block has no header")
        index, control, data = map(
            shard.read,
            (n_docs * _INDEX_DTYPE.itemsize, varbyte.control_size(n_tokens), data_size),
        )
        if crc32(index + control + data) != checksum:
            raise ValueError("The shard is damaged: a block fails its checksum")
        yield np.frombuffer(index, _INDEX_DTYPE), varbyte.decode(
            control, data, n_tokens
        )


def _tokenize_and_count(df: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Return each document's ``ids``, plus per-task ``(id, n)`` frequency rows to avoid a separate counting pass."""

    def tokenize_partition(batches: Batches) -> Batches:
        counts = np.zeros(encoder.size, np.int64)
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            counts += np.bincount(ids, minlength=encoder.size)
            nulls = pa.nulls(len(batch), pa.int64())
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["position"],
                    to_binary(ids, offsets),
                    nulls,
                    nulls,
                ],
                columns,
            )
        seen_ids = np.flatnonzero(counts)
        nulls = pa.nulls(len(seen_ids), pa.int64())
        yield pa.record_batch(
            [
                nulls,
                nulls,
                pa.nulls(len(seen_ids), pa.binary()),
                seen_ids,
                counts[seen_ids],
            ],
            columns,
        )

    columns = ["doc_id", "position", "ids", "id", "n"]
    return map_batches(
        df,
        tokenize_partition,
        "doc_id bigint, position bigint, ids binary, id bigint, n bigint",
    )


def _write_shards(
    tokens: DataFrame, uri: str, id_to_rank: np.ndarray, dtype: np.dtype
) -> DataFrame:
    """Write one shard per contiguous range of documents, using a temp file and rename so that retries are safe."""

    def write_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for range_start, blocks in groupby(
            _split_contiguous_ranges(
                split_batches_by_bytes(batches, "ids", _BLOCK_BYTES)
            ),
            itemgetter(0),
        ):
            name = f"{range_start:020d}.tok"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            n_tokens = 0
            with fs.open_output_stream(temp_path) as file:
                for _, block in blocks:
                    ids, offsets = from_binary(block["ids"], dtype)
                    file.write(
                        _block(block["doc_id"], np.diff(offsets), id_to_rank.take(ids))
                    )
                    n_tokens += len(ids)
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"shard": [name], "n_tokens": [n_tokens]})

    return map_batches(tokens, write_partition, "shard string, n_tokens bigint")


def _split_contiguous_ranges(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at gaps in ``position`` and yield each slice with the start position of its contiguous range."""
    range_start = next_position = None
    for batch in batches:
        positions = batch["position"].to_numpy()
        for start, stop in pairwise(run_offsets(positions - np.arange(len(positions)))):
            if positions[start] != next_position:
                range_start = int(positions[start])
            next_position = positions[stop - 1] + 1
            yield range_start, batch.slice(start, stop - start)


def _block(doc_ids: pa.Array, token_counts: np.ndarray, ranks: np.ndarray) -> bytes:
    index = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_valid(), token_counts], dtype=_INDEX_DTYPE
    )
    control, data = varbyte.encode(ranks)
    body = index.tobytes() + control + data
    return _HEADER.pack(_MAGIC, len(index), len(ranks), len(data), crc32(body)) + body


def _arrow_uri(folder: Folder) -> str:
    return re.sub("^s3[an]:", "s3:", folder.uri)
