"""Shuffle per-word records in compressed blocks, at a cost of a few bytes per record.

As individual Spark rows, these records would be several times the size of the corpus. A block holds one batch's
records for one bucket, transposed into byte planes so that everything except the hashes compresses to almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.arrays import run_offsets
from fleetlens.workers import Batches, map_batches

SHUFFLE_BLOCK_SCHEMA = "bucket int, lane int, count int, content binary"
_REPACK_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles NumPy records that have the fields ``bucket`` (less than ``buckets``) and ``lane`` (less than 4).

    With more buckets than ``fan_out``, per-bucket blocks would be tiny. The shuffle then runs in multiple stages:
    each block covers a range of buckets, and blocks are merged and split into narrower ranges between stages.
    """

    layout: np.dtype
    buckets: int
    fan_out: int = 1024

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Compress records into ``SHUFFLE_BLOCK_SCHEMA`` rows. A retried task must batch the same records together."""
        return self._pack(records, self._ranges()[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle blocks into one partition per bucket, sorted by lane in an order that is deterministic across retries."""

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            return df.repartitionById(self.buckets, "bucket").sortWithinPartitions(
                "lane", "content"
            )

        for width in self._ranges()[1:]:
            blocks = map_batches(
                repartition_and_sort(blocks),
                partial(self._repack, width=width),
                SHUFFLE_BLOCK_SCHEMA,
            )
        return repartition_and_sort(blocks)

    def open(self, batches: Batches) -> Iterator[np.ndarray]:
        """Decompress blocks and yield their records in arrays of bounded size."""
        buffered, count = [], 0
        for batch in batches:
            for size, content in zip(batch["count"].to_pylist(), batch["content"]):
                byte_planes = pa.decompress(
                    content.as_buffer(), size * self.layout.itemsize, codec="zstd"
                )
                buffered.append(
                    np.frombuffer(byte_planes, np.uint8).reshape(-1, size).T
                )
                count += size
                if count >= _REPACK_BATCH_SIZE:
                    yield self._joined(buffered, count)
                    buffered, count = [], 0
        if buffered:
            yield self._joined(buffered, count)

    def _joined(self, chunks: list[np.ndarray], count: int) -> np.ndarray:
        return (
            np.concatenate(
                chunks, out=np.empty((count, self.layout.itemsize), np.uint8)
            )
            .view(self.layout)
            .ravel()
        )

    def _ranges(self) -> list[int]:
        """Return the number of buckets a block covers at each shuffle stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _repack(self, batches: Batches, width: int) -> Batches:
        return (self._pack(records, width) for records in self.open(batches))

    def _pack(self, records: np.ndarray, width: int) -> pa.RecordBatch:
        block_keys = (
            records["bucket"] // width % self.fan_out * 4 + records["lane"]
        ).astype(np.uint16)
        order = np.argsort(block_keys, kind="stable")
        offsets = run_offsets(block_keys[order])
        record_bytes = records.view(np.uint8).reshape(-1, self.layout.itemsize)
        payloads = [
            pa.compress(
                record_bytes.take(order[start:stop], axis=0).T.copy(),
                codec="zstd",
                asbytes=True,
            )
            for start, stop in pairwise(offsets)
        ]
        first_records = records[order[offsets[:-1]]]
        return _build_shuffle_blocks(
            first_records["bucket"], first_records["lane"], np.diff(offsets), payloads
        )


@dataclass(frozen=True)
class ArrowShuffler(RecordShuffler):
    """Shuffles the rows of Arrow batches, which may contain text, by their ``bucket`` column using a single lane."""

    layout: pa.Schema

    def open(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        buffered, count = [], 0
        for batch in batches:
            for content in batch["content"]:
                buffered.append(
                    pa.ipc.open_stream(content.as_buffer()).read_next_batch()
                )
                count += len(buffered[-1])
                if count >= _REPACK_BATCH_SIZE:
                    yield pa.concat_batches(buffered)
                    buffered, count = [], 0
        if buffered:
            yield pa.concat_batches(buffered)

    def _pack(self, records: pa.RecordBatch, width: int) -> pa.RecordBatch:
        def serialize(batch: pa.RecordBatch) -> bytes:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, self.layout, options=options) as writer:
                writer.write_batch(batch)
            return sink.getvalue().to_pybytes()

        buckets = records["bucket"].to_numpy()
        block_keys = (buckets // width % self.fan_out).astype(np.uint16)
        order = np.argsort(block_keys, kind="stable")
        offsets = run_offsets(block_keys[order])
        payloads = [
            serialize(records.take(order[start:stop]))
            for start, stop in pairwise(offsets)
        ]
        return _build_shuffle_blocks(
            buckets[order[offsets[:-1]]],
            np.zeros(len(payloads)),
            np.diff(offsets),
            payloads,
        )


def _build_shuffle_blocks(
    buckets: np.ndarray, lanes: np.ndarray, counts: np.ndarray, payloads: list[bytes]
) -> pa.RecordBatch:
    int_columns = [column.astype(np.int32) for column in (buckets, lanes, counts)]
    return pa.record_batch(
        [*int_columns, pa.array(payloads, pa.binary())],
        ["bucket", "lane", "count", "content"],
    )
