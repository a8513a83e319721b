"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of the same length are interchangeable, so the packing plan for the whole corpus is computed from a length
histogram, whose size depends only on the capacity. The plan assigns a slot to the n-th piece of each length; Spark
numbers the pieces and joins them to the plan. The packing is as tight as on one machine, regardless of partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrays import sizes_to_offsets, row_indices, to_binary
from fleetlens.llm.documents import select_keyed_texts
from fleetlens.llm.runtime import map_texts
from fleetlens.llm.tokens import BATCH_BYTES, DocumentEncoder
from fleetlens.storage import materialize
from fleetlens.workers import get_shuffle_partitions

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than the capacity are
    split: the first piece holds the remainder and the others are full. Returns one row per piece: ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32`` (checksum of the ids as
    little-endian 32-bit integers), ``sequence_id`` (contiguous from 0), ``offset`` (token offset in the sequence, from
    0 with no gaps) and ``ids`` (little-endian, two bytes each if the vocabulary allows, otherwise four).

    A null or empty text produces one piece containing only the end id. Duplicate rows and rows with a null id are
    packed like any other. Pieces of equal length are ordered deterministically by their values. A very long text is
    tokenized in full by a single task. Empty input produces no pieces, and extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = DocumentEncoder.load(docs.sparkSession, tokenizer_file, end_id)
    texts = select_keyed_texts(docs).select("doc_id", "text")
    pieces = materialize(
        map_texts(
            texts,
            lambda batch: _split_into_pieces(batch, encoder, capacity),
            _PIECES_SCHEMA,
            BATCH_BYTES,
        )
    )
    histogram = dict(pieces.groupBy("length").count().collect())

    slots = _broadcast_int_table(
        docs.sparkSession,
        _allocate_slots(histogram, capacity),
        "length first stop together sequence place",
    )
    assigned = (
        _number_pieces(pieces, histogram)
        .join(slots, "length")
        .filter("number >= first AND number < stop")
    )
    return assigned.select(
        *pieces.drop("ids").columns,
        F.expr("sequence + (number - first) DIV together").alias("sequence_id"),
        F.expr("place + (number - first) % together * length").alias("offset"),
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length`` and ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield bin patterns (piece counts by length) with their repeat counts until the histogram is exhausted.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then swapped for the
    best-fitting pair of unpacked pieces, if their combined length is greater. Each pattern nearly exhausts some
    length, so there are at most a few patterns per length.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        pattern, free_space = Counter(), capacity
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidates[-1])
            pattern[length] = min(int(remaining[length]), free_space // length)
            remaining[length] -= pattern[length]
            free_space -= pattern[length] * length

        shortest = min(pattern)
        # Never swap out a bin's only piece, since it would just need another bin.
        pair = (
            _find_best_pair(remaining, free_space + shortest)
            if pattern.total() > 1
            else []
        )
        if sum(pair) > shortest:
            pattern = pattern - Counter([shortest]) + Counter(pair)
            remaining[shortest] += 1
            np.subtract.at(remaining, pair, 1)

        extra_repeats = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        remaining[list(pattern)] -= extra_repeats * np.array(list(pattern.values()))
        yield pattern, 1 + extra_repeats


def _find_best_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two piece lengths with the largest sum that fits in ``free_space``, or an empty list if no pair fits."""
    lengths = np.flatnonzero(remaining[:free_space])
    complements = lengths[
        np.maximum(np.searchsorted(lengths, free_space - lengths, side="right") - 1, 0)
    ]
    is_feasible = (lengths + complements <= free_space) & (
        (lengths != complements) | (remaining[lengths] > 1)
    )
    if not is_feasible.any():
        return []
    # Break ties in favor of the most balanced pair, which saves short pieces for small gaps.
    best = np.argmax(
        is_feasible
        * ((lengths + complements) * free_space + np.minimum(lengths, complements))
    )
    return [int(lengths[best]), int(complements[best])]


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as ``(length, first, stop, together, sequence, place)`` rows.

    Pieces of that length numbered in ``[first, stop)`` are assigned to consecutive sequences starting at ``sequence``,
    with ``together`` pieces per sequence beginning at token offset ``place``.
    """
    allocated, sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, allocated[length], allocated[
                length
            ] + count * repeats, count, sequence_id, offset
            allocated[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _number_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add ``number``, contiguous from 0 within each length. Frequent lengths are salted evenly to avoid skew."""
    spark = pieces.sparkSession
    bucket_size = sum(histogram.values()) // (8 * get_shuffle_partitions(spark)) + 1
    salt_counts = _broadcast_int_table(
        spark,
        ((length, -(-n // bucket_size)) for length, n in histogram.items()),
        "length cells",
    )
    key_columns = ("doc_id", "piece", "ids_crc32")
    salted = pieces.join(salt_counts, "length").withColumn(
        "cell", F.pmod(F.xxhash64(*key_columns), "cells")
    )

    bucket_offsets, running_counts = [], Counter()
    for length, salt, count in sorted(
        salted.groupBy("length", "cell").count().collect()
    ):
        bucket_offsets.append((length, salt, running_counts[length]))
        running_counts[length] += count
    row_number = F.row_number().over(
        Window.partitionBy("length", "cell").orderBy(*key_columns)
    )
    with_offsets = salted.join(
        _broadcast_int_table(spark, iter(bucket_offsets), "length cell before"),
        ["length", "cell"],
    )
    return with_offsets.withColumn("number", F.col("before") + row_number - 1)


def _broadcast_int_table(
    spark: SparkSession, rows: Iterator[tuple[int, ...]], header: str
) -> DataFrame:
    """Broadcast a table of integers. Its size scales with the capacity and partition count, not with the corpus."""
    names = header.split()
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return F.broadcast(spark.createDataFrame(pa.table(dict(zip(names, columns)))))


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: DocumentEncoder, capacity: int
) -> pa.RecordBatch:
    ids, doc_offsets = encoder.encode(batch["text"])
    first_piece = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
    doc_index = row_indices(first_piece)
    piece_index = np.arange(len(doc_index))
    piece_offsets = np.concatenate(
        [
            [0],
            doc_offsets[doc_index + 1]
            - (first_piece[doc_index + 1] - 1 - piece_index) * capacity,
        ]
    )
    ids_uint32 = ids.astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": (piece_index - first_piece[doc_index]).astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_index],
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                crc32(ids_uint32[start:stop]) for start, stop in pairwise(piece_offsets)
            ],
            "ids": to_binary(ids, piece_offsets),
        }
    )
