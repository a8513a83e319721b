"""Removing passages that occur more than once in a corpus, found through fixed-block anchors.

1. Every document is cut into non-overlapping blocks of half a window, the anchors, and these are indexed. Any
   window of words holds a whole anchor of its document, wherever it starts.
2. Every run of as many words, at every position, probes the index. A repeated window is sure to hit the anchor
   inside its other occurrence.
3. Each hit is extended both ways, to all windows that contain it. Those that are found again among the extended
   hits are repeats, and overlapping ones merge into maximal passages.

Extensions meet by their fingerprints instead of pair by pair, so a passage with a million occurrences costs a
million steps. A window is mistaken for another with a chance below 2**-40.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    sizes_to_offsets,
    interval_mask,
    from_lists,
    row_indices_at,
    row_indices,
    ranges,
    run_offsets,
    to_lists,
)
from fleetlens.llm.documents import select_keyed_texts
from fleetlens.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffler
from fleetlens.llm.runtime import MEGABYTE, map_texts, steps
from fleetlens.llm.words import VERBATIM, TokenizedTexts, mix64, hash_windows
from fleetlens.storage import materialize
from fleetlens.workers import Batches, map_batches, get_shuffle_partitions

# Selects window start positions among the words of a batch, in ascending order.
WindowSelector = Callable[[pa.RecordBatch, TokenizedTexts], np.ndarray]

_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "u8"),
        ("high", "i8"),
        ("low", "i8"),
        ("start", "i4"),
        ("bucket", "u4"),
        ("lane", "u4"),
    ]
)
_ANCHOR, _PROBE, _HIT = range(3)
# False positives are discarded after extension, so probes are shuffled with truncated fingerprints and half the key.
_PROBE_BITS = 36
_MATCHES_SCHEMA = "high bigint, low bigint, starts array<int>"
_CLEANED_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, passages array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 50,
    anchors_per_task: int = 2_000_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document. Words are split on
    ASCII whitespace and compared verbatim. Returns one row per input row: ``doc_id``, ``text`` (without the passages
    and their trailing whitespace), ``n_words`` (before removal), ``n_removed`` and ``passages`` (half-open ranges
    of word positions).

    Each task holds about ``anchors_per_task`` index entries and shuffles to at most ``fan_out`` tasks at once.

    Null text becomes empty, and text shorter than a window is unchanged. Duplicate rows count as separate
    occurrences. A very long text is processed whole by a single task, which holds a few records per word. Rows with
    a null id are processed normally, empty input returns no rows, and extra columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word")
    spark = docs.sparkSession
    block_size = (window + 1) // 2
    keyed_docs = select_keyed_texts(docs).select(
        "doc_id", "text", "key.high", "key.low"
    )

    def make_shuffler(n_anchors: int | None) -> RecordShuffler:
        return RecordShuffler(
            _RECORD_DTYPE,
            max(
                get_shuffle_partitions(spark), (n_anchors or 0) // anchors_per_task + 1
            ),
            fan_out,
        )

    def select_all_ngrams(_: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
        return ranges(words.bounds[:-1], np.maximum(words.counts - block_size + 1, 0))

    def select_candidate_windows(
        batch: pa.RecordBatch, words: TokenizedTexts
    ) -> np.ndarray:
        hit_starts, row_idx = _positions(batch, words)
        starts = np.maximum(hit_starts + block_size - window, words.bounds[row_idx])
        stops = np.minimum(hit_starts, words.bounds[row_idx + 1] - window) + 1
        return np.flatnonzero(
            interval_mask(len(words), starts, np.maximum(starts, stops))
        )

    with steps(spark) as materialize_step:
        # Upper bound: a word and its separator take at least two bytes.
        max_anchors = docs.agg(
            F.sum(F.floor((F.octet_length("text") + 1) / (2 * block_size)))
        ).first()[0]
        probe_docs = keyed_docs.withColumn("low", F.lit(0))
        hits = materialize_step(
            _find_anchor_matches(
                probe_docs,
                select_all_ngrams,
                block_size,
                block_size,
                _PROBE_BITS,
                make_shuffler(max_anchors),
            ).drop("low")
        )
        max_candidates = hits.agg(F.sum(_max_windows(window - block_size + 1))).first()[
            0
        ]
        duplicates = materialize(
            _find_anchor_matches(
                keyed_docs.join(hits, "high"),
                select_candidate_windows,
                window,
                1,
                64,
                make_shuffler(max_candidates),
            )
        )
    return map_texts(
        keyed_docs.join(duplicates, ["high", "low"], "left"),
        lambda batch: _remove_passages(batch, window),
        _CLEANED_SCHEMA,
    )


def _max_windows(windows_per_hit: int) -> Column:
    return F.least(
        F.size("starts").cast("long") * windows_per_hit, F.array_max("starts") + 1
    )


def _find_anchor_matches(
    df: DataFrame,
    selector: WindowSelector,
    width: int,
    stride: int,
    fingerprint_bits: int,
    shuffler: RecordShuffler,
) -> DataFrame:
    """Return ``(high, low, starts)`` for the selected ``width``-word n-grams matching an anchor other than themselves.

    Anchors are the selected n-grams that start at a multiple of ``stride``. N-grams duplicated within a batch are
    marked as hits without probing, so a batch sends each fingerprint once and frequent passages cause no skew.
    """

    def mark_and_route_hits(records: np.ndarray, hit_idx: np.ndarray) -> None:
        records["fingerprint"][hit_idx], records["lane"][hit_idx] = 0, _HIT
        records["bucket"][hit_idx] = records["high"][hit_idx] % shuffler.buckets

    def build_shuffle_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(batch["text"], VERBATIM)
        hashes = words.hashes()
        positions = selector(batch, words)
        ngrams_per_row = np.diff(np.searchsorted(positions, words.bounds))
        fingerprints = hash_windows(hashes, width)[positions]
        ngrams = np.empty(len(positions), _RECORD_DTYPE)
        ngrams["fingerprint"] = fingerprints >> (64 - fingerprint_bits)
        ngrams["bucket"] = (
            hash_windows(mix64(hashes), width)[positions] % shuffler.buckets
        )
        for key_col in ("high", "low"):
            ngrams[key_col] = np.repeat(batch[key_col].to_numpy(), ngrams_per_row)
        ngrams["start"] = starts = positions - np.repeat(
            words.bounds[:-1], ngrams_per_row
        )
        ngrams["lane"] = _PROBE

        anchor_idx = np.flatnonzero(starts % stride == 0)
        anchor_idx = anchor_idx[~pd.Index(fingerprints[anchor_idx]).duplicated()]
        anchors = np.zeros(len(anchor_idx), _RECORD_DTYPE)
        anchors["fingerprint"], anchors["bucket"] = (
            ngrams["fingerprint"][anchor_idx],
            ngrams["bucket"][anchor_idx],
        )
        anchors["lane"] = _ANCHOR

        mark_and_route_hits(
            ngrams, np.flatnonzero(pd.Index(fingerprints).duplicated(keep=False))
        )
        return shuffler.pack(
            np.concatenate([anchors.view(np.uint8), ngrams.view(np.uint8)]).view(
                _RECORD_DTYPE
            )
        )

    def probe_anchors(batches: Batches) -> Batches:
        anchors, index = [], None
        for records in shuffler.open(batches):
            n_anchors, probes_end = np.searchsorted(records["lane"], [_PROBE, _HIT])
            anchors.append(records["fingerprint"][:n_anchors].copy())
            if n_anchors == len(records):
                continue
            if index is None:
                fingerprints, counts = np.unique(
                    np.concatenate(anchors), return_counts=True
                )
                index = pd.Index(fingerprints)
                counts = np.append(counts, 0)
            probes = records[n_anchors:probes_end]
            is_anchor = probes["start"] % stride == 0
            hit_idx = n_anchors + np.flatnonzero(
                counts[index.get_indexer(probes["fingerprint"])] > is_anchor
            )
            mark_and_route_hits(records, hit_idx)
            yield shuffler.pack(records.take(np.flatnonzero(records["lane"] == _HIT)))

    # Row order determines which rows share a batch, so sort to make a retried task emit the same records.
    shuffle_blocks = map_texts(
        df.sortWithinPartitions("high", "text"),
        build_shuffle_blocks,
        SHUFFLE_BLOCK_SCHEMA,
        4 * MEGABYTE,
    )
    hit_blocks = shuffler.deliver(
        map_batches(
            shuffler.deliver(shuffle_blocks), probe_anchors, SHUFFLE_BLOCK_SCHEMA
        )
    )
    matches = map_batches(
        hit_blocks,
        lambda batches: map(_group_by_document, shuffler.open(batches)),
        _MATCHES_SCHEMA,
    )
    return matches.groupBy("high", "low").agg(
        F.array_distinct(F.flatten(F.collect_set("starts"))).alias("starts")
    )


def _group_by_document(records: np.ndarray) -> pa.RecordBatch:
    """Return one row per document with its sorted, distinct start positions."""
    (high_codes, highs), (low_codes, lows) = pd.factorize(
        records["high"]
    ), pd.factorize(records["low"])
    doc_codes, keys = pd.factorize(high_codes << 32 | low_codes)
    packed_starts = np.sort(doc_codes << 32 | records["start"])
    packed_starts = packed_starts[run_offsets(packed_starts)[:-1]]
    starts = to_lists(packed_starts.astype(np.int32), run_offsets(packed_starts >> 32))
    return pa.record_batch(
        {"high": highs[keys >> 32], "low": lows[keys & 0xFFFFFFFF], "starts": starts}
    )


def _positions(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``starts`` column as batch-level word positions, along with the row index of each."""
    starts, offsets = from_lists(batch["starts"])
    row_idx = row_indices(offsets)
    return words.bounds[row_idx] + starts, row_idx


def _remove_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(batch["text"], VERBATIM)
    window_starts, _ = _positions(batch, words)
    removed = np.flatnonzero(
        interval_mask(len(words), window_starts, window_starts + window)
    )
    runs = run_offsets(
        removed - np.arange(len(removed)), row_indices_at(words.bounds, removed)
    )
    starts = removed[runs[:-1]]
    stops = removed[runs[1:] - 1] + 1
    row_idx = row_indices_at(words.bounds, starts)
    offsets = np.searchsorted(starts, words.bounds)

    # If the next word belongs to another text, the removed range extends to the end of the current text.
    byte_ranges = np.column_stack(
        [words.starts[starts], np.append(words.starts, len(words.data))[stops]]
    )
    byte_ranges -= words.origins[row_idx, None]
    cleaned_texts = []
    for text, (low, high) in zip(
        batch["text"].cast(pa.large_binary()).to_pylist(), pairwise(offsets)
    ):
        boundaries = [0, *byte_ranges[low:high].ravel().tolist(), len(text)]
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        )
    passages = pa.StructArray.from_arrays(
        [starts - words.bounds[row_idx], stops - words.bounds[row_idx]],
        ["start", "stop"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.diff(sizes_to_offsets(stops - starts)[offsets]),
            "passages": to_lists(passages, offsets),
        }
    )
