"""Detect benchmark contamination in a corpus to keep evaluation data out of the training set.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Every n-gram of ``window``
words in a benchmark item is a pattern, and shorter items are used whole. Each document is read once, without being
shuffled, and matched against all patterns using word-level Wu-Manber.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import interval_mask, row_indices_at, ranges, to_lists
from fleetlens.llm.documents import select_keyed_texts, text_or_empty
from fleetlens.llm.runtime import MEGABYTE, make_text_udf
from fleetlens.llm.words import ALPHANUMERIC_TRANSLATION_TABLE, TokenizedTexts
from fleetlens.llm.wu_manber import WuManber
from fleetlens.operators.costly import with_column_no_pushdown

_MATCHES_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
# Every Python worker holds the entire compiled benchmark in memory, at about five times the size of its text.
_MAX_BENCHMARK_BYTES = 512 * MEGABYTE


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    part_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """For each input row, report the words covered by an n-gram from the ``(item_id, text)`` benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_words`` (matched word positions), ``item_ids`` (sorted strings),
    ``contaminated`` (at least one word and at least ``percent`` percent of all words match) and ``key``.

    The benchmark is compiled and broadcast in shards of about ``part_bytes`` of text, and all shards are matched in
    a single scan of the corpus. Raises ``ValueError`` if the benchmark exceeds 512 MB.

    Documents with null or empty text have no words and are not contaminated; null or empty items match nothing. Items
    with a null ID still match but are omitted from ``item_ids``. An n-gram shared by several items reports all of
    them, and duplicate items are reported once. Duplicate documents and null document IDs get no special handling,
    and a very long document is searched whole by one task. An empty corpus returns no rows, and an empty benchmark
    produces no matches. Extra columns are ignored.
    """
    return _with_benchmark_matches(
        select_keyed_texts(docs), benchmark, window, part_bytes
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        "hit_words",
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
        _is_contaminated(percent).alias("contaminated"),
        "key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    part_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all input columns.

    Matching and filtering run in a single pass, with no join or second scan.
    """
    matches = _with_benchmark_matches(
        select_keyed_texts(docs, F.struct("*").alias("document")),
        benchmark,
        window,
        part_bytes,
    )
    return matches.filter(~_is_contaminated(percent)).select("document.*")


def _is_contaminated(percent: int) -> Column:
    n_hit = F.size("hit_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window must hold at least one word")
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    if total_bytes > _MAX_BENCHMARK_BYTES:
        raise ValueError(
            f"A benchmark of {total_bytes} bytes is too large to broadcast"
        )
    n_shards = total_bytes // part_bytes + 1
    shards = (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_id)
        for shard_id in range(n_shards)
    )
    broadcasts = [
        spark.sparkContext.broadcast(_Patterns(shard.toArrow(), window))
        for shard in shards
    ]
    match_udf = make_text_udf(
        spark,
        lambda texts: _find_benchmark_matches(texts, (bc.value for bc in broadcasts)),
        _MATCHES_SCHEMA,
        4 * MEGABYTE,
    )
    return with_column_no_pushdown(docs, "found", match_udf(F.col("text"))).select(
        *docs.columns, "found.*"
    )


def _find_benchmark_matches(
    texts: pa.Array, shards: Iterable[_Patterns]
) -> pa.StructArray:
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TRANSLATION_TABLE)
    encoded_words = words.to_arrow().dictionary_encode()
    empty_result = (*np.zeros((3, 0), np.int64), pa.array([], pa.string()))
    *index_arrays, item_ids = zip(
        empty_result,
        *(
            result
            for shard in shards
            for result in shard.search(encoded_words, words.bounds)
        ),
    )
    starts, stops, rows = map(np.concatenate, index_arrays)

    hits = np.flatnonzero(interval_mask(len(words), starts, stops))
    positions = (hits - words.bounds[row_indices_at(words.bounds, hits)]).astype(
        np.int32
    )
    hit_words = to_lists(positions, np.searchsorted(hits, words.bounds))
    row_order = np.argsort(rows)
    item_id_lists = to_lists(
        pa.concat_arrays(item_ids).take(row_order),
        np.searchsorted(rows[row_order], np.arange(len(texts) + 1)),
    )
    return pa.StructArray.from_arrays(
        [words.counts, hit_words, item_id_lists], ["n_words", "hit_words", "item_ids"]
    )


class _Patterns:
    """Compiled benchmark n-grams. Each length has its own matcher, so short items do not limit shift distances."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        words = TokenizedTexts.of(
            items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION_TABLE
        )
        encoded_words = words.to_arrow().dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        token_ids = self._symbols(encoded_words)
        widths = np.minimum(words.counts, window)
        self._tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            item_rows = np.flatnonzero(widths == width)
            ngram_counts = words.counts[item_rows] - width + 1
            starts = ranges(words.bounds[item_rows], ngram_counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(token_ids, width)[starts]
            _, first_indices, inverse = np.unique(
                ngrams, axis=0, return_index=True, return_inverse=True
            )
            pattern_ids, item_indices = _distinct_pairs(
                inverse.ravel(), np.repeat(item_rows, ngram_counts)
            )
            item_offsets = np.searchsorted(
                pattern_ids, np.arange(len(first_indices) + 1)
            )
            matcher = WuManber(token_ids, starts[first_indices], width)
            self._tables.append(
                (matcher, item_indices.astype(np.int32), item_offsets.astype(np.int32))
            )

    def search(
        self, encoded_words: pa.DictionaryArray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """For each pattern length, yield the match starts and stops, and row indices paired with matched item IDs."""
        token_ids = self._symbols(encoded_words)
        for matcher, item_indices, item_offsets in self._tables:
            starts, pattern_ids = matcher.search(token_ids)
            rows = row_indices_at(offsets, starts)
            within_row = starts + matcher.width <= offsets[rows + 1]
            rows, pattern_ids = _distinct_pairs(
                rows[within_row], pattern_ids[within_row]
            )
            n_items = item_offsets[pattern_ids + 1] - item_offsets[pattern_ids]
            rows, matched_items = _distinct_pairs(
                np.repeat(rows, n_items),
                item_indices[ranges(item_offsets[pattern_ids], n_items)],
            )
            yield starts[within_row], starts[
                within_row
            ] + matcher.width, rows, self._item_ids.take(matched_items)

    def _symbols(self, encoded_words: pa.DictionaryArray) -> np.ndarray:
        """Map words to token IDs. All out-of-vocabulary words share one ID."""
        vocab_ids = pc.index_in(
            encoded_words.dictionary, value_set=self._vocabulary
        ).fill_null(len(self._vocabulary))
        return vocab_ids.to_numpy().astype(np.uint32)[encoded_words.indices.to_numpy()]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(left, right)`` pairs in ascending order."""
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
