"""Collocation mining: find phrases whose parts occur together far more often than separately.

1. Generate a suffix at every word, truncated at punctuation or the maximum phrase length, with the language as its
   leading token. Each batch emits its distinct suffixes once, weighted by occurrence count.
2. Partition suffixes by their first word, so that one task sees all occurrences of the phrases it counts. For a hot
   prefix (one that starts too many suffixes for a single task), extend the partition key with the next word.
3. Sort each task's suffixes with multikey quicksort, where the size of an equal partition is a phrase's count, and
   prune infrequent partitions. Hot prefixes span several tasks, so their partial counts are summed afterwards.

Words are compared as text. Hashes are only used for partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    row_indices_at,
    row_indices,
    ranges,
    to_binary,
)
from fleetlens.llm.documents import select_keyed_texts
from fleetlens.llm.multikey import END, frequent_prefixes
from fleetlens.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ArrowShuffler
from fleetlens.llm.runtime import MEGABYTE, map_texts, steps
from fleetlens.llm.words import (
    LOWERCASE_TRANSLATION_TABLE,
    TokenizedTexts,
    mix64,
    hash_spans,
)
from fleetlens.operators.joins import skew_safe_join
from fleetlens.storage import Materializer, materialize
from fleetlens.workers import Batches, map_batches, get_shuffle_partitions

_SPACE = ord(" ")
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_IS_DELIMITER = np.isin(np.arange(256), list(_PHRASE_DELIMITERS))
_TRANSLATION_TABLE = bytes(
    _SPACE if code in _PHRASE_DELIMITERS else LOWERCASE_TRANSLATION_TABLE[code]
    for code in range(256)
)

# ``words`` has a trailing space after each word; ``route`` is the number of words in the partition key.
_SUFFIX_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "lang": pa.string(),
        "words": pa.binary(),
        "weight": pa.int32(),
        "route": pa.int16(),
    }
)
# Sample one in this many suffixes to plan the partitioning. The final counts do not depend on the plan.
_SAMPLE_STRIDE = 256
# Maximum number of hot prefixes to broadcast, at 8 bytes each.
_MAX_HOT_PREFIXES = 1 << 20
# Salt bucket counts for successive top-k rounds, so that no task sorts an entire language.
_TOP_K_SALT_BUCKETS = (4096, 64)


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
    suffixes_per_task: int = 1_000_000,
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language among those found by :func:`count_phrases`.

    A phrase that occurs ``a`` times, split into parts that occur ``l`` and ``r`` times, has the Dice coefficient
    ``2a / (l + r)``. Its ``score`` is the minimum over all splits in integer millionths, with ties going to the
    earliest split. A phrase is dropped if a longer frequent phrase contains it and has at least ``covered_percent``
    of its count.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's word count) and ``score``.
    Score ties are broken by count, then by phrase byte order. See :func:`count_phrases` for edge cases.
    """
    counts = count_phrases(
        docs,
        max_words=max_words,
        min_count=min_count,
        suffixes_per_task=suffixes_per_task,
    )
    n_words = F.col("n_words")
    words = F.split("phrase", " ")
    candidates = counts.where(n_words >= 2).withColumnRenamed("count", "a")

    def slice_phrase(start: Column | int, size: Column | int) -> Column:
        return F.array_join(F.slice(words, start, size), " ")

    def join_part_count(splits: DataFrame, side: str) -> DataFrame:
        part_counts = counts.select(
            "lang", F.col("phrase").alias(f"{side}_part"), F.col("count").alias(side)
        )
        return skew_safe_join(splits, part_counts, "lang", f"{side}_part")

    subphrase_cols = [
        F.when(
            (n_words > size) & (n_words >= start + size - 1), slice_phrase(start, size)
        )
        for size in range(2, max_words)
        for start in range(1, max_words - size + 2)
    ]
    subphrases = candidates.select(
        "lang",
        F.explode(F.array(*subphrase_cols).cast("array<string>")).alias("phrase"),
        "a",
    )
    superphrase_counts = (
        subphrases.dropna().groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    uncovered = candidates.join(superphrase_counts, ["lang", "phrase"], "left").where(
        F.col("longer").isNull()
        | (100 * _widen_count("longer") < covered_percent * _widen_count("a"))
    )

    split_at = F.col("cut")
    splits = uncovered.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    splits = reduce(
        join_part_count,
        "lr",
        splits.withColumns(
            {
                "l_part": slice_phrase(1, split_at),
                "r_part": slice_phrase(split_at + 1, n_words),
            }
        ),
    )
    score = F.call_function(
        "div", 2_000_000 * _widen_count("a"), _widen_count("l") + _widen_count("r")
    ).alias("score")
    scored = splits.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    top_phrases = _select_top_phrases(
        scored.select("lang", "phrase", "a", "weakest.*"), top
    )
    word_totals = counts.where(n_words == 0).select("lang", F.col("count").alias("n"))
    return top_phrases.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def count_phrases(
    docs: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    suffixes_per_task: int = 1_000_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for phrases that occur at least ``min_count`` times.

    ASCII letters are lowercased and words are split on spaces and tabs. Phrases never cross a line break or any of
    ``.,;:!?``, and overlapping occurrences are counted. The empty phrase holds the language's total word count. Each
    task sorts about ``suffixes_per_task`` suffixes and shuffles to at most ``fan_out`` other tasks at once.

    Null text is treated as empty, and a null language becomes ``und``. IDs are ignored, so duplicate rows are counted
    each time. A very long text is processed whole by one task, which needs about 30 times its size in memory. Empty
    input returns no rows, and extra columns are ignored.
    """
    if min(max_words, min_count, suffixes_per_task) < 1:
        raise ValueError(
            "The phrase length, the least count and the size of a task must be positive"
        )
    spark = docs.sparkSession
    texts = select_keyed_texts(
        docs, F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    ).select("lang", "text")
    with steps(spark) as materializer:
        n_buckets, hot_prefixes = _plan_buckets(
            texts, max_words, suffixes_per_task, materializer
        )
        shuffler = ArrowShuffler(_SUFFIX_SCHEMA, n_buckets, fan_out)
        hot_prefixes_bc = spark.sparkContext.broadcast(hot_prefixes)

        def pack_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
            return shuffler.pack(
                _Suffixes.of(batch, max_words).routed(hot_prefixes_bc.value, n_buckets)
            )

        def count_partition(blocks: Batches) -> Batches:
            if batches := list(shuffler.open(blocks)):
                yield _count_frequent_phrases(pa.concat_batches(batches), min_count)

        blocks = shuffler.deliver(
            map_texts(texts, pack_suffixes, SHUFFLE_BLOCK_SCHEMA, 4 * MEGABYTE)
        )
        partial_counts = map_batches(
            blocks,
            count_partition,
            "lang string, phrase binary, n_words bigint, count bigint",
        )
        by_phrase = partial_counts.groupBy(
            "lang", F.rtrim(F.col("phrase").cast("string")).alias("phrase"), "n_words"
        )
        counts = materialize(
            by_phrase.agg(F.sum("count").alias("count")).where(
                F.col("count") >= min_count
            )
        )
    hot_prefixes_bc.destroy()
    return counts


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes of a batch. The suffix at word ``i`` has ``lengths[i]`` words and language ``langs[lang_of[i]]``."""

    words: TokenizedTexts
    lengths: np.ndarray
    langs: pa.Array
    lang_of: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, max_words: int) -> _Suffixes:
        words = TokenizedTexts.of(batch["text"], _TRANSLATION_TABLE)
        langs = batch["lang"].cast(pa.string()).dictionary_encode()
        data, offsets = from_binary(batch["text"])
        delimiter_positions = np.flatnonzero(_IS_DELIMITER[data])
        rows = row_indices_at(offsets, delimiter_positions)
        segment_starts = np.searchsorted(
            words.starts, delimiter_positions - offsets[rows] + words.origins[rows]
        )
        segment_offsets = np.sort(np.concatenate([segment_starts, words.bounds]))
        lengths = np.minimum(
            np.repeat(segment_offsets[1:], np.diff(segment_offsets))
            - np.arange(len(words)),
            max_words,
        )
        return cls(
            words,
            lengths,
            langs.dictionary,
            np.repeat(langs.indices.to_numpy(), words.counts),
        )

    def beginnings(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the n-word prefix hashes of the suffixes at ``starts`` for n = 1, 2, ..., skipping shorter suffixes."""
        hashes, depth = self._lang_hashes(starts), 0
        while len(starts):
            hashes = self._extended(hashes, starts + depth)
            yield hashes
            depth += 1
            has_next_word = self.lengths[starts] > depth
            starts = starts[has_next_word]
            hashes = hashes[has_next_word]

    def routed(self, hot_prefixes: pd.Index, n_buckets: int) -> pa.RecordBatch:
        """Bucket each distinct suffix by its shortest non-hot prefix, or by the whole suffix if all are hot."""
        tokens = _append_spaces(self.words)
        starts, weights = self._distinct(tokens.dictionary_encode().indices.to_numpy())
        hashes = self._lang_hashes(starts)
        key_lengths = np.ones(len(starts), np.int16)
        lengths = self.lengths[starts]
        pending = np.arange(len(starts))
        while len(pending):
            hashes[pending] = self._extended(
                hashes[pending], starts[pending] + key_lengths[pending] - 1
            )
            pending = pending[
                hot_prefixes.get_indexer(hashes[pending].view(np.int64)) >= 0
            ]
            key_lengths[pending] += 1
            pending = pending[key_lengths[pending] <= lengths[pending]]
        bucket_ids = (hashes % n_buckets).astype(np.int32)
        langs = self.langs.take(self.lang_of[starts])
        return pa.record_batch(
            [bucket_ids, langs, _joined(tokens, starts, lengths), weights, key_lengths],
            _SUFFIX_SCHEMA,
        )

    def _distinct(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one start position and the occurrence count for each distinct suffix."""
        suffix_ids = self.lang_of.astype(np.int64)
        for depth in range(self.lengths.max(initial=0)):
            next_token_ids = np.where(
                self.lengths > depth, np.roll(token_ids, -depth) + 1, 0
            )
            suffix_ids, _ = pd.factorize(suffix_ids << 32 | next_token_ids)
        weights = np.bincount(suffix_ids).astype(np.int32)
        starts = np.empty(len(weights), np.intp)
        starts[suffix_ids] = np.arange(len(suffix_ids))
        return starts, weights

    def _lang_hashes(self, starts: np.ndarray) -> np.ndarray:
        data, offsets = from_binary(self.langs)
        return hash_spans(data, offsets[:-1], offsets[1:])[self.lang_of[starts]]

    def _extended(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return mix64(
            hashes
            + hash_spans(
                self.words.data,
                self.words.starts[positions],
                self.words.stops[positions],
            )
        )


def _plan_buckets(
    texts: DataFrame, max_words: int, suffixes_per_task: int, materializer: Materializer
) -> tuple[int, pd.Index]:
    """Return the bucket count and the hashes of hot prefixes, those estimated to fill over a quarter of a bucket."""

    def sample_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        suffixes = _Suffixes.of(batch, max_words)
        rng = np.random.default_rng(len(suffixes.words.data))
        starts = rng.integers(
            max(len(suffixes.words), 1),
            size=rng.poisson(len(suffixes.words) / _SAMPLE_STRIDE),
        )
        hashes_by_length = [np.zeros(0, np.uint64), *suffixes.beginnings(starts)]
        n_words = np.repeat(
            np.arange(len(hashes_by_length)), list(map(len, hashes_by_length))
        )
        return pa.record_batch(
            {
                "beginning": np.concatenate(hashes_by_length).view(np.int64),
                "n_words": n_words,
            }
        )

    sampled = map_texts(
        texts, sample_prefixes, "beginning bigint, n_words bigint", 4 * MEGABYTE
    )
    prefix_loads = materializer(
        sampled.groupBy("beginning", "n_words").agg(
            (F.count("*") * _SAMPLE_STRIDE).alias("load")
        )
    )
    total_load = prefix_loads.where("n_words = 1").agg(F.sum("load")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession), total_load // suffixes_per_task + 1
    )
    # Identical maximum-length suffixes cannot be split across buckets, but are shuffled only once per batch.
    hot_prefixes = prefix_loads.where(
        (F.col("n_words") < max_words) & (F.col("load") > total_load / n_buckets / 4)
    )
    top_prefixes = hot_prefixes.orderBy(F.desc("load"), "beginning").limit(
        min(4 * n_buckets * max_words, _MAX_HOT_PREFIXES)
    )
    return n_buckets, pd.Index(
        np.unique(top_prefixes.toArrow()["beginning"].to_numpy())
    )


def _count_frequent_phrases(suffixes: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    """Count the frequent prefixes of these suffixes, including partial counts for hot prefixes."""
    data, offsets = from_binary(suffixes["words"])
    byte_offsets = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    tokens = to_binary(data, byte_offsets)
    token_offsets = np.searchsorted(byte_offsets, offsets)

    suffix_starts = token_offsets[:-1] + 2 * np.arange(len(suffixes))
    token_ids = np.full(len(tokens) + 2 * len(suffixes), END, np.int32)
    token_ids[suffix_starts] = suffixes["lang"].dictionary_encode().indices.to_numpy()
    token_ids[np.arange(len(tokens)) + 2 * row_indices(token_offsets) + 1] = (
        tokens.dictionary_encode().indices.to_numpy()
    )

    weights = suffixes["weight"].to_numpy()
    key_lengths = suffixes["route"].to_numpy()
    suffix_indices, depths, counts = frequent_prefixes(
        token_ids, suffix_starts, weights, min_count, exempt=key_lengths
    )
    return pa.record_batch(
        {
            "lang": suffixes["lang"].take(suffix_indices),
            "phrase": _joined(tokens, token_offsets[suffix_indices], depths - 1),
            "n_words": depths - 1,
            "count": counts,
        }
    )


def _append_spaces(words: TokenizedTexts) -> pa.Array:
    """Return every word with a trailing space."""
    in_word = words.data != _SPACE
    return to_binary(
        words.data[in_word | np.roll(in_word, 1)],
        sizes_to_offsets(words.stops - words.starts + 1),
    )


def _joined(tokens: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    data, offsets = from_binary(tokens.take(ranges(starts, lengths)))
    return to_binary(data, offsets[sizes_to_offsets(lengths)])


def _select_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    def select_top_k(df: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy("lang", *salt_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window).cast("long")).where(
            F.col("rank") <= top
        )

    return select_top_k(
        reduce(
            select_top_k,
            (
                F.pmod(F.xxhash64("phrase"), n_buckets)
                for n_buckets in _TOP_K_SALT_BUCKETS
            ),
            scored,
        )
    )


def _widen_count(col_name: str) -> Column:
    """Cast a count column to decimal to avoid overflow in multiplication."""
    return F.col(col_name).cast("decimal(20, 0)")
