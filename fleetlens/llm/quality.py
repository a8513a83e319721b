"""Quality filters with adaptive thresholds per language and source.

Typical values vary: German words are longer than English ones, and a programming forum has more symbols than
a newspaper. Instead of fixed cut-offs, each signal uses outlier fences around its group's quartiles (Tukey,
1977). The quartiles come from Greenwald-Khanna sketches, which are built per task and merged by Spark.
Unlike a percentile cut-off, fences reject nothing from a group that has no outliers.

Fence widths are derived from the data: the interquartile range plus the effect of one extra occurrence on a short
document in the group, estimated from a sketch of document sizes. This keeps the width nonzero when most documents
have no symbols. Ratios vary more in short documents, so their fences widen by the square root of the size ratio.
Everything here runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.documents import (
    WHITE_SPACE,
    WORD_PATTERN,
    bind_once,
    select_keyed_texts,
    exclude_by_key,
)
from fleetlens.operators.costly import with_column_no_pushdown
from fleetlens.operators.joins import null_safe_join
from fleetlens.storage import materialize

_GROUP_COLUMNS = ("lang", "source")
_REPEAT_WORDS = 8


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts from :func:`compute_text_stats`. High outliers are flagged, as are low ones if ``two_sided``.

    Each occurrence adds ``step`` to the numerator, ``part``.
    """

    name: str
    part: str
    whole: str
    step: int = 1
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)

    def is_beyond(self, fence: Column) -> Column:
        width = fence.width * F.sqrt(
            F.greatest(F.try_divide(fence.size, self.whole), F.lit(1))
        )
        return ~self.value.between(fence.low - width, fence.high + width)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("capitals", "n_capitals", "word_chars"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines"),
    Signal("repetition", "n_repeat_words", "n_words", step=2 * _REPEAT_WORDS),
    Signal("stuttering", "n_stutters", "n_words"),
)


@dataclass(frozen=True)
class QualityRules:
    """Two global base rules, plus outlier fences set ``reach`` times a group's spread beyond its quartiles.

    A source with fewer than ``min_group`` documents passing the base rules falls back to the fences for its
    language. If the language also has too few, no fences apply.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_group: int = 30
    sketch_accuracy: int = 10_000

    @property
    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the :func:`compute_text_stats` counts and quality flags for documents with ``lang`` and ``source`` columns.

    Adds ``base_failed``, ``outliers`` (the signals outside their fences) and ``kept`` (passes both checks). A null or
    empty text has no words and fails. A null language or source forms its own group. Fence bounds are inclusive.
    Duplicate rows and rows with a null id are counted and evaluated like any other. A very long text is processed
    in full as a single row. Empty input produces no rows, and extra columns are ignored.
    """
    stats = materialize(compute_text_stats(docs))
    with_fences = null_safe_join(
        stats, materialize(compute_fences(stats, rules)), _GROUP_COLUMNS, how="left"
    )
    outlier_names = (
        F.when(signal.is_beyond(F.col(signal.name)), signal.name)
        for signal in rules.signals
    )
    evaluated = with_fences.select(
        *stats.columns,
        rules.base_failed.alias("base_failed"),
        F.array_compact(F.array(*outlier_names).cast("array<string>")).alias(
            "outliers"
        ),
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    return exclude_by_key(
        docs,
        materialize(evaluate_quality(docs, rules).filter(~F.col("kept")).select("key")),
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute per-document counts in a single pass, without shuffling the texts.

    ``n_words`` counts words separated by ASCII whitespace and ``word_chars`` counts their code points, of which
    ``n_symbols`` are in ``#*$%&|<>`` and ``n_capitals`` are uppercase. ``n_lines`` counts non-blank lines, of which
    ``n_dup_lines`` duplicate an earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs more
    than once in the text, and ``n_stutters`` counts words equal to the preceding word.
    """
    df = with_column_no_pushdown(
        select_keyed_texts(docs, *_GROUP_COLUMNS), "words", _split_words(F.col("text"))
    )
    df = df.withColumns(
        {
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "fingerprints": _window_fingerprints(F.col("words")),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words"), F.col("fingerprints")),
        "n_stutters": F.size(
            F.filter("words", lambda word, i: word == F.get("words", i - 1))
        ),
    }
    return df.select(
        "key",
        "doc_id",
        *_GROUP_COLUMNS,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def compute_fences(stats: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute a fence struct for each signal, per language and source, from the rows that pass the base rules.

    For documents of at least ``size``, the fences lie ``width`` beyond the quartiles ``low`` and ``high``.
    """

    def build_fence(signal: Signal) -> Column:
        ratio_quartiles, size_quartiles = (
            F.percentile_approx(value, [0.25, 0.75], rules.sketch_accuracy)
            for value in (signal.value, signal.whole)
        )
        fence = F.struct(
            (ratio_quartiles[0] if signal.two_sided else F.lit(float("-inf"))).alias(
                "low"
            ),
            ratio_quartiles[1].alias("high"),
            (
                rules.reach
                * (
                    ratio_quartiles[1]
                    - ratio_quartiles[0]
                    + signal.step / F.greatest(size_quartiles[0], F.lit(1))
                )
            ).alias("width"),
            size_quartiles[1].alias("size"),
        )
        return F.when(F.count("*") >= rules.min_group, fence).alias(signal.name)

    valid_stats = stats.filter(~rules.base_failed)
    all_fences = F.struct(*map(build_fence, rules.signals))
    source_fences = valid_stats.groupBy(*_GROUP_COLUMNS).agg(all_fences)
    lang_fences = valid_stats.groupBy("lang").agg(all_fences)
    joined = null_safe_join(
        source_fences.toDF(*_GROUP_COLUMNS, "own"),
        lang_fences.toDF("lang", "wider"),
        ["lang"],
    )
    names = [signal.name for signal in rules.signals]
    return joined.select(
        *_GROUP_COLUMNS,
        *(
            F.coalesce(F.col("own")[name], F.col("wider")[name]).alias(name)
            for name in names
        ),
    )


def _split_words(text: Column) -> Column:
    """Split text on whitespace. Splitting on one literal character is much faster than matching each word with a regex."""
    for char in WHITE_SPACE.strip(" "):
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _window_fingerprints(words: Column) -> Column:
    """Return a fingerprint of the 8-gram starting at each word, or null where fewer than eight words remain.

    Each word is hashed once. The 2-, 4- and 8-gram hashes are then built from two n-grams of half the length.
    """

    def double_ngrams(ngram_hashes: Column, length: int) -> Column:
        def combine_with_next(hashes: Column) -> Column:
            next_hashes = F.slice(hashes, length + 1, F.size(hashes))
            return F.zip_with(
                hashes,
                next_hashes,
                lambda left, right: left.bitwiseXOR(F.shiftleft(right, 4 * length)),
            )

        return bind_once(ngram_hashes, combine_with_next)

    return reduce(
        double_ngrams, (1, 2, 4), F.transform(words, lambda word: F.crc32(word))
    )


def _repeated_words(words: Column, fingerprints: Column) -> Column:
    """Count the words covered by repeated 8-grams.

    Most texts have no duplicate fingerprints. In the rest, n-grams that share a fingerprint are compared as strings
    to rule out hash collisions.
    """
    n_ngrams = F.size(words) - _REPEAT_WORDS + 1
    fingerprints = F.slice(fingerprints, 1, n_ngrams)

    def extract_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = (F.get(words, start + offset) for offset in range(_REPEAT_WORDS))
        return F.struct(F.concat_ws(" ", *ngram).alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WORDS)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    # Pack a hash into the high 32 bits and the n-gram's start into the low 32 bits; integers sort faster than structs.
    packed_keys = F.transform(
        fingerprints,
        lambda fingerprint, start: F.shiftleft(F.xxhash64(fingerprint), 32) + start,
    )
    candidates = _filter_duplicates_by_key(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, extract_ngram), lambda ngram: ngram.words
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(fingerprints)) == n_ngrams, 0)
        .otherwise(bind_once(F.sort_array(repeated["start"]), count_covered_words))
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. Values must sort primarily by their key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(F.get(sorted_values, i - 1)))
            | (key(x) == key(F.get(sorted_values, i + 1))),
        )

    return bind_once(F.sort_array(values), keep_adjacent_duplicates)
