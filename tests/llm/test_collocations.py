"""Test phrase counts and collocations against pure-Python reference implementations."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import collocations
from fleetlens.llm.collocations import count_phrases, mine_collocations
from fleetlens.llm.multikey import END, frequent_prefixes
from fleetlens.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_corpus,
    lower,
    random_text,
    word_ngrams,
)


def reference_ngram_counts(rows, max_words, min_count):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words, lang = re.findall(r"[^\x20\x09]+", segment), (
                "und" if lang is None else lang
            )
            counts[lang, ()] += len(words)
            counts.update(
                (lang, ngram)
                for size in range(1, max_words + 1)
                for ngram in word_ngrams(words, size)
            )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(rows, min_count, top):
    counts = reference_ngram_counts(rows, 4, min_count)
    ranked = Counter()
    subsumed = {
        (lang, sub_ngram)
        for (lang, ngram), count in counts.items()
        for size in range(2, len(ngram))
        for sub_ngram in word_ngrams(ngram, size)
        if 100 * count >= 80 * counts[lang, sub_ngram]
    }
    scored = []
    for (lang, ngram), freq in counts.items():
        if len(ngram) > 1 and (lang, ngram) not in subsumed:
            split_counts = [
                (counts[lang, ngram[:split]], counts[lang, ngram[split:]])
                for split in range(1, len(ngram))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * freq // sum(pair)
            )
            scored.append(
                (
                    lang,
                    " ".join(ngram),
                    freq,
                    left,
                    right,
                    counts[lang, ()],
                    2_000_000 * freq // (left + right),
                )
            )
    for lang in {row[0] for row in scored}:
        lang_rows = sorted(
            (row for row in scored if row[0] == lang),
            key=lambda row: (-row[-1], -row[2], row[1].encode()),
        )
        ranked.update(
            (lang, rank, *row[1:]) for rank, row in enumerate(lang_rows[:top], start=1)
        )
    return ranked


def random_documents(count):
    rng = random.Random(5)
    words = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "z",
        "\N{GRINNING FACE}",
        "￮",
        "new york city",
        "new york",
        "ha ha ha",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ".",
        ", ",
        "\n",
        "\r",
        "\v",
        "?",
        "\N{NO-BREAK SPACE}",
    ]
    for doc_id in range(count):
        parts = (
            rng.choice([*words, f"w{rng.randrange(60)}"]) + rng.choice(separators)
            for _ in range(rng.randrange(90))
        )
        yield doc_id, "".join(parts), rng.choice(["en", "en", "pt BR", "", "und", None])


ROWS = [*random_documents(400), *((*row, "en") for row in EDGE_CASE_DOCUMENTS)]


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 3))),
    st.integers(1, 6),
)
def test_counts_frequent_and_exempt_prefixes(strings, min_count):
    symbols = np.array(
        [symbol for string, _ in strings for symbol in (*string, END)], np.int32
    )
    offsets = np.cumsum([0, *(len(string) + 1 for string, _ in strings)])[:-1]
    weights = np.array([weight for _, weight in strings])
    exempt = np.array([string[:1] == [0] for string, _ in strings])
    counts = Counter()
    for string, weight in strings:
        counts.update(
            {tuple(string[:size]): weight for size in range(1, len(string) + 1)}
        )
    actual = zip(*frequent_prefixes(symbols, offsets, weights, min_count, exempt))
    assert sorted(
        (tuple(strings[index][0][:size]), count) for index, size, count in actual
    ) == sorted(
        (prefix, count)
        for prefix, count in counts.items()
        if count >= min_count or prefix == (0,)
    )


@pytest.mark.parametrize(
    ("max_words", "options"),
    [(1, {}), (4, {}), (5, {"suffixes_per_task": 3000, "fan_out": 5})],
)
def test_phrase_counts_are_independent_of_partitioning(spark, max_words, options):
    counts = count_phrases(
        make_corpus(spark, ROWS), max_words=max_words, min_count=3, **options
    )
    expected = reference_ngram_counts(ROWS, max_words, 3)
    assert collect_multiset(counts) == Counter(
        (lang, " ".join(ngram), len(ngram), count)
        for (lang, ngram), count in expected.items()
    )


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_reference(spark, top):
    assert collect_multiset(
        mine_collocations(make_corpus(spark, ROWS), min_count=2, top=top)
    ) == reference_collocations(ROWS, 2, top)


def test_buckets_stay_balanced_with_skewed_bigram(spark):
    docs = make_corpus(
        spark,
        [(n, " of the ".join(random_text(n, 300).split()), "en") for n in range(200)],
    ).select("lang", "text")
    buckets, hot_keys = collocations._plan_buckets(docs, 4, 10_000, materialize)
    batch = docs.toArrow().combine_chunks().to_batches()[0]
    bucket_sizes = np.bincount(
        collocations._Suffixes.of(batch, 4).routed(hot_keys, buckets)["bucket"]
    )
    assert len(bucket_sizes) > 10 and bucket_sizes.max() < 1.2 * bucket_sizes.mean()


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, " .\n", "en")]]
)
def test_corpus_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(make_corpus(spark, rows), min_count=1).collect() == []
