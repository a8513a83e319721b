"""Tests for decontamination, URL filtering and quality filtering against brute-force references."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm.bloom import BloomFilterCascade
from fleetlens.llm.decontamination import drop_contaminated, find_contamination
from fleetlens.llm.quality import drop_low_quality, evaluate_quality, compute_text_stats
from fleetlens.llm.runtime import steps
from fleetlens.llm.url_filter import classify_urls
from fleetlens.llm.wu_manber import WuManber
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_corpus,
    lower,
    random_text,
    word_ngrams,
    with_clashing_columns,
    split_words,
)
from tests.samples import make_df

ITEM_SCHEMA = "item_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "action string, host string, path string"


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@settings(deadline=None)
@given(st.integers(1, 7), st.integers(2, 9), st.integers(0, 900), st.integers(0, 999))
def test_wu_manber_finds_all_matches(pattern_length, alphabet_size, text_length, seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(alphabet_size, size=text_length, dtype=np.uint32)
    ngrams = word_ngrams(text.tolist(), pattern_length)
    patterns = sorted(
        {
            *ngrams[::97],
            *ngrams[-1:],
            *map(tuple, rng.integers(alphabet_size, size=(9, pattern_length)).tolist()),
        }
    )
    matcher = WuManber(
        np.array(patterns, np.uint32).ravel(),
        pattern_length * np.arange(len(patterns)),
        pattern_length,
    )
    matches = zip(*matcher.search(text))
    assert sorted(matches) == [
        (start, patterns.index(ngram))
        for start, ngram in enumerate(ngrams)
        if ngram in patterns
    ]


@pytest.mark.parametrize("part_bytes", [10**6, 200])
def test_contamination_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    long_item = random_text(1, 20).split()
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[3:17])),
        *[(2, "Short, item!")] * 2,
        (3, "DÉJÀ"),
        (4, "déjà"),
    ]
    items += [(5, None), (6, "?!"), (None, "nameless item")]
    texts = [
        "-".join(long_item[:13]).upper(),
        " ".join(long_item[:12]),
        " ".join(long_item[12:]),
        f"{random_text(2, 247)} {' '.join(long_item[3:16])}",
        f"{random_text(3, 248)} {' '.join(long_item[3:16])}",
        f"short item short item {' '.join(long_item)} short",
        "item of a nameless item",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    expected = Counter()
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(item_text))
            for item_id, item_text in items
            if tokenize(item_text)
        ):
            patterns = set(word_ngrams(item_words, min(13, len(item_words))))
            for start, ngram in enumerate(word_ngrams(words, min(13, len(item_words)))):
                if ngram in patterns:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        sorted_item_ids = tuple(sorted(map(str, matched_item_ids - {None})))
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(matched_positions)),
            sorted_item_ids,
            20 * len(matched_positions) >= len(words) > 0,
        ] += 1
    benchmark_df = with_clashing_columns(make_df(spark, ITEM_SCHEMA, items))
    assert (
        collect_multiset(
            find_contamination(
                make_corpus(spark, rows), benchmark_df, part_bytes=part_bytes
            ).drop("key")
        )
        == expected
    )


def test_find_contamination_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_corpus(spark, [(1, "a")]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_multiset(result_df, "n_words", "contaminated") == {(1, False): 1}


@pytest.mark.parametrize("part_bytes", [10**6, 100])
def test_drop_contaminated_filters_without_join_and_preserves_columns(
    spark, capsys, part_bytes
):
    items = [(1, random_text(1, 13)), (2, random_text(2, 13))]
    # Each item alone covers less than 5% of the text, the contamination threshold.
    rows = [
        (1, f"{items[0][1]} {random_text(3, 400)} {items[1][1]}"),
        (1, f"{items[0][1]} {random_text(3, 400)}"),
    ]
    docs_df = make_corpus(spark, rows + EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(
        docs_df, make_df(spark, ITEM_SCHEMA, items), part_bytes=part_bytes
    )
    plan = get_query_plan(clean_df, capsys)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df) == collect_multiset(
        make_corpus(spark, rows[1:] + EDGE_CASE_DOCUMENTS)
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Join" not in plan


def test_bloom_cascade_is_exact_despite_false_positives_per_level(spark):
    universe_df = spark.range(3000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    with steps(spark) as materialize_step:
        cascade = BloomFilterCascade.build(
            universe_df.filter("id % 10 = 0"),
            universe_df.union(universe_df),
            materialize_step,
            first_probes=3,
        )
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(
            cascade.holds(F.col("key")) != (F.col("id") % 10 == 0)
        ).count()
        == 0
    )


def test_classify_urls_applies_longest_matching_rule_without_join(spark, capsys):
    rules = [
        ("allow", "com", "/"),
        ("block", "example.com", "/en/"),
        ("allow", "WWW.example.com", "/en/"),
        ("block", "test", None),
        ("allow", "a.test", "/"),
        ("block", "test", "/xy"),
        ("allow", "both.invalid", "/"),
        ("block", "both.invalid", "/"),
    ]
    expected_by_url = {
        "https://m.Example.COM/en/1?q=/fr/#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=http://b.test/": ("example.com", "", None, "allow"),
        "://É.test": ("É.test", "", "test", "block"),
        "http://a.test/xy": ("a.test", "/xy", "a.test/", "allow"),
        "http://both.invalid/a\nb": ("both.invalid", "/a\nb", "both.invalid/", "block"),
        f"http://{'b.' * 5000}test/{'x' * 9000}": (
            f"{'b.' * 5000}test",
            f"/{'x' * 9000}",
            "test",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected_by_url), (0, next(iter(expected_by_url))), (None, "")]
    classified_df = classify_urls(
        with_clashing_columns(make_df(spark, PAGE_SCHEMA, rows)),
        make_df(spark, RULE_SCHEMA, rules),
    )
    assert collect_multiset(classified_df) == Counter(
        (page_id, *expected_by_url[url]) for page_id, url in rows
    )
    assert not re.search(
        "Join|Exchange|Python|Arrow", get_query_plan(classified_df, capsys)
    )


def test_classify_urls_matches_brute_force_with_random_rules_and_deep_cascade(
    spark, monkeypatch
):
    rng = random.Random(8)
    cascades = []
    original_build = BloomFilterCascade.build

    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices("xyz/", k=rng.randint(0, max_path_chars))
        )

    rules = {
        random_host_and_path(3, 3): rng.choice(["allow", "block"]) for _ in range(300)
    }
    pages = [random_host_and_path(4, 5) for _ in range(1500)]
    expected = Counter()
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected[
            page_id,
            host,
            path,
            best_rule and "".join(best_rule),
            rules.get(best_rule, "allow"),
        ] += 1

    monkeypatch.setattr(
        BloomFilterCascade,
        "build",
        lambda *args: cascades.append(original_build(*args)) or cascades[-1],
    )
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(pages)
        ],
    )
    rules_df = make_df(
        spark, RULE_SCHEMA, [(action, *rule) for rule, action in rules.items()]
    )
    assert (
        collect_multiset(classify_urls(pages_df, rules_df, first_probes=3)) == expected
    )
    assert len(cascades[0].levels) > 2


def test_classify_urls_handles_empty_inputs_and_rejects_invalid_rules(spark):
    pages_df = make_df(spark, PAGE_SCHEMA, [(1, "http://a.test/")])
    rules_df = make_df(spark, RULE_SCHEMA, [("allow", "test", "/")])
    assert collect_multiset(
        classify_urls(pages_df, rules_df.limit(0), default="block"), "rule", "verdict"
    ) == {(None, "block"): 1}
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    with pytest.raises(ValueError, match="no rule"):
        classify_urls(pages_df, make_df(spark, RULE_SCHEMA, [("allow", None, "/")]))


def test_text_stats_match_brute_force_without_python_udfs(spark, capsys):
    eight_words = random_text(1, 8)
    texts = [
        f"{eight_words} x {eight_words}",
        "a " * 8,
        "a " * 9,
        "#*$%&|<>! a\n\n \n\nb\nb\nb \nb",
        random_text(2, 20_000, 3),
    ]
    rows = [
        *enumerate(texts + [random_text(seed, 60, 2) for seed in range(20)]),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = Counter()
    for doc_id, text in rows:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        ngram_counts = Counter(word_ngrams(words, 8))
        repeated_positions = {
            start + n
            for start, ngram in enumerate(word_ngrams(words, 8))
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
        n_symbols, n_dup_lines = sum(map((text or "").count, "#*$%&|<>")), len(
            lines
        ) - len(set(lines))
        base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        expected[
            doc_id,
            len(words),
            len("".join(words)),
            n_symbols,
            n_dup_lines,
            len(repeated_positions),
            base_failed,
            not base_failed,
        ] += 1
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert (
        collect_multiset(
            evaluate_quality(make_corpus(spark, rows)),
            "doc_id",
            *stat_columns,
            "base_failed",
            "kept",
        )
        == expected
    )
    assert not re.search(
        "Python|Arrow",
        get_query_plan(compute_text_stats(make_corpus(spark, rows)), capsys),
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    word = "plumless"
    colliding_word = "buckeroo"
    suffix = random_text(1, 7)
    assert crc32(word.encode()) == crc32(colliding_word.encode())
    docs_df = make_corpus(
        spark,
        [
            (1, f"{word} {suffix} {colliding_word} {suffix}"),
            (2, f"{word} {suffix} {colliding_word} {suffix} x {word} {suffix}"),
        ],
    )
    assert collect_multiset(
        compute_text_stats(docs_df), "doc_id", "n_repeat_words"
    ) == {(1, 0): 1, (2, 16): 1}


def test_outlier_thresholds_are_per_source_with_language_fallback_for_small_sources(
    spark,
):
    def make_text_with_symbols(seed):
        rng = random.Random(seed)
        return " ".join(
            word + "$" * (rng.random() < 0.6) for word in random_text(seed, 80).split()
        )

    baseline_rows = [(n, random_text(n, 80), "en", None) for n in range(200)]
    baseline_rows += [
        (200 + n, make_text_with_symbols(n), "en", "forum") for n in range(40)
    ]
    outlier_candidates = [
        (-1, make_text_with_symbols(50), "en", None),
        (-2, make_text_with_symbols(50), "en", "forum"),
        (-3, make_text_with_symbols(50), "en", "tiny"),
        (-4, make_text_with_symbols(50), None, "tiny"),
        (-5, " ".join(word * 3 for word in random_text(51, 80).split()), "en", None),
        (
            -6,
            " ".join(f"{word} {word}" for word in random_text(52, 40).split()),
            "en",
            None,
        ),
    ]
    quality_df = evaluate_quality(
        make_corpus(spark, baseline_rows + outlier_candidates)
    )
    # The symbols also increase word length, which has low variance in these sources.
    length_and_symbols = ("word_length", "symbols")
    assert collect_multiset(
        quality_df.filter("NOT kept"), "doc_id", "outliers"
    ) == Counter(
        [
            (-1, length_and_symbols),
            (-3, length_and_symbols),
            (-5, ("word_length",)),
            (-6, ("stuttering",)),
        ]
    )
    assert evaluate_quality(make_corpus(spark, [])).collect() == []


def test_outlier_thresholds_use_per_source_spread_when_medians_are_equal(spark):
    def make_text_with_word_length(length):
        return " ".join(f"{n:x}".ljust(length, "z") for n in range(100))

    uniform_rows = [
        (n, make_text_with_word_length(12), "en", "even") for n in range(40)
    ]
    varied_rows = [
        (100 + n, make_text_with_word_length(8 + n % 9), "en", "varied")
        for n in range(45)
    ]
    outlier_candidates = [
        (-1, make_text_with_word_length(13), "en", "even"),
        (-2, make_text_with_word_length(24), "en", "varied"),
        (-3, make_text_with_word_length(40), "en", "varied"),
    ]
    filtered_df = drop_low_quality(
        make_corpus(spark, uniform_rows + varied_rows + outlier_candidates)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        row[0] for row in uniform_rows + varied_rows
    } | {-2}
