"""Test near-duplicate, boilerplate and repeated-passage removal against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import linking
from fleetlens.llm.components import connected_components
from fleetlens.llm.line_dedup import remove_boilerplate
from fleetlens.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from fleetlens.llm.runtime import steps
from fleetlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_crc32_collision,
    make_corpus,
    lower,
    random_text,
    word_ngrams,
    split_words,
)
from tests.samples import make_df


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_connected_components_converge_quickly_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 1000)),
        (500, 501),
        (501, 500),
    ]
    materialized = []
    with steps(spark) as materialize:
        graph = make_df(spark, "node bigint, other bigint", edges)
        actual = dict(
            connected_components(
                graph, lambda df: materialized.append(df) or materialize(df)
            ).collect()
        )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(materialized) < 12


def test_near_duplicates_match_brute_force_with_multi_block_groups(spark):
    base = random_text(1, 150)
    edit_chain = [random_text(2, 100)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 500 + step, 2))
    ten_shingle_text = random_text(3, 13)
    texts = [
        *(apply_random_edits(base, seed, seed % 6) for seed in range(90)),
        *edit_chain,
        *(" ".join(ten_shingle_text.split()[:count]) for count in (13, 11)),
        *(" ".join(random_text(4, 22).split()[:count]) for count in (22, 18)),
        *(
            "a b c",
            "A  b\nC",
            "a b",
            "a b c d",
            "É x",
            "é x",
            "",
            "a a a a a a",
            "a a a a",
        ),
    ]
    rows = [
        *zip(random.Random(5).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_DOCUMENTS,
        (None, base),
    ]

    def get_shingles(text):
        words = split_words(lower(text))
        return set(word_ngrams(words, min(4, len(words)))) if words else set()

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    sets_with_ids = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_ids, 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    component_ids = reference_connected_components(dict(sets_with_ids), edges) | {
        None: None
    }
    actual = find_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(shingle_words=4), block_size=8
    )
    assert collect_multiset(actual.drop("key")) == Counter(
        (doc_id, len(shingles), component_ids[doc_id], doc_id == component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def test_pages_sharing_a_template_skip_pairwise_comparison(spark, monkeypatch):
    template = random_text(1, 200)
    tile_row_counts = []
    build_tiles = linking._strays_against_all
    pages = [f"{template} {random_text(100 + n, 37)}" for n in range(400)]
    rows = [
        *enumerate(pages),
        *((1000 + n, f"{page} and more") for n, page in enumerate(pages[:100])),
    ]

    def build_tiles_spy(*args):
        tiles = build_tiles(*args)
        tile_row_counts.append(tiles.filter("octet_length(payload) > 200").count())
        return tiles

    monkeypatch.setattr(linking, "_strays_against_all", build_tiles_spy)
    actual = find_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(shingle_words=4), block_size=16
    )
    assert collect_multiset(actual, "doc_id", "component_id") == Counter(
        (doc_id, doc_id % 1000) for doc_id, _ in rows
    )
    assert sum(tile_row_counts) <= 300


def test_null_id_documents_with_checksum_collision_stay_distinct(spark):
    colliding_rows = make_crc32_collision("")
    assert collect_multiset(
        drop_near_duplicates(make_corpus(spark, colliding_rows)), "doc_id", "text"
    ) == Counter(colliding_rows)
    docs = make_corpus(spark, [*colliding_rows, (1, "plumless", "en", "another site")])
    expected = Counter([(None, ""), (None, "buckeroo"), (1, "")])
    assert (
        collect_multiset(remove_boilerplate(docs, min_sites=2), "doc_id", "text")
        == expected
    )
    assert (
        collect_multiset(remove_repeated_passages(docs, window=1), "doc_id", "text")
        == expected
    )


def test_pairs_at_the_threshold_share_a_bucket_and_pass_verification():
    config = SimilarityConfig(shingle_words=1)
    texts = []
    for seed in range(2000):
        words = [f"{seed}-{n}" for n in range(50)]
        texts += [" ".join(words[:45]), " ".join(words[5:])]
    signatures = config.sign(
        pa.record_batch({"key": texts, "doc_id": texts, "text": texts})
    )
    buckets = np.array(signatures["buckets"].to_pylist())
    band_matches = buckets[::2] == buckets[1::2]
    assert band_matches.any(axis=1).all()
    assert band_matches.mean() == pytest.approx(0.8**5, abs=0.01)
    is_similar = config.compare_signatures(signatures["signature"].to_pylist())
    assert all(
        is_similar(i, np.array([i + 1, i - 1])).tolist() == [True, False]
        for i in range(2, 4000, 2)
    )


def test_rejects_lsh_bands_with_low_recall():
    with pytest.raises(ValueError, match="overlook"):
        SimilarityConfig(percent=50)


@pytest.mark.parametrize(("min_sites", "precision"), [(3, 10), (40, 4)])
def test_boilerplate_threshold_is_exact_regardless_of_sketch_precision(
    spark, min_sites, precision
):
    rows = [
        (
            site,
            "\n".join(f"{' ' * (site % 2)}on {n} sites" for n in range(site + 1, 61))
            + "\n\n",
            "en",
            f"site{site}",
        )
        for site in range(60)
    ]
    rows += [(100 + n, f"own footer\nnumber {n}", "en", "one site") for n in range(80)]
    rows += [(None, "on 60 sites\r", None, None)] * 2 + [
        (200, "on 2 sites\nrest", None, None)
    ]
    rows += [(*row, None, "") for row in EDGE_CASE_DOCUMENTS]
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip()].add(site)
    expected = Counter()
    for doc_id, text, _, _ in rows:
        lines = text.split("\n") if text else []
        remaining = [
            line
            for line in lines
            if not line.strip() or len(sites_by_line[line.strip()]) < min_sites
        ]
        expected[
            doc_id,
            text and "\n".join(remaining),
            len(lines),
            len(lines) - len(remaining),
            "mine",
        ] += 1
    cleaned = remove_boilerplate(
        make_corpus(spark, rows), min_sites=min_sites, precision=precision
    )
    assert (
        collect_multiset(cleaned, "doc_id", "text", "n_lines", "n_removed_lines", "key")
        == expected
    )


@pytest.mark.parametrize(("window", "fan_out"), [(35, 1024), (6, 2)])
def test_repeated_passages_match_brute_force_at_every_offset(spark, window, fan_out):
    texts = [
        "echo " * window,
        "again " * (window + 1),
        random_text(1, 400, vocabulary=3),
        random_text(2, 400, vocabulary=3),
    ]
    for offset in range(window):
        for length_delta in (-1, 0, 3):
            seed = 10_000 + 100 * offset + 10 * length_delta
            passage = random_text(seed, window + length_delta)
            texts += [
                f"{random_text(seed + 1, offset)} {passage}",
                f"{random_text(seed + 2, 7)}\n{passage}\t{random_text(seed + 3, 5)}",
            ]
    rows = [
        *enumerate(random.Random(6).sample(texts, len(texts))),
        *EDGE_CASE_DOCUMENTS,
    ]
    counts = Counter(
        ngram for _, text in rows for ngram in word_ngrams(split_words(text), window)
    )
    expected = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            start + n
            for start, ngram in enumerate(word_ngrams(words, window))
            if counts[ngram] > 1
            for n in range(window)
        }
        remaining = tuple(
            word for index, word in enumerate(words) if index not in removed
        )
        expected[
            doc_id,
            len(words),
            len(removed),
            remaining,
            sum(index - 1 not in removed for index in removed),
        ] += 1
    actual = remove_repeated_passages(
        make_corpus(spark, rows), window=window, fan_out=fan_out
    ).collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(split_words(row.text)),
            len(row.passages),
        )
        for row in actual
    )


def test_passage_removal_preserves_surrounding_whitespace(spark):
    docs = make_corpus(
        spark, [(1, "é\n\na b  c\td\n e "), (2, "a b c"), (3, " A b c ")]
    )
    assert collect_multiset(
        remove_repeated_passages(docs, window=3), "text", "passages"
    ) == Counter([("é\n\nd\n e ", ((1, 4),)), ("", ((0, 3),)), (" A b c ", ())])


@pytest.mark.parametrize(
    "operator", [find_near_duplicates, remove_boilerplate, remove_repeated_passages]
)
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []
