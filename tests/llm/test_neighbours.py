"""Tests for random projection forest leaf ordering and for nearest neighbour search against brute force."""

import math
from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.llm import queries
from fleetlens.llm.arrays import ranges
from fleetlens.llm.forest import RandomProjectionForest
from fleetlens.llm.neighbours import SearchConfig, _Vectors, nearest_neighbours
from tests.llm.corpora import with_clashing_columns
from tests.samples import make_df


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_vectors(count, dimensions=24):
    rng = np.random.default_rng(1)
    return rng.standard_normal((40, dimensions))[np.arange(count) % 40] + rng.normal(
        0, 0.3, (count, dimensions)
    )


def table(spark, rows, element_type="double"):
    vectors_df = make_df(spark, f"vec_id bigint, embedding array<{element_type}>", rows)
    return with_clashing_columns(vectors_df).selectExpr(
        "*", "1 AS leaves", "2 AS score", "3 AS query_id", "4 AS copy"
    )


def collect_neighbour_lists(neighbours_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
    return neighbours_by_query


def recall(neighbours_df, vectors):
    """Return recall@5, asserting that every 50th vector has five ranked neighbours with exact cosine scores."""
    neighbours_by_query = collect_neighbour_lists(neighbours_df)
    similarities = l2_normalize(vectors)[::50] @ l2_normalize(vectors).T
    hits = 0
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 50))
    for query_id, neighbours in neighbours_by_query.items():
        exact_scores = similarities[query_id // 50]
        exact_scores[query_id] = -2
        assert len(neighbours) == 5 and neighbours == sorted(
            neighbours, key=lambda pair: (-pair[1], pair[0])
        )
        assert [score for _, score in neighbours] == pytest.approx(
            [exact_scores[vec_id] for vec_id, _ in neighbours], abs=1e-12
        )
        hits += len(
            set(np.argsort(-exact_scores.round(12), kind="stable")[:5])
            & {vec_id for vec_id, _ in neighbours}
        )
    return hits / (5 * len(neighbours_by_query))


def test_nearest_leaves_yields_each_leaf_once_in_distance_order():
    vectors = l2_normalize(make_clustered_vectors(800))
    forest = RandomProjectionForest.fit(vectors[:100], trees=3, depth=6)

    def leaf_distance(leaf):
        tree, total = leaf >> 6, 0
        for level in range(6):
            node = (leaf & 63) >> (6 - level)
            margin = (
                forest.directions[tree, level] @ vectors[700]
                - forest.cuts[tree, level, node >> max(level - 3, 0)]
            )
            total += margin**2 * ((margin > 0) != (leaf >> (5 - level)) & 1)
        return total

    leaves = list(forest.nearest_leaves(vectors[700]))
    assert sorted(leaves) == list(range(3 * 64))
    assert leaves[:3] == list(forest.leaves_of(vectors)[700])
    assert list(map(leaf_distance, leaves)) == pytest.approx(
        sorted(map(leaf_distance, leaves))
    )


def test_trees_with_more_leaves_than_samples_split_dense_cluster():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(
        np.concatenate(
            [rng.standard_normal((20_000, 16)), 1 + rng.normal(0, 0.01, (10_000, 16))]
        )
    )
    forest = RandomProjectionForest.fit(vectors[::60], trees=2, depth=10)
    assert np.bincount(forest.leaves_of(vectors).ravel()).max() < 400


def test_probing_few_leaves_gives_high_recall_on_clustered_vectors():
    vectors = l2_normalize(make_clustered_vectors(20_000))
    forest = RandomProjectionForest.fit(vectors[:4000], trees=9, depth=10)
    leaves = forest.leaves_of(vectors)
    query_metrics = []
    for query in vectors[::400]:
        is_candidate = np.isin(
            leaves, list(islice(forest.nearest_leaves(query), 60))
        ).any(axis=1)
        query_metrics.append(
            (
                is_candidate.mean(),
                is_candidate[np.argsort(-vectors @ query)[1:6]].mean(),
            )
        )
    scanned_fraction, mean_recall = np.mean(query_metrics, axis=0)
    assert scanned_fraction < 0.05 and mean_recall >= 0.9


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(trees=4, sample_size=200, pilot_size=40, task_bytes=20_000),
    ],
)
def test_recall_with_duplicate_and_scaled_vectors(spark, search):
    vectors = make_clustered_vectors(4000)
    vectors[::3] = vectors[0]
    vectors[4::6] = vectors[4] * 2.0 ** (np.arange(len(vectors[4::6]))[:, None] - 300)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), search
    )
    assert recall(neighbours_df, vectors) >= 0.9
    neighbour_ids = {
        query_id: [vec_id for vec_id, _ in neighbours]
        for query_id, neighbours in collect_neighbour_lists(neighbours_df).items()
    }
    assert (neighbour_ids[0], neighbour_ids[150], neighbour_ids[250]) == (
        [3, 6, 9, 12, 15],
        [0, 3, 6, 9, 12],
        [4, 10, 16, 22, 28],
    )


@pytest.mark.parametrize("scores_at_once", [1, 50, 10_000])
def test_per_leaf_scoring_matches_top_k_over_all_candidates(
    monkeypatch, scores_at_once
):
    monkeypatch.setattr("fleetlens.llm.neighbours._SCORES_AT_ONCE", scores_at_once)
    rng = np.random.default_rng(3)
    # Low-cardinality ids and values produce many duplicates and ties. The first and last queries probe only empty leaves.
    batch = pa.record_batch(
        {
            "vec_id": rng.integers(0, 30, 200),
            "embedding": rng.integers(1, 4, (200, 3)).tolist(),
        }
    )
    indexed_vectors = _Vectors(batch)
    query_vectors = _Vectors(batch[:40])
    starts = 10 * rng.integers(0, 20, (40, 6))
    sizes = np.tile(np.arange(10), 2)
    starts[[0, -1]] = 0
    sizes = sizes[starts // 10]
    candidates = indexed_vectors.contenders(
        query_vectors, starts.ravel(), sizes.ravel(), 6 * np.arange(41), 5
    )
    assert np.array_equal(
        indexed_vectors.best(query_vectors, candidates, 5),
        indexed_vectors.best(query_vectors, map(ranges, starts, sizes), 5),
    )


def test_recall_on_sample_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    neighbours_df = queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(neighbours_df, np.array(embeddings["embedding"].to_pylist())) >= 0.9


def test_search_expands_when_leaves_have_too_few_candidates(spark):
    vectors_df = table(spark, enumerate(make_clustered_vectors(200).tolist()), "float")
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df, SearchConfig(trees=1, leaf_size=1, recall=0.001)
    )
    assert neighbours_df.count() == 5 * 200


def test_search_supports_double_queries_against_float_vectors(spark):
    vectors_df = table(spark, [(1, [1, 0, 0]), (2, [1, 2, 2]), (3, [0, 0, 1])], "float")
    neighbours_by_query = collect_neighbour_lists(
        nearest_neighbours(
            vectors_df, table(spark, [(9, [1e-200, 0, 0])]), SearchConfig(trees=1)
        )
    )
    assert neighbours_by_query == {9: [(1, 1), (2, pytest.approx(1 / 3)), (3, 0)]}


def test_search_handles_edge_case_vectors_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
    ]
    valid_rows = [
        (0, [1, 0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0]),
        *[(3, [0, 5])] * 2,
        (3, [3, 4]),
    ]
    vectors_df = table(
        spark,
        [
            *enumerate(invalid_vectors, 10),
            *valid_rows,
            (None, [1, 0]),
            (4, [1] * 5000),
            (5, [2] * 5000),
        ],
    )
    neighbours_by_query = collect_neighbour_lists(
        nearest_neighbours(vectors_df, vectors_df, SearchConfig(trees=2))
    )
    assert sorted(neighbours_by_query) == [0, 1, 2, 3, 4, 5]
    assert neighbours_by_query[0] == [
        (1, pytest.approx(math.sqrt(0.5))),
        (3, 0.6),
        (2, -1),
    ]
    assert neighbours_by_query[4] == [(5, pytest.approx(1))]
    assert (
        nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
        and nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
    )
    single_vector_df = vectors_df.filter("vec_id = 0")
    assert nearest_neighbours(
        single_vector_df, single_vector_df, SearchConfig(trees=1)
    ).isEmpty()
