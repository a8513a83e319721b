"""Tests for prefix filtering (regrouping sets by their rarest elements) against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np

from fleetlens.llm.prefix_filter import regroup_by_prefix
from fleetlens.storage import materialize
from tests.samples import make_df


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_most_others(spark):
    rng = random.Random(4)
    sets = [
        {
            *rng.sample(range(20), rng.randint(16, 20)),
            *rng.sample(range(20, 20_000), rng.randint(1, 12)),
        }
        for _ in range(300)
    ]
    rows = [
        (0, node, node, True, np.array(sorted(elements), np.int64).tobytes())
        for node, elements in enumerate(sets)
    ]
    group_df = make_df(
        spark,
        "group bigint, node bigint, cluster bigint, stray boolean, payload binary",
        rows,
    )
    rows_by_node = {
        row.node: row for row in regroup_by_prefix(group_df, 80, materialize).collect()
    }
    candidate_pairs = {
        (left.node, right.node)
        for left, right in combinations(
            sorted(rows_by_node.values(), key=lambda row: row.node), 2
        )
        if left.group == right.group and (left.stray or right.stray)
    }
    similar_pairs = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 300 * 299 / 4
