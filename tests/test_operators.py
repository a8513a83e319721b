"""Test operators against brute-force implementations on small random datasets with key skew, ties and nulls."""

import math
import random
from collections import Counter, defaultdict, deque
from datetime import date, timedelta
from itertools import groupby
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import great_circle_m
from fleetlens.functions.times import HOUR, MINUTE
from fleetlens.operators import (
    clustering,
    columns,
    graphs,
    intervals,
    joins,
    merge,
    ordered,
    similarity,
    statistics,
)
from fleetlens.operators.asof import asof_join
from fleetlens.operators.clustering import kmeans_by_group
from tests.comparing import assert_same_rows, records, collect_tuples
from tests.samples import make_df, local, utc

NAN = float("nan")
MIDNIGHT = local("2016-03-13")


@pytest.fixture
def dice():
    return random.Random(7)


def random_key(rng):
    return rng.choice(["hot", "hot", "hot", "a", "b", None])


def test_upsert_inserts_updates_and_preserves_unmatched_rows(spark):
    target = make_df(
        spark, "key string, value int, note string", [("a", 1, "x"), ("b", 2, "y")]
    )
    updates = make_df(
        spark,
        "key string, value int, place int",
        [("b", 3, 1), ("b", None, 2), ("c", 4, 3)],
    )
    batch = merge.get_last_per_key(updates, ["key"], ["place"]).drop("place")
    merged = merge.upsert(target, batch, ["key"])
    assert collect_tuples(merged) == [
        ("a", 1, "x", "kept"),
        ("b", None, "y", "updated"),
        ("c", 4, None, "inserted"),
    ]
    assert_same_rows(
        merge.upsert(merged.drop("action"), batch, ["key"]).drop("action"),
        merged.drop("action"),
    )


def test_upsert_raises_when_updating_duplicate_target_key(spark):
    target = make_df(spark, "key string, value int", [("a", 1), ("a", 2)])
    with pytest.raises(PySparkException, match="more than once"):
        merge.upsert(
            target, make_df(spark, "key string, value int", [("a", 3)]), ["key"]
        ).drop("action").collect()


def test_replace_where_keeps_rows_when_predicate_is_null(spark):
    target = make_df(
        spark,
        "day int, value string",
        [(None, "old"), (1, "old"), (2, "old"), (3, "old")],
    )
    updates = make_df(spark, "day int, value string", [(2, "new")])
    assert collect_tuples(merge.replace_where(target, updates, F.col("day") >= 2)) == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
    ]


def test_reconcile_matches_full_outer_join(spark, dice):
    left = make_df(
        spark,
        "one string, x int",
        [(dice.choice(["hot", "a", None]), n) for n in range(20)],
    )
    right = make_df(
        spark,
        "other string, y int",
        [(dice.choice(["hot", "b", None]), n % 5) for n in range(20)],
    )
    expected = left.join(right, F.col("one") == F.col("other"), "full")
    assert_same_rows(joins.reconcile(left, "one", right, "other"), expected)


def test_preceding_aggregates_match_window_functions(spark, dice):
    rows = [(random_key(dice), n, dice.choice([None, 1, -4, 9])) for n in range(300)]
    rows = make_df(spark, "key string, place int, value int", rows)
    aggregations = {"total": (F.sum, F.col("value")), "most": (F.max, F.col("value"))}
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        ordered.with_preceding_aggregates(
            rows, ["key"], ["place"], F.floor(F.col("place") / 7), **aggregations
        ),
        rows.withColumns(
            {
                name: agg_func(column).over(preceding_window)
                for name, (agg_func, column) in aggregations.items()
            }
        ),
    )


def test_row_number_and_rank_match_window_functions(spark, dice):
    def random_row(index):
        time = dice.choice(
            [None, MIDNIGHT + timedelta(minutes=20 * dice.randrange(15))]
        )
        day = dice.choice([None, date(2016, 1, 1), date(2016, 1, 2)])
        return random_key(dice), day, time, str(index * 7), dice.randrange(6)

    df = make_df(
        spark,
        "key string, day date, time timestamp_ntz, id string, n int",
        map(random_row, range(300)),
    )
    order_by = ["day", "time", "id"]
    window = Window.partitionBy("key")
    row_number = (
        F.row_number()
        .over(window.orderBy(*map(F.asc_nulls_last, order_by)))
        .cast("bigint")
    )
    assert_same_rows(
        ordered.with_row_number(df, ["key"], order_by, "no"),
        df.withColumn("no", row_number),
    )
    rank = F.rank().over(window.orderBy(F.desc("n"))).cast("bigint")
    assert_same_rows(
        ordered.with_rank_by_count(df, ["key"], "n", "rank"),
        df.withColumn("rank", rank),
    )


def test_scd2_history_matches_sequential_scan(spark, dice):
    timestamps = [
        None,
        *(utc("2016-03-02") + timedelta(minutes=20 * n) for n in range(40)),
    ]
    samples = sorted(
        (dice.choice("hhhabcdefg"), dice.randrange(len(timestamps)), n)
        for n in range(400)
    )
    observations = [
        (key, timestamps[index], n, dice.choice(["x", "x", "x", "", None]))
        for key, index, n in samples
    ]
    expected = []
    for key, key_rows in groupby(observations, lambda row: row[0]):
        changes = [next(group) for _, group in groupby(key_rows, lambda row: row[3])]
        for version, (change, next_change) in enumerate(
            zip(changes, [*changes[1:], None]), 1
        ):
            expected.append(
                (
                    key,
                    version,
                    change[3],
                    change[1],
                    next_change and next_change[1],
                    next_change is None,
                )
            )
    df = make_df(
        spark, "key string, seen timestamp, place int, state string", observations
    )
    assert (
        collect_tuples(
            ordered.build_scd2_history(df, "key", ["state"], "seen", ["place"])
        )
        == expected
    )


@pytest.mark.parametrize("nearest", [False, True])
@pytest.mark.parametrize("tolerance", [10 * MINUTE, 2 * HOUR])
def test_asof_join_matches_brute_force(spark, dice, nearest, tolerance):
    def random_rows(count):
        times = (
            dice.randrange(-150, 150) * 5 * MINUTE if n % 20 else None
            for n in range(count)
        )
        return [(n, random_key(dice), time) for n, time in enumerate(times)]

    def find_match_id(key, time):
        candidates = [
            (t, n)
            for n, k, t in right_rows
            if k and k == key and None not in (t, time) and abs(t - time) <= tolerance
        ]
        before = max(
            (candidate for candidate in candidates if candidate[0] <= time),
            default=None,
        )
        after = (
            min(
                (candidate for candidate in candidates if candidate[0] > time),
                default=None,
            )
            if nearest
            else None
        )
        matches = [candidate for candidate in (before, after) if candidate]
        return (
            min(matches, key=lambda candidate: abs(candidate[0] - time))[1]
            if matches
            else None
        )

    left_rows = random_rows(200)
    right_rows = random_rows(120)
    joined = asof_join(
        make_df(spark, "id int, key string, time bigint", left_rows),
        make_df(spark, "id int, key string, time bigint", right_rows),
        "key",
        F.col("time"),
        F.col("time"),
        tolerance,
        nearest,
    )
    assert collect_tuples(joined.select("id", F.col("match.id").alias("other"))) == [
        (n, find_match_id(k, t)) for n, k, t in left_rows
    ]


def random_intervals(rng, count, max_duration_steps):
    starts = [
        (rng.choice("hhab"), MIDNIGHT + timedelta(seconds=30 * rng.randrange(2000)))
        for _ in range(count)
    ]
    return sorted(
        (key, start, start + timedelta(seconds=30 * rng.randint(1, max_duration_steps)))
        for key, start in starts
    )


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(minutes=10)])
def test_merge_intervals_matches_sweep_line(spark, dice, gap):
    spans = sorted(random_intervals(dice, 150, 20) + random_intervals(dice, 3, 400))
    expected = []
    for key, start, end in spans:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, prev_start, prev_end, size = expected.pop()
            expected.append((key, prev_start, max(prev_end, end), size + 1))
        else:
            expected.append((key, start, end, 1))
    df = make_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz", spans
    ).withColumn("size", F.lit(1))
    assert (
        collect_tuples(intervals.merge_intervals(df, ["key"], gap, size=F.sum))
        == expected
    )


def test_peak_concurrency_matches_brute_force(spark, dice):
    spans = random_intervals(dice, 400, 90)
    expected = []
    for key, group in groupby(spans, lambda span: span[0]):
        key_spans = list(group)
        concurrency = {
            ts: sum(start <= ts < end for _, start, end in key_spans)
            for _, ts, _ in key_spans
        }
        expected.append(
            (
                key,
                len(key_spans),
                max(concurrency.values()),
                max(concurrency, key=concurrency.get),
            )
        )
    df = make_df(spark, "key string, start timestamp_ntz, end timestamp_ntz", spans)
    assert collect_tuples(intervals.compute_peak_concurrency(df, ["key"])) == expected


def test_join_latest_interval_matches_brute_force(spark, dice):
    starts = [
        (dice.choice("hhab"), dice.randrange(-(2**36), 2**36)) for _ in range(200)
    ]
    spans = [
        (key, start, start + int(2 ** dice.uniform(0, 35))) for key, start in starts
    ]
    spans += [("a", 0, 2**62), ("h", 16**8, 2 * 16**8), ("h", 5, 5)]
    boundary_points = [
        (key, ts)
        for key, start, end in spans
        if end < 2**40
        for ts in (start - 1, start, end - 1, end)
    ]
    points = sorted(
        {
            *boundary_points,
            *(
                (dice.choice("habc"), dice.randrange(-(2**36), 2**36))
                for _ in range(200)
            ),
        }
    )
    expected = [
        (
            k,
            ts,
            max((s for key, s, e in spans if key == k and s <= ts < e), default=None),
        )
        for k, ts in points
    ]
    actual = intervals.join_latest_interval(
        make_df(spark, "key string, at bigint", points),
        make_df(spark, "key string, start bigint, end bigint", spans),
        "key",
    )
    assert collect_tuples(actual) == [row for row in expected if row[2] is not None]


def test_exact_quantiles_match_numpy(spark, dice):
    groups = {
        "wide": [
            dice.choice([-1, 1]) * 10 ** dice.uniform(-9, 200) for _ in range(201)
        ],
        "narrow": [52.5 + dice.random() / 1e4 for _ in range(300)],
        "ties": [dice.choice([0.0, 0.0, -0.0, 1.0]) for _ in range(50)],
        None: [3.0],
    }
    probabilities = {"p0": 0.0, "p33": 0.33, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    df = make_df(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    actual = {
        key: quantiles
        for key, *quantiles in collect_tuples(
            statistics.compute_exact_quantiles(df, ["key"], "x", probabilities)
        )
    }
    expected = {
        key: np.quantile(values, list(probabilities.values()))
        for key, values in groups.items()
    }
    assert actual == {
        key: pytest.approx(quantiles, rel=1e-12) for key, quantiles in expected.items()
    }


def test_column_stats_with_zero_or_one_finite_value(spark):
    df = make_df(spark, "none double, one double", [(NAN, 2.0), (None, math.inf)])
    empty, single = records(statistics.compute_column_stats(df, ["none", "one"]))
    assert empty == {**dict.fromkeys(empty), "column_name": "none", "value_count": 0}
    assert (
        single["value_count"],
        single["p75"],
        single["spread_population"],
        single["spread_sample"],
    ) == (1, 2.0, 0.0, None)


def test_histograms_bin_maximum_value_and_constant_columns(spark):
    df = make_df(
        spark,
        "x double, y double, z double",
        [(0.0, 5.0, None), (1.0, 5.0, NAN), (4.0, None, None)],
    )
    counts = statistics.compute_histograms(df, {name: F.col(name) for name in "xyz"}, 4)
    assert [count for *_, count in collect_tuples(counts)] == [1, 1, 0, 1, 2, 0, 0, 0]


def test_profile_missing_values_truncates_percentages_and_skips_empty_tables(spark):
    df = make_df(
        spark, "text string, number double", [(None, 0.0), (None, NAN), ("None", 1.0)]
    )
    assert collect_tuples(
        statistics.profile_missing_values({"full": df, "empty": df.limit(0)})
    ) == [
        ("full", "number", 3, 0, 0, 1, 33),
        ("full", "text", 3, 2, 66, 3, 100),
    ]


def test_standardize_missing_applies_rules_by_column_type(spark):
    df = make_df(
        spark,
        "id int, text string, flag boolean, n int",
        [(0, "False", False, 0), (1, " ", True, 2)],
    )
    assert collect_tuples(columns.standardize_missing(df, spare=["id"])) == [
        (0, None, None, None),
        (1, " ", True, 2),
    ]


def test_connected_components_match_brute_force(spark, dice):
    chain = [(n, n + 1) for n in range(120)]
    star = [(200, n) for n in range(201, 260)]
    edges = (
        chain
        + star
        + [(dice.randrange(300, 420), dice.randrange(300, 420)) for _ in range(70)]
        + [(999, 999)]
    )
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups.update(dict.fromkeys(merged, merged))
    actual = defaultdict(set)
    for node, component in collect_tuples(
        graphs.connected_components(make_df(spark, "a int, b int", [*edges, (1, None)]))
    ):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == {
        group for group in groups.values() if len(group) > 1
    }
    assert graphs.connected_components(make_df(spark, "a int, b int", [])).isEmpty()


def test_shortest_paths_match_breadth_first_search(spark, dice):
    chain = [(n, n + 1) for n in range(150)]
    shortcut_and_cycle_edges = [(10, 60), (100, 40), (7, 7), (3, 4)]
    unreachable_edges = [
        (200, 201),
        (201, 202),
        (202, 200),
        (202, 203),
        (250, 251),
        (251, 252),
        (252, 120),
    ]
    random_edges = [
        (dice.randrange(300, 315), dice.randrange(300, 315)) for _ in range(25)
    ]
    edges = chain + shortcut_and_cycle_edges + unreachable_edges + random_edges
    start_nodes = [(0, 5), (0, 9), (300, 2), (301, 1), (400, 3)]
    expected = {}
    queue = deque(
        (node, 0, origin)
        for node, origin in sorted(start_nodes, key=lambda start: start[1])
    )
    while queue:
        node, distance, origin = queue.popleft()
        if node not in expected:
            expected[node] = (node, distance, origin)
            queue.extend(
                (target, distance + 1, origin)
                for source, target in edges
                if source == node
            )
    actual = graphs.shortest_paths(
        make_df(spark, "source int, target int", [*edges, (None, 1), (1, None)]),
        make_df(spark, "node int, origin int", start_nodes),
    )
    assert collect_tuples(actual) == sorted(expected.values())


def test_shortest_paths_need_few_iterations_for_1000_junctions(spark, monkeypatch):
    edges = [
        edge
        for n in range(0, 2000, 2)
        for edge in ((n, n + 1), (n + 1, n + 2), (n, n + 2))
    ]
    bypass_spy = Mock(wraps=graphs._junctions_to_bypass)
    monkeypatch.setattr(graphs, "_junctions_to_bypass", bypass_spy)
    start_nodes = make_df(spark, "node int, origin int", [(0, 7)])
    actual = graphs.shortest_paths(
        make_df(spark, "source int, target int", edges), start_nodes
    )
    assert collect_tuples(actual) == [
        (node, (node + 1) // 2, 7) for node in range(2001)
    ]
    assert bypass_spy.call_count < 25


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MOST_STEPS", 1)
    points = make_df(
        spark,
        "town string, x double, y double, weight bigint",
        [("a", n, n, 1) for n in range(5)],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans_by_group(points, "town", 2, tolerance=-1)


def test_edit_distance_join_matches_filtered_cross_join(spark, dice):
    def apply_random_edits(text):
        for _ in range(dice.randrange(4)):
            index = dice.randint(0, len(text))
            text = (
                text[:index]
                + dice.choice(["", "a", "c"])
                + text[index + dice.randrange(2) :]
            )
        return text

    lengths = [*range(6), *range(28, 38), 70] * 8
    texts = ["".join(dice.choices("ab ", k=length)) for length in lengths]
    left, right = (
        make_df(
            spark,
            "name string",
            [(None,), *((apply_random_edits(text),) for text in texts)],
        )
        for _ in range(2)
    )
    pairs = left.toDF("left_text").crossJoin(right.toDF("right_text")).distinct()
    expected = pairs.withColumn(
        "edit_distance", F.levenshtein("left_text", "right_text")
    ).filter("edit_distance <= 2")
    assert_same_rows(similarity.edit_distance_join(left, right, "name", 2), expected)


def test_radius_join_matches_filtered_cross_join_near_pole_and_antimeridian(
    spark, dice
):
    def random_coordinates(count):
        for _ in range(count):
            yield 52 + dice.random() / 200, 13 + dice.random() / 200
            yield 90 - dice.random() / 500, dice.uniform(-180, 180)
            yield dice.uniform(-0.001, 0.001), dice.choice([-1, 1]) * (
                180 - dice.random() / 500
            )

    points = make_df(spark, "lat double, lng double", random_coordinates(150))
    sites = make_df(spark, "site_lat double, site_lng double", random_coordinates(15))
    expected = points.crossJoin(sites).filter(
        great_circle_m(*map(F.col, points.columns + sites.columns)) <= 75
    )
    assert expected.count() > 300
    assert_same_rows(similarity.radius_join(points, sites, 75), expected)


def test_kmeans_finds_separated_clusters_and_handles_groups_smaller_than_k(spark, dice):
    blobs = [
        ("big", x + dice.random(), y + dice.random(), 1)
        for x, y in [(0, 0), (9, 0), (0, 9)] * 40
    ]
    points = make_df(
        spark,
        "key string, x double, y double, weight bigint",
        [*blobs, ("tiny", 1.0, 1.0, 1000)],
    )
    cluster_sizes = Counter(
        collect_tuples(kmeans_by_group(points, "key", 3), "key", "cluster")
    )
    assert cluster_sizes == {
        ("big", 1): 40,
        ("big", 2): 40,
        ("big", 3): 40,
        ("tiny", 1): 1,
    }
