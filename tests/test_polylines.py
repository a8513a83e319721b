"""Test track point significance against recursive Douglas-Peucker and check the simplification error bound."""

import math
import random
from datetime import timedelta
from itertools import pairwise

import pytest

from fleetlens.operators import polylines
from fleetlens.plans.tracks import compute_track_significance
from tests.comparing import collect_tuples
from tests.samples import make_df, make_point, make_source_df, utc


def distance_to_segment(point, start, end):
    projection = ((point - start) / (end - start)).real if end != start else 0
    return abs(point - start - min(max(projection, 0), 1) * (end - start))


def reference_significance(line, max_significance=math.inf):
    """Return the Douglas-Peucker significance of each interior point of a polyline given as complex numbers."""
    if len(line) < 3:
        return []
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line[1:-1]]
    split = 1 + next(
        index
        for index, distance in enumerate(distances)
        if distance >= max(distances) - 1e-6
    )
    significance = min(max_significance, max(distances))
    halves = [
        reference_significance(half, significance)
        for half in (line[: split + 1], line[split:])
    ]
    return [*halves[0], significance if significance >= 0.001 else 0, *halves[1]]


def make_polylines():
    rng, random_walk = random.Random(2), [0j]
    for _ in range(600):
        random_walk.append(
            random_walk[-1]
            + rng.choice([0, complex(rng.gauss(0, 30), rng.gauss(0, 30))])
        )
    edge_cases = {
        "dot": [1j],
        "pair": [0, 5],
        "still": [3j] * 400,
        "zigzag": [0, 10j] * 6,
        "loop": [0, 9, 9 + 9j, 9j, 0],
    }
    return {None: random_walk, "overshoot": [0, 50, 10], **edge_cases}


@pytest.mark.parametrize("span_points", [50_000, 250])
def test_significance_matches_reference_and_limits_span_size(
    spark, monkeypatch, span_points
):
    lines = make_polylines()
    max_span_sizes = []
    original_map_batches = polylines.map_batches

    def map_batches_spy(spans, *args):
        max_span_sizes.append(
            spans.selectExpr("max(_last.point_no - _first.point_no)").first()[0]
        )
        return original_map_batches(spans, *args)

    monkeypatch.setattr(polylines, "map_batches", map_batches_spy)
    rows = [
        (name, n, point.real, point.imag)
        for name, line in lines.items()
        for n, point in enumerate(line, start=1)
    ]
    points = make_df(spark, "name string, point_no bigint, x double, y double", rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        actual = collect_tuples(
            polylines.with_significance(points, ["name"], span_points),
            "name",
            "point_no",
            "significance",
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(actual) == len(rows) and max_span_sizes[0] <= span_points
    for name, line in lines.items():
        values = [value for line_name, _, value in actual if line_name == name]
        assert values[0] is values[-1] is None and values[1:-1] == pytest.approx(
            reference_significance(line)
        )
        for tolerance in (0.01, 5, 40, 200):
            retained_indices = [
                index
                for index, value in enumerate(values)
                if value is None or value >= tolerance
            ]
            for start, end in pairwise(retained_indices):
                assert all(
                    distance_to_segment(point, line[start], line[end]) < tolerance
                    for point in line[start:end]
                )


def test_tracks_are_partitioned_by_device_and_date_and_measured_in_metres(spark):
    noon = utc("2016-02-01 12:00")
    track_points = [
        make_point(f"p{n}", noon, lat=60 + n / 100, lng=13 + 0.001 * (n == 1))
        for n in range(3)
    ]
    other_points = [
        make_point("q", noon, device=None),
        make_point("r", noon + timedelta(hours=12)),
    ]
    invalid_points = [
        make_point("s", None),
        make_point("t", noon, driver=None),
        make_point("u", noon, lat=0.0, lng=0.0),
    ]
    actual = compute_track_significance(
        make_source_df(
            spark, "tracking_points", track_points * 2 + other_points + invalid_points
        )
    )
    assert collect_tuples(actual, "uuid", "point_no", "significance_m") == [
        ("p0", 1, None),
        ("p1", 2, pytest.approx(55.597, abs=0.001)),
        ("p2", 3, None),
        ("q", 1, None),
        ("r", 1, None),
    ]
    assert compute_track_significance(
        make_source_df(spark, "tracking_points", [])
    ).isEmpty()
