"""Polyline point significance: the tolerance below which Douglas-Peucker (1973) simplification retains a point."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.columns import union_by_name
from fleetlens.operators.joins import null_safe_join
from fleetlens.storage import materialize, run_with_metrics, scratch_tables
from fleetlens.workers import Batches, map_batches

# Distances within _TIE of the maximum count as ties. A significance below _NEGLIGIBLE is treated as zero.
_TIE, _NEGLIGIBLE = 1e-6, 1e-3
_ENDPOINT_COLUMNS = ("_first", "_last")


def with_significance(
    points: DataFrame, keys: list[str], max_span_points: int = 50_000
) -> DataFrame:
    """Add ``significance`` to polyline points ``(x, y)``, numbered consecutively per line by ``point_no``.

    Each span is split at the point farthest from the segment between its endpoints (the earliest one on ties). That
    distance, capped at the parent split's significance, is the point's significance. It is null for a line's
    endpoints. Points dropped for falling below a tolerance lie within that tolerance of the simplified line.

    Spans longer than ``max_span_points`` are split across the cluster, one level per iteration; smaller spans are
    finished within a task. As with any Douglas-Peucker variant, always splitting near one end takes quadratic time.
    """
    point_no = F.col("point_no")
    point = F.struct("point_no", "x", "y")
    first = F.col("_first.point_no")
    last = F.col("_last.point_no")
    endpoints = points.groupBy(keys).agg(
        F.min(point).alias("_first"), F.max(point).alias("_last")
    )
    # While a point is interior to a span, its significance is an upper bound on the final value.
    is_interior = (point_no > first) & (point_no < last)
    level = null_safe_join(points, endpoints, keys).withColumn(
        "significance", F.when(is_interior, math.inf)
    )
    is_pending = is_interior & (F.col("significance") > 0)
    is_large = is_pending & (last - first > max_span_points)
    with scratch_tables(points.sparkSession) as write_scratch:
        levels = []
        while True:
            level, metrics = run_with_metrics(
                level, write_scratch, any_large=F.bool_or(is_large)
            )
            levels.append(level.filter(~is_large))
            if not metrics.get("any_large"):
                break
            level = _split_once(level.filter(is_large), keys)
        all_points = union_by_name(levels)
        small_spans = (
            all_points.filter(is_pending)
            .repartition(*keys, first)
            .sortWithinPartitions(*keys, point_no)
        )
        processed = map_batches(
            small_spans, _process_complete_spans, small_spans.schema
        )
        return materialize(
            all_points.filter(~is_pending)
            .unionByName(processed)
            .drop(*_ENDPOINT_COLUMNS)
        )


def _split_once(points: DataFrame, keys: list[str]) -> DataFrame:
    span_keys = [*keys, "_span"]
    point = F.struct("point_no", "x", "y")
    df = points.withColumns(
        {"_span": F.col("_first.point_no"), "_distance": _distance_to_span()}
    )
    df = null_safe_join(
        df, df.groupBy(span_keys).agg(F.max("_distance").alias("_greatest")), span_keys
    )
    farthest = df.filter(F.col("_distance") >= F.col("_greatest") - _TIE)
    split = F.col("_split")
    point_no = F.col("point_no")
    significance = F.least("significance", "_greatest")
    updates = {
        "_first": F.when(point_no >= split.point_no, split).otherwise(F.col("_first")),
        "_last": F.when(point_no <= split.point_no, split).otherwise(F.col("_last")),
        "significance": F.when(significance < _NEGLIGIBLE, 0.0).otherwise(significance),
    }
    splits = farthest.groupBy(span_keys).agg(F.min(point).alias("_split"))
    return (
        null_safe_join(df, splits, span_keys)
        .withColumns(updates)
        .select(points.columns)
    )


def _distance_to_span() -> Column:
    x, y = (F.col(axis) - F.col("_first")[axis] for axis in "xy")
    dx, dy = (F.col("_last")[axis] - F.col("_first")[axis] for axis in "xy")
    projection = F.least(
        F.greatest(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0)), F.lit(1)
    )
    return F.hypot(x - projection * dx, y - projection * dy)


def _process_complete_spans(batches: Batches) -> Batches:
    """Compute significance for complete spans, buffering any partial span across batches."""
    buffered = []
    for batch in batches:
        span_ends = np.flatnonzero(
            batch["point_no"].to_numpy() + 1
            == batch["_last"].field("point_no").to_numpy()
        )
        if len(span_ends):
            spans = pa.concat_batches([*buffered, batch[: span_ends[-1] + 1]])
            yield spans.set_column(
                spans.schema.get_field_index("significance"),
                "significance",
                _compute_significance(spans),
            )
            buffered, batch = [], batch[span_ends[-1] + 1 :]
        buffered.append(batch)


def _compute_significance(spans: pa.RecordBatch) -> pa.Array:
    """Run vectorized Douglas-Peucker on all spans, level by level, with coordinates as complex numbers."""
    coords = spans["x"].to_numpy() + 1j * spans["y"].to_numpy()
    first, last = (
        spans[end].field("x").to_numpy() + 1j * spans[end].field("y").to_numpy()
        for end in _ENDPOINT_COLUMNS
    )
    is_start = (
        spans["point_no"].to_numpy() == spans["_first"].field("point_no").to_numpy() + 1
    )
    significance, rows = spans["significance"].to_numpy().copy(), np.arange(len(spans))
    while len(rows):
        offset, chord = coords - first, last - first
        squared_length = chord.real**2 + chord.imag**2
        projection = np.clip(
            (offset * chord.conj()).real
            / np.where(squared_length > 0, squared_length, 1),
            0,
            1,
        )
        distances = np.abs(offset - projection * chord)

        indices = np.arange(len(rows))
        starts = np.flatnonzero(is_start)
        span_ids = np.cumsum(is_start) - 1
        max_distance = np.maximum.reduceat(distances, starts)[span_ids]
        split = np.minimum.reduceat(
            np.where(distances >= max_distance - _TIE, indices, len(rows)), starts
        )[span_ids]
        significance[rows] = np.where(
            max_distance < _NEGLIGIBLE, 0, np.minimum(significance[rows], max_distance)
        )

        first, last = np.where(indices > split, coords[split], first), np.where(
            indices < split, coords[split], last
        )
        is_start |= indices == split + 1
        is_pending = (indices != split) & (significance[rows] > 0)
        rows, coords, first, last, is_start = (
            array[is_pending] for array in (rows, coords, first, last, is_start)
        )
    return pa.array(significance)
