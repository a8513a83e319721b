"""Distributed k-means clustering, fitted independently for each group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import skew_safe_join
from fleetlens.storage import materialize

# Number of quantile splits and of equal-width splits per axis of a group's summary grid: at most 97 x 97 cells.
_NUM_GRID_SPLITS = 48
_NUM_RESTARTS = 8
_MOST_STEPS = 100


def kmeans_by_group(
    points: DataFrame, key: str, num_clusters: int, tolerance: float = 0.01
) -> DataFrame:
    """Add ``cluster``, numbered from 1 within each group, to distinct planar points ``(x, y, weight)``.

    Centroids are initialized from a bounded-size grid summary of each group. Lloyd iterations then run over all
    points until, in every group, the fraction of weight that would be reassigned is at most ``tolerance``. Raises
    ``RuntimeError`` if they do not converge. ``points`` is read several times, so pass a materialized DataFrame.
    """
    initial_centroids = (
        _aggregate_to_grid(points, key)
        .groupBy(key)
        .applyInPandas(
            _make_kmeans_fitter(key, num_clusters),
            f"{key} {points.schema[key].dataType.simpleString()}, cluster int, x double, y double",
        )
    )
    centroids = materialize(_collect_centroids(initial_centroids, key))
    nearest = _nearest_cluster(num_clusters)
    for _ in range(_MOST_STEPS):
        assigned = (
            points.join(centroids, key).withColumn("cluster", nearest).drop("centres")
        )
        centroids = materialize(
            _collect_centroids(
                _compute_weighted_centroids(assigned, key, "cluster"), key
            )
        )
        reassigned_fraction = F.sum(
            F.when(nearest != F.col("cluster"), F.col("weight")).otherwise(0)
        ) / F.sum("weight")
        convergence_stats = (
            skew_safe_join(assigned, centroids, key)
            .groupBy(key)
            .agg(reassigned_fraction.alias("share"))
        )
        if convergence_stats.where(F.col("share") > tolerance).isEmpty():
            return assigned
    raise RuntimeError(f"The clusters have not settled after {_MOST_STEPS} steps")


def _compute_weighted_centroids(
    points: DataFrame, *group_cols: Column | str
) -> DataFrame:
    return points.groupBy(*group_cols).agg(
        *(
            (F.sum(F.col(axis) * F.col("weight")) / F.sum("weight")).alias(axis)
            for axis in "xy"
        ),
        F.sum("weight").alias("weight"),
    )


def _collect_centroids(centroids: DataFrame, key: str) -> DataFrame:
    return centroids.groupBy(key).agg(
        F.collect_list(F.struct("cluster", "x", "y")).alias("centres")
    )


def _nearest_cluster(num_clusters: int) -> Column:
    def distance_key(centroid: Column) -> Column:
        dx = F.col("x") - centroid["x"]
        dy = F.col("y") - centroid["y"]
        sort_key = F.struct(
            (dx * dx + dy * dy).alias("distance"), centroid["cluster"].alias("cluster")
        )
        return F.when(centroid.isNotNull(), sort_key)

    return F.array_min(
        F.array(*(distance_key(F.get("centres", i)) for i in range(num_clusters)))
    )["cluster"]


def _aggregate_to_grid(points: DataFrame, key: str) -> DataFrame:
    """Compute the centroid and total weight of each grid cell.

    Quantile splits resolve dense areas; equal-width splits isolate outliers.
    """
    quantiles = [i / _NUM_GRID_SPLITS for i in range(_NUM_GRID_SPLITS + 1)]
    splits = points.groupBy(key).agg(
        *(F.percentile_approx(axis, quantiles).alias(f"{axis}_cuts") for axis in "xy")
    )

    def bin_index(axis: str) -> Column:
        value, edges = F.col(axis), F.col(f"{axis}_cuts")
        equal_width_bin = F.width_bucket(
            value, edges[0], edges[_NUM_GRID_SPLITS], F.lit(_NUM_GRID_SPLITS - 1)
        )
        return F.size(F.filter(edges, lambda edge: edge < value)) + F.coalesce(
            equal_width_bin, F.lit(0)
        )

    return _compute_weighted_centroids(
        skew_safe_join(points, splits, key),
        key,
        bin_index("x").alias("column"),
        bin_index("y").alias("row"),
    )


def _make_kmeans_fitter(
    key: str, num_clusters: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that fits weighted k-means++ with restarts on one group's grid cells."""
    num_restarts = _NUM_RESTARTS
    max_iterations = _MOST_STEPS

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["column", "row"])
        coords = cells[["x", "y"]].to_numpy()
        weights = cells["weight"].to_numpy(float)
        rng = np.random.default_rng(0)

        def squared_distances(centroids: np.ndarray) -> np.ndarray:
            return ((coords[:, None] - centroids) ** 2).sum(axis=2)

        def run_kmeans() -> np.ndarray:
            centroids, sampling_weights = coords[:0], weights
            while len(centroids) < num_clusters and sampling_weights.sum() > 0:
                centroids = np.vstack(
                    [
                        centroids,
                        rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
                    ]
                )
                sampling_weights = weights * squared_distances(centroids).min(axis=1)
            for _ in range(max_iterations):
                member_weights = (
                    np.eye(len(centroids))[
                        squared_distances(centroids).argmin(axis=1)
                    ].T
                    * weights
                )
                cluster_weights = member_weights.sum(axis=1, keepdims=True)
                if not cluster_weights.all():
                    break
                prev_centroids = centroids
                centroids = member_weights @ coords / cluster_weights
                if np.array_equal(prev_centroids, centroids):
                    break
            return centroids

        best = min(
            (run_kmeans() for _ in range(num_restarts)),
            key=lambda c: weights @ squared_distances(c).min(axis=1),
        )
        result = pd.DataFrame(best, columns=["x", "y"]).sort_values(["x", "y"])
        return result.assign(
            **{key: cells[key].iloc[0], "cluster": range(1, len(result) + 1)}
        )

    return fit
