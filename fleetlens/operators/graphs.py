"""Graph operators whose iteration count is logarithmic, rather than linear, in chain length.

Each iteration is materialized to shared storage, so query plans stay short and executor loss reruns only one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import skew_safe_join
from fleetlens.storage import Materializer, materialize, scratch_tables

# Following three pointers before materializing quadruples the distance each pointer spans per iteration.
_HOPS_PER_JUMP = 3
# Contracting a junction adds in-degree x out-degree shortcuts. Junctions above this limit are left to Bellman-Ford.
_MAX_SHORTCUTS = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected edges ``(a, b)`` as ``(node, component)`` rows.

    Each component is labelled with one of its nodes; nodes with only self-loops are omitted. Uses
    randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into its neighbour with
    the lowest hash until no edges remain. The graph shrinks by a constant factor per iteration, and a
    high-degree node costs only an aggregation and a join.
    """
    with scratch_tables(edges.sparkSession) as keep:
        remaining_edges = keep(_normalize_edges(edges))
        merge_history = []
        while not remaining_edges.isEmpty():
            merges = _find_min_neighbours(remaining_edges, seed=len(merge_history))
            merge_history.append(merges)
            remaining_edges = keep(
                _normalize_edges(
                    _relabel(_relabel(remaining_edges, "a", merges), "b", merges)
                )
            )

        labels = (
            merge_history.pop()
            if merge_history
            else remaining_edges.toDF("node", "component")
        )
        for merges in reversed(merge_history):
            labels = _relabel(merges, "component", labels)
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )

    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(priority("a"), priority("b")).alias("end"),
        )
        .groupBy("node")
        .agg(F.min("end")["node"].alias("component"))
    )


def _relabel(rows: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    joined = skew_safe_join(rows, labels.toDF(name, "_new"), name, how="left")
    return joined.withColumn(name, F.coalesce("_new", name)).drop("_new")


def shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute shortest distances over directed edges ``(source, target)`` from start nodes ``(node, origin)``.

    Returns ``(node, distance, origin)`` for every reachable node, breaking ties by the smallest origin.
    Optimized for graphs that are mostly chains. For a node with a single predecessor, pointer jumping finds the
    distance from its *anchor*, the nearest upstream start node or junction (a node with multiple predecessors).
    Only the anchors then need a graph search.
    """
    with scratch_tables(edges.sparkSession) as keep:
        origins = starts.groupBy("node").agg(F.min("origin").alias("origin"))
        origins = origins.select(
            "node", F.lit(0).cast("bigint").alias("distance"), "origin"
        )
        non_loop_edges = edges.filter(F.col("source") != F.col("target")).select(
            F.col("target").alias("node"), "source"
        )
        in_edges = skew_safe_join(non_loop_edges, origins, "node", how="left_anti")
        anchor_offsets = _compute_steps_from_anchors(in_edges, origins, keep)

        junctions = anchor_offsets.filter(F.col("steps") == 0).select("node")
        anchor_edges = (
            in_edges.join(junctions, "node")
            .join(anchor_offsets.withColumnRenamed("node", "source"), "source")
            .filter(F.col("node") != F.col("anchor"))
            .groupBy("node", "anchor")
            .agg((F.min("steps") + 1).alias("steps"))
        )
        return materialize(
            _propagate_distances(
                _compute_anchor_distances(keep(anchor_edges), origins, keep),
                anchor_offsets,
            )
        )


def _compute_steps_from_anchors(
    in_edges: DataFrame, origins: DataFrame, keep: Materializer
) -> DataFrame:
    """Return ``(node, anchor, steps)`` rows, dropping nodes on broken chains or cycles that have no anchor."""
    single_predecessor = F.when(F.min("source") == F.max("source"), F.min("source"))
    pointers = keep(
        in_edges.unionByName(origins.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(single_predecessor.alias("source"))
        .select(
            "node",
            F.coalesce("source", "node").alias("anchor"),
            F.col("source").isNotNull().cast("bigint").alias("steps"),
            F.col("source").isNull().alias("settled"),
        )
    )
    unresolved_count = None
    while True:
        # If an iteration neither resolves nor drops any node, only cycles remain.
        prev_count = unresolved_count
        unresolved_count = pointers.filter(~F.col("settled")).count()
        if unresolved_count in (0, prev_count):
            break
        next_pointers = pointers.toDF(
            "anchor", "next_anchor", "next_steps", "next_settled"
        )
        advanced = pointers.filter(~F.col("settled"))
        for _ in range(_HOPS_PER_JUMP):
            hop_cols = [
                "node",
                "next_anchor",
                F.col("steps") + F.col("next_steps"),
                "next_settled",
            ]
            advanced = (
                advanced.join(next_pointers, "anchor")
                .select(hop_cols)
                .toDF(*pointers.columns)
            )
        pointers = keep(pointers.filter("settled").union(advanced))
    return pointers.filter("settled").drop("settled")


def _compute_anchor_distances(
    stretches: DataFrame, origins: DataFrame, keep: Materializer
) -> DataFrame:
    """Compute anchor distances, contracting a constant fraction of the low-degree junctions per iteration.

    Bellman-Ford runs on the remaining graph. Distances of the contracted junctions are then derived from their
    incoming edges, in reverse order of contraction.
    """
    contracted_in_edges = []
    while not (
        to_contract := keep(
            _junctions_to_bypass(stretches, seed=len(contracted_in_edges))
        )
    ).isEmpty():
        in_edges = stretches.join(to_contract, "node", "left_semi")
        out_edges = stretches.toDF("beyond", "node", "more")
        shortcuts = in_edges.join(out_edges, "node").select(
            "beyond", "anchor", F.col("steps") + F.col("more")
        )
        remaining_edges = stretches.join(to_contract, "node", "left_anti").join(
            to_contract.toDF("anchor"), "anchor", "left_anti"
        )
        combined_edges = (
            remaining_edges.select(stretches.columns)
            .union(shortcuts)
            .filter(F.col("node") != F.col("anchor"))
        )
        contracted_in_edges.append(in_edges)
        stretches = keep(
            combined_edges.groupBy("node", "anchor").agg(F.min("steps").alias("steps"))
        )

    distances = _run_bellman_ford(stretches, origins, keep)
    for in_edges in reversed(contracted_in_edges):
        candidates = (
            _propagate_distances(distances, in_edges)
            .groupBy("node")
            .agg(F.min(F.struct("distance", "origin")).alias("offer"))
        )
        distances = distances.union(keep(candidates.select("node", "offer.*")))
    return distances


def _junctions_to_bypass(stretches: DataFrame, seed: int) -> DataFrame:
    """Select low-degree junctions to contract, keeping those with a lower hash than every adjacent candidate."""
    endpoints = stretches.select(
        F.posexplode(F.array("anchor", "node")).alias("is_way_in", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_way_in").alias("ins"), F.sum(1 - F.col("is_way_in")).alias("outs")
    )
    candidates = degrees.filter(
        (F.col("ins") > 0) & (F.col("ins") * F.col("outs") <= _MAX_SHORTCUTS)
    ).select("node")
    conflicts = stretches.join(candidates, "node").join(
        candidates.toDF("anchor"), "anchor"
    )
    priorities = (
        F.struct(F.xxhash64(F.lit(seed), col).alias("lot"), F.col(col).alias("node"))
        for col in ("node", "anchor")
    )
    return candidates.join(
        conflicts.select(F.greatest(*priorities)["node"].alias("node")),
        "node",
        "left_anti",
    )


def _run_bellman_ford(
    stretches: DataFrame, origins: DataFrame, keep: Materializer
) -> DataFrame:
    """Run Bellman-Ford on the anchor graph, relaxing only edges from nodes that improved in the last iteration."""
    distances = frontier = origins
    label = F.struct("distance", "origin")
    while not (stretches.isEmpty() or frontier.isEmpty()):
        candidates = (
            _propagate_distances(frontier, stretches)
            .groupBy("node")
            .agg(F.min(label).alias("offer"))
        )
        frontier = keep(
            candidates.join(
                distances.select("node", label.alias("known")), "node", "left"
            )
            .filter(F.col("known").isNull() | (F.col("offer") < F.col("known")))
            .select("node", "offer.*")
        )
        distances = keep(
            distances.join(frontier, "node", "left_anti").unionByName(frontier)
        )
    return distances


def _propagate_distances(distances: DataFrame, anchor_offsets: DataFrame) -> DataFrame:
    joined = anchor_offsets.join(
        distances.withColumnRenamed("node", "anchor"), "anchor"
    )
    return joined.select(
        "node", (F.col("distance") + F.col("steps")).alias("distance"), "origin"
    )
