"""Build links that connect all similar members of a group of any size, without materializing every pair.

A large group is hash-partitioned into blocks of bounded size, and a few of its members, the pivots, are replicated to
every block. Each block is clustered locally, skipping comparisons between members that are already connected. In a
group of near duplicates, almost all members join the same pivot's cluster in linear time. Only the outliers (``stray``)
outside that main cluster are then compared with the other blocks, so no link that would change the clusters is missed.
That step would be quadratic for large groups with many blocks of outliers, so these go to a callback to be split first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.runtime import MEGABYTE, split_batches_by_bytes
from fleetlens.operators.joins import skew_safe_join
from fleetlens.storage import Materializer
from fleetlens.workers import Batches, map_batches

# Takes a block's payloads and returns a function mapping (member index, candidate indices) to a similarity mask.
Comparator = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_BLOCK_BYTES = 4 * MEGABYTE
_PIVOTS = 12
# With up to this many outlier blocks, replicating members across tiles is cheaper than splitting the group.
_LARGE_GROUP_BLOCKS = 4
_PIVOT, _LEFT, _RIGHT = range(3)
_CLUSTERED_SCHEMA = (
    "group bigint, node bigint, cluster bigint, stray boolean, payload binary"
)
_CLUSTERED_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())


def group_size_aggregates(payload_bytes: Column, block_size: int) -> list[Column]:
    """Return the per-group aggregates that :func:`find_spanning_links` expects on every member row."""
    n_blocks = _count_blocks(payload_bytes, block_size)
    return [
        F.count("*").alias("size"),
        F.min("node").alias("smallest"),
        n_blocks.alias("blocks"),
    ]


def find_spanning_links(
    members: DataFrame,
    compare: Comparator,
    link_large_groups: Callable[[DataFrame], DataFrame],
    keep: Materializer,
    block_size: int,
) -> DataFrame:
    """Return materialized links ``(node, other)`` with the same connected components as all similar in-group pairs.

    ``members`` has ``group``, ``node``, ``payload`` and the :func:`group_size_aggregates` columns, and is read once.
    ``link_large_groups`` returns the remaining links for groups with many outlier blocks. It receives their members
    in the input schema of :func:`find_outlier_links`.
    """
    primary_block = F.pmod(F.xxhash64("node"), "blocks")
    is_pivot = (F.col("node") == F.col("smallest")) | (
        F.pmod(F.xxhash64("node", "group"), "size") < _PIVOTS
    )
    target_blocks = F.when(
        is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(primary_block))
    tiled = members.withColumn("tile", F.explode(target_blocks)).withColumns(
        {
            "side": F.when(is_pivot, _PIVOT).otherwise(_LEFT),
            "cluster": F.col("node"),
            "carried": (F.col("blocks") > 1) & (F.col("tile") == primary_block),
        }
    )
    clustered = keep(_cluster_tiles(tiled, compare))
    links = clustered.select("node", F.col("cluster").alias("other"))
    n_blocks = _count_blocks(F.octet_length("payload"), block_size)
    outlier_groups = keep(
        clustered.filter("stray")
        .groupBy("group")
        .agg((n_blocks > _LARGE_GROUP_BLOCKS).alias("is_crowd"))
    )
    for (is_large_group,) in outlier_groups.select("is_crowd").distinct().collect():
        groups = outlier_groups.filter(F.col("is_crowd") == is_large_group)
        group_members = clustered.filter(F.col("stray").isNotNull()).join(
            groups, "group", "left_semi"
        )
        links = links.union(
            link_large_groups(group_members)
            if is_large_group
            else find_outlier_links(group_members, compare, keep, block_size)
        )
    return links


def find_outlier_links(
    members: DataFrame, compare: Comparator, keep: Materializer, block_size: int
) -> DataFrame:
    """Compare each outlier (``stray``) with its whole ``group`` and return materialized links between ``cluster`` ids."""
    merged = keep(_cluster_tiles(_strays_against_all(members, block_size), compare))
    return merged.select("node", F.col("cluster").alias("other"))


def _count_blocks(payload_bytes: Column, block_size: int) -> Column:
    """Return an aggregate for the number of blocks needed, ignoring members with a null payload size."""
    effective_bytes = F.when(
        payload_bytes.isNotNull(),
        F.greatest(payload_bytes, F.lit(_BLOCK_BYTES // block_size)),
    )
    return F.ceil(F.sum(effective_bytes.otherwise(0)) / _BLOCK_BYTES)


def _strays_against_all(members: DataFrame, block_size: int) -> DataFrame:
    """Hash outliers and the main cluster into separate blocks, and build a tile per (outlier block, any block) pair."""
    is_outlier = F.col("stray")
    payload_bytes = F.octet_length("payload")
    block_counts = members.groupBy("group").agg(
        _count_blocks(F.when(is_outlier, payload_bytes), block_size).alias(
            "stray_blocks"
        ),
        _count_blocks(F.when(~is_outlier, payload_bytes), block_size).alias(
            "main_blocks"
        ),
    )
    n_outlier_blocks = F.col("stray_blocks")
    n_blocks = F.col("stray_blocks") + F.col("main_blocks")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_outlier, F.pmod(node_hash, n_outlier_blocks)).otherwise(
        n_outlier_blocks + F.pmod(node_hash, "main_blocks")
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outlier, n_blocks).otherwise(n_outlier_blocks) - 1
    )
    replicated = skew_safe_join(
        members, block_counts.filter(n_outlier_blocks > 0), "group"
    ).withColumn("partner", F.explode(partner_blocks))
    side = F.when(block_id > F.col("partner"), _RIGHT).otherwise(_LEFT)
    tile = F.least(block_id, "partner") * n_blocks + F.greatest(block_id, "partner")
    return replicated.withColumns({"tile": tile, "side": side, "carried": F.lit(False)})


def _cluster_tiles(tiled: DataFrame, compare: Comparator) -> DataFrame:
    """Merge the clusters within each tile, using the smallest node as the cluster id.

    Returns the old and new id of each cluster that changed, and the ``carried`` members with their payloads.
    """
    columns = ("group", "tile", "node", "cluster", "side", "carried", "payload")

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        arrays = list(map(pa.array, zip(*rows), _CLUSTERED_TYPES))
        return pa.record_batch(arrays, ["group", "node", "cluster", "stray", "payload"])

    def cluster_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "payload", _BLOCK_BYTES)
            for row in zip(*batch.to_pydict().values())
        )
        results, buffered_bytes = [], 0
        for _, tile in groupby(rows, itemgetter(0, 1)):
            for result in _cluster_single_tile(list(tile), compare):
                results.append(result)
                buffered_bytes += 256 + len(result[-1] or b"")
            if buffered_bytes > _BLOCK_BYTES:
                yield to_record_batch(results)
                results, buffered_bytes = [], 0
        if results:
            yield to_record_batch(results)

    partitioned = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "side", "node"
    )
    return map_batches(
        partitioned.select(*columns), cluster_partition, _CLUSTERED_SCHEMA
    )


def _cluster_single_tile(tile: list[tuple], compare: Comparator) -> Iterator[tuple]:
    """Cluster one tile, comparing only across sides if it has two blocks, or within the block if it has one."""
    groups, _, nodes, clusters, sides, carried, payloads = zip(*tile)
    is_similar = compare(payloads)
    cluster_ids, labels = np.unique(clusters, return_inverse=True)

    def merge_similar(member: int, start: int, stop: int) -> None:
        candidates = start + np.flatnonzero(labels[start:stop] != labels[member])
        if len(candidates) and len(
            matches := candidates[is_similar(member, candidates)]
        ):
            is_merged = np.zeros(len(cluster_ids), dtype=bool)
            is_merged[labels[matches]] = is_merged[labels[member]] = True
            labels[is_merged[labels]] = is_merged.argmax()

    # Choose the main cluster from the pivots alone, so that it is consistent across blocks.
    n_pivots = sides.count(_PIVOT)
    n_right = sides.count(_RIGHT)
    for pivot in range(n_pivots - 1):
        merge_similar(pivot, pivot + 1, n_pivots)
    main_pivot = (
        np.bincount(labels[:n_pivots])[labels[:n_pivots]].argmax() if n_pivots else None
    )
    for member in range(len(tile) - n_right if n_pivots < len(tile) else 0):
        merge_similar(
            member,
            len(tile) - n_right if n_right else max(member + 1, n_pivots),
            len(tile),
        )

    relabelled = set()
    for node, old_cluster_id, label, is_carried, payload in zip(
        nodes, clusters, labels, carried, payloads
    ):
        if is_carried:
            yield groups[0], node, cluster_ids[label], label != labels[
                main_pivot
            ], payload
        elif cluster_ids[label] != old_cluster_id and old_cluster_id not in relabelled:
            relabelled.add(old_cluster_id)
            yield groups[0], old_cluster_id, cluster_ids[label], None, None
