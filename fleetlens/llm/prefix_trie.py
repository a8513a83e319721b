"""Build a trie of conversation turns to measure how much a model could save through prefix sharing.

1. Encode each conversation as a path of 128-bit prefix hashes. No text is shuffled, and duplicate paths are merged.
2. Insert paths into z-fast tries in batches. A subtree that exceeds the batch size inserts a random sample; its other
   paths look up their exit nodes block by block, and each exit starts a much smaller subtree for the next round.
3. Aggregate each subtree's nodes in reverse round order. A subtree passes its totals to its parent trie as a summary
   path that ends at its exit.
4. Store the compacted nodes as edges, which are expanded into one node per turn.

Long conversations are split into layers. Each layer is a separate path starting at the node where the previous one
ended. A task therefore holds at most a few batches of bounded-length paths, regardless of skew or conversation length.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.arrays import from_lists, to_binary
from fleetlens.llm.runtime import steps
from fleetlens.llm.zfast import HASH_BYTES, ZFastTrie, length, get_prefix_hash
from fleetlens.operators.joins import skew_safe_join
from fleetlens.operators.ordered import with_preceding_aggregates
from fleetlens.storage import Materializer, materialize
from fleetlens.workers import Batches, map_batches

Row = dict[str, Any]

_ROOT_HASH = bytes(HASH_BYTES)
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved")
# A path runs from depth ``start`` to ``node``; ``sizes`` holds its turn lengths. ``exits`` lists the depths at which it exited
# earlier rounds' tries, most recently into ``subtree``. Its totals cover what ends at or is attached below its last node.
_PATH_SCHEMA = """subtree binary, node binary, start bigint, prefixes binary, sizes array<int>, exits array<int>,
    conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved bigint"""
_PATH_OR_EDGE_SCHEMA = f"{_PATH_SCHEMA}, parent binary, saved_tokens array<bigint>"
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class PrefixTrie:
    """A compacted trie: ``edges`` holds its nodes, and ``ends`` maps each ``conv_id`` to its terminal ``node``.

    An edge runs from ``first_depth`` down to ``node`` and has one ``saved_tokens`` value per depth.
    """

    edges: DataFrame
    ends: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per distinct prefix of turns. A node's members are the conversations with that prefix.

        ``conv_id`` is the smallest member id and ``parent_conv_id`` is the parent's. ``n_convs``, ``n_children``
        and ``n_leaves`` count the node's members, its children and the leaves of its subtree. ``saved_tokens`` is the
        number of code points saved in the subtree, including this node, by storing each turn once. ``ends_sha256``
        is the digest of the sorted, comma-separated ids of the conversations that end at this node.
        """
        edges = self.edges.join(self._end_digests(), "node", "left")
        expanded = edges.select(
            "*", F.posexplode("saved_tokens").alias("step", "saved")
        )
        is_last = F.col("step") == F.size("saved_tokens") - 1
        return expanded.select(
            "conv_id",
            (F.col("first_depth") + F.col("step")).alias("depth"),
            F.when(F.col("step") == 0, F.col("parent_conv_id"))
            .otherwise(F.col("conv_id"))
            .alias("parent_conv_id"),
            "n_convs",
            F.when(is_last, F.col("n_children")).otherwise(1).alias("n_children"),
            "n_leaves",
            F.col("saved").alias("saved_tokens"),
            F.coalesce(F.when(is_last, F.col("digest")), F.sha2(F.lit(""), 256)).alias(
                "ends_sha256"
            ),
        )

    def _end_digests(self) -> DataFrame:
        """Hash the ids of the conversations that end at each node.

        SHA-256 is sequential, so the ids are serialized in parallel chunks and then streamed through the hash.
        """

        def hash_chunks(chunks: Iterator[Row]) -> Iterator[Row]:
            first = next(chunks)
            hasher = hashlib.sha256(first["ids"].encode())
            for chunk in chunks:
                hasher.update(f",{chunk['ids']}".encode())
            yield {"node": first["node"], "digest": hasher.hexdigest()}

        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        chunks = self.ends.groupBy(
            "node", F.shiftright("conv_id", 10).alias("run")
        ).agg(joined_ids.alias("ids"))
        return _apply_per_group(
            chunks, ["node"], ["run"], hash_chunks, "node binary, digest string"
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    batch_size: int = 512,
    layer_turns: int = 256,
) -> PrefixTrie:
    """Build a trie from ``turns`` ``(conv_id, turn, role, text)``. Two turns are equal if their role and text match.

    ``conversations`` may list additional ids, which have no turns and end at the root. Each subtree inserts about
    ``batch_size`` paths per round, and a path has at most ``layer_turns`` turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text digest. A null role or text is treated
    as empty, and a duplicate row counts as another turn. Rows with a null ``conv_id`` are dropped. A very long text
    is hashed in full by the task that reads it. With no conversations, the trie has no nodes, not even a root. Extra
    columns are ignored.
    """
    if min(batch_size, layer_turns) < 1:
        raise ValueError("A batch must hold a path, and a layer a turn")
    with steps(turns.sparkSession) as materializer:
        layers = _build_layer_paths(turns, layer_turns, materializer)
        ends = layers.select("conv_id", "node", "start")
        if conversations is not None:
            default_ends = conversations.select(
                F.col("conv_id").cast("long"), F.lit(_ROOT_HASH), F.lit(-1)
            )
            ends = ends.union(default_ends).dropna()
        ends = materialize(
            ends.groupBy("conv_id").agg(F.max_by("node", "start").alias("node"))
        )

        rounds = list(
            _insert_paths(materializer(_merge_paths(layers)), batch_size, materializer)
        )
        if not layers.where("start > 0").isEmpty():
            rounds = _with_later_layers(rounds, layers, layer_turns, materializer)
        edges, layer_roots = _aggregate_subtrees(rounds, materializer)
        edges = edges.unionByName(_root_edge(layer_roots, ends))
        parents = edges.select(
            F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
        )
        return PrefixTrie(
            materialize(skew_safe_join(edges, parents, "parent", how="left")), ends
        )


def _build_layer_paths(
    turns: DataFrame, layer_turns: int, materializer: Materializer
) -> DataFrame:
    """Build one path per layer of each conversation.

    A prefix hash is the XOR of its turn hashes, each of which includes the turn's depth. A layer therefore needs only
    one value from each preceding layer.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_digests = turns.where(F.col("conv_id").isNotNull()).select(
        *(F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        role.alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("size"),
    )
    order_by = ["turn", "role", "digest"]
    depth = F.coalesce("earlier", F.lit(0))
    numbered = with_preceding_aggregates(
        materializer(turn_digests),
        ["conv_id"],
        order_by,
        F.shiftright("turn", 10),
        earlier=(F.sum, F.lit(1)),
    )
    hash_halves = [F.xxhash64(F.lit(half), depth, "role", "digest") for half in (0, 1)]
    turn = F.struct(depth.alias("depth"), F.array(*hash_halves).alias("hash"), "size")
    layers = materializer(
        numbered.groupBy("conv_id", (depth - depth % layer_turns).alias("start")).agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.array(*map(F.bit_xor, hash_halves)).alias("hash"),
        )
    )

    cumulative_window = Window.partitionBy("conv_id").orderBy("start")
    start_hashes = (
        layers.where(F.size("turns") == layer_turns)
        .withColumn(
            "origin",
            F.array(
                *(
                    F.bit_xor(F.col("hash")[half]).over(cumulative_window)
                    for half in (0, 1)
                )
            ),
        )
        .select("conv_id", (F.col("start") + layer_turns).alias("start"), "origin")
    )
    start_hash = F.coalesce("origin", F.array_repeat(F.lit(0).cast("long"), 2))
    layer_hashes = layers.join(start_hashes, ["conv_id", "start"], "left").select(
        "conv_id",
        "start",
        F.col("turns.size").alias("sizes"),
        F.concat(start_hash, F.flatten("turns.hash")).alias("hash"),
    )
    schema = "conv_id bigint, start bigint, sizes array<int>, prefixes binary"
    paths = materializer(
        map_batches(layer_hashes, lambda batches: map(_with_prefixes, batches), schema)
    )
    position_columns = {
        "subtree": _prefix_hash_at(F.lit(1)),
        "node": _prefix_hash_at(F.size("sizes")),
        "exits": F.array(F.lit(0)),
    }
    return paths.withColumns(
        position_columns
        | {name: F.lit(int(name == "n_convs")).cast("long") for name in _TOTAL_COLUMNS}
    )


def _with_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
    hash_halves, offsets = from_lists(batch["hash"])
    hashes = hash_halves.reshape(-1, 2)
    path_starts = offsets[:-1] // 2
    running_xor = np.bitwise_xor.accumulate(hashes)
    running_xor ^= np.repeat(
        running_xor[path_starts] ^ hashes[path_starts], np.diff(offsets) // 2, axis=0
    )
    return batch.drop_columns("hash").append_column(
        "prefixes", to_binary(running_xor.ravel(), offsets)
    )


def _prefix_hash_at(depth: Column) -> Column:
    return F.substring("prefixes", HASH_BYTES * depth + 1, F.lit(HASH_BYTES))


def _merge_paths(paths: DataFrame) -> DataFrame:
    """Merge paths that end at the same node. Partial aggregation also combines them before the shuffle."""
    return paths.groupBy("subtree", "node", "start", "prefixes", "sizes", "exits").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )


def _insert_paths(
    pending: DataFrame, batch_size: int, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield one DataFrame per round, containing the paths that end in that round's tries."""
    while True:
        subtree_stats = pending.groupBy("subtree").agg(
            F.count("*").alias("size"), F.min("node").alias("least")
        )
        oversized = materializer(subtree_stats.where(F.col("size") > batch_size))
        if oversized.isEmpty():
            yield pending
            return
        with_stats = skew_safe_join(pending, oversized, "subtree", how="left")
        size = F.col("size")
        is_sampled = (F.pmod(F.xxhash64("node", "subtree"), size) < batch_size) | (
            F.col("node") == F.col("least")
        )
        n_blocks = F.ceil(size / (4 * batch_size))
        block_ids = F.when(is_sampled, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
            F.array(F.pmod(F.hash("node"), n_blocks))
        )
        salted = with_stats.where(size.isNotNull()).select(
            *pending.columns,
            (~is_sampled).alias("waits"),
            F.explode(block_ids).alias("block"),
        )
        routed = materializer(
            _apply_per_group(
                salted,
                ["subtree", "block"],
                ["waits"],
                _route_paths,
                f"{_PATH_SCHEMA}, waits boolean",
            )
        )
        inserted = with_stats.where(size.isNull() | is_sampled).select(pending.columns)
        yield inserted.unionByName(routed.where("NOT waits").drop("waits"))
        pending = routed.where("waits").drop("waits")


def _route_paths(paths: Iterator[Row]) -> Iterator[Row]:
    """Insert a subtree's sampled paths, which must come first, and route each remaining path to the subtree at its exit."""
    trie = None
    for path in paths:
        trie = trie or ZFastTrie(path["exits"][-1])
        if not path["waits"]:
            trie.insert(path["prefixes"])
            continue
        _, depth = trie.exit_of(path["prefixes"])
        if depth == length(path["prefixes"]):
            yield path | {"waits": False}
        else:
            yield path | {
                "subtree": get_prefix_hash(path["prefixes"], depth + 1),
                "exits": [*path["exits"], depth],
            }


def _aggregate_subtrees(
    rounds: list[DataFrame], materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the edges of all subtrees, and a summary path with the totals below each node where a layer starts."""
    edges, summary_paths = [], rounds[0].limit(0)
    for paths in reversed(rounds):
        aggregated = materializer(
            _apply_per_group(
                paths.unionByName(summary_paths),
                ["subtree"],
                [],
                _subtree_edges,
                _PATH_OR_EDGE_SCHEMA,
            )
        )
        summary_paths = _merge_paths(aggregated.where(F.col("parent").isNull()))
        edges.append(aggregated.where(F.col("parent").isNotNull()))
    columns = (
        "node",
        "parent",
        "conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    return (
        reduce(DataFrame.union, edges).select(
            *columns, (F.col("start") + 1).alias("first_depth")
        ),
        summary_paths,
    )


@dataclass(slots=True)
class _NodeStats:
    """Running totals for a node and its descendants, plus the turn lengths along the path to it."""

    conv_id: int = (1 << 63) - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    sizes: list[int] = field(default_factory=list)

    def add(
        self,
        sizes: list[int],
        conv_id: int,
        n_convs: int,
        n_children: int,
        n_leaves: int,
        saved: int,
    ) -> None:
        self.sizes, self.conv_id = sizes, min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved

    def totals(self) -> Row:
        return {name: getattr(self, name) for name in ("conv_id", *_TOTAL_COLUMNS)}


def _subtree_edges(paths: Iterator[Row]) -> Iterator[Row]:
    """Yield the edges of one subtree's trie, followed by the summary path that represents it in its parent trie."""
    paths = list(paths)
    start, prefixes, (*exits, root_depth) = itemgetter("start", "prefixes", "exits")(
        paths[0]
    )
    trie = ZFastTrie(root_depth)
    stats_by_node = defaultdict(_NodeStats)
    for path in paths:
        stats_by_node[trie.insert(path["prefixes"])].add(
            *itemgetter("sizes", "conv_id", *_TOTAL_COLUMNS)(path)
        )

    for node in trie.bottom_up():
        stats, parent_depth = stats_by_node[node], node.parent.depth
        stats.n_leaves = stats.n_leaves or 1
        turn_savings = (
            (stats.n_convs - 1) * size
            for size in reversed(stats.sizes[parent_depth : node.depth])
        )
        saved = [
            stats.saved + running_total for running_total in accumulate(turn_savings)
        ][::-1]
        endpoints = {
            "node": get_prefix_hash(node.string, node.depth),
            "parent": get_prefix_hash(node.string, parent_depth),
        }
        yield stats.totals() | endpoints | {
            "start": start + parent_depth,
            "saved_tokens": saved,
        }
        stats_by_node[node.parent].add(
            stats.sizes, stats.conv_id, stats.n_convs, 1, stats.n_leaves, saved[0]
        )

    yield stats_by_node[trie.root].totals() | {
        "subtree": get_prefix_hash(prefixes, exits[-1] + 1) if exits else None,
        "node": get_prefix_hash(prefixes, root_depth),
        "start": start,
        "prefixes": prefixes[: HASH_BYTES * (root_depth + 1)],
        "sizes": stats_by_node[trie.root].sizes[:root_depth],
        "exits": exits,
    }


def _with_later_layers(
    rounds: list[DataFrame],
    layers: DataFrame,
    layer_turns: int,
    materializer: Materializer,
) -> list[DataFrame]:
    """Add to each full-layer path the totals of its descendants in later layers.

    A layer's contribution at a node is attributed to one conversation passing through that node, and propagates to every
    ancestor through that conversation's earlier layers. This takes one extra pass, regardless of the number of layers.
    """
    _, layer_roots = _aggregate_subtrees(
        [paths.where("start > 0") for paths in rounds], materializer
    )
    # Subtract one leaf: the node's own layer counts it as a leaf, but it has children in the next layer.
    contributions = layer_roots.select(
        "conv_id",
        "node",
        "n_children",
        (F.col("n_leaves") - 1).alias("n_leaves"),
        "saved",
    )
    full_layers = layers.where(F.size("sizes") == layer_turns).select(
        "conv_id", "node", "start"
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    suffix_sums = full_layers.join(
        contributions, ["conv_id", "node"], "left"
    ).withColumns(
        {name: F.sum(name).over(suffix_window) for name in ("n_leaves", "saved")}
    )
    totals = {
        "n_children": F.sum("n_children"),
        "n_leaves": F.sum("n_leaves") + 1,
        "saved": F.sum("saved"),
    }
    descendant_totals = materializer(
        suffix_sums.groupBy("node").agg(
            *(total.alias(f"later_{name}") for name, total in totals.items())
        )
    )
    updated_totals = {name: F.coalesce(f"later_{name}", name) for name in totals}
    return [
        paths.join(descendant_totals, "node", "left")
        .withColumns(updated_totals)
        .select(paths.columns)
        for paths in rounds
    ]


def _root_edge(layer_roots: DataFrame, ends: DataFrame) -> DataFrame:
    """Build the edge for the root node, which also counts conversations with no turns."""
    descendant_totals = layer_roots.where("start = 0").select(
        "n_children", "n_leaves", "saved"
    )
    root = (
        ends.select("conv_id")
        .unionByName(descendant_totals, allowMissingColumns=True)
        .agg(
            F.lit(_ROOT_HASH).alias("node"),
            F.lit(None).cast("binary").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            F.count("conv_id").alias("n_convs"),
            F.zeroifnull(F.sum("n_children")).alias("n_children"),
            F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
            F.array(F.zeroifnull(F.sum("saved"))).alias("saved_tokens"),
            F.lit(0).cast("long").alias("first_depth"),
        )
    )
    return root.where("n_convs > 0")


def _apply_per_group(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    func: Callable[[Iterator[Row]], Iterable[Row]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows through ``func`` in sorted order. Many small groups can share one Arrow batch."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(*keys)
        )
        for results in batched(
            (result for _, group in groups for result in func(group)), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )
