"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

1. Fit the forest on a bounded sample, with its depth sized for the full table, and assign every vector to its leaves.
2. Run a few pilot queries by brute force to calibrate how many leaves each query must probe from the forest's
   priority queue to reach the target recall on this table.
3. Route each query to the subtrees containing its leaves, score the vectors in those leaves exactly, and rank the
   top candidates across subtrees.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    from_lists,
    row_indices,
    ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from fleetlens.llm.forest import RandomProjectionForest
from fleetlens.llm.runtime import MEGABYTE, steps
from fleetlens.operators.columns import create_empty_df
from fleetlens.operators.joins import skew_safe_join
from fleetlens.storage import Materializer, materialize
from fleetlens.workers import Batches, map_batches

log = logging.getLogger("fleetlens")

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_INDEXED_VECTOR_SCHEMA = "vec_id bigint, embedding binary, leaves array<bigint>"
# Well above the floating-point error between a matrix product and the exact score.
_ROUNDING_TOLERANCE = 1e-9
_SCORES_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the ``k`` nearest neighbour search.

    The forest has ``trees`` trees with about ``leaf_size`` vectors per leaf, and is fitted on ``sample_size``
    vectors. The number of leaves to probe is calibrated on ``pilot_size`` queries to reach the target ``recall``.
    Only these two samples are collected to the driver. A task holds about ``task_bytes`` of vectors, and
    ``trees_per_step`` copies of the table are shuffled at a time.
    """

    k: int = 5
    trees: int = 9
    leaf_size: int = 24
    recall: float = 0.95
    sample_size: int = 8192
    pilot_size: int = 200
    task_bytes: int = 16 * MEGABYTE
    trees_per_step: int = 3

    def __post_init__(self) -> None:
        sizes = (
            self.k,
            self.trees,
            self.leaf_size,
            self.sample_size,
            self.pilot_size,
            self.trees_per_step,
        )
        if min(sizes) < 1 or not 0 < self.recall <= 1:
            raise ValueError("Sizes must be positive and the recall a share")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate nearest neighbours.

    Both inputs have ``vec_id`` and ``embedding``. The score is the cosine similarity of the original vectors, in
    double precision. Ties are broken by the smaller id, and a query never matches its own id. A query returns fewer
    than ``k`` rows only if there are no more candidates.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions never match, and very long ones only reduce the rows per task.
    An id with several rows is returned once, with its best score. For duplicate vectors, only the ``k + 1`` smallest
    ids are indexed, since no other can be returned. Empty inputs return no rows, and extra columns are ignored.
    """
    spark = vectors.sparkSession
    with steps(spark) as keep:
        duplicate_rank = F.dense_rank().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        corpus = keep(
            _filter_valid_vectors(vectors)
            .withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= config.k + 1)
        )
        valid_queries = keep(_filter_valid_vectors(queries))
        embedding_size = F.size("embedding")
        counts = corpus.select(embedding_size, F.lit(1), F.lit(0)).union(
            valid_queries.select(embedding_size, F.lit(0), F.lit(1))
        )
        counts = (
            counts.toDF("width", "stored", "asking")
            .groupBy("width")
            .sum("stored", "asking")
            .collect()
        )
        candidate_dfs = [create_empty_df(spark, _NEIGHBOURS_SCHEMA)]
        for dimensions, n_vectors, n_queries in counts:
            if n_vectors and n_queries:
                index = _Index(
                    corpus.filter(embedding_size == dimensions).drop("copy"),
                    n_vectors,
                    config,
                    keep,
                )
                candidate_dfs += index.answer(
                    valid_queries.filter(embedding_size == dimensions), n_queries
                )
        top_k = _rank_top_k(reduce(DataFrame.union, candidate_dfs), config.k)
        return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


class _Index:
    """Forest index over vectors of the same dimension. A cell is a subtree, hash-partitioned into task-sized blocks."""

    def __init__(
        self, vectors: DataFrame, count: int, config: SearchConfig, keep: Materializer
    ) -> None:
        self._search, self._keep = config, keep
        sample = _l2_normalize(
            _sample(vectors, count, config.sample_size)["embedding"].combine_chunks()
        )
        self._dimensions = sample.shape[1]
        depth = max(round(math.log2(count / config.leaf_size)), 0)
        self._forest = forest = RandomProjectionForest.fit(sample, config.trees, depth)
        rows_per_task = max(config.task_bytes // (8 * self._dimensions), 1)
        self._cell_bits = max(depth - ((count - 1) // rows_per_task).bit_length(), 0)

        def assign_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
            leaves = forest.leaves_of(_l2_normalize(batch["embedding"])).ravel()
            return _pack_embeddings(batch).append_column(
                "leaves", to_lists(leaves, forest.trees * np.arange(len(batch) + 1))
            )

        self._rows = map_batches(
            vectors, partial(map, assign_leaves), _INDEXED_VECTOR_SCHEMA
        )
        cells = self._entries(range(forest.trees)).groupBy("cell")
        self._cells = keep(
            cells.agg(F.ceil(F.count("*") / (2 * rows_per_task)).alias("blocks"))
        )

    def answer(self, queries: DataFrame, count: int) -> list[DataFrame]:
        """Return DataFrames of candidate neighbours. Queries with fewer than ``k`` results are retried with more leaves."""
        config = self._search
        forest = self._forest
        candidate_dfs = []
        n_leaves = self._leaves_needed(
            _sample(queries, count, config.pilot_size).combine_chunks().to_batches()[0]
        )
        log.info(
            "Each query takes %d of the forest's %d leaves",
            n_leaves,
            forest.trees << forest.depth,
        )
        while True:
            probes = self._keep(self._visits(queries, n_leaves))
            for first_tree in range(0, forest.trees, config.trees_per_step):
                candidate_dfs.append(
                    self._keep(
                        self._rerank(
                            probes,
                            range(first_tree, first_tree + config.trees_per_step),
                        )
                    )
                )
            completed = _rank_top_k(
                reduce(DataFrame.union, candidate_dfs), config.k
            ).filter(F.col("rank") == config.k)
            queries = self._keep(
                queries.join(
                    completed.select(F.col("query_id").alias("vec_id")),
                    "vec_id",
                    "left_anti",
                )
            )
            if n_leaves >= forest.trees << forest.depth or queries.isEmpty():
                return candidate_dfs
            n_leaves *= 8

    def _leaves_needed(self, pilots: pa.RecordBatch) -> int:
        """Return the number of leaves the pilot queries must probe to reach the target recall."""
        k, forest = self._search.k, self._forest
        brute_force = partial(
            _brute_force, pilots=pilots, dimensions=self._dimensions, k=k
        )
        exact_scores = map_batches(
            self._rows, brute_force, f"{_NEIGHBOURS_SCHEMA}, leaves array<bigint>"
        )
        leaf_lookups = [{} for _ in range(len(pilots))]
        ground_truth = _rank_top_k(
            exact_scores, k, F.first("leaves").alias("leaves")
        ).collect()
        for i, neighbour in enumerate(ground_truth):
            for leaf in neighbour.leaves:
                leaf_lookups[neighbour.query_id].setdefault(leaf, []).append(i)

        recalled, n_probed = set(), 0
        for n_probed, leaves in enumerate(
            zip(*map(forest.nearest_leaves, _l2_normalize(pilots["embedding"]))),
            start=1,
        ):
            recalled.update(
                i
                for lookup, leaf in zip(leaf_lookups, leaves)
                for i in lookup.get(leaf, ())
            )
            if n_probed >= forest.trees and len(recalled) >= self._search.recall * len(
                ground_truth
            ):
                break
        return n_probed

    def _visits(self, queries: DataFrame, n_leaves: int) -> DataFrame:
        """Return one row per query and probed cell, listing the leaves to probe in that cell."""
        forest, cell_bits = self._forest, self._cell_bits

        def plan_probes(batches: Batches) -> Batches:
            chunk_size = max(MEGABYTE // (n_leaves * forest.directions.shape[2]), 1)
            for chunk in (
                batch.slice(start, chunk_size)
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                queues = map(forest.nearest_leaves, _l2_normalize(chunk["embedding"]))
                leaves = np.sort([list(islice(queue, n_leaves)) for queue in queues])
                query_indices = np.repeat(np.arange(len(chunk)), leaves.shape[1])
                leaves = leaves.ravel()
                offsets = run_offsets(query_indices, leaves >> cell_bits)
                yield _pack_embeddings(chunk).take(
                    query_indices[offsets[:-1]]
                ).append_column("leaves", to_lists(leaves, offsets))

        return map_batches(queries, plan_probes, _INDEXED_VECTOR_SCHEMA)

    def _entries(self, trees: range) -> DataFrame:
        entries = self._rows.withColumn(
            "leaf", F.explode(F.slice("leaves", trees.start + 1, len(trees)))
        )
        return entries.select(
            F.shiftright("leaf", self._cell_bits).alias("cell"),
            "leaf",
            "vec_id",
            "embedding",
        )

    def _rerank(self, probes: DataFrame, trees: range) -> DataFrame:
        """Return each query's top candidates in each block of the given trees."""
        entries = skew_safe_join(self._entries(trees), self._cells, "cell")
        entries = entries.withColumn(
            "block", F.pmod(F.xxhash64("vec_id", "embedding"), "blocks")
        )
        leaf = F.col("leaves")[0]
        probes = probes.filter(
            F.shiftright(leaf, self._forest.depth).between(trees.start, trees.stop - 1)
        )
        probes = skew_safe_join(
            probes.withColumn("cell", F.shiftright(leaf, self._cell_bits)),
            self._cells,
            "cell",
        )
        probes = probes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        partitioned = (
            entries.unionByName(probes, allowMissingColumns=True)
            .drop("blocks")
            .repartition("cell", "block")
        )
        ordered = partitioned.sortWithinPartitions(
            "cell", "block", F.asc_nulls_last("leaf")
        )
        return map_batches(
            ordered,
            partial(_score_leaves, dimensions=self._dimensions, k=self._search.k),
            _NEIGHBOURS_SCHEMA,
        )


def _score_leaves(batches: Batches, dimensions: int, k: int) -> Batches:
    """Buffer each block's index entries, which arrive first and sorted by leaf, then stream and score its queries."""

    def split_into_runs(batch: pa.RecordBatch) -> list[tuple[tuple, pa.RecordBatch]]:
        keys = [batch["cell"], batch["block"], batch["leaf"].is_null()]
        keys = [column.to_numpy(zero_copy_only=False) for column in keys]
        offsets = run_offsets(*keys)
        return [
            (tuple(key[start] for key in keys), batch[start:stop])
            for start, stop in pairwise(offsets)
        ]

    for (*_, is_probe), runs in groupby(
        (run for batch in batches for run in split_into_runs(batch)), itemgetter(0)
    ):
        chunks = (_unpack_embeddings(chunk, dimensions) for _, chunk in runs)
        if not is_probe:
            entries = pa.concat_batches(list(chunks))
            corpus = _Vectors(entries)
            corpus_leaves = entries["leaf"].to_numpy()
            continue
        for probes in chunks:
            queries, (leaves, offsets) = _Vectors(probes), from_lists(probes["leaves"])
            starts = np.searchsorted(corpus_leaves, leaves)
            sizes = np.searchsorted(corpus_leaves, leaves, side="right") - starts
            query_indices, rows, scores = corpus.best(
                queries, corpus.contenders(queries, starts, sizes, offsets, k), k
            )
            yield pa.record_batch(
                {
                    "query_id": queries.ids[query_indices],
                    "vec_id": corpus.ids[rows],
                    "score": scores,
                }
            )


def _brute_force(
    batches: Batches, pilots: pa.RecordBatch, dimensions: int, k: int
) -> Batches:
    """Yield each pilot query's exact top ``k`` rows per batch, using the pilot's position as ``query_id``."""
    queries = _Vectors(pilots)
    for batch in batches:
        corpus = _Vectors(_unpack_embeddings(batch, dimensions))
        approx_scores = queries.directions @ corpus.directions.T
        approx_scores[queries.ids[:, None] == corpus.ids] = -np.inf
        kth = max(len(batch) - k, 0)
        is_candidate = (
            approx_scores
            >= np.partition(approx_scores, kth)[:, kth, None] - _ROUNDING_TOLERANCE
        )
        query_indices, rows, scores = corpus.best(
            queries, map(np.flatnonzero, is_candidate), k
        )
        columns = {
            "query_id": query_indices,
            "vec_id": corpus.ids[rows],
            "score": scores,
            "leaves": batch["leaves"].take(rows),
        }
        yield pa.record_batch(columns)


class _Vectors:
    def __init__(self, batch: pa.RecordBatch) -> None:
        self.ids = batch["vec_id"].to_numpy()
        self.values = _to_scaled_matrix(batch["embedding"])
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.values, self.values))
        self.directions = self.values / self.norms[:, None]

    def contenders(
        self,
        queries: _Vectors,
        starts: np.ndarray,
        sizes: np.ndarray,
        probe_offsets: np.ndarray,
        k: int,
    ) -> Iterator[np.ndarray]:
        """For each query, yield the rows in its probed leaves that rank in its top ``k`` ids, within rounding tolerance.

        ``starts`` and ``sizes`` give each leaf's first row and row count. ``probe_offsets`` delimits each query's leaves.
        """
        query_indices = row_indices(probe_offsets)
        score_offsets = sizes_to_offsets(sizes)[probe_offsets]
        for first, stop in pairwise(run_offsets(score_offsets[:-1] // _SCORES_AT_ONCE)):
            chunk = slice(probe_offsets[first], probe_offsets[stop])
            rows = ranges(starts[chunk], sizes[chunk])
            scores = self._cosines(
                queries, query_indices[chunk], starts[chunk], sizes[chunk]
            )
            for query_index, (low, high) in enumerate(
                pairwise(score_offsets[first : stop + 1] - score_offsets[first]),
                start=first,
            ):
                ids = self.ids[rows[low:high]]
                cosines = scores[low:high]
                cosines[ids == queries.ids[query_index]] = -np.inf
                min_score = cosines[_top_k_positions(ids, cosines, k)].min(
                    initial=np.inf
                )
                yield rows[low:high][cosines >= min_score - _ROUNDING_TOLERANCE]

    def _cosines(
        self,
        queries: _Vectors,
        query_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the concatenated cosine scores of all probes, computed with one matrix product per leaf."""
        offsets = sizes_to_offsets(sizes)
        non_empty = np.flatnonzero(sizes)
        scores = np.empty(offsets[-1])
        probes_by_leaf = non_empty[np.argsort(starts[non_empty])]
        for low, high in pairwise(run_offsets(starts[probes_by_leaf])):
            probes = probes_by_leaf[low:high]
            start, size = starts[probes[0]], sizes[probes[0]]
            dot_products = (
                queries.directions[query_indices[probes]]
                @ self.directions[start : start + size].T
            )
            scores[offsets[probes, None] + np.arange(size)] = dot_products
        return scores

    def best(
        self, queries: _Vectors, candidates: Iterable[np.ndarray], k: int
    ) -> list[np.ndarray]:
        """Return the query index, row and score of each query's top ``k`` ids among its candidate rows.

        Each dot product is summed independently, so scores do not depend on adjacent rows and duplicates tie exactly.
        """
        results = []
        for query_index, rows in enumerate(candidates):
            rows = rows[self.ids[rows] != queries.ids[query_index]]
            dot_products = np.einsum(
                "ij,j->i", self.values.take(rows, axis=0), queries.values[query_index]
            )
            scores = dot_products / (self.norms[rows] * queries.norms[query_index])
            top_k = _top_k_positions(self.ids[rows], scores, k)
            results.append(
                (np.full(len(top_k), query_index), rows[top_k], scores[top_k])
            )
        return list(map(np.concatenate, zip(*results)))


def _top_k_positions(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the best-scoring position of each of the top ``k`` ids. Falls back to a full sort only if ids repeat."""
    for min_score in (
        np.partition(scores, -k)[-k] if len(scores) > k else -np.inf,
        -np.inf,
    ):
        candidates = np.flatnonzero(scores >= min_score)
        position_by_id = {}
        for position in candidates[np.lexsort((ids[candidates], -scores[candidates]))]:
            position_by_id.setdefault(ids[position], position)
            if len(position_by_id) == k:
                break
        if len(position_by_id) == k or len(candidates) == len(scores):
            break
    return np.fromiter(position_by_id.values(), np.intp)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding_type = (
        "array<float>"
        if df.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type)
    )
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    # Also rejects NaN and nulls: Spark sorts NaN highest, and array_contains is null given a null element and no match.
    is_finite = ~F.array_contains("embedding", -math.inf) & (max_value < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _sample(df: DataFrame, count: int, size: int) -> pa.Table:
    """Collect the ``size`` rows with the smallest hashes. A prefilter avoids every task returning ``size`` rows."""
    row_hash = F.pmod(F.xxhash64("vec_id", "embedding"), 1 << 62)
    for fraction in (min(2 * size / count, 1), 1):
        sample = (
            df.filter(row_hash <= int(fraction * (1 << 62)))
            .orderBy(row_hash)
            .limit(size)
            .toArrow()
        )
        if len(sample):
            break
    return sample


def _rank_top_k(candidates: DataFrame, k: int, *extra_aggregates: Column) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"), *extra_aggregates
    )
    return best_scores.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _pack_embeddings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize each vector to binary, which the JVM copies in bulk. Arrays would be converted element by element."""
    return pa.record_batch(
        {
            "vec_id": batch["vec_id"],
            "embedding": to_binary(*from_lists(batch["embedding"])),
        }
    )


def _unpack_embeddings(batch: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
    """Reverse :func:`_pack_embeddings` for rows from a single table, inferring the dtype from their byte length."""
    dtype = np.dtype(f"f{len(batch['embedding'][0].as_py()) // dimensions}")
    vectors = to_lists(*from_binary(batch["embedding"], dtype))
    return batch.drop_columns("embedding").append_column("embedding", vectors)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Return a float64 matrix. Each row is scaled by a power of two, which preserves cosines and avoids overflow when squaring."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    values = _to_scaled_matrix(embeddings)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
