"""A forest of random-projection trees (Dasgupta and Freund, 2008) over unit vectors.

Nodes at the same level of a tree share a projection direction (Hyvönen et al., 2016), and each splits at its own
median. This lets trees grow as deep as the dataset requires while keeping the forest small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd

# Minimum number of sample vectors for a node to fit its own median. Deeper nodes share their ancestor's.
_MIN_SAMPLE_SIZE = 8


@dataclass(frozen=True)
class RandomProjectionForest:
    """``directions[tree, level]`` is a projection vector; ``cuts[tree, level]`` has a split threshold per fitted node.

    A node ID encodes the path from the root, one bit per level. A leaf ID is the tree index followed by those bits.
    """

    directions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, trees: int, depth: int, seed: int = 0
    ) -> RandomProjectionForest:
        """Fit a forest to ``sample``. Each tree's directions are orthogonal as far as the dimensionality allows."""
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        directions = rng.standard_normal((trees, depth, n_dims))
        for start in range(0, depth, n_dims):
            block = directions[:, start : start + n_dims]
            block[:] = np.linalg.qr(block.swapaxes(1, 2)).Q.swapaxes(1, 2)

        fitted_depth = min(
            depth, max(len(sample) // _MIN_SAMPLE_SIZE, 1).bit_length() - 1
        )
        thresholds = np.zeros((trees, depth, 1 << fitted_depth))
        for tree in range(trees):
            nodes = np.zeros(len(sample), np.int64)
            for level, projections in enumerate(directions[tree] @ sample.T):
                medians = pd.Series(projections).groupby(nodes).median()
                thresholds[tree, level, medians.index] = medians
                if level < fitted_depth:
                    nodes = 2 * nodes + (projections > thresholds[tree, level, nodes])
        return cls(directions, thresholds)

    @property
    def trees(self) -> int:
        return self.directions.shape[0]

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector in each tree."""
        tree_ids = np.arange(self.trees)
        nodes = np.zeros((len(vectors), self.trees), np.int64)
        for level, shift in enumerate(self._unfitted_bits()):
            nodes = 2 * nodes + (
                vectors @ self.directions[:, level].T
                > self.cuts[tree_ids, level, nodes >> shift]
            )
        return tree_ids << self.depth | nodes

    def nearest_leaves(self, vector: np.ndarray) -> Iterator[int]:
        """Yield the leaf IDs of all trees in best-first order.

        All trees share one priority queue of unexplored branches. A branch's priority is the sum of the squared margins
        of the splits separating it from the vector, which equals its squared distance if the directions are orthogonal.
        """
        projections = (self.directions @ vector).tolist()
        shifts = self._unfitted_bits()
        depth = self.depth
        queue = [(0.0, tree, 0, 0) for tree in range(self.trees)]
        get_threshold = self.cuts.item
        while queue:
            squared_distance, tree, start_level, node = heappop(queue)
            for level in range(start_level, depth):
                margin = projections[tree][level] - get_threshold(
                    tree, level, node >> shifts[level]
                )
                node = 2 * node + (margin > 0)
                heappush(
                    queue,
                    (squared_distance + margin * margin, tree, level + 1, node ^ 1),
                )
            yield tree << depth | node

    def _unfitted_bits(self) -> list[int]:
        fitted_depth = self.cuts.shape[2].bit_length() - 1
        return [max(level - fitted_depth, 0) for level in range(self.depth)]
