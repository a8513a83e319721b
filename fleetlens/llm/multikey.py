"""Count frequent prefixes using multikey three-way quicksort (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

import numpy as np

END = -1


def frequent_prefixes(
    symbols: np.ndarray,
    start_offsets: np.ndarray,
    weights: np.ndarray,
    min_count: int,
    exempt: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the prefixes of weighted strings, each stored in ``symbols`` from its start offset to the next ``END``.

    Each partition is split three ways around a pivot: a random member's symbol at the partition's depth. Strings in
    the equal part share one more symbol, so their total weight is that prefix's count, and they advance one symbol.
    A part with total weight below ``min_count`` is pruned without sorting, unless it is within the first ``exempt``
    symbols of a member. All partitions are split in one vectorized step, tracking a partition id per string instead
    of reordering the strings.

    Returns a representative string index, the length and the count of each prefix that was not pruned.
    """
    string_ids = np.random.default_rng(0).permutation(len(start_offsets))
    cursors = start_offsets[string_ids]
    weights = weights[string_ids].astype(np.float64)
    exempt_remaining = exempt[string_ids].astype(np.int32)
    partition_ids = np.zeros(len(string_ids), np.intp)
    depths = np.zeros(1, np.int64)
    results = [np.zeros((3, 0), np.int64)]
    while len(string_ids):
        keys = symbols[cursors]
        pivot_indices = np.empty(len(depths), np.intp)
        pivot_indices[partition_ids] = np.arange(len(string_ids))
        pivots = keys[pivot_indices]
        sides = np.sign(keys - pivots[partition_ids])
        child_ids = 3 * partition_ids + sides + 1

        child_weights = np.bincount(child_ids, weights, 3 * len(depths))
        is_active = child_weights >= max(min_count, 1)
        is_active[child_ids[exempt_remaining > 0]] = True
        is_active[1::3] &= pivots != END
        emitted = np.flatnonzero(is_active[1::3])
        results.append(
            np.stack(
                [
                    string_ids[pivot_indices[emitted]],
                    depths[emitted] + 1,
                    child_weights[1::3][emitted].astype(np.int64),
                ]
            )
        )

        is_equal = sides == 0
        active_indices = np.flatnonzero(is_active[child_ids])
        partition_ids = (np.cumsum(is_active) - 1)[child_ids[active_indices]]
        depths = (depths[:, None] + [0, 1, 0]).ravel()[is_active]
        string_ids = string_ids[active_indices]
        weights = weights[active_indices]
        cursors = (cursors + is_equal)[active_indices]
        exempt_remaining = (exempt_remaining - is_equal)[active_indices]
    string_ids, lengths, counts = np.concatenate(results, axis=1)
    return string_ids, lengths, counts
