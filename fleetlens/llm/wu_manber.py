"""Multi-pattern search for equal-length patterns in integer sequences (Wu and Manber, 1994)."""

from __future__ import annotations

import numpy as np

# The scan is vectorized across cursors, each covering a segment of this many positions.
_SCAN_SEGMENT_LENGTH = 192
_BLOCK_SIZE = 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class WuManber:
    """Shift and hash tables for distinct patterns, each ``width`` uint32 ``symbols`` from an offset in ``starts``.

    Patterns may overlap, so storing a text's sliding windows takes little more memory than the text itself.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, width: int) -> None:
        self._symbols = symbols
        self._starts = starts.astype(np.uint32)
        self.width = width
        self._block = min(_BLOCK_SIZE, width)
        self._bits = min(max(16, (4 * len(starts)).bit_length()), 24)

        ends = starts + width - 1
        max_shift = self.width - self._block + 1
        # Minimum distance from a block with this hash to a pattern's end. Smaller shifts overwrite larger ones.
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(symbols, ends - shift)] = shift

        keys = self._bucket_key(symbols, ends)
        self._members = np.argsort(keys).astype(np.uint32)
        self._buckets = keys[self._members]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlaps, in arbitrary order."""
        ends = self._possible_ends(text)
        keys = self._bucket_key(text, ends)
        slots = np.searchsorted(self._buckets, keys)
        stops = np.searchsorted(self._buckets, keys, side="right")
        starts = ends - self.width + 1
        matches = [np.zeros((2, 0), np.int64)]
        while (pending := slots < stops).any():
            starts = starts[pending]
            slots = slots[pending]
            stops = stops[pending]
            patterns = self._members[slots]
            offsets = np.arange(self.width)
            is_match = (
                text[starts[:, None] + offsets]
                == self._symbols[self._starts[patterns, None] + offsets]
            ).all(axis=1)
            matches.append(np.stack([starts[is_match], patterns[is_match]]))
            slots = np.where(is_match, stops, slots + 1)
        starts, patterns = np.concatenate(matches, axis=1)
        return starts, patterns

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero."""
        cursors = np.arange(self.width - 1, len(text), _SCAN_SEGMENT_LENGTH)
        limits = np.minimum(cursors + _SCAN_SEGMENT_LENGTH, len(text))
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hash(text, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(ends)

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint32)
        for offset in range(self._block):
            hashes = (hashes + symbols[ends - offset]) * _HASH_MULTIPLIER
        return hashes >> (32 - self._bits)

    def _bucket_key(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects the bucket, with the prefix hash, which narrows the candidates."""
        suffix_hash = self._block_hash(symbols, ends).astype(np.int64)
        return suffix_hash << self._bits | self._block_hash(
            symbols, ends - self.width + self._block
        )
