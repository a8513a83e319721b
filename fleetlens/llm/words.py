"""Vectorized word tokenization and n-gram hashing for batches of texts, with no Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fleetlens.llm.arrays import sizes_to_offsets, to_binary

_SPACE = 0x20


def _build_translation_table(*, lower: bool, punctuation: bool) -> bytes:
    """Build a translation table for UTF-8 bytes that maps word separators to spaces."""

    def translate_byte(byte: bytes) -> bytes:
        is_separator = (
            byte.isspace() if punctuation else byte.isascii() and not byte.isalnum()
        )
        return b" " if is_separator else byte.lower() if lower else byte

    return b"".join(translate_byte(bytes([code])) for code in range(256))


# In order: split on ASCII whitespace; also lowercase A-Z; also split on all ASCII punctuation.
VERBATIM = _build_translation_table(lower=False, punctuation=True)
LOWERCASE_TRANSLATION_TABLE = _build_translation_table(lower=True, punctuation=True)
ALPHANUMERIC_TRANSLATION_TABLE = _build_translation_table(lower=True, punctuation=False)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_MAX_SHORT_SPAN_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    Word ``i`` is ``data[starts[i]:stops[i]]``, and text ``t`` spans words ``bounds[t]:bounds[t + 1]``.
    ``data`` holds the translated texts, each surrounded by spaces; text ``t`` starts at byte offset ``origins[t]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        contents = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *contents, b""]).translate(translation_table), np.uint8
        )
        text_offsets = 1 + sizes_to_offsets(
            np.array([len(content) + 1 for content in contents])
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        stops = boundaries[1::2] + 1
        return cls(
            data, text_offsets, starts, stops, np.searchsorted(starts, text_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.stops)

    def to_arrow(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        return to_binary(self.data, offsets).take(np.arange(0, 2 * len(self), 2))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are hashed in vectorized eight-byte steps."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = stops - starts
    hashes = mix64(
        sizes.astype(np.uint64) * _GOLDEN
        + (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_SHORT_SPAN_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : stops[span]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes by repeatedly doubling the window size."""
    if len(hashes) < width:
        return hashes[:0]
    windows, current_width = hashes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        windows = windows[:-step] * _MIX_FIRST + windows[step:]
        windows ^= windows >> 29
        current_width += step
    return windows
