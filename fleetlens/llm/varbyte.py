"""Stream VByte codec (Lemire et al., 2018): one to four bytes per uint32, with lengths in a separate stream.

Each control byte packs four two-bit ``length - 1`` codes, least significant first. Data bytes are little-endian.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Lookup tables by control byte: the lengths of its four values and the masks that extract them from 32-bit words.
_SIZES = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_MASKS = ((1 << 8 * _SIZES.astype(np.int64)) - 1).astype("<u4")


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` into control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    byte_mask = np.ones((len(values), 4), dtype=bool)
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for byte in (1, 2, 3):
        byte_mask[:, byte] = needs_byte = values >= 1 << 8 * byte
        codes[: len(values)] += needs_byte
    control = sum(codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return (
        control.tobytes(),
        values.view(np.uint8).take(np.flatnonzero(byte_mask)).tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` values written by :func:`encode`."""
    codes = np.frombuffer(control, np.uint8)
    sizes = _SIZES.take(codes, axis=0).ravel()[:count]
    stops = np.cumsum(sizes, dtype=np.int64)
    if len(sizes) != count or stops[-1:].sum() != len(data):
        raise ValueError("The control bytes do not match the data")
    uint32_view = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return uint32_view[stops - sizes] & _MASKS.take(codes, axis=0).ravel()[:count]


def control_size(count: int) -> int:
    return -(-count // 4)
