"""Stream VByte: variable-length encoding of 32-bit integers with separate control and data streams.

Each value takes one to four little-endian bytes. A control byte stores ``length - 1`` for four
values, two bits each, starting at the low bits. This is the layout of Lemire, Kurz and Rupp (2018).
"""

from __future__ import annotations

import numpy as np

from rackrank.llm.buffers import lengths_to_offsets, load_unaligned

# Lookup tables by control byte: the four values' lengths, offsets, byte masks and total length.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
OFFSETS = np.cumsum(LENGTHS, axis=1) - LENGTHS
MASKS = ((1 << 8 * LENGTHS) - 1).astype("<u4")
TOTAL_LENGTHS = LENGTHS.sum(axis=1)


def control_size(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and data bytes."""
    padding = -len(values) % 4
    quads = np.pad(values.astype("<u4"), (0, padding)).reshape(-1, 4)
    codes = sum((quads >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    is_used = MASKS.take(control, axis=0).view(np.uint8) != 0
    data = quads.view(np.uint8).take(np.flatnonzero(is_used))
    return control, data[: len(data) - padding]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values using the offset and byte mask lookup tables."""
    starts = lengths_to_offsets(TOTAL_LENGTHS.take(control))[:-1, None] + OFFSETS.take(
        control, axis=0
    )
    masks = MASKS.take(control, axis=0).ravel()[:count]
    return load_unaligned(data, starts.ravel()[:count], "<u4") & masks
