"""Compress and decompress integer arrays as zstd frames."""

from __future__ import annotations

import numpy as np
import zstandard

COMPRESSION_LEVEL = 1


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Grouping bytes by significance keeps small values compact."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), COMPRESSION_LEVEL)


def unpack(frame: bytes, dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(frame), np.uint8)
    return (
        np.ascontiguousarray(byte_planes.reshape(np.dtype(dtype).itemsize, -1).T)
        .view(dtype)
        .ravel()
    )
