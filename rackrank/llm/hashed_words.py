"""Vectorised tokenisation of text batches into 64-bit word hashes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rackrank.llm.buffers import (
    lengths_to_offsets,
    flat_bytes,
    is_whitespace,
    load_unaligned,
    owners,
)

# The increment and the two multipliers of the public SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    result = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        result ^= result >> shift
        result *= multiplier
    result ^= result >> 31
    return result


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace. ``bounds`` holds each text's offset into the arrays."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_bounds: np.ndarray) -> Words:
        in_word = np.pad(~is_whitespace(data), 1)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(
            starts,
            ends,
            _hash_words(data, starts, ends),
            np.searchsorted(starts, text_bounds),
        )

    def cut_at(
        self, data: np.ndarray, split_offsets: np.ndarray, text_bounds: np.ndarray
    ) -> Words:
        """Return these words split at the given byte offsets, which must fall inside words."""
        starts, ends = (
            np.sort(np.append(offsets, split_offsets))
            for offsets in (self.starts, self.ends)
        )
        return Words(
            starts,
            ends,
            _hash_words(data, starts, ends),
            starts.searchsorted(text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``width``-word shingle hashes and their bounds. A shorter text is one shingle."""
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.hashes)
        )
        shingle_hashes = self.hashes.copy()
        for step in range(1, width):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        is_start = remaining >= width
        is_start[self.bounds[:-1][self.counts > 0]] = True
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(shingle_hashes[is_start]), lengths_to_offsets(counts)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and their bounds."""
    data, bounds = flat_bytes(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    shingles, bounds = Words.of(data | is_upper.view(np.uint8) << 5, bounds).shingles(
        width
    )
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.append(shingles != np.roll(shingles, 1), True)
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new)
    return shingles[unique_indices[:-1]], np.searchsorted(unique_indices, bounds)


def compute_set_digests(members: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Return a 128-bit digest of each set, as two int64 arrays."""
    prefix_sums = (
        np.pad(np.cumsum(part), (1, 0)) for part in (members, mix64(members))
    )
    return [np.diff(prefix_sum[bounds]).view(np.int64) for prefix_sum in prefix_sums]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks."""

    def hash_chunks(offsets: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining = word_ends - offsets
        chunks = load_unaligned(data, offsets, "<u8") & LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        return mix64(mix64(chunks) + remaining.astype(np.uint64))

    hashes = hash_chunks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    if len(long_words):
        bounds = lengths_to_offsets((ends[long_words] - starts[long_words] - 1) // 8)
        word_indices = owners(bounds)
        offsets = starts[long_words][word_indices] + 8 * (
            1 + np.arange(bounds[-1]) - bounds[word_indices]
        )
        hashes[long_words] += np.add.reduceat(
            hash_chunks(offsets, ends[long_words][word_indices]), bounds[:-1]
        )
    return hashes
