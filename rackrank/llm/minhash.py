"""Shingle sets, MinHash half-keys and exact Jaccard comparisons for the texts within one task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rackrank.llm import buffers
from rackrank.llm.hashed_words import mix64, compute_set_digests, build_shingle_sets


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and LSH scheme for near-duplicate detection.

    A text's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words,
    with A to Z lowercased. Two texts are linked if their Jaccard similarity is at least
    ``min_percent`` percent.

    Each set has ``half_keys`` keys of ``half_rows`` minhashes each, and every pair of them forms the
    key of one LSH table (Andoni and Indyk, 2006). By default 128 minhashes yield 496 tables of 8
    rows, for which standard banding needs 3,968. A pair with 80% similarity collides in no table
    with probability 1.1e-6.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 32
    half_rows: int = 4

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle hashes as a flat array and its offsets."""
        return build_shingle_sets(texts, self.shingle_words)

    def listed_sets(self, texts: pa.Array) -> pa.ListArray:
        shingles, offsets = self.sets(texts)
        return buffers.lists(shingles.view(np.int64), offsets)

    def halves(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of half-keys per shingle set. Empty sets get zeros."""
        nonempty = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty]
        hashes = (shingles >> 32).astype(np.uint32)
        seeds = mix64(np.arange(self.half_keys * self.half_rows))
        permuted = np.empty_like(hashes)
        minhashes = np.empty((len(seeds), len(nonempty)), np.uint32)
        for multiplier, row in zip(seeds.astype(np.uint32) | 1, minhashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        rows = mix64(minhashes + seeds[:, None]).reshape(
            self.half_keys, self.half_rows, len(nonempty)
        )
        keys = np.zeros((len(offsets) - 1, self.half_keys), np.int64)
        keys[nonempty] = rows.sum(axis=1).view(np.int64).T
        return keys

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles``, 128-bit set digest (in two parts) and ``halves``."""
        shingles, offsets = self.sets(texts)
        digest = compute_set_digests(shingles, offsets)
        half_keys = self.halves(shingles, offsets).ravel()
        key_lists = buffers.lists(half_keys, np.arange(len(offsets)) * self.half_keys)
        names = ["n_shingles", "digest_a", "digest_b", "halves"]
        return pa.StructArray.from_arrays([np.diff(offsets), *digest, key_lists], names)

    def is_link(self, overlap, left_size, right_size):
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)

    def each_set(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set, processing the texts in chunks of bounded size."""
        for shingles, offsets in map(self.sets, buffers.iter_chunks(texts)):
            yield from np.split(shingles, offsets[1:-1])

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return self.is_link(overlap, len(left), len(right))

    def joins_between(
        self,
        shingle_sets: pa.Array,
        component: np.ndarray,
        is_query: np.ndarray,
        is_target: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Return a minimal list of component merges covering all query-to-target links.

        ``shingle_sets`` holds each text's full set. A query is compared only with targets that
        collide with it in an LSH table, pass the size filter, and are not yet in its component.
        """
        shingles, offsets = buffers.flatten_lists(shingle_sets)
        half_keys = self.halves(shingles.view(np.uint64), offsets)
        sizes = np.diff(offsets)
        distinct, codes = np.unique(shingles, return_inverse=True)
        encoded_sets = buffers.lists(codes, offsets)
        in_query = np.zeros(len(distinct), bool)
        component, is_target, merges = component.copy(), is_target.copy(), []
        for query in np.flatnonzero(is_query):
            is_target[query] = False
            size_mask = self.is_link(
                np.minimum(sizes, sizes[query]), sizes, sizes[query]
            )
            candidates = np.flatnonzero(
                is_target & size_mask & (component != component[query])
            )
            candidates = candidates[
                (half_keys[candidates] == half_keys[query]).sum(axis=1) >= 2
            ]
            if not len(candidates):
                continue
            query_codes = codes[offsets[query] : offsets[query + 1]]
            target_codes, target_offsets = buffers.flatten_lists(
                encoded_sets.take(candidates)
            )
            in_query[query_codes] = True
            overlap = np.add.reduceat(
                in_query.take(target_codes), target_offsets[:-1], dtype=np.int64
            )
            in_query[query_codes] = False
            linked = np.unique(
                component[
                    candidates[self.is_link(overlap, sizes[candidates], sizes[query])]
                ]
            )
            merges += [(int(component[query]), int(other)) for other in linked]
            component[np.isin(component, linked)] = component[query]
        return merges
