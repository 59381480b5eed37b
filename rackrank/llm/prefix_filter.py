"""Task-local part of a set similarity join, using the PPJoin+ filters (Xiao et al., 2008)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rackrank.llm import buffers

# Number of times the suffix filter bisects a suffix.
SUFFIX_DEPTH = 4


class PrefixIndex:
    """Inverted index over the prefix shingles of sets sorted by ascending ``sizes``.

    ``shared`` holds the tail of each set in rarest-first order; omitted shingles are unique to it.
    Two sets match if their Jaccard similarity is at least ``percent`` percent. The first common
    shingle of a matching pair always falls within the leading shingles (the prefix) of both sets.
    """

    def __init__(self, sizes: np.ndarray, shared: pa.ListArray, percent: int):
        self.sizes, self.percent = sizes, percent
        ranks, self.bounds = buffers.flatten_lists(shared)
        unique_ranks, self.codes = np.unique(ranks, return_inverse=True)
        self.owner = buffers.owners(self.bounds)
        self.sorted_keys = self.owner * len(unique_ranks) + self.codes
        self.is_marked = np.zeros(len(unique_ranks), bool)

        # A set is only probed by sets at least as large, so indexing a shorter prefix is enough.
        remaining = self.bounds[1:][self.owner] - np.arange(len(ranks))
        indexed = np.flatnonzero(
            remaining >= self.least_overlap(sizes, sizes)[self.owner]
        )
        self.entries = indexed[np.argsort(self.codes[indexed], kind="stable")]
        self.entry_counts = np.bincount(
            self.codes[indexed], minlength=len(unique_ranks)
        )
        self.entry_starts = buffers.lengths_to_offsets(self.entry_counts)

    def least_overlap(self, size, other_size):
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def candidates(
        self, probe_id: int, allowed: np.ndarray, assigned_positions: np.ndarray
    ) -> np.ndarray:
        """Return the ``allowed`` sets before ``probe_id`` that pass all filters against it.

        :param assigned_positions: positions in the probe's shingle list that this task handles.
            Pairs whose first common shingle is elsewhere are left to another task, so that no pair
            is verified twice.
        """
        start, end = self.bounds[probe_id : probe_id + 2]
        min_size = -(-self.percent * self.sizes[probe_id] // 100)
        prefix = np.arange(start, end - min_size + 1)
        counts = self.entry_counts[self.codes[prefix]]
        candidate_positions = self.entries[
            buffers.concat_ranges(self.entry_starts[self.codes[prefix]], counts)
        ]

        is_eligible = allowed & (self.sizes >= min_size)
        is_eligible[probe_id:] = False
        matches = np.flatnonzero(is_eligible[self.owner[candidate_positions]])
        if not len(matches):
            return matches
        matches = matches[np.argsort(candidate_positions[matches])]
        probe_positions, candidate_positions = (
            np.repeat(prefix, counts)[matches],
            candidate_positions[matches],
        )
        first_matches = np.flatnonzero(
            np.diff(self.owner[candidate_positions], prepend=-1)
        )
        candidate_ids = self.owner[candidate_positions[first_matches]]
        prefix_overlap = np.diff(first_matches, append=len(candidate_positions))

        # Positional filter: any further overlap must come after the last prefix match in both sets.
        probe_starts, candidate_starts = (
            positions[first_matches + prefix_overlap - 1] + 1
            for positions in (probe_positions, candidate_positions)
        )
        min_suffix_overlap = (
            self.least_overlap(self.sizes[probe_id], self.sizes[candidate_ids])
            - prefix_overlap
        )
        can_reach_threshold = (
            np.minimum(
                end - probe_starts, self.bounds[candidate_ids + 1] - candidate_starts
            )
            >= min_suffix_overlap
        )
        selected = np.flatnonzero(
            can_reach_threshold
            & np.isin(probe_positions[first_matches] - start, assigned_positions)
        )
        upper_bound = self._suffix_bound(
            probe_id,
            candidate_ids[selected],
            probe_starts[selected],
            candidate_starts[selected],
        )
        return candidate_ids[selected[upper_bound >= min_suffix_overlap[selected]]]

    def verified(
        self, probe_id: int, candidate_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidate_ids`` that match ``probe_id``, and their intersection sizes."""
        probe_codes = self.codes[self.bounds[probe_id] : self.bounds[probe_id + 1]]
        lengths = self.bounds[candidate_ids + 1] - self.bounds[candidate_ids]
        self.is_marked[probe_codes] = True
        in_probe = self.is_marked[
            self.codes[buffers.concat_ranges(self.bounds[candidate_ids], lengths)]
        ]
        self.is_marked[probe_codes] = False
        overlap = np.add.reduceat(
            in_probe, buffers.lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        is_match = overlap >= self.least_overlap(
            self.sizes[probe_id], self.sizes[candidate_ids]
        )
        return candidate_ids[is_match], overlap[is_match]

    def _suffix_bound(
        self,
        probe_id: int,
        candidate_ids: np.ndarray,
        probe_starts: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each pair's suffix overlap, using only binary searches.

        Pivots split the probe's suffix evenly, and the candidate's at their insertion points. Each
        pair of segments overlaps by at most the smaller one's length, and a pivot missing from the
        candidate does not count.
        """
        end = self.bounds[probe_id + 1]
        n_segments = 1 << SUFFIX_DEPTH
        probe_splits = (
            probe_starts[:, None]
            + (end - probe_starts[:, None]) * np.arange(n_segments + 1) // n_segments
        )
        pivots = self.codes[np.minimum(probe_splits[:, :-1], end - 1)]
        keys = candidate_ids[:, None] * len(self.is_marked) + pivots
        candidate_splits = np.searchsorted(self.sorted_keys, keys)
        is_absent = self.sorted_keys.take(candidate_splits, mode="clip") != keys
        candidate_splits = np.maximum(candidate_splits, candidate_starts[:, None])
        candidate_lengths = np.diff(
            candidate_splits, append=self.bounds[candidate_ids + 1, None]
        )
        return np.minimum(
            (np.diff(probe_splits) - is_absent).clip(0), candidate_lengths
        ).sum(axis=1)
