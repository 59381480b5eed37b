"""Byte-level BPE encoding and decoding from a ranks file, with tiktoken-compatible token ids."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from rackrank.llm import buffers
from rackrank.llm.expressions import with_struct_fields
from rackrank.llm.pretokenize import Pretokenizer
from rackrank.llm.tables import cache_per_worker, read_vocabulary_file
from rackrank.session import limit_arrow_batch_bytes

NO_MERGE = (1 << 31) - 1

# Vectorized merging takes one iteration per byte of the longest piece, so longer pieces use a heap.
MAX_VECTORIZED_PIECE_BYTES = 128

# Window size in bytes for heap merging, which needs about 180 bytes of memory per input byte.
HEAP_WINDOW = 1 << 12


class ByteBpe:
    """BPE tokenizer with a per-worker vocabulary. ``tokens`` are byte strings in rank order."""

    def __init__(self, spark: SparkSession, tokens: Sequence[bytes]):
        if not {bytes([value]) for value in range(256)} <= set(tokens):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._codec = cache_per_worker(spark, list(tokens), Codec)

    @classmethod
    def from_ranks(cls, spark: SparkSession, path: str) -> ByteBpe:
        """Load a file of ``<base64 token> <rank>`` lines. Ranks must be contiguous from 0."""
        lines = map(bytes.split, read_vocabulary_file(path).strip().splitlines())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(spark, [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def encode(
        self, documents: DataFrame, *, offsets: bool = True, round_trip: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` for the full ``text``, with no special tokens and no shuffle.

        ``offsets`` adds ``token_offsets``, the starting byte offset of each token in the text.
        ``round_trip`` adds ``decoded``, the ids decoded back to bytes in the same pass.

        Null and empty texts produce no tokens. A task holds a few megabytes of text in memory, or a
        single longer text. All rows are preserved, including duplicates, regardless of their other
        columns. Output columns overwrite input columns of the same name. Empty input produces empty
        output.
        """
        limit_arrow_batch_bytes(documents.sparkSession)
        get_codec = self._codec
        fields = {"token_ids": "array<int>"}
        fields |= {"token_offsets": "array<int>"} if offsets else {}
        fields |= {"decoded": "binary"} if round_trip else {}

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            columns = [ids]
            columns += [get_codec().offsets(ids)] if offsets else []
            columns += [get_codec().decode(ids)] if round_trip else []
            return pa.StructArray.from_arrays(columns, list(fields))

        schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
        return with_struct_fields(
            documents, buffers.make_text_udf(encode_batch, schema)("text")
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. Null decodes to empty bytes; an unknown id raises an error."""
        get_codec = self._codec

        def decode_batch(ids: pa.Array) -> pa.Array:
            return get_codec().decode(ids)

        return arrow_udf(decode_batch, "binary")(token_ids)


class Codec:
    """Worker-side BPE codec with vocabulary lookup tables and a bounded cache of merged pieces."""

    def __init__(self, tokens: Sequence[bytes]):
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array(list(map(len, tokens)), np.int32)
        self.byte_ranks = np.array([self.ranks[bytes([value])] for value in range(256)])
        merges = sorted(
            (self.ranks[token[:split]] << 32 | self.ranks[token[split:]], rank)
            for rank, token in enumerate(tokens)
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        )
        self.pairs, self.merged = np.array(
            [*merges, (NO_MERGE << 32, NO_MERGE)]
        ).T.copy()
        self.pretokenizer = Pretokenizer()
        self.cache = buffers.PieceCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = buffers.flat_bytes(texts)
        splits = self.pretokenizer.cuts(data, text_offsets)
        ids, id_offsets = self.cache.encode(
            buffers.to_binary_array(data, splits), self._merge
        )
        return buffers.lists(ids, id_offsets[np.searchsorted(splits, text_offsets)])

    def offsets(self, token_ids: pa.ListArray) -> pa.ListArray:
        ids, id_offsets = buffers.flatten_lists(token_ids)
        byte_offsets = buffers.lengths_to_offsets(self.lengths[ids])
        relative = byte_offsets[:-1] - np.repeat(
            byte_offsets[id_offsets[:-1]], np.diff(id_offsets)
        )
        return buffers.lists(relative.astype(np.int32), id_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Gather all token bytes in one lookup, then split the buffer at each row's first token."""
        ids, id_offsets = buffers.flatten_lists(token_ids)
        data, byte_offsets = buffers.flat_bytes(self.tokens.take(ids))
        return buffers.to_binary_array(data, byte_offsets[id_offsets]).cast(pa.binary())

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for distinct pieces. In-vocabulary pieces are not split."""
        data, offsets = buffers.flat_bytes(pieces)
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        piece_ranks = np.array(
            [self.ranks.get(piece, NO_MERGE) for piece in piece_bytes]
        )
        is_token = piece_ranks != NO_MERGE
        is_long = np.diff(offsets) > MAX_VECTORIZED_PIECE_BYTES

        piece_idx = buffers.owners(offsets)
        is_vectorized = (~is_token & ~is_long)[piece_idx]
        parts = [(piece_ranks[is_token], np.flatnonzero(is_token))]
        parts += self._merge_in_step(
            self.byte_ranks[data[is_vectorized]], piece_idx[is_vectorized]
        )
        for piece in np.flatnonzero(~is_token & is_long):
            merged = self._merge_in_windows(piece_bytes[piece])
            parts.append((merged, np.full(len(merged), piece)))

        ids, piece_idx = map(np.concatenate, zip(*parts))
        return ids[np.argsort(piece_idx, kind="stable")], buffers.lengths_to_offsets(
            np.bincount(piece_idx)
        )

    def _merge_in_step(self, ids: np.ndarray, piece_idx: np.ndarray) -> list[tuple]:
        """Merge each piece's leftmost lowest-rank pair per iteration, retiring finished pieces."""
        finished = []
        ranks = self._pair_ranks(ids, piece_idx, np.arange(len(ids)))
        while len(ids):
            piece_starts = np.flatnonzero(np.diff(piece_idx, prepend=-1))
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), piece_starts
            )
            can_merge = best_pairs >> 32 != NO_MERGE
            is_active = np.repeat(can_merge, np.diff(piece_starts, append=len(ids)))
            finished.append((ids[~is_active], piece_idx[~is_active]))

            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_idx], is_active[merge_idx + 1] = ranks[merge_idx], False
            merge_idx = np.cumsum(is_active)[merge_idx] - 1
            ids = ids[is_active]
            piece_idx = piece_idx[is_active]
            ranks = ranks[is_active]
            for changed_idx in (merge_idx, np.maximum(merge_idx - 1, 0)):
                ranks[changed_idx] = self._pair_ranks(ids, piece_idx, changed_idx)
        return finished

    def _pair_ranks(
        self, ids: np.ndarray, piece_idx: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(ids) - 1)
        pairs = ids[left] << 32 | ids[right]
        idx = np.searchsorted(self.pairs, pairs)
        valid = (
            (self.pairs[idx] == pairs)
            & (piece_idx[left] == piece_idx[right])
            & (left < right)
        )
        return np.where(valid, self.merged[idx], NO_MERGE)

    def _merge_in_windows(self, piece: bytes) -> np.ndarray:
        """Encode a long piece in windows, re-merging the last few tokens before each window.

        A token sequence is the BPE encoding of its text if every adjacent pair is the encoding of
        its own bytes, so backtracking can stop at a token that re-merging leaves unchanged.
        """
        ids, n_tokens = np.empty(len(piece), np.int32), 0
        for start in range(0, len(piece), HEAP_WINDOW):
            prefix_len = n_tokens
            while True:
                prefix_len = max(0, prefix_len - 2 * (n_tokens - prefix_len + 1))
                first_byte = start - self.lengths[ids[prefix_len:n_tokens]].sum()
                merged = self._merge_by_heap(piece[first_byte : start + HEAP_WINDOW])
                if not prefix_len or merged[0] == ids[prefix_len]:
                    break
            n_tokens = prefix_len + len(merged)
            ids[prefix_len:n_tokens] = merged
        return ids[:n_tokens]

    def _merge_by_heap(self, piece: bytes) -> np.ndarray:
        """Merge using a min-heap, indexing tokens by start offset and skipping stale entries."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < size:
                if (rank := self.ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return np.array(
            [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end]
        )
