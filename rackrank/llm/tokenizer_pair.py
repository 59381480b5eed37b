"""Align two tokenizations of a task's texts by splitting into groups at shared token boundaries."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rackrank.llm import buffers
from rackrank.llm.library_tokenizer import (
    PROBE_TEXT,
    as_strings,
    flatten_ids,
    find_word_ends,
)
from rackrank.llm.spill_counting import ID_BITS, ID_MASK, Records

# A token code packs the id and two flag bits: side B, and last token of its side in the group.
# The flags select the separator that follows the id in the formatted alignment.
SEPARATORS = ",|,;"

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onward, in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Protobuf fields appended to a serialized SentencePiece model to override its normalizer settings,
# so that it neither adds a leading space nor removes whitespace.
PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"

WORD_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class Groups:
    """Token ``codes`` ordered by alignment group, A before B, with per-text offsets in ``bounds``."""

    codes: np.ndarray
    bounds: np.ndarray

    def figures(self) -> dict[str, np.ndarray]:
        """Return the per-text counts of A tokens, B tokens, groups and links."""
        segment_offsets = self._half_bounds()
        n_a, n_b = np.diff(segment_offsets).reshape(-1, 2).T
        group_offsets = np.searchsorted(segment_offsets, self.bounds) // 2
        counts = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.ones_like(n_a),
            "n_links": n_a * n_b,
        }
        return {
            name: np.diff(buffers.lengths_to_offsets(values)[group_offsets])
            for name, values in counts.items()
        }

    def records(self) -> Records:
        """Return each text's aligned id pairs and their link counts.

        Ids are deduplicated and counted within each group before pairing, because the two
        tokenizers may never share a boundary in a long run of one repeated character.
        """
        segment_offsets = self._half_bounds()
        keys = buffers.owners(segment_offsets) << ID_BITS | self.codes >> 2
        distinct_keys, counts = np.unique(keys, return_counts=True)
        segment_idx = distinct_keys >> ID_BITS
        ids = distinct_keys & ID_MASK
        sizes = np.bincount(segment_idx)
        a_idx = np.flatnonzero(segment_idx & 1 == 0)
        b_sizes = sizes[segment_idx[a_idx] + 1]
        left = np.repeat(a_idx, b_sizes)
        right = buffers.concat_ranges(
            buffers.lengths_to_offsets(sizes)[segment_idx[a_idx] + 1], b_sizes
        )

        text_idx = buffers.owners(np.searchsorted(segment_offsets, self.bounds))[
            segment_idx[left]
        ]
        keys = (text_idx << ID_BITS | ids[left]) << ID_BITS | ids[right]
        order = np.argsort(keys)
        key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        link_counts = np.add.reduceat((counts[left] * counts[right])[order], key_starts)
        doc_idx, pairs = np.divmod(keys[order[key_starts]], 1 << 2 * ID_BITS)
        return Records(pairs, doc_idx, link_counts)

    def _half_bounds(self) -> np.ndarray:
        return np.append(0, np.flatnonzero(self.codes & 1 == 1) + 1)


class TokenizerPair:
    """Align a byte-level ``tokenizers`` model (A) with a SentencePiece model (B).

    Texts are split at word ends, unless the bytes on either side are adjacent within some token.
    Each distinct word is tokenized and its alignment groups are cached. If word-level and full-text
    alignment disagree on ``PROBE_TEXT``, the pair falls back to tokenizing full texts.
    """

    def __init__(self, model_bytes: tuple[bytes, bytes]):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(model_bytes[0].decode())
        self.a.no_padding()
        self.a.no_truncation()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_proto=model_bytes[1] + PRESERVE_WHITESPACE_SPEC
        )

        vocabularies = _get_byte_level_vocab(self.a), _get_sentencepiece_vocab(self.b)
        vocab_size = max(map(len, vocabularies))
        if vocab_size > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} entries")
        self.entries = [pa.array(vocab, pa.large_binary()) for vocab in vocabularies]
        code_strings = [
            f"{token_id}{sep}" for token_id in range(vocab_size) for sep in SEPARATORS
        ]
        self.listed = pa.array(code_strings, pa.large_binary())
        self.are_joined = np.zeros((256, 256), bool)
        for data, offsets in map(buffers.flat_bytes, self.entries):
            inner_idx = np.setdiff1d(np.arange(len(data)), offsets)
            self.are_joined[data[inner_idx - 1], data[inner_idx]] = True

        self.cache = buffers.PieceCache(WORD_CACHE_SIZE)
        probe = pa.array([f" {PROBE_TEXT}".encode()], pa.large_binary())
        self.keeps_words_apart = np.array_equal(
            self._by_word(probe).codes, self._align(probe)[0]
        )

    def groups(self, texts: pa.Array) -> Groups:
        """Align space-prefixed ``texts``. A text gets no tokens unless both sides round-trip it."""
        return (
            self._by_word(texts)
            if self.keeps_words_apart
            else Groups(*self._align(texts))
        )

    def listing(self, groups: Groups) -> pa.Array:
        """Format each text's alignment groups as ``a1,a2|b1;a3|b2,b3``."""
        data, offsets = buffers.flat_bytes(self.listed.take(groups.codes))
        formatted = buffers.to_binary_array(data, offsets[groups.bounds]).view(
            pa.large_string()
        )
        return pc.ascii_rtrim(formatted, ";").cast(pa.string())

    def _by_word(self, texts: pa.Array) -> Groups:
        data, offsets = buffers.flat_bytes(texts)
        splits = find_word_ends(data, offsets)
        inner_idx = np.delete(np.arange(len(splits)), np.searchsorted(splits, offsets))
        splits = np.delete(
            splits,
            inner_idx[
                self.are_joined[data[splits[inner_idx] - 1], data[splits[inner_idx]]]
            ],
        )
        codes, code_offsets = self.cache.encode(
            buffers.to_binary_array(data, splits), self._align
        )

        word_offsets = np.searchsorted(splits, offsets)
        sizes = np.diff(code_offsets[word_offsets])
        is_lossless = (
            np.diff(
                buffers.lengths_to_offsets(np.diff(code_offsets) == 0)[word_offsets]
            )
            == 0
        )
        return Groups(
            codes[np.repeat(is_lossless, sizes)],
            buffers.lengths_to_offsets(sizes * is_lossless),
        )

    def _align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token codes and per-text offsets. A text that fails to round-trip has no codes."""
        strings = as_strings(texts)
        a_ids = [
            enc.ids
            for enc in self.a.encode_batch_fast(strings, add_special_tokens=False)
        ]
        sides = [flatten_ids(a_ids), flatten_ids(self.b.encode(strings, num_threads=1))]
        is_lossless, token_lengths = np.ones(len(texts), bool), []
        for vocab, (ids, offsets) in zip(self.entries, sides):
            data, byte_offsets = buffers.flat_bytes(vocab.take(ids))
            is_lossless &= np.asarray(
                pc.equal(buffers.to_binary_array(data, byte_offsets[offsets]), texts)
            )
            token_lengths.append(np.diff(byte_offsets))

        valid_masks = [np.repeat(is_lossless, np.diff(offsets)) for _, offsets in sides]
        token_ends = [
            np.cumsum(lengths[mask])
            for lengths, mask in zip(token_lengths, valid_masks)
        ]
        shared_ends = np.intersect1d(*token_ends, assume_unique=True)
        codes = []
        segment_idx = []
        for side, (ids, _) in enumerate(sides):
            group_idx = np.searchsorted(shared_ends, token_ends[side])
            codes.append(
                ids[valid_masks[side]] << 2
                | side << 1
                | (shared_ends[group_idx] == token_ends[side])
            )
            segment_idx.append(2 * group_idx + side)
        order = np.argsort(np.concatenate(segment_idx), kind="stable")
        sizes = sum(np.diff(offsets) for _, offsets in sides) * is_lossless
        return np.concatenate(codes)[order], buffers.lengths_to_offsets(sizes)


def _get_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    remapped_bytes = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    return [
        (token or "").translate(byte_decoder).encode("latin-1", "replace")
        for token in tokens
    ]


def _get_sentencepiece_vocab(model: SentencePieceProcessor) -> list[bytes]:
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )
        for piece_id, piece in enumerate(pieces)
    ]
