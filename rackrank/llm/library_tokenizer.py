"""Encode text using a ``tokenizers`` definition file, caching the token ids of each word."""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rackrank.llm import buffers

PROBE_TEXT = "It's one.\n\nTwo,  three... (e.g. naïve),\tA.B. 1,000.5 end. "
LATIN_LETTERS = [letter for letter in map(chr, range(0x41, 0x250)) if letter.isalpha()]


class LibraryTokenizer:
    """Encodes whole texts without added special tokens, padding or truncation.

    Most tokenizers never merge across word boundaries, so ids can be cached per word and
    concatenated. A tokenizer that fails this check on ``PROBE_TEXT`` is given whole texts instead.
    """

    def __init__(self, definition: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.cache = buffers.PieceCache()
        self.letter_forms = _get_normalized_letters(self.tokenizer)
        probe = pa.array([PROBE_TEXT.encode()], pa.large_binary())
        self.keeps_words_apart = self._by_word(probe) == buffers.lists(
            *self._ask_library(probe)
        )

    @property
    def id_count(self) -> int:
        return max(self.tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.keeps_words_apart:
            return self._by_word(texts)
        return buffers.lists(*self._ask_library(texts))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = buffers.flat_bytes(texts)
        splits = find_word_ends(data, offsets)
        ids, id_offsets = self.cache.encode(
            buffers.to_binary_array(data, splits), self._encode_words
        )
        return buffers.lists(ids, id_offsets[np.searchsorted(splits, offsets)])

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_ids(self._ids(as_strings(texts)))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, passing purely Latin ones directly to the model, which is much faster."""
        if not self.letter_forms:
            return self._ask_library(words)
        char_map = str.maketrans(self.letter_forms | {" ": None, "\n": None})
        latin_word_pattern = re.compile(f"[ \n]?[{''.join(self.letter_forms)}]+")
        strings = as_strings(words)
        tokenize = self.tokenizer.model.tokenize
        matches = list(map(latin_word_pattern.fullmatch, strings))
        fallback = iter(
            self._ids([word for word, match in zip(strings, matches) if not match])
        )
        return flatten_ids(
            [
                (
                    [token.id for token in tokenize(word.translate(char_map))]
                    if match
                    else next(fallback)
                )
                for word, match in zip(strings, matches)
            ]
        )

    def _ids(self, strings: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _get_normalized_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each Latin letter to its form after normalization and pre-tokenization.

    The result is empty unless the tokenizer normalizes letters independently, never splits a run of
    letters, strips its leading whitespace, and has no added token that could occur in such a run.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        not token or token.isalpha() for token in added_tokens
    ):
        return {}
    forms = {
        letter: pieces[0]
        for letter in LATIN_LETTERS
        if len(pieces := pre_tokenize(letter)) == 1
    }
    letters = "".join(forms)
    expected = ["".join(forms.values())]
    return (
        forms
        if all(pre_tokenize(prefix + letters) == expected for prefix in ("", " ", "\n"))
        else {}
    )


def as_strings(texts: pa.Array) -> list[str]:
    return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
    return flat_ids, buffers.lengths_to_offsets(np.fromiter(map(len, ids), np.int64))


def find_word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find splits where whitespace starts, and between an ASCII letter and a comma or period."""
    is_space = buffers.is_whitespace(data)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_space[1:] & ~is_space[:-1] | is_punctuation[1:] & is_letter[:-1]
    )

    # Unicode whitespace can be two or three bytes long, and a whitespace run must not be split.
    for lead_byte, length in ((0xC2, 2), (0xE1, 3), (0xE2, 3), (0xE3, 3)):
        is_boundary[np.flatnonzero(data == lead_byte) + length] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
