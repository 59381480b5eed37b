"""Heuristic votes and hashed text features for the quality classifier."""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rackrank.llm import buffers
from rackrank.llm.hashed_words import Words, mix64
from rackrank.llm.label_model import ABSTAIN, NO, YES

CLASSES = range(7)
SMALL, BLANK, CAPITAL, DIGIT, STOP, MARK, SYMBOL = CLASSES

# Classes of ASCII characters other than lowercase letters. Later entries override earlier ones.
CLASS_MEMBERS = {
    BLANK: string.whitespace,
    CAPITAL: string.ascii_uppercase,
    DIGIT: string.digits,
    MARK: string.punctuation,
    STOP: ".!?",
    SYMBOL: "#$%&*<>^|~",
}
CLASS_OF_BYTE = np.array(
    [
        max(
            (
                char_class
                for char_class, chars in CLASS_MEMBERS.items()
                if chr(byte) in chars
            ),
            default=SMALL,
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Classes of non-ASCII characters, keyed by Unicode category or its first letter. Unlisted
# categories default to SYMBOL.
CLASS_OF_CATEGORY = {
    "Lu": CAPITAL,
    "L": SMALL,
    "M": SMALL,
    "Nd": DIGIT,
    "P": MARK,
    "Z": BLANK,
}

# Non-whitespace runs longer than this many characters are split into fixed-length words, so text
# written without spaces is scored like any other, whether it is prose or junk.
MAX_WORD_LENGTH = 48
UNSPACED_WORD_LENGTH = 4

SHAPE_BUCKETS = LEVEL_BUCKETS = 1024
HASH_BITS = 40


@dataclass(frozen=True)
class Heuristic:
    """A threshold rule that votes YES when a text's statistic reaches ``good`` and NO at ``bad``."""

    name: str
    good: float
    bad: float
    min_words: int = 1


HEURISTICS = (
    Heuristic("symbols_per_word", good=0.05, bad=0.2),
    Heuristic("words_ending_in_two_marks", good=0.08, bad=0.3),
    Heuristic("punctuation_share", good=0.1, bad=0.22, min_words=10),
    Heuristic("digit_share", good=0.15, bad=0.5, min_words=30),
    Heuristic("punctuation_words", good=0.1, bad=0.25, min_words=5),
    Heuristic("capital_share", good=0.15, bad=0.4, min_words=3),
    Heuristic("repeated_lines", good=0.15, bad=0.4),
    Heuristic("repeated_pairs", good=0.3, bad=0.55, min_words=10),
    Heuristic("repeated_five_words", good=0.2, bad=0.45, min_words=10),
    Heuristic("stutter", good=0.05, bad=0.25, min_words=10),
    Heuristic("commonest_word_share", good=0.12, bad=0.25, min_words=20),
    Heuristic("vocabulary_growth", good=0.88, bad=0.76, min_words=10),
)


class Signals:
    """Quality signals for a batch of complete texts.

    ``badness`` holds defect scores, with one row per text and one column per heuristic: 0 at the
    ``good`` threshold, 1 at the ``bad`` threshold, and NaN if the text is too short to evaluate.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = buffers.flat_bytes(texts)
        self.classes, self.trailing = _classify_characters(self.data)
        self.words = self._with_long_runs_cut(Words.of(self.data, self.byte_bounds))
        self.owner = buffers.owners(self.words.bounds)
        self.spans = starts, ends = [
            *map(self._characters, (self.words.starts, self.words.ends))
        ]
        self.first, self.last = self.classes[starts], self.classes[ends - 1]
        self.before_last = np.where(ends - starts > 1, self.classes[ends - 2], BLANK)

        statistics = self._statistics()
        columns = [
            np.where(
                self.words.counts >= rule.min_words,
                (statistics[rule.name] - rule.good) / (rule.bad - rule.good),
                np.nan,
            )
            for rule in HEURISTICS
        ]
        self.badness = np.stack(columns, axis=1)

    def votes(self) -> np.ndarray:
        return np.select(
            [self.badness <= 0, self.badness >= 1], [YES, NO], ABSTAIN
        ).astype(np.int8)

    def features(self, word_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse word, word shape and defect level features as (text index, bucket, value)."""
        lengths = np.minimum(self.spans[1] - self.spans[0], 12)
        shapes = ((lengths * 8 + self.first) * 8 + self.before_last) * 8 + self.last
        level_hashes = _hash_levels(self.badness)
        level_text_indices = np.repeat(np.arange(len(level_hashes)), len(HEURISTICS))
        feature_groups = [
            _build_hashed_features(
                level_text_indices, level_hashes.ravel(), 0, LEVEL_BUCKETS
            ),
            _build_hashed_features(
                self.owner, mix64(shapes), LEVEL_BUCKETS, SHAPE_BUCKETS
            ),
            _build_hashed_features(
                self.owner,
                self.words.hashes,
                LEVEL_BUCKETS + SHAPE_BUCKETS,
                word_buckets,
            ),
        ]
        return tuple(map(np.concatenate, zip(*feature_groups)))

    def _characters(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to character offsets."""
        return byte_offsets - np.searchsorted(self.trailing, byte_offsets)

    def _with_long_runs_cut(self, words: Words) -> Words:
        candidates = np.flatnonzero(words.ends - words.starts > MAX_WORD_LENGTH)
        starts, ends = (
            self._characters(offsets[candidates])
            for offsets in (words.starts, words.ends)
        )
        n_splits = np.where(
            ends - starts > MAX_WORD_LENGTH,
            (ends - starts - 1) // UNSPACED_WORD_LENGTH,
            0,
        )
        if not n_splits.any():
            return words
        split_offsets = UNSPACED_WORD_LENGTH * buffers.concat_ranges(
            np.ones_like(n_splits), n_splits
        )
        lead_byte_offsets = np.delete(np.arange(len(self.data)), self.trailing)
        return words.cut_at(
            self.data,
            lead_byte_offsets[np.repeat(starts, n_splits) + split_offsets],
            self.byte_bounds,
        )

    def _statistics(self) -> dict[str, np.ndarray]:
        words = self.words
        n_texts = len(self.words.counts)
        n_words = np.maximum(words.counts, 1)

        def compute_word_fraction(selector: np.ndarray) -> np.ndarray:
            return np.bincount(self.owner[selector], minlength=n_texts) / n_words

        char_indices = np.flatnonzero(self.classes > BLANK)
        char_text_indices = buffers.owners(
            np.searchsorted(char_indices, self._characters(self.byte_bounds))
        )
        flat_indices = char_text_indices * len(CLASSES) + self.classes[char_indices]
        class_counts = np.bincount(
            flat_indices, minlength=n_texts * len(CLASSES)
        ).reshape(n_texts, -1)
        n_chars = np.maximum(
            np.bincount(self.owner, self.spans[1] - self.spans[0], n_texts), 1
        )

        term_text_indices, term_counts = _count_term_frequencies(
            self.owner, words.hashes
        )
        max_term_counts = np.zeros(n_texts, np.int64)
        np.maximum.at(max_term_counts, term_text_indices, term_counts)
        n_distinct_words = np.bincount(term_text_indices, minlength=n_texts)
        same_text = np.diff(self.owner, prepend=-1) == 0
        return {
            "symbols_per_word": class_counts[:, SYMBOL] / n_words,
            "words_ending_in_two_marks": compute_word_fraction(
                (self.last >= STOP) & (self.before_last >= STOP)
            ),
            "punctuation_share": class_counts[:, STOP:].sum(axis=1) / n_chars,
            "digit_share": class_counts[:, DIGIT] / n_chars,
            "punctuation_words": compute_word_fraction(self._words_of_marks_alone()),
            "capital_share": class_counts[:, CAPITAL] / n_chars,
            "repeated_lines": _duplicate_fraction(*self._lines()),
            "repeated_pairs": _duplicate_fraction(*words.shingles(2)),
            "repeated_five_words": _duplicate_fraction(*words.shingles(5)),
            "stutter": compute_word_fraction(
                same_text & (words.hashes == np.roll(words.hashes, 1))
            ),
            "commonest_word_share": max_term_counts / n_words,
            "vocabulary_growth": np.log1p(n_distinct_words) / np.log1p(n_words),
        }

    def _words_of_marks_alone(self) -> np.ndarray:
        """Return the indices of punctuation-only words. Quoted or bracketed words do not count."""
        candidates = np.flatnonzero((self.first >= STOP) & (self.last >= STOP))
        starts, ends = (offsets[candidates] for offsets in self.spans)
        punct_indices = np.flatnonzero(self.classes >= STOP)
        return candidates[
            punct_indices.searchsorted(ends) - punct_indices.searchsorted(starts)
            == ends - starts
        ]

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of the words in each non-blank line, and each text's line offsets."""
        line_starts = np.searchsorted(
            self.words.starts, np.flatnonzero(self.data == ord("\n"))
        )
        line_offsets = np.union1d(line_starts, self.words.bounds)
        prefix_sums = np.pad(np.cumsum(self.words.hashes), (1, 0))
        return np.diff(prefix_sums[line_offsets]), np.searchsorted(
            line_offsets, self.words.bounds
        )


def feature_count(word_buckets: int) -> int:
    return LEVEL_BUCKETS + SHAPE_BUCKETS + word_buckets


def level_weights(
    defect_score: float, heuristic_weights: np.ndarray, word_buckets: int
) -> np.ndarray:
    """Return feature weights that add each heuristic's weight to the logit at ``defect_score``."""
    hashes = _hash_levels(np.full(len(HEURISTICS), defect_score))
    _, buckets, _ = _build_hashed_features(
        np.arange(len(hashes)), hashes, 0, LEVEL_BUCKETS
    )
    return np.bincount(
        buckets, heuristic_weights * len(hashes) ** 0.5, feature_count(word_buckets)
    )


def _hash_levels(defect_scores: np.ndarray) -> np.ndarray:
    levels = np.nan_to_num(np.clip(np.floor(2 * defect_scores), -1, 2) + 2).astype(
        np.int64
    )
    return mix64(levels + 8 * np.arange(len(HEURISTICS)))


def _classify_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each character in UTF-8 ``data`` and the continuation byte offsets."""
    non_ascii = np.flatnonzero(data >= 0x80)
    is_continuation = data[non_ascii] < 0xC0
    code_points = np.frombuffer(
        str(data[non_ascii], "utf-8").encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    categories = (
        unicodedata.category(chr(code_point)) for code_point in unique_code_points
    )
    code_point_classes = [
        CLASS_OF_CATEGORY.get(x, CLASS_OF_CATEGORY.get(x[0], SYMBOL))
        for x in categories
    ]
    classes = CLASS_OF_BYTE.take(data)
    classes[non_ascii[~is_continuation]] = np.array(code_point_classes, np.uint8)[
        inverse
    ]
    return np.delete(classes, non_ascii[is_continuation]), non_ascii[is_continuation]


def _count_term_frequencies(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, hash) pair."""
    keys = text_indices << HASH_BITS | (hashes >> 64 - HASH_BITS).view(np.int64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys >> HASH_BITS, counts


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    distinct_counts = np.bincount(
        _count_term_frequencies(buffers.owners(offsets), hashes)[0],
        minlength=len(counts),
    )
    return (counts - distinct_counts) / np.maximum(counts, 1)


def _build_hashed_features(
    text_indices: np.ndarray, hashes: np.ndarray, bucket_offset: int, n_buckets: int
) -> tuple:
    """Build a unit-norm sparse vector per text from square roots of relative bucket frequencies."""
    keys = text_indices << 32 | ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(
        np.int64
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    row_indices = unique_keys >> 32
    return (
        row_indices,
        bucket_offset + (unique_keys & 0xFFFFFFFF),
        np.sqrt(counts / np.bincount(text_indices)[row_indices]),
    )
