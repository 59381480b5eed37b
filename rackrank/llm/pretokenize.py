r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

Texts are split into pieces (pre-tokens) equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point's character class selects a transition function of a small finite automaton.
Function composition is associative, so a parallel prefix scan computes the state after every code
point. Piece boundaries are then looked up in a table indexed by three consecutive states.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rackrank.llm.buffers import to_binary_array

CLASSES = range(10)
OTHER, NUMBER, SPACE, BLANK, APOSTROPHE, LETTER, S_T_M_D, R_V, LETTER_L, LETTER_E = (
    CLASSES
)

# EDGE marks a text boundary. OPENED follows an apostrophe that may start a contraction.
STATES = range(10)
EDGE, OTHERS, NUMBERS, LETTERS, SPACED, BLANKS, OPENED, WANTS_E, WANTS_L, CONTRACTED = (
    STATES
)

# Code points with the Unicode White_Space property, excluding the space character (U+0020).
WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
NAMED_CHARACTERS = {
    SPACE: " ",
    APOSTROPHE: "'",
    S_T_M_D: "stmd",
    R_V: "rv",
    LETTER_L: "l",
    LETTER_E: "e",
}
CONTRACTION_STEPS = {
    (OPENED, S_T_M_D): CONTRACTED,
    (OPENED, R_V): WANTS_E,
    (OPENED, LETTER_L): WANTS_L,
    (WANTS_E, LETTER_E): CONTRACTED,
    (WANTS_L, LETTER_L): CONTRACTED,
}


def next_state(state: int, char_class: int) -> int:
    if char_class >= LETTER:
        return CONTRACTION_STEPS.get((state, char_class), LETTERS)
    if char_class == APOSTROPHE:
        return OTHERS if state in (OTHERS, OPENED, SPACED) else OPENED
    return {OTHER: OTHERS, NUMBER: NUMBERS, SPACE: SPACED, BLANK: BLANKS}[char_class]


def begins_piece(previous: int, current: int, following: int) -> bool:
    if current in (SPACED, BLANKS):
        # The last character of a whitespace run starts a new piece unless it ends the text.
        return previous not in (SPACED, BLANKS) or following not in (
            SPACED,
            BLANKS,
            EDGE,
        )
    if current in (WANTS_E, WANTS_L):
        return following != CONTRACTED
    continues_from = {
        LETTERS: (LETTERS, SPACED, WANTS_E, WANTS_L),
        NUMBERS: (NUMBERS, SPACED),
        OTHERS: (OTHERS, OPENED, SPACED),
        CONTRACTED: STATES,
    }
    return previous not in continues_from.get(current, ())


class Pretokenizer:
    """Table-driven pre-tokenizer. A constant transition function's ID is its target state."""

    def __init__(self):
        transitions = [
            tuple(next_state(state, char_class) for state in STATES)
            for char_class in CLASSES
        ]
        functions = list(
            dict.fromkeys([(state,) * len(STATES) for state in STATES] + transitions)
        )
        for first in functions:
            functions += sorted(
                {
                    _compose_transitions(first, second) for second in transitions
                }.difference(functions)
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        composed = [
            [function_ids[_compose_transitions(first, second)] for second in functions]
            for first in functions
        ]

        self.function_of = np.array(
            [function_ids[transition] for transition in transitions], np.uint8
        )[_build_class_table()]
        self.composed = np.array(composed, np.uint8)
        self.from_edge = np.array([function[EDGE] for function in functions], np.uint8)
        self.begins = np.array(
            [begins_piece(*triple) for triple in product(STATES, repeat=3)]
        )

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return piece byte offsets for the UTF-8 texts delimited by ``text_offsets`` in ``data``."""
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = _find_lead_bytes(data)
        char_offsets = np.unique(np.searchsorted(byte_offsets, text_offsets))
        first_indices = char_offsets[:-1]
        last_indices = char_offsets[1:] - 1

        states = self._scan(self.function_of.take(code_points), first_indices).astype(
            np.uint16
        )
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[first_indices] = next_states[last_indices] = EDGE
        is_piece_start = self.begins.take(
            (prev_states * len(STATES) + states) * len(STATES) + next_states
        )
        return np.append(byte_offsets[np.flatnonzero(is_piece_start)], len(data))

    def _scan(self, function_ids: np.ndarray, first_indices: np.ndarray) -> np.ndarray:
        """Run a prefix scan, doubling the stride until every composed function is constant."""
        function_ids[first_indices] = self.from_edge[function_ids[first_indices]]
        pending = np.flatnonzero(function_ids >= len(STATES))
        stride = 1
        while len(pending):
            composed_ids = self.composed[
                function_ids[pending - stride], function_ids[pending]
            ]
            function_ids[pending] = composed_ids
            pending = pending[composed_ids >= len(STATES)]
            stride = 2 * stride
        return function_ids


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _find_lead_bytes(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _build_class_table() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(_find_lead_bytes(data), len(data))
    ).cast(pa.large_string())
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[WHITE_SPACE] = BLANK
    for char_class, members in NAMED_CHARACTERS.items():
        classes[list(map(ord, members))] = char_class
    return classes
