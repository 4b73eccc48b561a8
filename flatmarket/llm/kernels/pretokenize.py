r"""Vectorized byte-level BPE pre-tokenization, using array operations instead of a regular expression.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point maps to a character class, and each class defines a transition function of a small state machine.
Function composition is associative, so a parallel prefix scan gives the state before every code point.
"""

import numpy as np

# Character classes. The last four require lookahead: a space or other whitespace character before non-whitespace,
# and an apostrophe before a one- or two-letter contraction suffix.
OTHER, LETTER, NUMBER, SPACE, LAST_BLANK, LAST_SPACE, SHORT_ENDING, LONG_ENDING = (
    CLASSES
) = range(8)
# States. The first four are inside a run of the character class with the same value.
(
    IN_OTHERS,
    IN_LETTERS,
    IN_NUMBERS,
    IN_SPACES,
    AFTER_BLANK,
    BETWEEN_PIECES,
    ONE_TO_GO,
    TWO_TO_GO,
) = STATES = range(8)

_INITIAL_STATE_BY_CLASS = {
    OTHER: IN_OTHERS,
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    SPACE: IN_SPACES,
    LAST_BLANK: AFTER_BLANK,
    LAST_SPACE: BETWEEN_PIECES,
    SHORT_ENDING: ONE_TO_GO,
    LONG_ENDING: TWO_TO_GO,
}
# English contraction suffixes that are split into separate pieces.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


def step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of ``char_class``, and whether that code point starts a new piece."""
    if state == TWO_TO_GO:
        return ONE_TO_GO, False
    if state == ONE_TO_GO:
        return BETWEEN_PIECES, False
    if char_class in (SHORT_ENDING, LONG_ENDING) and state in (IN_OTHERS, AFTER_BLANK):
        return IN_OTHERS, False
    next_state = _INITIAL_STATE_BY_CLASS[char_class]
    extends_run = char_class in (OTHER, LETTER, NUMBER, SPACE) and state in (
        next_state,
        AFTER_BLANK,
    )
    return next_state, not extends_run


class Pretokenizer:
    """Finds piece boundaries using a character class lookup and a precomputed composition table of all transitions."""

    def __init__(self, class_table: np.ndarray):
        self._class_of = class_table
        self._opens = np.array(
            [[step(state, char_class)[1] for char_class in CLASSES] for state in STATES]
        )
        inner_transitions = [
            tuple(step(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        start_transitions = [
            (transition[BETWEEN_PIECES],) * len(STATES)
            for transition in inner_transitions
        ]

        transitions = list(dict.fromkeys(inner_transitions + start_transitions))
        for first in transitions:
            transitions.extend(
                {_compose(first, second) for second in inner_transitions}.difference(
                    transitions
                )
            )
        index_of = {transition: index for index, transition in enumerate(transitions)}
        self._composed = np.array(
            [[index_of[_compose(f, g)] for g in transitions] for f in transitions],
            np.uint16,
        )
        self._within_text = np.array(
            [index_of[transition] for transition in inner_transitions], np.uint16
        )
        self._opening_text = np.array(
            [index_of[transition] for transition in start_transitions], np.uint16
        )
        self._final_state = np.array(
            [transition[BETWEEN_PIECES] for transition in transitions], np.uint8
        )

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece in the UTF-8 buffer ``data``, plus the final end offset."""
        if not len(data):
            return np.zeros(1, np.int64)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
        text_starts = np.flatnonzero(is_text_boundary[:-1])

        classes = self._classify(code_points, is_text_boundary)
        transitions = self._within_text[classes]
        transitions[text_starts] = self._opening_text[classes[text_starts]]
        prev_states = np.roll(self._final_state[self._scan(transitions)], 1)
        prev_states[text_starts] = BETWEEN_PIECES
        return np.append(byte_offsets[self._opens[prev_states, classes]], len(data))

    def _classify(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._class_of[code_points]
        last_spaces = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
        )
        classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), LAST_BLANK, LAST_SPACE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            classes[matches] = SHORT_ENDING if len(suffix) == 1 else LONG_ENDING
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, recurse on them, then fill in the even indices."""
        if len(transitions) < 2:
            return transitions
        pair_prefixes = self._scan(
            self._composed[transitions[:-1:2], transitions[1::2]]
        )
        prefixes = transitions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = self._composed[
            pair_prefixes[: (len(transitions) - 1) // 2], transitions[2::2]
        ]
        return prefixes


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)
