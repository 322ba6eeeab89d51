r"""Pretokenization for byte-level BPE, using vectorized array operations instead of a regex.

Text is split into pieces (pre-tokens) equal to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class that also encodes the pattern's limited lookahead. Each class
defines a transition function of a small finite-state automaton. Function composition is associative,
so the state at every character can be computed with a prefix scan of logarithmic depth.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keytally.execution import register_module_by_value
from keytally.llm.arrays import (
    utf8_start_mask,
    flatten_code_points,
    all_unicode_characters,
    flatten_bytes,
    unflatten_bytes,
)

register_module_by_value(__name__)

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Suffixes that follow the apostrophe in a contraction.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. The last whitespace character before non-whitespace has its own classes, as do
# apostrophes before a contraction suffix.
_CHAR_CLASSES = range(8)
_LETTER, _DIGIT, _OTHER, _WHITE, _LAST_SPACE, _LAST_WHITE, _BEFORE_ONE, _BEFORE_TWO = (
    _CHAR_CLASSES
)

# Automaton states. States 0-3 mean the automaton is inside a run of the class with the same id.
_FRESH, _AFTER_SPACE, _ONE_LEFT, _TWO_LEFT = range(4, 8)
_STATES = range(8)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character class, and whether the character starts a new piece."""
    if state in (_ONE_LEFT, _TWO_LEFT):
        return (_FRESH if state == _ONE_LEFT else _ONE_LEFT), False
    if char_class in (_LAST_SPACE, _LAST_WHITE):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _FRESH), True
    if char_class in (_BEFORE_ONE, _BEFORE_TWO):
        if state in (_OTHER, _AFTER_SPACE):
            return _OTHER, False
        return (_ONE_LEFT if char_class == _BEFORE_ONE else _TWO_LEFT), True
    return char_class, state not in (char_class, _AFTER_SPACE)


def _build_composition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return all reachable transition functions and a lookup table of their pairwise compositions.

    Table entry `[i, j]` is the id of function `i` followed by function `j`. The character class
    functions come first, followed by the function that resets the state.
    """
    base_functions = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CHAR_CLASSES
    ]
    base_functions.append((_FRESH,) * len(_STATES))

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(base_functions)
    for function in functions:
        functions += sorted(
            {compose(function, base) for base in base_functions}.difference(functions)
        )
    functions = np.array(functions, np.uint8)
    keys = functions.view(np.uint64)[:, 0]
    composed_keys = functions.take(functions, axis=1).view(np.uint64)
    order = np.argsort(keys)
    return functions, order[
        np.searchsorted(keys, composed_keys[..., 0].T, sorter=order)
    ].astype(np.uint16)


_RESET_FUNCTION_ID = len(_CHAR_CLASSES)
_FUNCTIONS, _THEN = _build_composition_tables()
_STARTS_PIECE = np.array(
    [
        [_transition(state, cls)[1] for cls in _CHAR_CLASSES]
        for state in _FUNCTIONS[:, _FRESH]
    ]
)


def _prefix_scan(function_ids: np.ndarray) -> np.ndarray:
    """Compute an inclusive scan: compose adjacent pairs, scan them recursively, then fill in the rest."""
    if len(function_ids) < 2:
        return function_ids
    prefixes = function_ids.copy()
    prefixes[1::2] = _prefix_scan(_THEN[function_ids[:-1:2], function_ids[1::2]])
    prefixes[2::2] = _THEN[prefixes[1:-1:2], function_ids[2::2]]
    return prefixes


class Pretokenizer:
    """Splits text into pieces using a precomputed lookup table from code point to character class."""

    def __init__(self):
        characters = all_unicode_characters()
        self._class_of = np.full(len(characters), _OTHER, np.uint8)
        self._class_of[np.asarray(pc.utf8_is_numeric(characters))] = _DIGIT
        self._class_of[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
        self._class_of[_WHITESPACE_CODE_POINTS] = _WHITE

    def _classes(self, code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        classes = self._class_of[code_points]
        is_whitespace = classes == _WHITE
        is_last_whitespace = is_whitespace & ~np.roll(is_whitespace, -1)
        is_last_whitespace[text_ends - 1] = False
        classes[is_last_whitespace] = np.where(
            code_points[is_last_whitespace] == ord(" "), _LAST_SPACE, _LAST_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            text_ends[np.searchsorted(text_ends, apostrophes, side="right")]
            - apostrophes
        )
        for suffix in _CONTRACTION_SUFFIXES:
            matches = apostrophes[remaining_chars > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = _BEFORE_ONE if len(suffix) == 1 else _BEFORE_TWO
        return classes

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the pieces of all texts as a flat binary array, and each text's offset into it."""
        data, byte_offsets = flatten_bytes(texts)
        code_points, offsets = flatten_code_points(texts)
        text_ends = offsets[offsets > 0]
        classes = self._classes(code_points, text_ends)
        function_ids = classes.copy()
        function_ids[text_ends - 1] = _RESET_FUNCTION_ID

        start_mask = utf8_start_mask(data)
        start_mask[start_mask.copy()] = _STARTS_PIECE[
            _prefix_scan(np.roll(function_ids, 1)), classes
        ]
        piece_starts = np.flatnonzero(start_mask)
        return unflatten_bytes(data, np.r_[piece_starts, len(data)]), np.searchsorted(
            piece_starts, byte_offsets
        )
