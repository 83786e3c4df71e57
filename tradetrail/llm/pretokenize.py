r"""Vectorized pre-tokenization for byte-level BPE, equivalent to this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, refined by lookahead. Each class defines a transition
function of a finite automaton. Function composition is associative, so one prefix scan computes the
state at every position, in a logarithmic number of array operations and linear total work.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradetrail.llm.arrays import to_byte_array, to_code_points

# Character classes. LEADS is a space that prefixes the next word; LONE is any other whitespace
# before a word. APOSTROPHE_n may start a contraction with an n-letter suffix.
LETTER, NUMBER, OTHER, SPACE, LEADS, LONE, APOSTROPHE_1, APOSTROPHE_2 = CLASSES = range(
    8
)
# States 0-3 mean inside a run of that class. The others mean after a leading space (LED), after a
# complete piece (CLOSED), or inside a contraction with n letters remaining (OWES_n).
LED, CLOSED, OWES_1, OWES_2 = range(4, 8)
STATES = range(8)

# The code points with the Unicode property White_Space.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
# Suffixes that may follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_TEXT_START_OFFSET = len(CLASSES)


def piece_bounds(texts: pa.Array) -> np.ndarray:
    """Return piece bounds in the texts' concatenated UTF-8 bytes. No piece spans two texts."""
    data, _ = to_byte_array(texts)
    code_points, bounds = to_code_points(texts)
    if not len(code_points):
        return np.zeros(1, np.int64)
    function_ids, compositions, end_states, boundary_table = _build_automaton()
    symbols = _classify(code_points, bounds)
    states = end_states.take(_prefix_scan(function_ids.take(symbols), compositions))
    starts_piece = boundary_table.take(
        np.roll(states, 1) * (2 * _TEXT_START_OFFSET) + symbols
    )
    start_mask = (data & 0xC0) != 0x80
    start_mask[start_mask] = starts_piece
    return np.append(np.flatnonzero(start_mask), len(data))


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if symbol >= _TEXT_START_OFFSET:
        state = CLOSED
        symbol = symbol - _TEXT_START_OFFSET
    if state in (OWES_1, OWES_2) and symbol == LETTER:
        return (CLOSED if state == OWES_1 else OWES_1), False
    if symbol in (APOSTROPHE_1, APOSTROPHE_2):
        if state in (OTHER, LED):
            return OTHER, False
        return (OWES_1 if symbol == APOSTROPHE_1 else OWES_2), True
    if symbol in (LEADS, LONE):
        return (LED if symbol == LEADS else CLOSED), True
    return symbol, state not in (symbol, LED)


def _classify(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Classify code points, adding ``_TEXT_START_OFFSET`` at each text start to reset the state."""
    symbols = _class_table().take(code_points)
    same_text = np.ones(len(code_points) + 2, bool)
    same_text[bounds] = False

    before_word = np.flatnonzero(
        (symbols[:-1] == SPACE) & (symbols[1:] != SPACE) & same_text[1:-2]
    )
    symbols[before_word] = np.where(code_points[before_word] == ord(" "), LEADS, LONE)

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[same_text[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        symbols[matches] = APOSTROPHE_1 if len(suffix) == 1 else APOSTROPHE_2

    symbols[~same_text[:-2]] += _TEXT_START_OFFSET
    return symbols


def _prefix_scan(function_ids: np.ndarray, compositions: np.ndarray) -> np.ndarray:
    """Return the composition of every prefix (an inclusive scan).

    Composes adjacent pairs, scans them recursively, then fills in the even positions.
    """

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return compositions.take(
            first[: len(second)].astype(np.uint16) * len(compositions) + second
        )

    if len(function_ids) < 2:
        return function_ids
    prefixes = function_ids.copy()
    prefixes[1::2] = _prefix_scan(
        compose(function_ids[::2], function_ids[1::2]), compositions
    )
    prefixes[2::2] = compose(prefixes[1::2], function_ids[2::2])
    return prefixes


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate the few dozen reachable transition functions so composition is a table lookup.

    Returns each symbol's function id, the composition table, each function's end state starting
    from ``CLOSED``, and a table of whether each (state, symbol) pair starts a new piece.
    """
    symbols = range(2 * _TEXT_START_OFFSET)
    transitions = [
        tuple(_transition(state, symbol)[0] for state in STATES) for symbol in symbols
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(dict.fromkeys(transitions))
    for function in functions:
        functions += sorted(
            {compose(function, step) for step in transitions}.difference(functions)
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    return (
        np.array([function_ids[step] for step in transitions], np.uint8),
        np.array(
            [[function_ids[compose(f, g)] for g in functions] for f in functions],
            np.uint8,
        ),
        np.array([function[CLOSED] for function in functions], np.uint8),
        np.array(
            [[_transition(state, symbol)[1] for symbol in symbols] for state in STATES]
        ),
    )


@cache
def _class_table() -> np.ndarray:
    """Build a lookup table of each code point's character class before lookahead.

    Uses Arrow because it supports a newer Unicode version than Python.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    for chunk in np.array_split(np.r_[:0xD800, 0xE000:0x110000], 17):
        chars = pa.array(map(chr, chunk.tolist()), pa.string())
        table[chunk[np.asarray(pc.utf8_is_alpha(chars))]] = LETTER
        table[chunk[np.asarray(pc.utf8_is_numeric(chars))]] = NUMBER
    table[WHITE_SPACE] = SPACE
    return table
