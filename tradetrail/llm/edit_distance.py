"""Candidate filters and exact verification for word-level edit distance between lines.

Lines are ragged arrays of 32-bit word hashes. A line's edit *limit* is its word count divided by
``words_per_edit``, rounded down.
"""

from collections.abc import Sequence
from itertools import zip_longest
from os.path import commonprefix

import numpy as np

from tradetrail.llm.arrays import lengths_to_bounds, mix64, concat_ranges, row_indices

WORD_DTYPE = np.dtype("<u4")

_HASH_BASE = 0x9E3779B97F4A7C15
# Above this limit, try a narrower band first.
_NARROW_BAND_LIMIT = 64
# With this many candidates or fewer, verification is cheaper than further filtering.
_SMALL_LINE_COUNT = 2


def segment_keys(
    words: np.ndarray, bounds: np.ndarray, words_per_edit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line index, join key and segment flag of each substring used for blocking.

    A line has ``limit + 1`` segments, so any line within its edit limit contains at least one.
    Moreover, one such segment is shifted by no more than its own index (Li, Deng, Wang and Feng,
    "Pass-Join", 2011). Limits with the same bit length form a length class, which determines the
    segment width and is part of the key. For each class it could match, a line emits the substrings
    at every position a segment could have shifted to. These include its own segments.
    """
    lengths, inverse = np.unique(np.diff(bounds), return_inverse=True)
    length_indices, starts, widths, classes, is_segment = _plan_substrings(
        lengths, words_per_edit
    )
    counts = np.bincount(length_indices, minlength=len(lengths))
    lines = np.repeat(np.arange(len(inverse)), counts[inverse])
    plan_indices = concat_ranges(lengths_to_bounds(counts)[inverse], counts[inverse])
    starts = starts[plan_indices] + bounds[lines]
    hashes = _span_hashes(words, starts, starts + widths[plan_indices])
    return (
        lines,
        mix64(hashes + classes.view(np.uint64)[plan_indices]),
        is_segment[plan_indices],
    )


class WordBags:
    """Bag-of-words inverted index that lower-bounds the edit distance to all its lines at once."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        postings = words.astype(np.uint64) << 32 | row_indices(bounds).view(np.uint64)
        postings, self._counts = np.unique_counts(postings)
        self._words = (postings >> 32).astype(WORD_DTYPE)
        self._lines = (postings & 2**32 - 1).view(np.int64)
        self._lengths = np.diff(bounds)

    def close_lines(self, line: np.ndarray, limit: int, n_lines: int) -> np.ndarray:
        """Return the lines among the first ``n_lines`` that may be within ``limit``, best first.

        Each unmatched word in the longer line costs an edit. A few of the rarest words usually
        prune enough, so all words are looked up only if many candidates remain.
        """
        words, counts = np.unique_counts(line)
        starts = self._words.searchsorted(words)
        n_postings = self._words.searchsorted(words, side="right") - starts
        rarest_first = np.argsort(n_postings)
        max_lengths = self._lengths[:n_lines].clip(len(line))
        for subset in (rarest_first[: 2 * limit + 1], rarest_first):
            postings = concat_ranges(starts[subset], n_postings[subset])
            matched = np.minimum(
                self._counts[postings], counts[subset].repeat(n_postings[subset])
            )
            n_matched = np.bincount(self._lines[postings], matched, n_lines)[:n_lines]
            lower_bounds = max_lengths - n_matched - (len(line) - counts[subset].sum())
            candidates = np.flatnonzero(lower_bounds <= limit)
            if len(candidates) <= _SMALL_LINE_COUNT:
                break
        return candidates[np.argsort(lower_bounds[candidates])]


def within_distance(a: Sequence, b: Sequence, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``.

    Only the ``2 * limit + 1`` diagonals around the main one are needed. They are stored as bit
    vectors of the deltas between adjacent cells, and the band slides down one row per column
    (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    """
    for _ in range(2):
        prefix_length = len(commonprefix((a, b)))
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > limit or len(a) <= limit:
        return distance <= limit
    if limit > _NARROW_BAND_LIMIT and within_distance(a, b, limit // 8):
        return True

    # For each symbol, track the row where it last entered the band and its match mask at that row.
    match_masks = {}
    unseen = (0, 0)
    top_bit = 1 << 2 * limit
    band_mask = 2 * top_bit - 1
    final_diagonal = 1 << limit + distance
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    for row, (a_symbol, b_symbol) in enumerate(
        zip_longest(a, [None] * limit + list(b))
    ):
        last_row, bits = match_masks.get(a_symbol, unseen)
        match_masks[a_symbol] = row, bits >> row - last_row | top_bit
        if row < limit:
            continue
        last_row, bits = match_masks.get(b_symbol, unseen)
        matches = bits >> row - last_row
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal
        if distance > limit:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _plan_substrings(lengths: np.ndarray, words_per_edit: int) -> list[np.ndarray]:
    """Return each substring's line, start, width, class and segment flag, given line lengths."""
    min_limits = (lengths + 1) // (words_per_edit + 1)
    max_limits = lengths // (words_per_edit - 1)
    n_classes = _limit_classes(max_limits) - _limit_classes(min_limits) + 1
    lines = np.repeat(np.arange(len(lengths)), n_classes)
    classes = concat_ranges(_limit_classes(min_limits), n_classes)
    lengths = lengths[lines]
    class_min = (1 << classes) // 2
    class_max = np.minimum(max_limits[lines], (1 << classes) - 1)
    widths = np.where(classes, words_per_edit * class_min // (class_min + 1), lengths)
    n_segments = np.where(
        classes == _limit_classes(lengths // words_per_edit),
        lengths // words_per_edit + 1,
        0,
    )

    n_starts = np.minimum(lengths - widths, class_max * (widths + 1)) + 1
    indices = np.repeat(np.arange(len(lines)), n_starts)
    starts = concat_ranges(0 * n_starts, n_starts)
    segment_index, shift = np.divmod(starts, widths[indices])
    is_segment = (shift == 0) & (segment_index < n_segments[indices])
    is_valid_shift = (shift <= segment_index) | (
        widths[indices] - shift <= segment_index + 1
    )
    plan = lines[indices], starts, widths[indices], classes[indices], is_segment
    return [column[is_valid_shift] for column in plan]


def _limit_classes(limits: np.ndarray) -> np.ndarray:
    return np.frexp(limits)[1].astype(np.int64)


def _span_hashes(
    words: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes for any number of spans from a single prefix sum."""
    powers = np.cumprod(np.full(len(words) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=prefix_sums[1:])
    # Scale each span to the highest power, then divide by it so the hash is position-independent.
    return (
        (prefix_sums[stops] - prefix_sums[starts])
        * powers[-1 - starts]
        * pow(int(powers[-1]), -1, 2**64)
    )
