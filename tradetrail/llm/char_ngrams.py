"""Hashed character n-gram counts and TF-IDF weights.

A word is a lowercased run of Unicode letters and marks, padded with a boundary symbol at each end.
N-grams never span words. Feature 0 is added once to every text as the model's intercept term.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradetrail.llm.arrays import to_code_points, split_by_size, sum_by_key

MAX_ORDER = 3
FEATURE_BITS = 18
N_FEATURES = 2**FEATURE_BITS

# Adding 16 bytes per text caps the rows per chunk, so a row index and feature pack into 32 bits.
_BYTES_PER_CHUNK = 2**18
_BYTES_PER_TEXT = _BYTES_PER_CHUNK >> 32 - FEATURE_BITS
_CHARACTERS_PER_STEP = 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix of ragged ``features`` and ``values`` (see ``arrays``). No row is empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in pairwise(self.bounds):
            yield self.features[start:stop], self.values[start:stop]

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of ``weights``."""
        terms = (row.take(self.features) * self.values for row in weights)
        return np.column_stack(list(map(self.row_sums, terms)))


def count_ngrams(texts: pa.Array) -> Iterator[SparseRows]:
    """Yield n-gram counts per chunk of texts. Long texts are counted in steps, not truncated."""
    sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT
    for start, stop in split_by_size(sizes, _BYTES_PER_CHUNK):
        yield _count_chunk_ngrams(texts[start:stop])


def tf_idf(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseRows]:
    """Yield L2-normalized ``(1 + ln count) * idf`` weights, chunked as in ``count_ngrams``."""
    for counts in count_ngrams(texts):
        values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(
            counts.features
        )
        values /= np.repeat(
            np.sqrt(counts.row_sums(values * values)), np.diff(counts.bounds)
        )
        yield SparseRows(counts.bounds, counts.features, values)


def _count_chunk_ngrams(texts: pa.Array) -> SparseRows:
    code_points, bounds = to_code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    intercept_keys = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    keys = counts = None
    for start in range(0, len(code_points), _CHARACTERS_PER_STEP):
        stop = min(start + _CHARACTERS_PER_STEP, len(code_points))
        symbols = _symbol_table().take(
            code_points[start : stop + MAX_ORDER - 1], mode="clip"
        )
        row_keys = np.repeat(intercept_keys, np.diff(bounds.clip(start, stop)))
        step_keys = np.concatenate(
            [*_ngram_keys(symbols, row_keys), intercept_keys[: 0 if start else None]]
        )
        step_counts = np.unique(step_keys, return_counts=True)
        keys, counts = (
            sum_by_key(*map(np.append, (keys, counts), step_counts))
            if start
            else step_counts
        )
    features = (keys & N_FEATURES - 1).astype(np.intp)
    return SparseRows(
        np.append(keys.searchsorted(intercept_keys), len(keys)), features, counts
    )


def _ngram_keys(symbols: np.ndarray, row_keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield packed (row, feature) keys per order, for n-grams starting within ``row_keys``."""
    symbols = np.pad(symbols, (0, MAX_ORDER))
    n = len(row_keys)
    hashes = np.zeros(n, np.uint32)
    in_word = symbols != 0
    for offset in range(MAX_ORDER):
        hashes = (
            hashes ^ hashes >> 15 ^ symbols[offset : offset + n] + 1
        ) * _HASH_MULTIPLIER
        if offset < 2:
            is_ngram = in_word[:n] | in_word[offset : offset + n]
        else:
            is_ngram = np.all([in_word[i : i + n] for i in range(1, offset)], axis=0)
        yield (row_keys | hashes >> 32 - FEATURE_BITS)[is_ngram]


@cache
def _symbol_table() -> np.ndarray:
    """Map letters and marks to lowercase and the rest to 0. Unicode planes 0-3 hold all letters."""
    characters = map(chr, range(0x40000))
    lowercased = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(lowercased, np.uint32)
