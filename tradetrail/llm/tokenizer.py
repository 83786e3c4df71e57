"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import os
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import product
from pathlib import Path
from string import ascii_letters, ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tradetrail.llm.arrays import to_binary_array, to_byte_array, from_binary_array
from tradetrail.llm.piece_cache import TOKEN_ID_DTYPE, PieceCache
from tradetrail.llm.pretokenize import WHITE_SPACE

_CACHED_WORDS = 2**20
_WORDS_PER_CALL = 128
_PROBE_TEXT = (
    "It's  a\ttest, of 12 345 <b>words</b>;and:\n\n Ünïcode ΟΔΟΣ 文字 'll!? e.g. so.  "
)


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE_START_MASK = _byte_mask(
    chr(code_point).encode()[0] for code_point in WHITE_SPACE
)
_LETTER_MASK = _byte_mask(ascii_letters.encode())
_PUNCTUATION_MASK = _byte_mask(punctuation.replace("'", "").encode())


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(str(path)).get_vocab_size()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, a few megabytes regardless of corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class WordEncoder:
    """Caching encoder that matches the library's output for full texts, without special tokens.

    Most tokenizers never merge across the space before a word, or between a word and its trailing
    punctuation. Splitting at those boundaries and caching the words is about ten times faster. If
    splitting changes the encoding of a probe text, the encoder falls back to full texts. Special
    token strings are treated as plain text, so documents cannot inject control tokens.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(self._encode_pieces, _CACHED_WORDS)

        short_words = (
            f" {a}{b}".encode() for a, b in product(ascii_lowercase, repeat=2)
        )
        single_tokens = (
            (ids[0], word) for word in short_words if len(ids := self._ids(word)) == 1
        )
        self._divider_id, self._divider = max(single_tokens, default=(-1, b""))

        probe = pa.array([_PROBE_TEXT])
        self._cuts_words = True
        split_ids, _ = PieceCache(self._encode_pieces).encode(
            probe, _find_word_boundaries(probe)
        )
        self._cuts_words = np.array_equal(split_ids, self._ids(_PROBE_TEXT.encode()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with ``end_id`` appended to each text."""
        if self._cuts_words:
            ids, bounds = self._cache.encode(texts, _find_word_boundaries(texts))
        else:
            encoded = self._one_by_one(texts.cast(pa.binary()).to_pylist())
            ids, bounds = from_binary_array(
                pa.array(encoded, pa.binary()), TOKEN_ID_DTYPE
            )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_pieces(self, pieces: list[bytes]) -> np.ndarray:
        data, bounds = to_byte_array(pa.array(pieces, pa.binary()))
        first = data[bounds[:-1]]
        second = data[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
        can_batch = _is_word_start(first, second) | _PUNCTUATION_MASK[first]
        pieces, packed = np.array(pieces, object), np.empty(len(pieces), object)
        packed[~can_batch] = self._one_by_one(pieces[~can_batch])
        for indices in np.array_split(
            np.flatnonzero(can_batch), len(pieces) // _WORDS_PER_CALL + 1
        ):
            packed[indices] = self._together(pieces[indices])
        return packed

    def _together(self, pieces: Sequence[bytes]) -> np.ndarray:
        """Join the pieces with a rare separator token and encode in one call, halving the cost."""
        ids = self._ids(self._divider.join([*pieces, b""]))
        ends = np.flatnonzero(ids == self._divider_id)
        if len(ends) != len(pieces):
            return self._one_by_one(pieces)
        bounds = np.append(0, ends - np.arange(len(ends)))
        return to_binary_array(np.delete(ids, ends), bounds).to_numpy(
            zero_copy_only=False
        )

    def _one_by_one(self, pieces: Sequence[bytes]) -> np.ndarray:
        return np.array([self._ids(piece).tobytes() for piece in pieces], object)

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """Return the worker's shared encoder, so that its cache is reused across tasks."""
    return WordEncoder(definition)


def _find_word_boundaries(texts: pa.Array) -> np.ndarray:
    data, bounds = to_byte_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _is_word_start(data[:-1], data[1:])
    before_punctuation = np.flatnonzero(_PUNCTUATION_MASK.take(data[1:]))
    is_boundary[before_punctuation[_LETTER_MASK[data[before_punctuation]]] + 1] = True
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _is_word_start(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first == ord(" ")) & ~_WHITESPACE_START_MASK.take(second)
