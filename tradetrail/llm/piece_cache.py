"""Cached encoding of pre-tokenized text, so each distinct piece is encoded once."""

from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from tradetrail.llm.arrays import to_binary_array, to_byte_array, from_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")
# Each cache entry takes about 150 bytes.
MAX_PIECES = 600_000


class PieceCache:
    """Caches token ids by piece. ``encode_new`` returns packed token ids for cache misses.

    When the cache is full, the newer half is evicted because frequent pieces tend to appear early.
    """

    def __init__(
        self,
        encode_new: Callable[[list[bytes]], Sequence[bytes]],
        max_pieces: int = MAX_PIECES,
    ):
        self._encode_new = encode_new
        self._max_pieces = max_pieces
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, piece_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each text's bounds within them.

        ``piece_bounds`` holds the byte offsets to split at and must include every text boundary.
        """
        data, text_bounds = to_byte_array(texts)
        pieces = to_binary_array(data, piece_bounds).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, distinct_pieces))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        uncached = [distinct_pieces[i] for i in miss_indices]

        if len(self._known) + len(uncached) > self._max_pieces:
            self._known = dict(islice(self._known.items(), self._max_pieces // 2))
        for i, piece, ids in zip(
            miss_indices, uncached, self._encode_new(uncached), strict=True
        ):
            packed_ids[i] = self._known[piece] = ids

        ids, bounds = from_binary_array(
            pa.array(packed_ids, pa.binary()).take(pieces.indices), TOKEN_ID_DTYPE
        )
        return ids, bounds[np.searchsorted(piece_bounds, text_bounds)]
