"""Byte-level BPE tokenizer loaded from a ranks file (one base64 token and its id per line).

Texts are split into pieces by ``pretokenize``. Within a piece, the adjacent token pair with the
lowest merge rank is merged, leftmost first, until no mergeable pair remains. Encoded pieces are
cached, and each batch's cache misses are merged with vectorized operations. No shuffle is needed.
"""

import base64
import heapq
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    to_byte_array,
    to_list_array,
    split_by_size,
)
from tradetrail.llm.piece_cache import TOKEN_ID_DTYPE, PieceCache
from tradetrail.llm.pretokenize import piece_bounds
from tradetrail.llm.tables import select_texts
from tradetrail.llm.tasks import SLICE_BYTES, Batches, map_batches, text_slices

_NO_MERGE = 2**31 - 1
# Vectorized merging takes one pass per merge, so longer pieces use a heap instead.
_MAX_SHORT_PIECE = 64


def encode_documents(
    docs: DataFrame, ranks_path: str, decode: bool = False
) -> DataFrame:
    """Return ``(doc_id, ids, offsets)``: each text's token ids and their UTF-8 start offsets.

    With ``decode``, add a ``decoded`` column of the decoded bytes, which allows a round-trip check
    in the same pass. Special token names are treated as plain text. Null or empty texts produce no
    tokens, and long texts are not truncated. Rows are processed independently, so null and
    duplicate document ids pass through.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def encode_batches(batches: Batches) -> Batches:
        codec = _get_codec(ranks_broadcast.value)
        for batch in text_slices(batches):
            ids, bounds = codec.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids.view(np.int32), bounds),
                "offsets": to_list_array(codec.offsets(ids, bounds), bounds),
            }
            if decode:
                columns["decoded"] = codec.decode(ids, bounds)
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, offsets array<int>"
    return map_batches(
        select_texts(docs),
        encode_batches,
        f"{schema}, decoded binary" if decode else schema,
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids`` to bytes and return ``(doc_id, decoded)``.

    Null ids are skipped and a null array is treated as empty. Out-of-vocabulary ids fail the job.
    """
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def decode_batches(batches: Batches) -> Batches:
        codec = _get_codec(ranks_broadcast.value)
        for batch in batches:
            lengths = batch["ids"].value_lengths().to_numpy()
            for start, stop in split_by_size(lengths, SLICE_BYTES):
                chunk = batch.slice(start, stop - start)
                ids = chunk["ids"].flatten().to_numpy()
                bounds = lengths_to_bounds(lengths[start:stop])
                yield chunk.drop_columns("ids").append_column(
                    "decoded", codec.decode(ids, bounds)
                )

    ids = F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("bigint").alias("doc_id"), ids)
    return map_batches(ids_df, decode_batches, "doc_id long, decoded binary")


class BpeCodec:
    """BPE encoder and decoder with a piece cache. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
        )
        self._lengths = np.diff(to_byte_array(self._tokens)[1])
        self._cache = PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._cache.encode(texts, piece_bounds(texts))

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        starts = lengths_to_bounds(self._lengths[ids])
        return (starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))).astype(
            np.int32
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        data, starts = to_byte_array(self._tokens.take(ids))
        return to_binary_array(data, starts[bounds])

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        packed_ids, short_pieces = {}, []
        for piece in pieces:
            if piece in self._ranks:
                packed_ids[piece] = self._ranks[piece].to_bytes(
                    TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) > _MAX_SHORT_PIECE:
                packed_ids[piece] = np.array(
                    self._merge_long(piece), TOKEN_ID_DTYPE
                ).tobytes()
            else:
                short_pieces.append(piece)
        packed_ids.update(
            zip(short_pieces, self._merge_short(short_pieces), strict=True)
        )
        return [packed_ids[piece] for piece in pieces]

    def _merge_short(self, pieces: list[bytes]) -> np.ndarray:
        """Apply each piece's lowest-rank merge per vectorized pass, skipping finished pieces."""
        data, bounds = to_byte_array(pa.array(pieces, pa.binary()))
        ids = self._byte_ids[data]
        lengths = np.diff(bounds)
        pair_ranks = self._merged(ids, np.roll(ids, -1))
        pair_ranks[bounds[1:] - 1] = _NO_MERGE
        packed_ids = np.empty(len(pieces), object)
        active = np.arange(len(pieces))

        while len(active):
            bounds = lengths_to_bounds(lengths)
            best = np.minimum.reduceat(
                pair_ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            finished = to_binary_array(
                ids[~keep_mask].astype(TOKEN_ID_DTYPE),
                lengths_to_bounds(lengths[~has_merge]),
            )
            packed_ids[active[~has_merge]] = finished.to_numpy(zero_copy_only=False)

            pos = best[has_merge] & 0xFFFFFFFF
            ids[pos], pair_ranks[pos], keep_mask[pos + 1] = (
                pair_ranks[pos],
                _NO_MERGE,
                False,
            )
            left = pos[pos > bounds[:-1][has_merge]] - 1
            right = pos[pos + 2 < bounds[1:][has_merge]]
            pair_ranks[left] = self._merged(ids[left], ids[left + 1])
            pair_ranks[right] = self._merged(ids[right], ids[right + 2])
            ids = ids[keep_mask]
            pair_ranks = pair_ranks[keep_mask]
            active = active[has_merge]
            lengths = lengths[has_merge] - 1
        return packed_ids

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge using a min-heap of candidate pairs and a linked list of token start offsets."""
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size + 1))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and next_start[start] < size:
                stop = next_start[next_start[start]]
                if (rank := self._ranks.get(piece[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, next_start[start], stop))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == stop:
                next_start[start], next_start[middle], prev_start[stop] = stop, 0, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return [
            self._ranks[piece[pos : next_start[pos]]]
            for pos in range(size)
            if next_start[pos]
        ]

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each token pair, or ``_NO_MERGE`` if there is none."""
        pair_index, merged_ids = self._merges
        return merged_ids[pair_index.get_indexer(left * len(self._tokens) + right)]

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        ranks = self._ranks
        merges = {
            ranks[token[:split]] * len(self._tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(merges), np.int64), np.array(
            [*merges.values(), _NO_MERGE], np.int64
        )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> BpeCodec:
    """Return one codec per worker, so its piece cache is reused across tasks."""
    return BpeCodec(parse_ranks(content))
