"""Compressed shuffle for workloads with one small record per word of a corpus.

As Spark rows, these records would be many times larger than the text. Instead, each task packs the
records for a shard into a compressed block, and Spark shuffles rows of ``(shard, block)``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.llm.arrays import mix64, stable_argsort, run_bounds, sum_by_key
from tradetrail.llm.tasks import Batches, map_batches, map_groups

Columns = Sequence[np.ndarray]

RECORDS_PER_SHARD = 1_500_000
BLOCK_SCHEMA = "shard long, block binary"
KEY_TOTAL_DTYPE = np.dtype([("key", "<i8"), ("total", "<i8")])

_KEY_OWNER_DTYPE = np.dtype([("key", "<u8"), ("owner", "<i8")])
_KEY_COUNTS_DTYPE = np.dtype(
    [("owner", "<i8"), ("n_keys", "<i8"), ("n_private", "<i8")]
)
# A key with this bit set marks a count record; its low 32 bits hold the owner's data key count.
_OWNER_COUNT_FLAG = 2**63


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records, given as one array per field of ``dtype``, into shards.

    The first field is a 64-bit key, and ``key & mask`` determines the shard. If the last field is
    named ``salt``, it is added to the shard number. Each task writes to at most ``fan_out``
    destinations so that blocks stay large enough to amortize their overhead. Higher shard counts
    require several shuffle stages.
    """

    dtype: np.dtype
    n_shards: int
    mask: int = 2**64 - 1
    fan_out: int = 512

    def pack(self, *columns: np.ndarray) -> Batches:
        """Pack records into compressed blocks for the first shuffle stage."""
        return self._pack(columns, self._spans[0])

    def route(self, blocks: DataFrame) -> DataFrame:
        """Route packed blocks through all shuffle stages but the last, which ``map_shards`` runs."""
        for span in self._spans[1:]:
            blocks = map_shards(blocks, partial(self._forward, span), BLOCK_SCHEMA)
        return blocks

    def encode(self, *columns: np.ndarray) -> bytes:
        """Compress records as byte planes, where sorted keys and small values form long runs."""
        return zstandard.compress(self._planes(columns).tobytes(), 1)

    def unpack(
        self, batches: Batches, n_records: int = RECORDS_PER_SHARD
    ) -> Iterator[Columns]:
        """Decompress blocks and yield their records in chunks of about ``n_records``."""
        decompress = zstandard.ZstdDecompressor().decompress
        buffered, n_buffered = [], 0
        for block in (
            block.as_buffer() for batch in batches for block in batch["block"]
        ):
            buffered.append(
                np.frombuffer(decompress(block), np.uint8).reshape(
                    self.dtype.itemsize, -1
                )
            )
            n_buffered += buffered[-1].shape[1]
            if n_buffered >= n_records:
                columns = self._columns(buffered)
                buffered = []
                n_buffered = 0
                yield columns
        if buffered:
            columns, buffered = self._columns(buffered), []
            yield columns

    def fold(self, batches: Batches, combine: Callable[..., Columns]) -> Columns:
        """Reduce all records with ``combine``, which must be safe to reapply to its own output."""
        result = [np.empty(0, self.dtype[name]) for name in self.dtype.names]
        for columns in self.unpack(batches, RECORDS_PER_SHARD * 5 // 4):
            result = combine(*map(np.concatenate, zip(result, columns, strict=True)))
        return result

    @property
    def _spans(self) -> list[int]:
        """The number of adjacent shards grouped together at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _pack(self, columns: Columns, span: int) -> Batches:
        shards = (mix64(columns[0].view(np.uint64) & self.mask) >> 2).view(np.int64)
        if self.dtype.names[-1] == "salt":
            shards += columns[-1]
        shards = shards % self.n_shards // span
        order = np.argsort(shards.astype(np.uint16), kind="stable")
        shards = shards[order]
        planes = self._planes([column[order] for column in columns])
        compress = zstandard.ZstdCompressor(level=1).compress
        bounds = run_bounds(shards)
        blocks = [
            compress(planes[:, start:stop].ravel()) for start, stop in pairwise(bounds)
        ]
        if blocks:
            yield pa.record_batch({"shard": shards[bounds[:-1]], "block": blocks})

    def _forward(self, span: int, batches: Batches) -> Batches:
        for columns in self.unpack(batches):
            yield from self._pack(columns, span)

    def _planes(self, columns: Columns) -> np.ndarray:
        planes = np.empty((self.dtype.itemsize, len(columns[0])), np.uint8)
        for column, (field_dtype, offset) in zip(
            columns, self.dtype.fields.values(), strict=True
        ):
            values = np.ascontiguousarray(column, field_dtype).view(np.uint8)
            planes[offset : offset + field_dtype.itemsize] = values.reshape(
                -1, field_dtype.itemsize
            ).T
        return planes

    def _columns(self, blocks: list[np.ndarray]) -> Columns:
        def decode_column(field_dtype: np.dtype, offset: int) -> np.ndarray:
            values = np.empty(
                (sum(block.shape[1] for block in blocks), field_dtype.itemsize),
                np.uint8,
            )
            for byte in range(field_dtype.itemsize):
                np.concatenate(
                    [block[offset + byte] for block in blocks], out=values[:, byte]
                )
            return values.ravel().view(field_dtype)

        return [decode_column(*field) for field in self.dtype.fields.values()]


def map_shards(
    blocks: DataFrame,
    function: Callable[[Batches], Batches],
    schema: str,
    *order_by: str,
) -> DataFrame:
    """Group routed blocks by shard and apply ``function`` to each group."""
    return map_groups(
        blocks, ["shard"], function, schema, order_by, number=F.col("shard")
    )


def choose_shard_count(df: DataFrame, n_records: float) -> int:
    """Return a shard count that bounds per-shard memory and gives each core several shards."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(3 * n_cores, math.ceil(n_records / RECORDS_PER_SHARD))


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per non-null row."""
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def add_up(blocks: DataFrame, exchange: Exchange) -> DataFrame:
    """Aggregate packed records of longs into one row per key, summing the other fields."""
    names = exchange.dtype.names

    def sum_shard(batches: Batches) -> Batches:
        yield pa.record_batch(exchange.fold(batches, sum_by_key), names)

    return map_shards(
        exchange.route(blocks), sum_shard, ", ".join(f"{name} long" for name in names)
    )


def count_keys(
    df: DataFrame, extract_keys: Callable[[Batches], Iterator[Columns]], n_keys: float
) -> DataFrame:
    """Count each owner's total and globally unique keys; return ``(owner, n_keys, n_private)``.

    ``extract_keys`` turns rows into chunks of hashed keys and their owners, about ``n_keys`` in
    total. Owners without keys are omitted. Each chunk emits a key at most twice, which is enough
    to mark it as shared and prevents hot keys from skewing a shard.

    Keys are truncated so that at most one in 4,096 collides by chance. A unique key may therefore
    be counted as shared, but never the reverse. Each owner's total key count is exact.
    """
    n_shards = choose_shard_count(df, n_keys)
    key_exchange = Exchange(_KEY_OWNER_DTYPE, n_shards)
    count_exchange = Exchange(_KEY_COUNTS_DTYPE, n_shards)
    truncated_bits = max(1, 64 - 12 - max(28, int(n_keys).bit_length()))

    def pack_keys(batches: Batches) -> Batches:
        for keys, owners in extract_keys(batches):
            key_records = _keep_two_per_key(keys >> truncated_bits, owners)
            yield from key_exchange.pack(
                *map(np.append, key_records, _owner_count_records(owners))
            )

    def count_shard_keys(batches: Batches) -> Batches:
        keys, owners = key_exchange.fold(batches, _keep_two_per_key)
        n_data_keys = np.count_nonzero(keys < _OWNER_COUNT_FLAG)
        bounds = run_bounds(keys[:n_data_keys])
        unique_key_owners, n_unique = np.unique_counts(
            owners[bounds[:-1][np.diff(bounds) == 1]]
        )
        key_counts = keys[n_data_keys:].astype(np.uint32).astype(np.int64)
        counts = np.pad(key_counts, (0, len(unique_key_owners))), np.pad(
            n_unique, (len(key_counts), 0)
        )
        yield from count_exchange.pack(
            np.append(owners[n_data_keys:], unique_key_owners), *counts
        )

    partial_counts = map_shards(
        key_exchange.route(map_batches(df, pack_keys, BLOCK_SCHEMA)),
        count_shard_keys,
        BLOCK_SCHEMA,
    )
    return add_up(partial_counts, count_exchange)


def _owner_count_records(owners: np.ndarray) -> Columns:
    """Build one count record per run of an owner, salted with its hash to balance the shards."""
    bounds = run_bounds(owners)
    owners = owners[bounds[:-1]]
    salt = mix64(owners.view(np.uint64)) >> 32 << 32
    return (
        salt | np.uint64(_OWNER_COUNT_FLAG) | np.diff(bounds).astype(np.uint64),
        owners,
    )


def _keep_two_per_key(keys: np.ndarray, owners: np.ndarray) -> Columns:
    """Sort data records by key, keep the first two per key, and append all count records."""
    is_count_record = keys >= _OWNER_COUNT_FLAG
    data_indices = np.flatnonzero(~is_count_record)
    order = data_indices[stable_argsort(keys[data_indices])]
    sorted_keys = keys[order]
    keep_mask = np.ones(len(order), bool)
    keep_mask[2:] = sorted_keys[2:] != sorted_keys[:-2]
    indices = np.append(order[keep_mask], np.flatnonzero(is_count_record))
    return keys[indices], owners[indices]
