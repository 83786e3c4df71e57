"""A split-block Bloom filter stored as a table, so that it need not fit in one process's memory.

Each key hashes to one block of four 64-bit words and sets two bits in each. At twelve keys per
block this takes under 3.5 bytes per key, including the block index, with a false positive rate of
about 1 in 2,000.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 12
_WORDS = [f"word_{i}" for i in range(4)]


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter with one row per non-empty block: ``block``, its words and ``n_blocks``."""
    n_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
    return (
        df.groupBy(_block_index(key, n_blocks))
        .agg(
            *(
                F.expr(f"bit_or({mask}) as {word}")
                for word, mask in _bit_masks(key).items()
            )
        )
        .withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, blocks: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose key may be in the filter, with few false positives and no false negatives."""
    first_block = blocks.select("n_blocks").first()
    n_blocks = first_block.n_blocks if first_block else 1
    all_bits_set = " and ".join(
        f"(~{word} & {mask}) = 0" for word, mask in _bit_masks(key).items()
    )
    return (
        df.select("*", _block_index(key, n_blocks))
        .join(blocks, "block", "left")
        .select(*df.columns, F.expr(f"coalesce({all_bits_set}, false)").alias(flag_col))
    )


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")


def _bit_masks(key: str) -> dict[str, str]:
    def build_mask(offset: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {offset}) & 63))"

    return {
        word: f"({build_mask(12 * i)} | {build_mask(12 * i + 6)})"
        for i, word in enumerate(_WORDS)
    }
