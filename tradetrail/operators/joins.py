"""Join helpers for skewed keys and wide rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.amounts import floor_div

# About 80 MB as a hash table when full. Ten million keys give a false positive rate of 1 in 70.
FILTER_WORDS = 2**21


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to each group's rows, using null-safe key equality.

    This replaces a window over the group, which would put a skewed group in a single task.
    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, and a
    plain join would reuse the aggregate's partitioning instead. Null-safe keys hash differently,
    so the aggregate is reshuffled for the join and the skewed partition can be split.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    condition = F.expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(aggregates.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_members(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null flag for whether a row's key is in ``members``, whose keys must be unique."""
    flagged = members.selectExpr(key, f"true as {flag_col}")
    return df.join(flagged, key, "left").withColumn(
        flag_col, F.expr(f"{flag_col} is not null")
    )


def prefilter(
    keys_df: DataFrame, key: str, n_words: int = FILTER_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops most rows whose key is not in ``keys_df``, without a shuffle.

    This is a Bloom filter: each key sets three bits in one of ``n_words`` 64-bit words, and only
    non-zero words are broadcast, so its size is bounded regardless of the key count. False
    positives increase as the filter fills, so the caller must still do an exact join afterwards.
    The key must have the same type on both sides.
    """
    words, might_contain = _build_key_filter(keys_df, key, n_words)
    return lambda df: df.join(words, might_contain, "left_semi")


def split_by_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches, which pass ``prefilter``, and definite non-matches."""
    words, might_contain = _build_key_filter(keys_df, key, FILTER_WORDS)
    return df.join(words, might_contain, "left_semi"), df.join(
        words, might_contain, "left_anti"
    )


def _build_key_filter(
    keys_df: DataFrame, key: str, n_words: int
) -> tuple[DataFrame, Column]:
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * i}) & 63))"
        for i in range(3)
    )
    mask = F.expr(" | ".join(bits))
    words = keys_df.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(mask).alias("_filter_bits")
    )
    might_contain = (word_index == F.col("_filter_word")) & (
        mask.bitwiseAND(F.col("_filter_bits")) == mask
    )
    return F.broadcast(words), might_contain


def join_intervals(
    df: DataFrame,
    point: Column,
    intervals: DataFrame,
    bucket_width: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join each row to the interval for its key that contains ``point`` (an as-of join).

    ``intervals`` has inclusive integer bounds ``first`` and ``last``, and a key's intervals must
    not overlap. Each interval is exploded into the buckets it spans, which makes this an equi-join
    that compares a row with only the few intervals in its bucket.
    """
    first, last = F.col("first"), F.col("last")
    buckets = F.sequence(floor_div(first, bucket_width), floor_div(last, bucket_width))
    aliases = {key: f"_interval_{key}" for key in keys}
    bucketed = intervals.withColumn("_bucket", F.explode(buckets)).withColumnsRenamed(
        aliases
    )
    join_conditions = [
        *(F.col(key) == F.col(alias) for key, alias in aliases.items()),
        floor_div(F.col("_point"), bucket_width) == F.col("_bucket"),
        F.col("_point").between(first, last),
    ]
    joined = df.withColumn("_point", point).join(bucketed, join_conditions, "left")
    return joined.drop("_point", "_bucket", "first", "last", *aliases.values())
