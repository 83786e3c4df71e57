"""Compute exact order statistics without collecting a group's values into one partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.amounts import floor_div
from tradetrail.operators.joins import join_group_aggregates

RankFunction = Callable[[Column], Column]

_BUCKET_BITS = 14


def percentile_to_rank(percentile: int) -> RankFunction:
    """Return a function that computes the rank of ``percentile`` among n values, rounded up."""
    return lambda n: floor_div(n * percentile + 99, 100)


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: Column, ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Return each group's ``n_values`` and the integer value at each named rank, in ascending order.

    Each rank is 1-based and computed from the group size. A coarse histogram locates the bucket
    containing each rank, and only that bucket's distinct values are sorted.
    """
    counts = df.groupBy(*keys, value.alias("_value")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_bucket", F.shiftright("_value", _BUCKET_BITS))
    bucket_keys = [*keys, "_bucket"]

    group_window = Window.partitionBy(*keys)
    buckets = counts.groupBy(*bucket_keys).agg(F.sum("_n").alias("_size"))
    buckets = buckets.withColumns(
        {
            "n_values": F.sum("_size").over(group_window),
            "_below": F.sum("_size").over(group_window.orderBy("_bucket"))
            - F.col("_size"),
        }
    ).withColumns({name: rank_fn(F.col("n_values")) for name, rank_fn in ranks.items()})
    target_buckets = buckets.filter(
        " or ".join(f"{name} - _below between 1 and _size" for name in ranks)
    )

    cumulative_count = F.col("_below") + F.sum("_n").over(
        Window.partitionBy(*bucket_keys).orderBy("_value")
    )
    return (
        join_group_aggregates(counts, target_buckets, bucket_keys)
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, "n_values")
        .agg(
            *(
                F.expr(f"min(if(_reached >= {name}, _value, null)) as {name}")
                for name in ranks
            )
        )
    )
