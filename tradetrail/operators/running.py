"""Running totals over ordered groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.operators.joins import join_group_aggregates
from tradetrail.scratch import materialize

ROWS_PER_TASK = 100_000


def choose_slice_count(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return 1 if every group fits in one task, else the shuffle partition count (at least 2)."""
    max_group_size = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_group_size <= rows_per_task:
        return 1
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, int], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``transform(df, n_slices)``, using multiple slices only for skewed groups."""
    n_slices = choose_slice_count(df, keys, rows_per_task)
    if n_slices == 1:
        return transform(df, 1)
    group_sizes = df.groupBy(*keys).count()
    skewed_keys = materialize(
        group_sizes.filter(F.col("count") > rows_per_task).select(*keys)
    )
    regular, skewed = (
        join_group_aggregates(df, skewed_keys, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return transform(regular, 1).unionByName(transform(materialize(skewed), n_slices))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_slices: int,
    sums: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group, both starting at 0.

    With one slice (see ``choose_slice_count``) this is a plain window. With more, rows are range
    partitioned by key and sort order, so a large group spans many tasks. Each slice is scanned
    independently and then combined with the aggregates of its group's earlier slices.
    """
    sums, peaks = sums or {}, peaks or {}
    agg_fns = {name: F.sum for name in sums} | {name: F.max for name in peaks}

    def prefix_scan(
        frame: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return frame.withColumns(
            {name: fn(name).over(window) for name, fn in agg_fns.items()}
        )

    def apply_initial_values(
        frame: DataFrame, initial_values: Mapping[str, Column]
    ) -> DataFrame:
        return frame.withColumns(
            {name: F.coalesce(name, F.lit(0)) + initial_values[name] for name in sums}
            | {name: F.greatest(name, initial_values[name], F.lit(0)) for name in peaks}
        )

    df = df.withColumns({**sums, **peaks})
    if n_slices == 1:
        return apply_initial_values(
            prefix_scan(df, keys, order_by), dict.fromkeys(agg_fns, F.lit(0))
        )

    # Range boundaries are sampled, so materialize the slice ids for both plans to see the same ones.
    repartitioned = df.repartitionByRange(n_slices, *keys, *order_by)
    sliced = materialize(repartitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    totals = sliced.groupBy(*slice_keys).agg(
        *(fn(name).alias(name) for name, fn in agg_fns.items())
    )
    has_prior_slice = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("_slice")) > 1
    )
    carry_cols = {name: f"_carried_{name}" for name in agg_fns}
    carry_df = (
        prefix_scan(totals.withColumn("_continues", has_prior_slice), keys, ["_slice"])
        .filter("_continues")
        .withColumnsRenamed(carry_cols)
    )
    # Only a slice's first group can continue an earlier slice, so the broadcast has at most one
    # row per slice.
    joined = join_group_aggregates(
        prefix_scan(sliced, slice_keys, order_by),
        F.broadcast(carry_df),
        slice_keys,
        "left",
    )
    initial_values = {
        name: F.coalesce(column, F.lit(0)) for name, column in carry_cols.items()
    }
    return apply_initial_values(joined, initial_values).select(df.columns)
