"""Approximate aggregates from sketches whose size does not grow with the number of trades.

Rows for a month or year are spread across all input partitions, so their sketches are merged in
two stages rather than in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.analytics.codes import with_symbol
from tradetrail.functions.text import normalized_ticker
from tradetrail.functions.times import utc_month, utc_year
from tradetrail.operators.totals import ALL

# 2^14 registers give a standard error of 0.8%, in 8 KB.
_HLL_BITS = 14
# At this k, the rank error of a KLL sketch is below 0.15% with 99% confidence.
_KLL_K = 2000
_TASKS_PER_MERGE = 1000

_DISTINCT_COUNT_COLUMNS = {
    "insiders": "insider_name",
    "symbols": "symbol",
    "filings": "accession_number",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_sketches(trades: DataFrame) -> DataFrame:
    """Build monthly trade counts and HyperLogLog sketches of insiders, symbols and filings.

    Values are hashed first because the sketch ignores empty strings.
    """
    return (
        with_symbol(trades)
        .select(
            "*", utc_month("acceptance_datetime").alias("month_start"), _task_group()
        )
        .groupBy("month_start", "task_group")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
        .groupBy("month_start")
        .agg(*_merged())
    )


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall. A month may have several input rows."""
    month_expr = "substring_index(string(month_start), '-', 2)"
    return (
        sketches.selectExpr(
            "*",
            f"explode(array({month_expr}, substring_index({month_expr}, '-', 1), '{ALL}')) as period",
        )
        .groupBy("period")
        .agg(*_merged())
        .selectExpr(
            "period",
            "n_rows",
            *(f"hll_sketch_estimate({c}) as n_{c}" for c in _DISTINCT_COUNT_COLUMNS),
        )
    )


def estimate_value_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate absolute trade value percentiles per year and type, using KLL sketches of cents."""
    group_keys = ["acceptance_year", "trade_type"]
    return (
        trades.filter("trade_type is not null and value != 0")
        .select(
            "*", utc_year("acceptance_datetime").alias("acceptance_year"), _task_group()
        )
        .groupBy(*group_keys, "task_group")
        .agg(
            F.expr("count(*) as n_rows"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(abs(value) * 100), {_KLL_K}) as cents"
            ),
        )
        .groupBy(group_keys)
        .agg(
            F.expr("sum(n_rows) as n_rows"),
            F.expr(f"kll_merge_agg_bigint(cents, {_KLL_K}) as cents"),
        )
        .selectExpr(
            *group_keys,
            "n_rows",
            *(
                f"cast(kll_sketch_get_quantile_bigint(cents, {quantile}d) * 0.01 as decimal(18,2)) as {name}"
                for name, quantile in _QUANTILES.items()
            ),
        )
    )


def find_frequent_symbols(trades: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find symbols that account for at least ``min_share`` of all trades.

    Symbol cardinality is low, so exact per-task counts are as small as a frequent-items sketch
    would be, and they merge in parallel.
    """
    counts = trades.groupBy(normalized_ticker()).agg(F.count("*").alias("est_rows"))
    return counts.filter(
        F.col("est_rows") >= counts.select(F.sum("est_rows")).scalar() * min_share
    )


def _task_group() -> Column:
    return F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE} as task_group")


def _merged() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        *(F.hll_union_agg(c).alias(c) for c in _DISTINCT_COUNT_COLUMNS),
    ]
