"""Compute FIFO realized gains using running totals instead of a queue of lots.

Each purchased share in a holding gets an offset in purchase order. A sale consumes one interval of
offsets, and its cost basis is the difference in cumulative cost between the interval's endpoints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.analytics.codes import HOLDING_KEY, PURCHASE, SALE, filter_dated_trades
from tradetrail.operators.running import (
    ROWS_PER_TASK,
    apply_with_skew_handling,
    with_running_aggregates,
)

# Cumulative quantities can overflow 64 bits even though every final result fits.
_SHARE_OFFSET_TYPE = "decimal(24,0)"


def select_lots(trades: DataFrame) -> DataFrame:
    """Select purchases and sales with a positive price and a correctly signed quantity."""
    return (
        filter_dated_trades(trades, PURCHASE, SALE)
        .filter(f"price > 0 and if(trade_type = '{SALE}', qty < 0, qty > 0)")
        .selectExpr(
            *HOLDING_KEY,
            "id",
            "trade_date",
            "price",
            "qty < 0 as is_sale",
            "abs(qty) as shares",
        )
    )


def fifo_gains(trades: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each sale's quantity matched to earlier purchases, cost basis and realized gain.

    Purchases are ordered before sales on the same day. Shares sold in excess of the current
    position are never matched to later purchases.
    """
    return apply_with_skew_handling(
        select_lots(trades), HOLDING_KEY, _compute_gains, rows_per_task
    )


def _compute_gains(traded: DataFrame, slices: int) -> DataFrame:
    costs = _compute_cumulative_costs(_compute_share_intervals(traded, slices), slices)
    return (
        costs.filter("is_sale")
        .groupBy(*HOLDING_KEY, "id", "price", "shares", "length")
        .agg(
            F.expr(
                "cast(sum(if(is_end, cost_so_far, -cost_so_far)) as decimal(38,2)) as cost"
            )
        )
        .selectExpr(
            "id",
            "length as matched_qty",
            "shares - length as unmatched_qty",
            "cost",
            "cast(length * price - cost as decimal(38,2)) as gain",
        )
    )


def _compute_share_intervals(traded: DataFrame, slices: int) -> DataFrame:
    """Compute the ``start`` and ``length`` of the offset interval each lot adds or consumes.

    The cumulative unmatched quantity is the running maximum of shares sold minus shares bought.
    """
    order_by = ["trade_date", "is_sale", "id"]
    sum_exprs = {
        "bought": F.expr(f"cast(if(is_sale, 0, shares) as {_SHARE_OFFSET_TYPE})"),
        "sold": F.expr(f"cast(if(is_sale, shares, 0) as {_SHARE_OFFSET_TYPE})"),
    }
    max_exprs = {"oversold": F.expr("if(is_sale, sold + shares - bought, 0)")}
    running_totals = with_running_aggregates(
        traded, HOLDING_KEY, order_by, slices, sums=sum_exprs
    )
    return (
        with_running_aggregates(
            running_totals, HOLDING_KEY, order_by, slices, peaks=max_exprs
        )
        .withColumn(
            "start",
            F.expr("if(is_sale, sold - oversold, bought)").cast(_SHARE_OFFSET_TYPE),
        )
        .withColumn(
            "length",
            F.expr("if(is_sale, bigint(least(shares, bought - start)), shares)"),
        )
        .select(*HOLDING_KEY, "id", "is_sale", "price", "shares", "start", "length")
    )


def _compute_cumulative_costs(intervals: DataFrame, slices: int) -> DataFrame:
    """Compute the cumulative purchase cost at both endpoints of each interval.

    The cost is piecewise linear: a purchase's price is added to the slope at its start and
    subtracted at its end, and the intercept is adjusted to keep the function continuous.
    """
    endpoints = intervals.selectExpr(
        "*", "explode(array(false, true)) as is_end"
    ).selectExpr(
        "*",
        "start + if(is_end, length, 0) as number",
        "case when is_sale then 0 when is_end then -price else price end as bend",
    )
    deltas = {"slope": F.col("bend"), "intercept": F.expr("-bend * number")}
    return with_running_aggregates(
        endpoints, HOLDING_KEY, ["number", "id", "is_end"], slices, sums=deltas
    ).withColumn("cost_so_far", F.expr("slope * number + intercept"))
