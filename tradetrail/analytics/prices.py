"""Price analytics derived from insider trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.analytics.codes import AWARD, GIFT, PURCHASE, SALE, filter_dated_trades
from tradetrail.functions.amounts import MONEY_TOTAL_TYPE, divide_to_cents, floor_div
from tradetrail.operators.joins import join_group_aggregates, join_intervals
from tradetrail.operators.quantiles import percentile_to_rank, values_at_ranks
from tradetrail.scratch import materialize

_BUCKET_DAYS = 16


def compute_weighted_prices(trades: DataFrame) -> DataFrame:
    """Compute the quantity-weighted average price per symbol, day, side and trade type.

    Falls back to the unweighted mean when the quantities net to zero.
    """
    group_keys = ["symbol", "trade_date", "x", "trade_type"]
    avg_price = divide_to_cents(
        F.expr("if(net_qty = 0, price_sum, cost)"),
        F.expr("if(net_qty = 0, n_rows, net_qty)"),
    )
    return (
        filter_dated_trades(trades)
        .filter("price is not null and qty is not null")
        .groupBy(group_keys)
        .agg(
            F.expr("count(*) as n_rows"),
            F.expr("sum(qty) as net_qty"),
            F.expr("sum(price) as price_sum"),
            F.expr("sum(price * qty) as cost"),
        )
        .select(
            *group_keys,
            "n_rows",
            "net_qty",
            avg_price.cast(MONEY_TOTAL_TYPE).alias("avg_price"),
        )
    )


def outlying_prices(
    trades: DataFrame, factor: int = 10, min_trades: int = 5
) -> DataFrame:
    """Find market trades priced at least ``factor`` times above or below the symbol's yearly median."""
    priced_trades = materialize(
        filter_dated_trades(trades, PURCHASE, SALE)
        .filter("price > 0")
        .selectExpr("id", "symbol", "price", "year(trade_date) as year")
    )
    median_ranks = {
        "low": percentile_to_rank(50),
        "high": lambda n: floor_div(n, 2) + 1,
    }
    medians = (
        values_at_ranks(
            priced_trades,
            ["symbol", "year"],
            F.expr("bigint(price * 100)"),
            median_ranks,
        )
        .filter(F.col("n_values") >= min_trades)
        .selectExpr(
            "symbol",
            "year",
            "cast((low + high) * 0.005 as decimal(15,3)) as median_price",
        )
    )
    return (
        join_group_aggregates(priced_trades, medians, ["symbol", "year"])
        .filter(f"price >= median_price * {factor} or price * {factor} <= median_price")
        .drop("year")
    )


def estimate_award_values(trades: DataFrame, max_age_days: int = 90) -> DataFrame:
    """Value unpriced awards and gifts at the symbol's latest daily price within ``max_age_days``."""
    quotes = _compute_daily_prices(trades).selectExpr(
        "symbol",
        "quote_date as price_date",
        "quote as est_price",
        "day as first",
        f"least(day + {max_age_days}, next_day - 1) as last",
    )
    unpriced_trades = filter_dated_trades(trades, AWARD, GIFT).filter(
        "(price is null or price = 0) and qty is not null"
    )
    return _join_quotes(unpriced_trades, quotes).selectExpr(
        "id", "price_date", "est_price", "est_price * qty as est_value"
    )


def later_prices(
    trades: DataFrame, min_days: int = 30, max_days: int = 120
) -> DataFrame:
    """Compare each market trade's price with the first daily price ``min_days`` to ``max_days`` later."""
    quotes = _compute_daily_prices(trades).selectExpr(
        "symbol",
        "quote_date as later_date",
        "quote as later_price",
        f"greatest(day - {max_days}, previous_day - {min_days} + 1) as first",
        f"day - {min_days} as last",
    )
    return _join_quotes(_filter_market_trades(trades), quotes).selectExpr(
        "id",
        "trade_type",
        "later_date",
        "later_price",
        "later_price / price as price_ratio",
    )


def _filter_market_trades(trades: DataFrame) -> DataFrame:
    return filter_dated_trades(trades, PURCHASE, SALE).filter("price > 0 and qty != 0")


def _compute_daily_prices(trades: DataFrame) -> DataFrame:
    """Compute each symbol's daily volume-weighted price, with the previous and next quote days."""
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    return (
        _filter_market_trades(trades)
        .groupBy("symbol", F.col("trade_date").alias("quote_date"))
        .agg(F.expr("double(sum(price * abs(qty))) / sum(abs(double(qty))) as quote"))
        .withColumn("day", F.unix_date("quote_date"))
        .withColumns(
            {
                "previous_day": F.lag("day").over(symbol_window),
                "next_day": F.lead("day").over(symbol_window),
            }
        )
    )


def _join_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    return join_intervals(
        trades, F.unix_date("trade_date"), quotes, _BUCKET_DAYS, ["symbol"]
    )
