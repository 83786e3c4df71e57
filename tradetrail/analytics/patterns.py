"""Time-series patterns in trading by insider or company.

Trades are aggregated by day or year before any window function runs, so window partition size is
bounded by the date range rather than by the trade count of one insider or company.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.analytics.codes import (
    EXERCISE,
    HOLDING_KEY,
    PURCHASE,
    SALE,
    TAX_WITHHOLDING,
    filter_dated_trades,
    with_symbol,
)
from tradetrail.functions.amounts import MONEY_TOTAL_TYPE, sum_money, total
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.operators.periods import build_validity_periods
from tradetrail.schemas import ROLE_FLAGS


def compute_daily_positions(trades: DataFrame) -> DataFrame:
    """Compute net shares traded, their running total and its running maximum per holding and day."""
    holding_window = Window.partitionBy(HOLDING_KEY).orderBy("trade_date")
    return (
        filter_dated_trades(trades)
        .filter("qty is not null")
        .groupBy(*HOLDING_KEY, "trade_date")
        .agg(F.sum("qty").alias("net_qty"))
        .withColumn("running_qty", F.sum("net_qty").over(holding_window))
        .withColumn("peak_qty", F.max("running_qty").over(holding_window))
    )


def find_sale_streaks(trades: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each holding's sales into streaks, splitting on gaps over ``max_gap_days``."""
    holding_window = Window.partitionBy(HOLDING_KEY).orderBy("trade_date")
    gap_days = F.datediff("trade_date", F.lag("trade_date").over(holding_window))
    return (
        filter_dated_trades(trades, SALE)
        .groupBy(*HOLDING_KEY, "trade_date")
        .agg(
            F.expr("count(*) as n_sales"),
            F.expr("sum(abs(qty)) as shares"),
            F.expr("sum(abs(value)) as proceeds"),
        )
        .withColumn("starts_anew", gap_days > max_gap_days)
        .withColumn("streak", F.count_if("starts_anew").over(holding_window))
        .groupBy(*HOLDING_KEY, "streak")
        .agg(
            F.expr("min(trade_date) as first_date"),
            F.expr("max(trade_date) as last_date"),
            F.expr("count(*) as n_days"),
            F.expr("sum(n_sales) as n_sales"),
            total("shares").alias("shares"),
            sum_money("proceeds").alias("proceeds"),
        )
        .drop("streak")
    )


def summarize_exercise_days(trades: DataFrame) -> DataFrame:
    """Sum the shares received, sold, withheld for tax and retained on each option exercise day."""
    return (
        filter_dated_trades(trades, EXERCISE, SALE, TAX_WITHHOLDING)
        .groupBy(*HOLDING_KEY, "trade_date")
        .agg(
            F.expr(
                f"sum(if(trade_type = '{EXERCISE}' and qty > 0, qty, 0)) as exercised"
            ),
            F.expr(f"sum(if(trade_type = '{SALE}' and qty < 0, -qty, 0)) as sold"),
            F.expr(
                f"sum(if(trade_type = '{TAX_WITHHOLDING}' and qty < 0, -qty, 0)) as withheld"
            ),
        )
        .filter("exercised > 0")
        .withColumn("kept", F.expr("greatest(exercised - sold - withheld, 0)"))
    )


def find_buying_clusters(
    trades: DataFrame, window_days: int = 14, min_buyers: int = 3
) -> DataFrame:
    """Find purchase days on which a company had ``min_buyers`` or more buyers within ``window_days``.

    A day's purchases enter the sliding window on that day and expire ``window_days`` later. The
    buyer's entry expires early if their next purchase supersedes it. Running sums of these deltas
    give the distinct buyer count without collecting a set of names.
    """
    next_purchase_date = F.lead("day").over(
        Window.partitionBy(HOLDING_KEY).orderBy("day")
    )
    deltas_expr = f"""stack(3,
        day, true, 1, n, spent,
        least(day + {window_days}, next_day), false, -1, 0L, null,
        day + {window_days}, false, 0, -n, -spent) as (trade_date, has_purchase, buyers, buys, spending)"""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        filter_dated_trades(trades, PURCHASE)
        .groupBy(*HOLDING_KEY, F.col("trade_date").alias("day"))
        .agg(F.count("*").alias("n"), sum_money(F.abs("value")).alias("spent"))
        .withColumn("next_day", next_purchase_date)
        .selectExpr("symbol", deltas_expr)
        .groupBy("symbol", "trade_date")
        .agg(
            F.bool_or("has_purchase").alias("has_purchase"),
            *(F.sum(column).alias(column) for column in ("buyers", "buys", "spending")),
        )
        .select(
            "symbol",
            "trade_date",
            "has_purchase",
            F.sum("buyers").over(symbol_window).alias("n_buyers"),
            F.sum("buys").over(symbol_window).alias("n_buys"),
            F.sum("spending")
            .over(symbol_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("buy_value"),
        )
        .filter(f"has_purchase and n_buyers >= {min_buyers}")
        .drop("has_purchase")
    )


def classify_routine_trades(trades: DataFrame) -> DataFrame:
    """Classify each purchase and sale as ``routine``, ``opportunistic`` or ``unknown``.

    A trade is routine if the holding was traded in the same month of both previous years, and
    opportunistic if it was traded in both years at other times (Cohen, Malloy and Pomorski,
    "Decoding Inside Information", 2012). Each year's active months are encoded as a bitmask.
    """
    market_trades = filter_dated_trades(trades, PURCHASE, SALE).selectExpr(
        "id",
        *HOLDING_KEY,
        "year(trade_date) as year",
        "shiftleft(1, month(trade_date)) as month_bit",
    )
    holding_window = Window.partitionBy(HOLDING_KEY).orderBy("year")
    routine_months = (
        market_trades.groupBy(*HOLDING_KEY, "year")
        .agg(F.bit_or("month_bit").alias("months"))
        .select(
            *HOLDING_KEY,
            "year",
            F.max("months")
            .over(holding_window.rangeBetween(-1, -1))
            .alias("last_year"),
            F.max("months")
            .over(holding_window.rangeBetween(-2, -2))
            .alias("year_before"),
        )
        .selectExpr(*HOLDING_KEY, "year", "last_year & year_before as usual_months")
        .filter("usual_months is not null")
    )
    return join_group_aggregates(
        market_trades, routine_months, [*HOLDING_KEY, "year"], "left"
    ).selectExpr(
        "id",
        """case when usual_months is null then 'unknown'
                when (usual_months & month_bit) != 0 then 'routine'
                else 'opportunistic' end as pattern""",
    )


def build_role_history(trades: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each insider's title and roles at each company."""
    observations = (
        with_symbol(trades)
        .groupBy(*HOLDING_KEY, F.col("acceptance_datetime").alias("valid_from"))
        .agg(F.max_by(F.struct("title", *ROLE_FLAGS), "id").alias("state"))
    )
    periods = build_validity_periods(observations, HOLDING_KEY)
    return periods.select(*HOLDING_KEY, "valid_from", "valid_to", "state.*")
