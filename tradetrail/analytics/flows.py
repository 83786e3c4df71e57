"""Aggregate purchases and sales by company, role, insider and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.analytics.codes import (
    HOLDING_KEY,
    PURCHASE,
    SALE,
    filter_dated_trades,
    is_type,
    turnover,
    with_symbol,
)
from tradetrail.functions.amounts import MONEY_TOTAL_TYPE, sum_money, total
from tradetrail.functions.times import utc_date, utc_year
from tradetrail.operators.totals import ALL
from tradetrail.sources.directory import with_cik

UNKNOWN_COMPANY = "UNKNOWN"


def aggregate_monthly_flow(trades: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate open-market purchases and sales by company and month, merging share classes."""
    market_trades = with_cik(
        filter_dated_trades(trades, PURCHASE, SALE).drop("symbol"), directory
    )
    per_insider = market_trades.groupBy(
        F.coalesce("cik", F.lit(UNKNOWN_COMPANY)).alias("cik"),
        F.trunc("trade_date", "month").alias("month_start"),
        "insider_name",
    ).agg(
        F.count_if(is_type(PURCHASE)).alias("buys"),
        F.count_if(is_type(SALE)).alias("sells"),
        turnover(PURCHASE).alias("bought"),
        turnover(SALE).alias("sold"),
    )
    return (
        per_insider.groupBy("cik", "month_start")
        .agg(
            F.expr("sum(buys) as n_buys"),
            F.expr("sum(sells) as n_sells"),
            F.expr("count_if(buys > 0) as n_buyers"),
            F.expr("count_if(sells > 0) as n_sellers"),
            sum_money("bought").alias("buy_value"),
            sum_money("sold").alias("sell_value"),
        )
        .withColumn(
            "net_value", F.expr("buy_value - sell_value").cast(MONEY_TOTAL_TYPE)
        )
    )


def aggregate_by_role(trades: DataFrame) -> DataFrame:
    """Aggregate trades by year, role and type, with subtotals labelled ``ALL``.

    An insider can have multiple roles, so ``cube`` would double-count trades in the subtotals.
    Instead, each combination of year, roles and type (``kind``) is exploded into its cube cells.
    Trades are pre-aggregated per combination, and filings per set of combinations, so that few
    rows need to be exploded.
    """
    dimensions = F.struct(
        utc_year("acceptance_datetime").alias("year"),
        "is_officer",
        "is_dir",
        "is_10_percent_owner",
        F.coalesce("trade_type", F.lit("none")).alias("type"),
    )
    facts = trades.select(dimensions.alias("kind"), "accession_number", "qty", "value")
    trade_totals = facts.groupBy(F.array("kind").alias("kinds")).agg(
        F.expr("count(*) as n_rows"),
        F.expr("sum(qty) as qty"),
        F.expr("sum(value) as value"),
    )
    filing_counts = (
        facts.groupBy("accession_number")
        .agg(F.expr("sort_array(collect_set(kind)) as kinds"))
        .groupBy("kinds")
        .agg(F.expr("count(*) as n_filings"))
    )

    roles = f"""array_compact(array(
        '{ALL}',
        if(k.is_officer, 'officer', null),
        if(k.is_dir, 'director', null),
        if(k.is_10_percent_owner, 'ten_percent_owner', null),
        if(k.is_officer or k.is_dir or k.is_10_percent_owner, null, 'none')))"""
    cube_cells = f"""array_distinct(flatten(flatten(flatten(
        transform(kinds, k ->
          transform(array('{ALL}', string(k.year)), y ->
            transform({roles}, r ->
              transform(array('{ALL}', k.type), t ->
                struct(y as acceptance_year, r as insider_role, t as trade_type)))))))))"""
    return (
        trade_totals.unionByName(filing_counts, allowMissingColumns=True)
        .selectExpr("*", f"inline({cube_cells})")
        .groupBy("acceptance_year", "insider_role", "trade_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_filings").alias("n_filings"),
            total("qty").alias("net_qty"),
            sum_money("value").alias("net_value"),
        )
    )


def build_insider_profiles(trades: DataFrame) -> DataFrame:
    """Summarize each insider's filings, symbols, trade date range, and buy and sell totals."""
    holdings = (
        with_symbol(trades)
        .groupBy(HOLDING_KEY)
        .agg(
            F.expr("count(*) as n_rows"),
            F.expr("min(trade_date) as first_trade"),
            F.expr("max(trade_date) as last_trade"),
            turnover(PURCHASE).alias("bought"),
            turnover(SALE).alias("sold"),
        )
    )
    activity = holdings.groupBy("insider_name").agg(
        F.expr("count(*) as n_symbols"),
        F.expr("min_by(symbol, (-n_rows, symbol)) as main_symbol"),
        F.expr("min(first_trade) as first_trade"),
        F.expr("max(last_trade) as last_trade"),
        sum_money("bought").alias("buy_value"),
        sum_money("sold").alias("sell_value"),
    )
    filing_counts = trades.groupBy("insider_name").agg(
        F.count_distinct("accession_number").alias("n_filings")
    )
    return filing_counts.join(activity, "insider_name")


def get_largest_trades(trades: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` purchases and top ``n`` sales per month by absolute value.

    Spark optimizes the rank filter into a per-task top-n, so few rows are shuffled.
    """
    rank_window = Window.partitionBy("month_start", "trade_type").orderBy(
        F.abs("value").desc(), "id"
    )
    return (
        filter_dated_trades(trades, PURCHASE, SALE)
        .filter("value is not null")
        .withColumn("month_start", F.trunc("trade_date", "month"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select(
            "month_start",
            "trade_type",
            "place",
            "id",
            "ticker",
            "insider_name",
            "value",
        )
    )


def compute_buy_sell_ratio(trades: DataFrame) -> DataFrame:
    """Compute buy and sell counts per report date, with rolling 30-day totals and their ratio.

    Missing calendar days are zero-filled. The unpartitioned windows process only one row per day,
    regardless of trade volume.
    """
    date_window = Window.orderBy("report_date")
    window_30d = date_window.rowsBetween(-29, 0)
    gap_end = F.coalesce(F.lead("report_date").over(date_window) - 1, "report_date")
    return (
        trades.filter(is_type(PURCHASE, SALE))
        .groupBy(utc_date("acceptance_datetime").alias("report_date"))
        .agg(
            F.count_if(is_type(PURCHASE)).alias("buys"),
            F.count_if(is_type(SALE)).alias("sells"),
        )
        .withColumn("quiet_until", gap_end)
        .selectExpr(
            "buys",
            "sells",
            "posexplode(sequence(report_date, quiet_until)) as (gap, report_date)",
        )
        .selectExpr(
            "report_date",
            "if(gap = 0, buys, 0) as n_buys",
            "if(gap = 0, sells, 0) as n_sells",
        )
        .withColumns(
            {
                "buys_30d": F.sum("n_buys").over(window_30d),
                "sells_30d": F.sum("n_sells").over(window_30d),
            }
        )
        .withColumn("ratio", F.try_divide("buys_30d", "sells_30d"))
    )
