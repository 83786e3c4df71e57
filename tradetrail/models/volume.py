"""Forecast each symbol's monthly filing count."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.text import normalized_ticker
from tradetrail.functions.times import timestamp_literal, utc_month

# Exponential decay factor: the weight of a year relative to the following year.
_DECAY = 0.8
# Prior strength of the symbol's overall level, in years of history for a calendar month.
_LEVEL_WEIGHT = 1.0
# Minimum months of history assumed when estimating the level of a new symbol.
_MIN_MONTHS = 6


def forecast_year(trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the actual and forecast volume for twelve months, starting with the cutoff month.

    Companies grant shares and open trading windows at the same time every year, but a single month
    is noisy. The forecast is therefore the symbol's exponentially weighted mean for that calendar
    month, shrunk towards its mean over all months. Training uses only months before the cutoff's.
    """
    start = utc_month(timestamp_literal(cutoff))
    offset = (
        F.months_between(utc_month("acceptance_datetime"), start)
        .cast("int")
        .alias("ahead")
    )
    monthly_counts = (
        trades.groupBy(normalized_ticker(), offset)
        .agg(F.count_distinct("accession_number").alias("n"))
        .filter("ahead < 12")
    )
    # The array has one element per month with filings, so its size is bounded by the date range.
    symbol_series = (
        monthly_counts.groupBy("symbol")
        .agg(
            F.expr("min(ahead) as first"),
            F.expr("sort_array(collect_list((ahead, n))) as months"),
        )
        .filter("first < 0")
    )
    seasonal_history = "filter(months, m -> m.ahead < 0 and pmod(m.ahead, 12) = step)"
    weight = f"pow({_DECAY}, (step - m.ahead) div 12 - 1)"
    forecast_steps = symbol_series.selectExpr(
        "*", "explode(sequence(0, 11)) as step"
    ).selectExpr(
        "symbol",
        "step",
        "nvl(map_from_entries(months)[step], 0) as n_filings",
        "nvl(map_from_entries(months)[step - 12], 0) as year_before",
        f"aggregate({seasonal_history}, 0d, (sum, m) -> sum + m.n * {weight}) as seen",
        f"(1 - pow({_DECAY}, (step - first) div 12)) / (1 - {_DECAY}) as years",
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    level = F.sum("seen").over(window) / F.greatest(
        F.sum("years").over(window), F.lit(_MIN_MONTHS)
    )
    forecast = (F.col("seen") + _LEVEL_WEIGHT * level) / (
        F.col("years") + _LEVEL_WEIGHT
    )
    return forecast_steps.select(
        "symbol",
        F.add_months(start, "step").alias("month_start"),
        "n_filings",
        forecast.alias("forecast"),
        "year_before",
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compute the sum of squared errors and its ratio to that of a seasonal naive baseline."""
    return forecasts.selectExpr(
        "sum(pow(forecast - n_filings, 2)) as squared_error",
        "sum(pow(year_before - n_filings, 2)) as squared_error_of_repeating",
    ).selectExpr(
        "*", "try_divide(squared_error, squared_error_of_repeating) as error_ratio"
    )
