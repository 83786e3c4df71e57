"""Form 4 transaction codes and the filters and expressions shared by the analytics modules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.amounts import sum_money
from tradetrail.functions.text import normalized_ticker

PURCHASE = "P"
SALE = "S"
AWARD = "A"
EXERCISE = "M"
TAX_WITHHOLDING = "F"
GIFT = "G"

# Stored trades have no owner or company ID, so this composite key identifies a holding.
HOLDING_KEY = ["insider_name", "symbol"]


def is_type(*codes: str) -> Column:
    return F.col("trade_type").isin(*codes)


def with_symbol(trades: DataFrame) -> DataFrame:
    return trades.select("*", normalized_ticker())


def filter_dated_trades(trades: DataFrame, *codes: str) -> DataFrame:
    """Keep trades with a non-null trade date, optionally filter by type, and add ``symbol``."""
    filtered = trades.filter(is_type(*codes)) if codes else trades
    return with_symbol(filtered.filter("trade_date is not null"))


def turnover(code: str) -> Column:
    """Sum the absolute value of trades of the given type."""
    return sum_money(F.when(is_type(code), F.abs("value")))
