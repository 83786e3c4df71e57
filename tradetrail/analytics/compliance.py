"""Detect late and duplicate trade reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.analytics.codes import HOLDING_KEY, filter_dated_trades
from tradetrail.functions.times import filing_date, weekdays_between
from tradetrail.operators.joins import join_group_aggregates

DEADLINE_WEEKDAYS = 2


def with_reporting_delay(trades: DataFrame) -> DataFrame:
    """Add the local ``filed_date``, ``n_weekdays`` since the trade, and ``is_late``.

    Holidays are not excluded from the weekday count.
    """
    return (
        trades.withColumn("filed_date", filing_date("acceptance_datetime"))
        .withColumn(
            "n_weekdays", weekdays_between(F.col("trade_date"), F.col("filed_date"))
        )
        .withColumn("is_late", F.col("n_weekdays") > DEADLINE_WEEKDAYS)
    )


def find_late_trades(trades: DataFrame) -> DataFrame:
    return (
        with_reporting_delay(filter_dated_trades(trades))
        .filter("is_late")
        .select(
            "id",
            "accession_number",
            "insider_name",
            "trade_date",
            "filed_date",
            "n_weekdays",
        )
    )


def find_duplicate_reports(trades: DataFrame) -> DataFrame:
    """Return trades that duplicate one in an earlier filing, with a reference to the original.

    Only the few duplicate groups that span multiple filings are joined back.
    """
    dedup_key = [*HOLDING_KEY, "trade_date", "x", "trade_type", "qty", "price"]
    candidates = filter_dated_trades(trades).filter("qty != 0")
    originals = (
        candidates.groupBy(dedup_key)
        .agg(
            F.expr("min((acceptance_datetime, id, accession_number)) as original"),
            F.expr("min(accession_number) != max(accession_number) as spans_filings"),
        )
        .filter("spans_filings")
        .selectExpr(
            *dedup_key,
            "original.id as original_id",
            "original.accession_number as original_accession"
        )
    )
    return (
        join_group_aggregates(candidates, originals, dedup_key)
        .filter("accession_number != original_accession")
        .select("id", "accession_number", "original_id", "original_accession")
    )
