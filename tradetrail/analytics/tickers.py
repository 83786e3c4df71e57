"""Ticker history derived from successive snapshots of the company directory.

Both public functions take parsed snapshots (see ``sources.directory``) and scan them more than once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.text import normalized_ticker
from tradetrail.functions.times import MICROS_PER_DAY
from tradetrail.operators.joins import join_group_aggregates, join_intervals
from tradetrail.sources.directory import cik_by_symbol, directory_entries


def build_listing_periods(directories: DataFrame) -> DataFrame:
    """Build a validity period for each run of consecutive valid snapshots with a CIK-symbol pair."""
    listings = directory_entries(directories, "file_id").select(
        "file_id", "cik", normalized_ticker()
    )
    occurrence_rank = F.dense_rank().over(
        Window.partitionBy("cik", "symbol").orderBy("edition")
    )
    return (
        listings.distinct()
        .join(_number_snapshots(directories), "file_id")
        .withColumn("editions_missed", F.col("edition") - occurrence_rank)
        .groupBy("cik", "symbol", "editions_missed")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max_by("replaced_at", "edition").alias("valid_to"),
        )
        .drop("editions_missed")
    )


def lookup_ciks_as_of_acceptance(
    trades: DataFrame, directories: DataFrame, keep_columns: Sequence[str] = ("id",)
) -> DataFrame:
    """Look up each trade's CIK in the snapshot that was current when its filing was accepted.

    ``keep_columns`` lists the trade columns to include in the output.
    """
    snapshots = _number_snapshots(directories)
    intervals = snapshots.selectExpr(
        "file_id",
        "unix_micros(fetched_at) as first",
        "coalesce(unix_micros(replaced_at) - 1, unix_micros(fetched_at)) as last",
    )
    # The latest snapshot is open-ended, so clamp the lookup time of later trades to its start.
    latest_fetched_at = (
        directories.filter("problem is null").select(F.max("fetched_at")).scalar()
    )
    lookup_micros = F.unix_micros(F.least("acceptance_datetime", latest_fetched_at))
    keyed_trades = trades.select(
        *dict.fromkeys([*keep_columns, "acceptance_datetime"]), normalized_ticker()
    )
    with_snapshot = join_intervals(
        keyed_trades, lookup_micros, intervals, 7 * MICROS_PER_DAY
    )

    entries = directory_entries(directories.filter("problem is null"), "file_id")
    cik_lookup = cik_by_symbol(entries, "file_id")
    with_cik = join_group_aggregates(
        with_snapshot, cik_lookup, ["file_id", "symbol"], "left"
    )
    return with_cik.select(*keep_columns, "file_id", "cik")


def _number_snapshots(directories: DataFrame) -> DataFrame:
    """Number valid snapshots by fetch time. The unpartitioned window has one small row per snapshot."""
    snapshot_window = Window.orderBy("fetched_at")
    return (
        directories.filter("problem is null")
        .groupBy("fetched_at")
        .agg(F.max("file_id").alias("file_id"))
        .withColumns(
            {
                "edition": F.row_number().over(snapshot_window),
                "replaced_at": F.lead("fetched_at").over(snapshot_window),
            }
        )
    )
