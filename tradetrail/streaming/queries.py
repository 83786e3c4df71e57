"""Named queries that backfill a stream from a folder of tables and return the stored results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradetrail.plans.rehearsal import RUN_TIME, DryRun
from tradetrail.schemas import (
    BACKLOG,
    DIRECTORY_FILES,
    DOWNLOADS,
    FEED_PAGES,
    REFS,
    TRADES,
)
from tradetrail.scratch import new_scratch_path
from tradetrail.sources.tables import read_for_parsing
from tradetrail.store import Store
from tradetrail.streaming import filings, monitors
from tradetrail.streaming.inputs import backfill


def stream_discovery(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Stream feed pages and return the rows appended to the backlog."""
    run = DryRun(spark, data_dir)
    backfill(
        spark,
        data_dir,
        [FEED_PAGES],
        lambda df: filings.queue_from_feed(df, run.path, now),
    )
    return run.appended(BACKLOG)


def stream_ingest(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Stream downloads of queued filings and return the appended trades."""
    run = DryRun(spark, data_dir)
    backfill(
        spark,
        data_dir,
        [DOWNLOADS],
        lambda df: filings.ingest_downloads(df, run.path, now),
    )
    return run.appended(TRADES)


def stream_hourly_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ref and distinct filing counts from a stream with duplicate and late refs."""
    store_path = new_scratch_path(spark, "hourly")
    backfill(spark, data_dir, [REFS], lambda df: monitors.count_hourly(df, store_path))
    return monitors.HOURLY_FILINGS.read(Store(spark, store_path))


def stream_download_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each queued filing was downloaded within a day, using a stream-stream join."""
    store_path = new_scratch_path(spark, "matches")
    tables = [BACKLOG, DOWNLOADS]
    backfill(
        spark, data_dir, tables, lambda *dfs: monitors.match_downloads(*dfs, store_path)
    )
    return monitors.DOWNLOAD_MATCHES.read(Store(spark, store_path))


def stream_insider_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades and return each insider's net shares and latest title per company."""
    store_path = new_scratch_path(spark, "positions")
    backfill(
        spark, data_dir, [TRADES], lambda df: monitors.track_positions(df, store_path)
    )
    return monitors.POSITIONS.read(Store(spark, store_path))


def stream_buying_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for purchases by three or more insiders of one company in a two-week window."""
    store_path = new_scratch_path(spark, "alerts")
    files = read_for_parsing(spark, data_dir, DIRECTORY_FILES)
    backfill(
        spark,
        data_dir,
        [TRADES],
        lambda df: monitors.watch_buying(df, files, store_path),
    )
    return monitors.buying_alerts(Store(spark, store_path))
