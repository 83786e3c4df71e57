"""Tables derived from the stored trades for downstream consumers."""

import posixpath
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.filesystem import Folder
from tradetrail.functions.amounts import MONEY_TOTAL_TYPE, sum_money, total
from tradetrail.functions.text import normalized_ticker
from tradetrail.functions.times import timestamp_literal, utc_year
from tradetrail.schemas import LEDGER, TRADES, Table
from tradetrail.scratch import save
from tradetrail.sources.payloads import serialize_payloads
from tradetrail.store import KeyedTable, Store

YEAR_COLUMN = "acceptance_year"
TRADES_BY_YEAR = Table("trades_by_year", TRADES.types)

DAILY_TOTALS = KeyedTable(
    "daily_totals",
    key={"symbol": "string", "trade_date": "date"},
    values={
        "n_rows": "bigint",
        "shares_acquired": "bigint",
        "shares_disposed": "bigint",
        "net_value": MONEY_TOTAL_TYPE,
        "last_created_at": "timestamp",
    },
)


def publish_by_year(
    trades: DataFrame, store_path: str, years: Collection[int] | None = None
) -> None:
    """Publish trades partitioned by UTC acceptance year, replacing the published data.

    If ``years`` is given, only those partitions are replaced. Rebalancing spreads large partitions
    across tasks and avoids writing many small files for small ones.
    """
    store = Store(trades.sparkSession, store_path)
    df = trades.select(
        *TRADES.columns, utc_year("acceptance_datetime").alias(YEAR_COLUMN)
    )
    retained_paths = []
    if years is not None:
        df = df.filter(is_accepted_in_years(years))
        retained_paths = [
            path
            for path in store.folders(TRADES_BY_YEAR)
            if _parse_partition_year(path) not in years
        ]
    output_dir = store.new_folder(TRADES_BY_YEAR)
    df.hint("rebalance", YEAR_COLUMN).write.partitionBy(YEAR_COLUMN).parquet(output_dir)
    new_paths = [
        f"{output_dir}/{name}"
        for name in Folder(store.spark, output_dir).names(f"{YEAR_COLUMN}=*")
    ]
    store.publish(
        {TRADES_BY_YEAR: sorted(retained_paths + new_paths, key=_parse_partition_year)}
    )


def is_accepted_in_years(years: Collection[int]) -> Column:
    """Build an acceptance year filter from timestamp ranges, allowing Parquet predicate pushdown."""
    accepted_at = F.col("acceptance_datetime")
    predicate = F.lit(False)
    for year in years:
        start, end = (
            bound.replace(year=year, tzinfo=UTC)
            for bound in (datetime.min, datetime.max)
        )
        predicate |= accepted_at.between(
            timestamp_literal(start), timestamp_literal(end)
        )
    return predicate


def read_published(
    spark: SparkSession, store_path: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read the published trades, pruning partitions to ``years`` (if given) before listing files."""
    store = Store(spark, store_path)
    folders = store.folders(TRADES_BY_YEAR)
    selected_paths = [
        path
        for path in folders
        if years is None or _parse_partition_year(path) in years
    ]
    return store.read(TRADES_BY_YEAR, selected_paths)


def _parse_partition_year(folder: str) -> int:
    return int(posixpath.basename(folder).removeprefix(f"{YEAR_COLUMN}="))


def control_totals(trades: DataFrame) -> DataFrame:
    """Compute yearly control totals for verifying that a copy of the trades is complete."""
    return trades.groupBy(utc_year("acceptance_datetime").alias(YEAR_COLUMN)).agg(
        F.count_distinct("accession_number").alias("n_filings"),
        F.count("*").alias("n_rows"),
        total("qty").alias("net_qty"),
        sum_money("value").alias("net_value"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def merge_load(trades: DataFrame, store_path: str, load_id: str) -> bool:
    """Merge one load of trades into the daily totals. Return False if it was already merged.

    Only the affected days are upserted. The load id is recorded in the same commit, which makes
    replays idempotent.
    """
    store = Store(trades.sparkSession, store_path)
    merged_load_ids = store.marks.get(DAILY_TOTALS.name, [])
    if load_id in merged_load_ids:
        return False
    load_totals = _sum_daily_totals(
        trades.filter("trade_date is not null").select(
            normalized_ticker(),
            "trade_date",
            F.expr("1 as n_rows"),
            F.expr("greatest(qty, 0) as shares_acquired"),
            F.expr("greatest(-qty, 0) as shares_disposed"),
            F.expr("value as net_value"),
            F.expr("created_at as last_created_at"),
        )
    )
    join_keys = list(DAILY_TOTALS.key)
    existing_totals = DAILY_TOTALS.read(
        store, narrow=lambda df: df.join(load_totals, join_keys, "left_semi")
    )
    updated_totals = _sum_daily_totals(load_totals.unionByName(existing_totals))
    DAILY_TOTALS.upsert(
        store, updated_totals, marks={DAILY_TOTALS.name: [*merged_load_ids, load_id]}
    )
    return True


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*DAILY_TOTALS.key).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "shares_acquired", "shares_disposed")
        ),
        sum_money("net_value").alias("net_value"),
        F.max("last_created_at").alias("last_created_at"),
    )


def export_payloads(spark: SparkSession, store_path: str, folder: str) -> DataFrame:
    """Export all committed filings to a new folder as loader payloads and return the payloads."""
    store = Store(spark, store_path)
    return save(serialize_payloads(store.read(LEDGER), store.read(TRADES)), folder)
