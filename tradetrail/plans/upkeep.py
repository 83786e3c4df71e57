"""Store maintenance: health checks, repairs and compaction."""

import math
from collections import defaultdict
from datetime import datetime
from itertools import chain, groupby, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradetrail.extraction.transactions import extract_combined_trades
from tradetrail.filesystem import Folder
from tradetrail.functions.amounts import floor_div, total
from tradetrail.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    timestamp_literal,
    utc_month,
)
from tradetrail.layouts import (
    BUCKETS,
    FIRST_DAY,
    YEAR,
    edition_of,
    labels_of,
    write_bucketed,
)
from tradetrail.operators.joins import flag_members, prefilter
from tradetrail.operators.quantiles import percentile_to_rank, values_at_ranks
from tradetrail.plans.backlog import PENDING, as_pending, without_filings
from tradetrail.plans.committing import OUTCOMES
from tradetrail.schemas import BACKLOG, DEQUEUED, LEDGER, STORE_TABLES, TRADES, Table
from tradetrail.scratch import materialize
from tradetrail.sources.documents import parsed_documents
from tradetrail.store import Store, read_folders

SECONDS_PER_DAY = MICROS_PER_DAY // MICROS_PER_SECOND
COMMITS_PER_COMPACTION = 64
BYTES_PER_BUCKET = 128 * 2**20


def reconcile_filings(
    backlog: DataFrame, ledger: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return one row per filing in the backlog, ledger or trades, with its state in each table."""
    return (
        trades.selectExpr("accession_number", "1 as n_rows", "qty as net_qty")
        .unionByName(ledger, allowMissingColumns=True)
        .unionByName(
            backlog.select("accession_number", "status"), allowMissingColumns=True
        )
        .groupBy("accession_number")
        .agg(
            total("n_rows").alias("n_rows"),
            total("net_qty").alias("net_qty"),
            F.max("processed_at").alias("processed_at"),
            F.max("status").alias("status"),
        )
    )


def findings(filing_states: DataFrame) -> DataFrame:
    """Return reconciliation issues, one row per filing and finding."""
    finding_expr = f"""explode(array(
        if(status is not null and processed_at is not null, 'queued_and_processed', null),
        if(status != '{PENDING}', 'left_claimed', null),
        if(n_rows > 0 and processed_at is null, 'trades_without_ledger', null),
        if(n_rows = 0 and processed_at is not null, 'ledger_without_trades', null))) as finding"""
    return filing_states.selectExpr("accession_number", finding_expr, "n_rows").filter(
        "finding is not null"
    )


def backlog_ages(backlog: DataFrame, now: datetime) -> DataFrame:
    """Count queued filings by status and age in whole weeks."""
    age_micros = F.unix_micros(timestamp_literal(now)) - F.unix_micros("created_at")
    age_weeks = floor_div(age_micros, 7 * MICROS_PER_DAY).cast("int").alias("age_weeks")
    cumulative_window = Window.partitionBy("status").orderBy(F.desc("age_weeks"))
    return (
        backlog.groupBy("status", age_weeks)
        .agg(
            F.count("*").alias("n_filings"),
            F.count_distinct("cik").alias("n_ciks"),
            F.min("acceptance_datetime").alias("oldest_acceptance"),
        )
        .withColumn("n_this_old", F.sum("n_filings").over(cumulative_window))
    )


def monthly_latency(ledger: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum load latency per acceptance month."""
    latency_micros = F.expr("unix_micros(processed_at) - unix_micros(accepted)")
    latencies = materialize(
        trades.groupBy("accession_number")
        .agg(F.min("acceptance_datetime").alias("accepted"))
        .join(ledger, "accession_number")
        .select(
            utc_month("accepted").alias("month_start"),
            floor_div(latency_micros, MICROS_PER_SECOND).alias("seconds"),
        )
    )
    ranks = {
        "median_seconds": percentile_to_rank(50),
        "p95_seconds": percentile_to_rank(95),
    }
    return (
        latencies.groupBy("month_start")
        .agg(
            F.count("*").alias("n_filings"),
            F.expr(f"count_if(seconds > {SECONDS_PER_DAY}) as n_over_day"),
            F.max("seconds").alias("max_seconds"),
        )
        .join(
            values_at_ranks(latencies, ["month_start"], F.col("seconds"), ranks),
            "month_start",
        )
        .select("month_start", "n_filings", "n_over_day", *ranks, "max_seconds")
    )


def requeue_empty(downloads: DataFrame, store_path: str, now: datetime) -> DataFrame:
    """Requeue and return filings that were committed empty but whose documents contain trades.

    They are moved from the ledger to the backlog in a single commit.
    """
    store = Store(downloads.sparkSession, store_path)
    backlog = store.read(BACKLOG)
    ledger = store.read(LEDGER)
    filings_with_trades = store.read(TRADES).select("accession_number").distinct()
    empty_filings = materialize(without_filings(ledger, filings_with_trades))
    documents = parsed_documents(
        downloads.transform(prefilter(empty_filings, "accession_number"))
    )
    recoverable = (
        extract_combined_trades(documents, keep=["cik", "filing_datetime"])
        .groupBy("accession_number", "cik", "filing_datetime")
        .agg(F.count("*").alias("n_rows"))
        .join(empty_filings, "accession_number")
        .withColumn(
            "acceptance_datetime", F.coalesce("filing_datetime", "processed_at")
        )
    )
    requeued = materialize(
        flag_members(recoverable, backlog, "accession_number", "was_queued")
    )

    updated_backlog = flag_members(
        backlog, requeued, "accession_number", "is_moved"
    ).withColumn("status", F.expr(f"if(is_moved, '{PENDING}', status)"))
    new_entries = as_pending(requeued.filter("not was_queued"), now)
    store.commit(
        replace={
            BACKLOG: updated_backlog.drop("is_moved").unionByName(new_entries),
            LEDGER: without_filings(ledger, requeued),
        }
    )
    return requeued.select(
        "accession_number", "cik", "processed_at", "n_rows", "was_queued"
    )


def migrate_layouts(spark: SparkSession, store_path: str) -> None:
    """Copy an externally written backlog and ledger into the store's layouts. Idempotent."""
    store = Store(spark, store_path)
    tables_to_migrate = [
        table for table in (BACKLOG, LEDGER) if not _has_layout(store, table)
    ]
    if tables_to_migrate:
        store.commit(replace={table: store.read(table) for table in tables_to_migrate})


def compact(spark: SparkSession, store_path: str, threshold_bytes: int = 2**30) -> None:
    """Compact the small folders that recent commits appended to the tables.

    For each table, or year or day partition, only the trailing run of small commits is rewritten,
    so the cost does not grow with the store and trade ids keep increasing across folders. The
    backlog is fully rewritten once more than 10% of its rows are dequeued, and the ledger is
    rebucketed once more than 10% of its bytes are unbucketed.
    """
    store = Store(spark, store_path)
    compacted = {}

    n_backlog_rows = read_folders(spark, BACKLOG, store.folders(BACKLOG)).count()
    if 10 * store.read(DEQUEUED).count() > n_backlog_rows or not _has_layout(
        store, BACKLOG
    ):
        compacted |= {BACKLOG: store.write(BACKLOG, store.read(BACKLOG)), DEQUEUED: []}

    ledger_bytes = _size(spark, store.folders(LEDGER))
    if 10 * _size(spark, _find_unbucketed_folders(store, LEDGER)) > ledger_bytes:
        n_buckets = max(2, math.ceil(ledger_bytes / BYTES_PER_BUCKET))
        compacted[LEDGER] = write_bucketed(
            store.read(LEDGER), store.new_folder(LEDGER), n_buckets
        )

    for table in {*STORE_TABLES, DEQUEUED, OUTCOMES} - compacted.keys():
        if candidates := _find_compaction_candidates(store, table, threshold_bytes):
            retained_folders = [
                folder for folder in store.folders(table) if folder not in candidates
            ]
            compacted[table] = retained_folders + store.write(
                table, store.read(table, candidates).hint("rebalance")
            )
    if compacted:
        store.publish(compacted)


def compact_when_due(previous_store: Store) -> None:
    """Compact after every ``COMMITS_PER_COMPACTION`` commits, for continuously running jobs."""
    version = Store(previous_store.spark, previous_store.path).version
    if (
        version // COMMITS_PER_COMPACTION
        > previous_store.version // COMMITS_PER_COMPACTION
    ):
        compact(previous_store.spark, previous_store.path)


def _find_compaction_candidates(
    store: Store, table: Table, threshold_bytes: int
) -> list[str]:
    """Return the folders of each partition's trailing small commits, if it has at least two."""
    folders_by_partition = defaultdict(list)
    for folder in _find_unbucketed_folders(store, table):
        folders_by_partition[
            labels_of(folder).get(YEAR), labels_of(folder).get(FIRST_DAY)
        ].append(folder)
    candidates = []
    for folders in folders_by_partition.values():
        commits = [
            list(commit_folders)
            for _, commit_folders in groupby(reversed(folders), edition_of)
        ]
        if len(commits) > 1:
            small_commits = list(
                takewhile(
                    lambda commit: _size(store.spark, commit) < threshold_bytes, commits
                )
            )
            candidates += chain(*small_commits) if len(small_commits) > 1 else []
    return candidates


def _has_layout(store: Store, table: Table) -> bool:
    return all(map(labels_of, store.folders(table)))


def _find_unbucketed_folders(store: Store, table: Table) -> list[str]:
    return [
        folder for folder in store.folders(table) if BUCKETS not in labels_of(folder)
    ]


def _size(spark: SparkSession, folders: list[str]) -> int:
    return sum(Folder(spark, folder).size() for folder in folders)
