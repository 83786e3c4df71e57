"""Enqueue, claim and recover filings in the ingestion backlog.

A filing is ``pending`` until a run claims it, then ``in_progress`` until it is committed.
The first half of this module is pure transformations; the jobs in the second persist the results.
"""

import logging
from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tradetrail.functions.times import timestamp_literal, utc_date
from tradetrail.layouts import CLAIM_ORDER, FIRST_DAY, KEY, SLICE, edition_of, labels_of
from tradetrail.operators.running import (
    ROWS_PER_TASK,
    choose_slice_count,
    with_running_aggregates,
)
from tradetrail.plans.lookups import lookup_ledger, looked_up
from tradetrail.schemas import BACKLOG, DEQUEUED, LEDGER, REF_COLUMNS
from tradetrail.scratch import staged
from tradetrail.store import Store, read_folders

log = logging.getLogger(__name__)

PENDING, IN_PROGRESS = "pending", "in_progress"

_CLAIM_SORT_KEY = "(unix_micros(created_at) as micros, accession_number)"


def deduplicate_refs(refs: DataFrame) -> DataFrame:
    """Keep the earliest accepted ref per filing, breaking ties by lowest CIK."""
    return (
        refs.groupBy("accession_number")
        .agg(F.expr("min((acceptance_datetime, cik)) as ref"))
        .select("ref.cik", "accession_number", "ref.acceptance_datetime")
    )


def without_filings(rows: DataFrame, *others: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against each of ``others`` on accession number."""
    for other in others:
        rows = rows.join(other, "accession_number", "left_anti")
    return rows


def as_pending(refs: DataFrame, now: datetime) -> DataFrame:
    """Convert refs to pending backlog rows."""
    pending = refs.withColumns(
        {"status": F.lit(PENDING), "created_at": timestamp_literal(now)}
    )
    return pending.select(BACKLOG.columns)


def reset_claims(backlog: DataFrame) -> DataFrame:
    return backlog.withColumn("status", F.lit(PENDING))


def oldest_pending(
    backlog: DataFrame, n: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the n oldest pending rows, ranking in slices if n is too large for one task."""
    if n < 1:
        raise ValueError(f"Cannot claim {n} filings; the least is 1")
    pending = backlog.filter(F.col("status") == PENDING)
    if n <= rows_per_task:
        return pending.orderBy(CLAIM_ORDER).limit(n)
    return (
        with_queue_positions(pending, rows_per_task)
        .filter(F.col("ahead") < n)
        .drop("ahead")
    )


def with_queue_positions(
    backlog: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add ``ahead``, each row's zero-based position in claim order within its status."""
    n_slices = choose_slice_count(backlog, ["status"], rows_per_task)
    return with_running_aggregates(
        backlog, ["status"], CLAIM_ORDER, n_slices, sums={"ahead": F.lit(1)}
    )


def mark_claimed(backlog: DataFrame, n: int) -> DataFrame:
    """Return the backlog with its n oldest pending rows set in progress and flagged ``claimed``.

    Only the last claimed row's sort key is collected. Using it as a cutoff avoids a join.
    """
    is_claimed = F.col("status") == PENDING
    cutoff = oldest_pending(backlog, n).agg(F.max(F.expr(_CLAIM_SORT_KEY))).first()[0]
    if cutoff is not None:
        is_claimed &= _is_at_or_before(cutoff)
    return backlog.withColumn("claimed", is_claimed).withColumn(
        "status", F.expr(f"if(claimed, '{IN_PROGRESS}', status)")
    )


def enqueue(refs: DataFrame, store_path: str, now: datetime) -> int:
    """Enqueue filings that are neither processed nor queued, and return the number added.

    Only new rows are written, so existing rows cannot change and a rerun commits nothing.
    ``refs`` is read more than once; cache it first if it is expensive to compute.
    """
    store = Store(refs.sparkSession, store_path)
    metrics = Observation()
    with looked_up(store, refs) as (queued, processed):
        new_refs = without_filings(
            deduplicate_refs(refs), processed.select(KEY).union(queued.select(KEY))
        )
        with staged(new_refs.observe(metrics, F.count("*").alias("n"))) as new_refs:
            if metrics.get["n"]:
                store.commit(append={BACKLOG: as_pending(new_refs, now)})
    log.info("Queued %d filings", metrics.get["n"])
    return metrics.get["n"]


def claim(spark: SparkSession, store_path: str, n: int) -> DataFrame:
    """Mark the n oldest pending filings as in progress and return their refs.

    Only the first slices of the oldest days are read, and only partitions containing the claimed
    filings are rewritten. An adopted backlog is unpartitioned, so the first claim partitions it.
    """
    store = Store(spark, store_path)
    partitions = _find_oldest_pending_partitions(store, n)
    marked = mark_claimed(store.read(BACKLOG, partitions), n)
    if partitions:
        unchanged = [
            folder for folder in store.folders(BACKLOG) if folder not in partitions
        ]
        store.publish({BACKLOG: unchanged + store.write(BACKLOG, marked)})
    return marked.filter("claimed").select(REF_COLUMNS)


def recover(spark: SparkSession, store_path: str) -> None:
    """Drop already committed filings from the backlog and reset the rest to pending."""
    store = Store(spark, store_path)
    queued = store.read(BACKLOG)
    with staged(
        without_filings(queued, lookup_ledger(queued, store.folders(LEDGER)))
    ) as remaining:
        store.commit(replace={BACKLOG: reset_claims(remaining)})


def _find_oldest_pending_partitions(store: Store, n: int) -> list[str]:
    """Return the partitions with the n oldest pending filings, plus any unpartitioned folders.

    The search starts with each commit's first slice of the oldest day. It quadruples the number of
    days and slices scanned until it finds enough rows that are older than every unscanned row.
    """
    first_days = {f: labels_of(f).get(FIRST_DAY, "") for f in store.folders(BACKLOG)}
    days, scan_limit = sorted(set(first_days.values())), 1
    if not any(days):
        return list(first_days)
    # The last three segments of a partition path are unique and never need escaping.
    path_suffix = F.regexp_extract(
        "_metadata.file_path", r"((?:/[^/]+){3})/[^/]+\z", 1
    ).alias("ending")
    while True:
        runs = _group_sorted_runs(
            [
                folder
                for folder, day in first_days.items()
                if day <= days[:scan_limit][-1]
            ]
        )
        scanned_folders = [folder for run in runs for folder in run[:scan_limit]]
        candidates = read_folders(store.spark, BACKLOG, scanned_folders).select(
            "*", path_suffix
        )
        if scan_limit < len(days):
            candidates = candidates.filter(
                utc_date("created_at") < date.fromisoformat(days[scan_limit])
            )
        if boundary_folders := [
            run[scan_limit - 1] for run in runs if len(run) > scan_limit
        ]:
            upper_bounds = read_folders(store.spark, BACKLOG, boundary_folders).groupBy(
                path_suffix
            )
            upper_bounds = upper_bounds.agg(
                F.max(F.expr(_CLAIM_SORT_KEY)).alias("place")
            )
            candidates = candidates.filter(
                _is_at_or_before(upper_bounds.agg(F.min("place")).first()[0])
            )
        oldest = oldest_pending(without_filings(candidates, store.read(DEQUEUED)), n)
        counts_by_suffix = dict(oldest.groupBy("ending").count().collect())
        if sum(counts_by_suffix.values()) == n or len(scanned_folders) == len(
            first_days
        ):
            return [
                f
                for f in scanned_folders
                if f.endswith(tuple(counts_by_suffix)) or not first_days[f]
            ]
        scan_limit *= 4


def _group_sorted_runs(partitions: list[str]) -> list[list[str]]:
    """Group partitions by commit into runs of non-overlapping partitions in claim order."""

    def sort_key(partition: str) -> tuple[str, int]:
        labels = labels_of(partition)
        return labels.get(FIRST_DAY, ""), int(labels.get(SLICE, 0))

    runs = defaultdict(list)
    for partition in sorted(partitions, key=sort_key):
        runs[edition_of(partition)].append(partition)
    return list(runs.values())


def _is_at_or_before(cutoff: Row) -> Column:
    """Build a predicate matching rows at or before ``cutoff`` in claim order."""
    fields = (F.lit(value).alias(name) for name, value in cutoff.asDict().items())
    return F.expr(_CLAIM_SORT_KEY) <= F.struct(*fields)
