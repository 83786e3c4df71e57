"""Discover Form 4 filings of listed companies that are not yet in the store."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tradetrail.operators.joins import join_group_aggregates, flag_members
from tradetrail.operators.totals import ALL, sum_with_grand_total
from tradetrail.plans.backlog import as_pending
from tradetrail.schemas import BACKLOG, DIRECTORY_FILES, LEDGER, SUBMISSION_FILES, Table
from tradetrail.scratch import materialize, staged
from tradetrail.sources.directory import (
    current_directory,
    listed_companies,
    parse_directories,
    ticker_by_cik,
)
from tradetrail.sources.screening import list_problems
from tradetrail.sources.submissions import (
    INSIDER_FORM,
    filter_insider_filings,
    listed_filings,
    keep_insider_forms,
    parse_submissions,
)
from tradetrail.store import Store

log = logging.getLogger(__name__)

# The latest run's report, stored alongside the backlog.
DISCOVERY_SUMMARY = Table(
    "discovery_summary",
    {"cik": "string", "n_ciks": "bigint", "n_found": "bigint", "n_added": "bigint"},
)
INVALID_FILES = Table(
    "invalid_files", {"source": "string", "item_id": "bigint", "problem": "string"}
)


@dataclass(frozen=True)
class DiscoveryReport:
    n_companies: int
    n_found: int
    n_added: int
    n_invalid_files: int
    store_version: int


def find_filings(
    directory: DataFrame, filing_index: DataFrame, backlog: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per Form 4 of a listed company, with ``is_processed`` and ``is_queued`` flags.

    ``listings`` holds the earliest acceptance time for each company that lists the filing, in
    ascending order, so it has at most one element per directory entry.
    """
    filings = (
        join_group_aggregates(
            filter_insider_filings(filing_index),
            listed_companies(directory),
            ["cik"],
            "left_semi",
        )
        .groupBy("accession_number", "cik")
        .agg(F.min("acceptance_datetime").alias("acceptance_datetime"))
        .groupBy("accession_number")
        .agg(F.expr("sort_array(collect_list((acceptance_datetime, cik))) as listings"))
    )
    filings = flag_members(filings, ledger, "accession_number", "is_processed")
    return flag_members(filings, backlog, "accession_number", "is_queued")


def summarize_discovery(directory: DataFrame, discovered: DataFrame) -> DataFrame:
    """Count filings found and added, per company and in total.

    An added filing is attributed to the company in its first listing.
    """
    companies = listed_companies(directory).withColumn("n_ciks", F.lit(1))
    listings = discovered.selectExpr(
        "*", "posexplode(listings) as (pos, listing)"
    ).selectExpr(
        "listing.cik",
        "1 as n_found",
        "int(pos = 0 and not (is_processed or is_queued)) as n_added",
    )
    return sum_with_grand_total(
        companies.unionByName(listings, allowMissingColumns=True), "cik"
    )


def compute_coverage(directory: DataFrame, discovered: DataFrame) -> DataFrame:
    """Count each company's processed, queued and unseen Form 4 filings."""
    return (
        discovered.selectExpr("is_processed", "is_queued", "inline(listings)")
        .groupBy("cik")
        .agg(
            F.expr("count(*) as n_listed"),
            F.expr("count_if(is_processed) as n_processed"),
            F.expr("count_if(is_queued and not is_processed) as n_queued"),
            F.expr("count_if(not (is_queued or is_processed)) as n_unseen"),
            F.expr("min(if(is_processed, null, acceptance_datetime)) as oldest_open"),
        )
        .join(ticker_by_cik(directory), "cik")
        .select(
            "cik",
            "ticker",
            "n_listed",
            "n_processed",
            "n_queued",
            "n_unseen",
            "oldest_open",
        )
    )


def reconcile_sources(feed_refs: DataFrame, filing_index: DataFrame) -> DataFrame:
    """Reconcile the feed against the filing index, per filing, over the feed's time range."""
    from_feed = feed_refs.selectExpr(
        "accession_number", "acceptance_datetime as feed_time"
    )
    from_index = filing_index.filter("accession_number is not null").selectExpr(
        "accession_number",
        f"if(form = '{INSIDER_FORM}', acceptance_datetime, null) as index_time",
        "true as is_listed",
    )
    filings = materialize(
        from_feed.unionByName(from_index, allowMissingColumns=True)
        .groupBy("accession_number")
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("feed_time", "index_time", "is_listed")
            )
        )
    )
    start, end = (
        filings.select(agg_fn("feed_time")).scalar() for agg_fn in (F.min, F.max)
    )
    in_feed_range = F.col("feed_time").isNotNull() | F.col("index_time").between(
        start, end
    )
    return filings.filter(in_feed_range).selectExpr(
        "accession_number",
        "feed_time",
        "index_time",
        """case when feed_time is null then 'index_only'
                when index_time is null then if(is_listed, 'other_form', 'feed_only')
                when feed_time = index_time then 'match'
                else 'time_differs' end as finding""",
    )


def discover(
    directory_files: DataFrame,
    submission_files: DataFrame,
    store_path: str,
    now: datetime,
) -> DiscoveryReport:
    """Enqueue new Form 4 filings for all companies in the latest valid directory.

    The new backlog rows, the per-company summary and the list of invalid files are committed
    atomically. An invalid file does not affect other files, and reruns enqueue no duplicates.
    """
    store = Store(directory_files.sparkSession, store_path)
    invalid_metrics = Observation()
    with (
        staged(parse_directories(directory_files)) as directories,
        staged(keep_insider_forms(parse_submissions(submission_files))) as submissions,
        staged(current_directory(directories)) as directory,
    ):
        invalid_files = list_problems(
            directories, DIRECTORY_FILES.name, "file_id"
        ).union(list_problems(submissions, SUBMISSION_FILES.name, "file_id"))
        filing_index = listed_filings(submissions)
        filings = find_filings(
            directory, filing_index, store.read(BACKLOG), store.read(LEDGER)
        )
        with staged(filings) as discovered:
            new_refs = discovered.filter("not (is_processed or is_queued)").selectExpr(
                "accession_number", "inline(slice(listings, 1, 1))"
            )
            store.commit(
                append=(
                    {} if new_refs.isEmpty() else {BACKLOG: as_pending(new_refs, now)}
                ),
                replace={
                    DISCOVERY_SUMMARY: summarize_discovery(directory, discovered),
                    INVALID_FILES: invalid_files.observe(
                        invalid_metrics, F.count("*").alias("n")
                    ),
                },
            )
    totals = store.read(DISCOVERY_SUMMARY).filter(F.col("cik") == ALL).first()
    report = DiscoveryReport(
        totals.n_ciks,
        totals.n_found,
        totals.n_added,
        invalid_metrics.get["n"],
        store.version,
    )
    log.info("Discovery finished: %s", report)
    return report
