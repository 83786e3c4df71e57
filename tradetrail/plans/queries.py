"""Named queries on the backlog, ledger and trades. Queries that write execute as dry runs."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.extraction.validation import validate_payloads
from tradetrail.functions.amounts import sum_money, total
from tradetrail.functions.times import timestamp_literal
from tradetrail.operators.joins import flag_members
from tradetrail.operators.totals import sum_with_grand_total
from tradetrail.plans import (
    amendments,
    archive,
    backlog,
    committing,
    curation,
    discovery,
    fetching,
    ingestion,
    loading,
    publishing,
    request_limits,
    upkeep,
)
from tradetrail.plans.lookups import lookup_ledger
from tradetrail.plans.refresh import refresh
from tradetrail.plans.rehearsal import RUN_TIME, DryRun
from tradetrail.schemas import (
    AMENDMENTS,
    BACKLOG,
    DIRECTORY_FILES,
    DOWNLOADS,
    FEED_PAGES,
    HISTORIES,
    LEDGER,
    PAYLOADS,
    REFS,
    SUBMISSION_FILES,
    TRADES,
)
from tradetrail.scratch import materialize, materialize_with_metrics, new_scratch_path
from tradetrail.sources.directory import read_current_directory
from tradetrail.sources.feed import feed_listings, parse_pages
from tradetrail.sources.submissions import read_listed_filings
from tradetrail.sources.tables import read_for_parsing, read_table, table_paths
from tradetrail.store import Store

ARCHIVE_HOST = "https://filings.example"
CLAIM_SIZE = 20
LOAD_BOUNDARIES = (datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 7, 1, tzinfo=UTC))


def discover_filings(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the backlog after a discovery run, with new rows flagged."""
    run = DryRun(spark, data_dir)
    discovery.discover(
        read_for_parsing(spark, data_dir, DIRECTORY_FILES),
        read_for_parsing(spark, data_dir, SUBMISSION_FILES),
        run.path,
        now,
    )
    return _flag_new(run.after(BACKLOG), run.before(BACKLOG))


def discovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Form 4 filings found and added per company, with run totals."""
    return discovery.summarize_discovery(*_read_directory_and_filings(spark, data_dir))


def company_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each listed company's Form 4 history is loaded, queued or undiscovered."""
    return discovery.compute_coverage(*_read_directory_and_filings(spark, data_dir))


def feed_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings missing from the feed or submission lists, or with mismatched timestamps."""
    feed_refs = feed_listings(
        parse_pages(read_for_parsing(spark, data_dir, FEED_PAGES))
    )
    return discovery.reconcile_sources(feed_refs, read_listed_filings(spark, data_dir))


def fetch_manifest(
    spark: SparkSession, data_dir: str, host: str = ARCHIVE_HOST
) -> DataFrame:
    """Return each queued filing's URL and whether it still needs to be fetched."""
    queued = read_table(spark, data_dir, BACKLOG)
    downloads = read_table(spark, data_dir, DOWNLOADS)
    status = materialize(fetching.fetch_status(queued, downloads, host))
    fetching.write_manifest(status, new_scratch_path(spark, "manifest"))
    return status


def download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled, timed-out and failed download attempts per day."""
    return fetching.daily_download_health(read_table(spark, data_dir, DOWNLOADS))


def download_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged requests, with rate limit and backoff violations flagged."""
    logs = {
        table: read_table(spark, data_dir, table)
        for table in request_limits.REQUEST_LOG_TABLES
    }
    audited, _ = request_limits.audit_requests(
        logs, new_scratch_path(spark, "requests")
    )
    return audited


def dedupe_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate refs across collectors and CIKs, keeping one per filing."""
    return backlog.deduplicate_refs(read_table(spark, data_dir, REFS))


def unprocessed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refs whose filing is not in the ledger."""
    refs = read_table(spark, data_dir, REFS)
    return backlog.without_filings(refs, _lookup_ledger(refs, data_dir))


def processed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all refs, flagging those whose filing has been processed."""
    refs = read_table(spark, data_dir, REFS).drop("seen_at")
    return flag_members(
        refs, _lookup_ledger(refs, data_dir), "accession_number", "is_processed"
    )


def enqueue_filings(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the backlog rows added by enqueuing the refs."""
    run = DryRun(spark, data_dir)
    backlog.enqueue(read_table(spark, data_dir, REFS), run.path, now)
    return run.appended(BACKLOG)


def oldest_pending(
    spark: SparkSession, data_dir: str, n: int = CLAIM_SIZE
) -> DataFrame:
    """Return the ``n`` oldest pending filings, which would be claimed next."""
    return backlog.oldest_pending(read_table(spark, data_dir, BACKLOG), n)


def claim_batch(spark: SparkSession, data_dir: str, n: int = CLAIM_SIZE) -> DataFrame:
    """Claim the oldest pending filings and return the backlog with those rows flagged."""
    run = DryRun(spark, data_dir)
    claimed = backlog.claim(spark, run.path, n)
    return flag_members(run.after(BACKLOG), claimed, "accession_number", "claimed")


def reset_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog with all claims released."""
    return backlog.reset_claims(read_table(spark, data_dir, BACKLOG))


def dequeue_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog excluding filings already in the ledger. Claims are unchanged."""
    queued = read_table(spark, data_dir, BACKLOG)
    return backlog.without_filings(queued, _lookup_ledger(queued, data_dir))


def recover_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog after recovery, flagging the rows that were reset to pending."""
    run = DryRun(spark, data_dir)
    backlog.recover(spark, run.path)
    previously_claimed = run.before(BACKLOG).filter(F.col("status") != backlog.PENDING)
    return flag_members(
        run.after(BACKLOG), previously_claimed, "accession_number", "was_reset"
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome for each queued filing."""
    return _ingest_decisions(spark, data_dir).selectExpr(
        "accession_number", "outcome", "bigint(size(trades)) as n_rows", "committed"
    )


def processing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings that ingestion commits or leaves queued by outcome, with run totals."""
    return sum_with_grand_total(
        committing.count_outcomes(_ingest_decisions(spark, data_dir)), "outcome"
    )


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that ingestion would store, in the target schema but without ids."""
    return committing.explode_trades(_ingest_decisions(spark, data_dir))


def assign_ids(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Add ids and a load timestamp to the conformed trades, for loading into an external table."""
    trades, metrics = materialize_with_metrics(
        conform_transactions(spark, data_dir), n=F.count("*")
    )
    max_id = committing.get_max_trade_id(spark, table_paths(spark, data_dir, TRADES))
    return committing.assign_trade_ids(trades, metrics["n"], max_id, now)


def ingest_backlog(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the trades appended by an ingestion run."""
    run = DryRun(spark, data_dir)
    ingestion.ingest(read_for_parsing(spark, data_dir, DOWNLOADS), run.path, now)
    return run.appended(TRADES)


def resume_ingest(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return each filing's state after an ingestion run is stopped halfway and resumed."""
    run = DryRun(spark, data_dir)
    downloads = read_for_parsing(spark, data_dir, DOWNLOADS)
    first_batch_size = max(1, math.ceil(run.before(BACKLOG).count() / 2))
    ingestion.ingest(
        downloads, run.path, now, batch_size=first_batch_size, max_batches=1
    )
    ingestion.ingest(downloads, run.path, now)
    return upkeep.reconcile_filings(
        run.after(BACKLOG), run.after(LEDGER), run.after(TRADES)
    )


def discover_and_ingest(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the outcome of a full refresh for each filing in the backlog after discovery."""
    run = DryRun(spark, data_dir)
    sources = (DIRECTORY_FILES, SUBMISSION_FILES, DOWNLOADS)
    discovery_report, _ = refresh(
        *(read_for_parsing(spark, data_dir, t) for t in sources), run.path, now
    )
    queued = Store(spark, run.path, discovery_report.store_version).read(BACKLOG)
    return (
        _flag_new(queued, run.before(BACKLOG))
        .join(run.after(committing.OUTCOMES), "accession_number")
        .join(run.appended(TRADES), "accession_number", "left")
        .groupBy("accession_number", "cik", "is_new", "outcome")
        .agg(
            F.count("id").alias("n_rows"),
            total("qty").alias("net_qty"),
            sum_money("value").alias("net_value"),
        )
    )


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's outcome: loaded, committed empty, rejected or already processed."""
    validated = materialize(
        validate_payloads(read_for_parsing(spark, data_dir, PAYLOADS))
    )
    return loading.decide_payloads(
        validated, read_table(spark, data_dir, LEDGER)
    ).selectExpr(
        "payload_id", "accession_number", "outcome", "bigint(size(trades)) as n_rows"
    )


def reject_reprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payloads rejected without parsing as already in the ledger, with ``processed_at``."""
    payloads = read_table(spark, data_dir, PAYLOADS).select(
        "accession_number", "payload_id"
    )
    return payloads.distinct().join(
        _lookup_ledger(payloads, data_dir), "accession_number"
    )


def commit_filings(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the trades appended by a bulk load of the payloads."""
    return _bulk_load(spark, data_dir, now).appended(TRADES)


def processed_ledger(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the ledger after a bulk load of the payloads, including filings without trades."""
    return _bulk_load(spark, data_dir, now).after(LEDGER)


def requeue_empty_filings(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the filings that are requeued after being committed without trades."""
    run = DryRun(spark, data_dir)
    return upkeep.requeue_empty(
        read_for_parsing(spark, data_dir, DOWNLOADS), run.path, now
    )


def amendment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored filing each Form 4/A amends, and whether it is applied or why not."""
    decisions = amendments.decide_amendments(
        *_read_amendments_and_trades(spark, data_dir)
    )
    return decisions.select(amendments.AMENDMENT_OUTCOMES.columns)


def apply_amendments(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the stored trades, replacing each amended filing's with its latest amendment's."""
    store_path = new_scratch_path(spark, "amended")
    amendments.apply_amendments(
        *_read_amendments_and_trades(spark, data_dir), store_path, now
    )
    return Store(spark, store_path).read(amendments.AMENDED_TRADES)


def curate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amended, deduplicated trades with company and insider resolved and prices flagged."""
    store_path = new_scratch_path(spark, "curated")
    amendment_downloads, trades = _read_amendments_and_trades(spark, data_dir)
    directory_files = read_for_parsing(spark, data_dir, DIRECTORY_FILES)
    curation.curate(trades, amendment_downloads, directory_files, store_path)
    return Store(spark, store_path).read(curation.CURATED_TRADES)


def archive_filing_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived form and exhibits of every downloaded filing, with their checksums."""
    store_path = new_scratch_path(spark, "archive")
    tables = (DOWNLOADS, AMENDMENTS, HISTORIES)
    downloads = {
        table.name: read_for_parsing(spark, data_dir, table) for table in tables
    }
    archive.archive_downloads(downloads, store_path)
    return archive.read_archived_parts(Store(spark, store_path))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inconsistencies between the backlog, ledger and stored trades."""
    tables = (read_table(spark, data_dir, table) for table in (BACKLOG, LEDGER, TRADES))
    return upkeep.findings(upkeep.reconcile_filings(*tables))


def backlog_aging(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the age distribution of queued filings by status."""
    return upkeep.backlog_ages(read_table(spark, data_dir, BACKLOG), now)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics on the latency from filing acceptance to load."""
    ledger = read_table(spark, data_dir, LEDGER)
    trades = read_table(spark, data_dir, TRADES)
    return upkeep.monthly_latency(ledger, trades)


def payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every committed filing as a payload that the loader can read back."""
    run = DryRun(spark, data_dir)
    return publishing.export_payloads(
        spark, run.path, new_scratch_path(spark, "export")
    )


def publish_trade_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trades partitioned by acceptance year and return their control totals."""
    store_path = new_scratch_path(spark, "published")
    publishing.publish_by_year(read_table(spark, data_dir, TRADES), store_path)
    return publishing.control_totals(publishing.read_published(spark, store_path))


def merge_daily_totals(
    spark: SparkSession, data_dir: str, boundaries: Sequence[datetime] = LOAD_BOUNDARIES
) -> DataFrame:
    """Build daily totals per ticker incrementally, splitting loads at ``created_at`` boundaries."""
    trades = read_table(spark, data_dir, TRADES)
    store_path = new_scratch_path(spark, "totals")
    for start, end in pairwise([None, *boundaries, None]):
        load = (
            trades.filter(F.col("created_at") >= timestamp_literal(start))
            if start
            else trades
        )
        load = (
            load.filter(F.col("created_at") < timestamp_literal(end)) if end else load
        )
        publishing.merge_load(load, store_path, load_id=f"{start or ''}..{end or ''}")
    return publishing.DAILY_TOTALS.read(Store(spark, store_path))


def _lookup_ledger(df: DataFrame, data_dir: str) -> DataFrame:
    return lookup_ledger(df, table_paths(df.sparkSession, data_dir, LEDGER))


def _read_directory_and_filings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    directory = read_current_directory(spark, data_dir)
    listed_filings = read_listed_filings(spark, data_dir)
    queued = read_table(spark, data_dir, BACKLOG)
    ledger = read_table(spark, data_dir, LEDGER)
    return directory, discovery.find_filings(directory, listed_filings, queued, ledger)


def _ingest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    queued = read_table(spark, data_dir, BACKLOG)
    ledger = read_table(spark, data_dir, LEDGER)
    return ingestion.decide_filings(
        queued, read_for_parsing(spark, data_dir, DOWNLOADS), ledger
    )


def _read_amendments_and_trades(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_for_parsing(spark, data_dir, AMENDMENTS), read_table(
        spark, data_dir, TRADES
    )


def _bulk_load(spark: SparkSession, data_dir: str, now: datetime) -> DryRun:
    run = DryRun(spark, data_dir)
    loading.load_payloads(read_for_parsing(spark, data_dir, PAYLOADS), run.path, now)
    return run


def _flag_new(queued: DataFrame, queued_before: DataFrame) -> DataFrame:
    flagged = flag_members(queued, queued_before, "accession_number", "is_old")
    return flagged.selectExpr(*BACKLOG.columns, "not is_old as is_new")
