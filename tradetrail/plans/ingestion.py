"""Ingest trades from the documents of queued filings, loading each filing at most once."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.extraction.validation import validate_documents
from tradetrail.operators.joins import flag_members, prefilter
from tradetrail.plans.backlog import IN_PROGRESS, with_queue_positions
from tradetrail.plans.committing import LoadReport, commit_decisions
from tradetrail.schemas import BACKLOG, LEDGER
from tradetrail.scratch import staged
from tradetrail.session import settings
from tradetrail.sources.documents import select_best_attempts, parse_attempts
from tradetrail.store import Store

# Queued documents are clustered in the input, so one split per core would skew the parsing load.
_SPLITS_PER_CORE = 8


def decide_filings(
    refs: DataFrame, downloads: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add a decision (see ``plans.committing``) to each ref. Refs must be unique per filing."""
    key_filter = prefilter(refs, "accession_number")
    validated = validate_documents(
        select_best_attempts(parse_attempts(key_filter(downloads)))
    )
    return decide_validated_filings(refs, validated, key_filter(ledger))


def decide_validated_filings(
    refs: DataFrame, validated: DataFrame, ledger: DataFrame, how: str = "left"
) -> DataFrame:
    """Join refs to validated filings and add decisions. ``how='inner'`` drops unmatched refs.

    ``loaded``, ``empty`` and ``failed`` filings are committed. ``failed`` means every download
    failed; ``plans.upkeep.requeue_empty`` requeues those once a document has landed. Filings
    that are ``missing``, ``malformed``, ``rejected`` or ``already_processed`` stay queued.
    """
    outcome_sql = """case when is_processed then 'already_processed'
                      when state is null then 'missing'
                      when state != 'parsed' then state
                      when size(trades) = 0 then 'empty'
                      when reasons != '' then 'rejected'
                      else 'loaded' end"""
    timestamped_trades = F.transform(
        F.expr("if(outcome = 'loaded', trades, array())"),
        lambda trade: trade.withField(
            "filing_datetime",
            F.coalesce(trade["filing_datetime"], "acceptance_datetime"),
        ),
    )
    joined = refs.join(validated, "accession_number", how)
    return (
        flag_members(joined, ledger, "accession_number", "is_processed")
        .withColumn("outcome", F.expr(outcome_sql))
        .select(
            *refs.columns,
            "outcome",
            F.expr("if(outcome = 'rejected', reasons, '') as reasons"),
            F.expr("outcome in ('loaded', 'empty', 'failed') as committed"),
            timestamped_trades.alias("trades"),
        )
    )


def ingest(
    downloads: DataFrame,
    store_path: str,
    now: datetime,
    batch_size: int | None = None,
    max_batches: int | None = None,
) -> LoadReport:
    """Claim and commit the entire backlog, oldest first, including rows claimed by earlier runs.

    Downloads are scanned and parsed once. By default all filings are committed together; with a
    ``batch_size`` they become visible batch by batch, and an interruption loses only the current
    batch. After a crash or on reaching ``max_batches``, the rest stay claimed for the next run.
    Documents of filings beyond ``max_batches`` are not parsed.
    """
    if batch_size is not None and batch_size < 1:
        raise ValueError(
            f"Cannot commit {batch_size} filings at a time; the least is 1"
        )
    store = Store(downloads.sparkSession, store_path)
    store.commit(
        replace={BACKLOG: store.read(BACKLOG).withColumn("status", F.lit(IN_PROGRESS))}
    )
    claimed = store.read(BACKLOG)
    ref_columns = ["accession_number", "acceptance_datetime"]
    if batch_size is None:
        with _staged_decisions(
            store, claimed.select(ref_columns), downloads
        ) as decisions:
            return commit_decisions(store, decisions, now)

    batch_ids = range(math.ceil(claimed.count() / batch_size))[:max_batches]
    batched = with_queue_positions(claimed).selectExpr(
        *ref_columns, f"ahead div {batch_size} as batch"
    )
    report = LoadReport()
    with (
        staged(batched.filter(F.col("batch") < len(batch_ids))) as refs,
        _staged_decisions(store, refs, downloads, "batch") as decisions,
    ):
        for batch_id in batch_ids:
            report += commit_decisions(
                store, decisions.filter(F.col("batch") == batch_id), now
            )
    return report


@contextmanager
def _staged_decisions(
    store: Store, refs: DataFrame, downloads: DataFrame, *partition_by: str
) -> Iterator[DataFrame]:
    decisions = decide_filings(refs, downloads, store.read(LEDGER))
    if partition_by:
        decisions = decisions.hint("rebalance", *partition_by)
    n_splits = _SPLITS_PER_CORE * store.spark.sparkContext.defaultParallelism
    with ExitStack() as stack:
        with settings(store.spark, {"spark.sql.files.minPartitionNum": str(n_splits)}):
            staged_decisions = stack.enter_context(staged(decisions, *partition_by))
        yield staged_decisions
