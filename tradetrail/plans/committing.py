"""The single write path for committing filings to a store.

Batch ingestion, bulk loading and streaming ingestion all produce *decisions*: one row per attempt
to load a filing, with its ``accession_number``, ``acceptance_datetime``, ``outcome``, ``reasons``,
a ``committed`` flag, and the ``trades`` to store.
"""

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.filesystem import Folder
from tradetrail.functions.times import timestamp_literal
from tradetrail.operators.numbering import with_ids
from tradetrail.schemas import DEQUEUED, LEDGER, TRADES, Table
from tradetrail.session import settings
from tradetrail.sources.tables import store_paths
from tradetrail.store import Store, read_folders

log = logging.getLogger(__name__)

# Audit log of all decisions, recording why a filing was rejected or has no trades.
OUTCOMES = Table(
    "filing_outcomes",
    {
        "accession_number": "string",
        "outcome": "string",
        "reasons": "string",
        "committed": "boolean",
        "decided_at": "timestamp",
    },
)

# Small buckets distribute evenly across tasks; much smaller ones would be skewed and waste IDs.
_TRADES_PER_ID_BUCKET = 2000

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class LoadReport:
    """Run metrics: counts of filings by outcome, filings committed and trades stored."""

    outcomes: Counter = field(default_factory=Counter)
    n_committed: int = 0
    n_trades: int = 0

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(
            self.outcomes + other.outcomes,
            self.n_committed + other.n_committed,
            self.n_trades + other.n_trades,
        )


def adopt_tables(spark: SparkSession, data_dir: str, store_path: str) -> Store:
    """Initialize a store from existing backlog, ledger and trade tables without copying them."""
    store = Store(spark, store_path)
    if store.version:
        raise FileExistsError(f"{store_path} is a store already")
    paths = store_paths(spark, data_dir)
    for path in chain(*paths.values()):
        if not Folder(spark, path).exists():
            raise FileNotFoundError(path)
    store.publish(paths)
    return store


def explode_trades(decisions: DataFrame) -> DataFrame:
    """Explode decisions to one row per trade, with its position in the filing as ``pos``."""
    return decisions.selectExpr(
        "accession_number", "acceptance_datetime", "posexplode(trades) as (pos, trade)"
    ).select("accession_number", "pos", "acceptance_datetime", "trade.*")


def assign_trade_ids(
    trades: DataFrame, n_rows: int, last_id: int, now: datetime
) -> DataFrame:
    """Add ``id`` and ``created_at`` to trades. ``n_rows`` is the approximate row count."""
    numbered = with_ids(
        trades,
        ["accession_number", "pos"],
        last_id,
        n_rows // _TRADES_PER_ID_BUCKET + 1,
    )
    return numbered.withColumn("created_at", timestamp_literal(now)).select(
        TRADES.columns
    )


def get_max_trade_id(spark: SparkSession, folders: list[str]) -> int:
    """Return the maximum stored ID, or 0. IDs increase across folders, so the newest is read first.

    The value comes from Parquet footers. Only files written without statistics need a scan.
    """
    for folder in reversed(folders):
        try:
            with settings(spark, _AGGREGATE_PUSHDOWN_CONF):
                [(max_id,)] = _highest_id(spark, folder).collect()
        except (Py4JJavaError, PySparkException) as exc:
            if "No min/max found" not in str(exc):
                raise
            [(max_id,)] = _highest_id(spark, folder).collect()
        if max_id is not None:
            return max_id
    return 0


def commit_decisions(
    store: Store, decisions: DataFrame, now: datetime, marks: Mapping | None = None
) -> LoadReport:
    """Apply decisions in a single commit. They are read several times, so stage them first.

    Appends the trades, adds committed filings to the ledger, marks them as dequeued, and records
    every outcome with its reasons. Existing rows are never rewritten, and nothing is written if
    ``decisions`` is empty.
    """
    report = _build_load_report(decisions)
    committed = decisions.filter("committed").select("accession_number")
    appends = {OUTCOMES: decisions.withColumn("decided_at", timestamp_literal(now))}
    if report.n_trades:
        last_id = get_max_trade_id(store.spark, store.folders(TRADES))
        appends[TRADES] = assign_trade_ids(
            explode_trades(decisions), report.n_trades, last_id, now
        )
    if report.n_committed:
        appends[LEDGER] = committed.withColumn("processed_at", timestamp_literal(now))
        appends[DEQUEUED] = committed
    if report.outcomes:
        store.commit(appends, marks=marks)
    log.info("Committed %d filings with %d trades", report.n_committed, report.n_trades)
    return report


def count_outcomes(decisions: DataFrame) -> DataFrame:
    """Count filings, committed filings and trades per outcome."""
    return decisions.groupBy("outcome").agg(
        F.expr("count(*) as n_filings"),
        F.expr("count_if(committed) as n_committed"),
        F.expr("sum(size(trades)) as n_rows"),
    )


def _highest_id(spark: SparkSession, folder: str) -> DataFrame:
    return read_folders(spark, TRADES, [folder]).agg(F.max("id"))


def _build_load_report(decisions: DataFrame) -> LoadReport:
    reports = (
        LoadReport(Counter({row.outcome: row.n_filings}), row.n_committed, row.n_rows)
        for row in count_outcomes(decisions).collect()
    )
    return sum(reports, LoadReport())
