"""Curate trades for analysis: apply amendments, resolve entities, deduplicate and flag outliers.

Querying the stored trades directly would return outdated values for amended trades, double-count
re-reported trades, and treat each spelling of an insider's name as a different person.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.analytics.codes import with_symbol
from tradetrail.analytics.names import group_similar_names
from tradetrail.analytics.prices import outlying_prices
from tradetrail.analytics.tickers import lookup_ciks_as_of_acceptance
from tradetrail.operators.joins import join_group_aggregates, flag_members, prefilter
from tradetrail.plans.amendments import (
    AMENDED_TRADES,
    DISPLACED_TRADES,
    build_corrected_tables,
)
from tradetrail.schemas import ROLE_FLAGS, Table
from tradetrail.scratch import materialize, materialize_with_metrics
from tradetrail.sources.directory import parse_directories
from tradetrail.store import Store

log = logging.getLogger(__name__)


def _amended_column_types(*columns: str) -> dict[str, str]:
    return {column: AMENDED_TRADES.types[column] for column in columns}


_IDENTIFIED_SCHEMA = {
    "stored_id": "bigint",
    **_amended_column_types("accession_number", "acceptance_datetime"),
    **dict.fromkeys(["cik", "symbol", "main_name"], "string"),
    **_amended_column_types(
        "insider_name", "title", *ROLE_FLAGS, "trade_date", "x", "trade_type"
    ),
    **_amended_column_types(
        "price", "qty", "value", "is_amended", "original_accession"
    ),
}
CURATED_TRADES = Table("curated_trades", _IDENTIFIED_SCHEMA | {"is_outlier": "boolean"})
DROPPED_DUPLICATES = Table(
    "dropped_repeats", _IDENTIFIED_SCHEMA | {"repeats": "string"}
)

_DEDUP_KEYS = ["symbol", "main_name", "trade_date", "x", "trade_type", "qty", "price"]


@dataclass(frozen=True)
class CurationReport:
    """Counts of trades read, displaced or added by amendments, deduplicated, and published."""

    n_read: int
    n_displaced: int
    n_added: int
    n_repeats: int
    n_published: int

    def adds_up(self) -> bool:
        return (
            self.n_read - self.n_displaced + self.n_added - self.n_repeats
            == self.n_published
        )


def resolve_entities(trades: DataFrame, directories: DataFrame) -> DataFrame:
    """Add ``symbol``, its point-in-time ``cik`` and the insider's canonical ``main_name``."""
    names = group_similar_names(trades).select("symbol", "insider_name", "main_name")
    variants = materialize(names.filter("main_name != insider_name"))
    with_cik = lookup_ciks_as_of_acceptance(trades, directories, trades.columns).drop(
        "file_id"
    )
    joined = join_group_aggregates(
        with_symbol(with_cik), variants, ["symbol", "insider_name"], "left"
    )
    return joined.withColumn("main_name", F.coalesce("main_name", "insider_name"))


def flag_duplicates(trades: DataFrame) -> DataFrame:
    """Add ``repeats``: the filing that first reported the trade, or null if that is its own filing.

    Trades without a date or quantity cannot be matched reliably and are never flagged. For the
    rest, only a hash is shuffled to find candidate duplicates, which are then compared in full.
    """
    eligible = trades.filter("trade_date is not null and qty != 0").select(
        "id",
        "acceptance_datetime",
        "accession_number",
        *_DEDUP_KEYS,
        F.xxhash64(*_DEDUP_KEYS).alias("hash"),
    )
    duplicate_hashes = eligible.groupBy("hash").count().filter("count > 1")
    candidates = materialize(prefilter(duplicate_hashes, "hash")(eligible).drop("hash"))
    first_filing = F.expr(
        "min((acceptance_datetime, accession_number)).accession_number as repeats"
    )
    duplicates = (
        join_group_aggregates(
            candidates, candidates.groupBy(_DEDUP_KEYS).agg(first_filing), _DEDUP_KEYS
        )
        .select("id", F.nullif("repeats", "accession_number").alias("repeats"))
        .filter("repeats is not null")
    )
    return trades.join(materialize(duplicates), "id", "left")


def curate(
    trades: DataFrame,
    amendments: DataFrame,
    directory_files: DataFrame,
    store_path: str,
) -> CurationReport:
    """Rebuild and atomically replace ``CURATED_TRADES`` and ``DROPPED_DUPLICATES``.

    Each count in the report is computed independently, the last two from the written files. The
    tables are published only if the counts reconcile, with the report saved in the commit's marks.

    Name variants, duplicates and outliers are rare. Each set is materialized before it is joined,
    so Spark has accurate size statistics and can avoid shuffling all trades.
    """
    store = Store(trades.sparkSession, store_path)
    corrected, _ = build_corrected_tables(amendments, trades, datetime.now(UTC))
    directories = materialize(parse_directories(directory_files))
    required_columns = [
        column for column in _IDENTIFIED_SCHEMA if column != "stored_id"
    ]
    resolved, metrics = materialize_with_metrics(
        resolve_entities(corrected[AMENDED_TRADES], directories).select(
            "id", "ticker", *required_columns
        ),
        n_rows=F.count("*"),
        n_added=F.count_if("is_amended"),
    )
    if resolved.agg(F.count_distinct("id")).first()[0] != metrics["n_rows"]:
        raise ValueError(
            "Trades would be lost or repeated, as their ids repeat or are missing"
        )
    flagged = flag_duplicates(resolved).withColumn(
        "stored_id", F.expr("if(is_amended, null, id)")
    )
    deduplicated = flagged.filter("repeats is null")
    outliers = materialize(outlying_prices(deduplicated.drop("symbol")).select("id"))

    tables = {
        DROPPED_DUPLICATES: flagged.filter("repeats is not null"),
        CURATED_TRADES: flag_members(deduplicated, outliers, "id", "is_outlier"),
    }
    folders_by_table = {table: store.write(table, df) for table, df in tables.items()}
    row_counts = (
        store.read(table, folders).count()
        for table, folders in folders_by_table.items()
    )
    n_displaced = corrected[DISPLACED_TRADES].count()
    report = CurationReport(
        trades.count(), n_displaced, metrics["n_added"], *row_counts
    )
    if not report.adds_up():
        raise ValueError(f"Trades were lost or repeated: {report}")
    store.publish(folders_by_table, {CURATED_TRADES.name: asdict(report)})
    log.info("Curated the trades: %s", report)
    return report
