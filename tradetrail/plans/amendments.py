"""Apply amendments by replacing a filing's trades with those of its latest Form 4/A.

An amendment restates a whole filing but identifies it only by its acceptance date. The match key,
or *target*, is therefore that date plus the ticker and the insider's name key. Stored filings that
match the target and precede the amendment are its *candidates*.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.extraction.validation import validate_documents
from tradetrail.functions.text import name_key, normalized_ticker
from tradetrail.functions.times import filing_date, parse_trade_date
from tradetrail.operators.joins import join_group_aggregates, split_by_prefilter
from tradetrail.plans.backlog import without_filings
from tradetrail.plans.committing import assign_trade_ids, explode_trades
from tradetrail.schemas import TRADES, Table
from tradetrail.scratch import materialize
from tradetrail.sources.documents import select_best_attempts, parse_attempts
from tradetrail.store import Store

log = logging.getLogger(__name__)

AMENDMENT_FORM = "4/A"

AMENDED_TRADES = Table(
    "amended_trades",
    TRADES.types | {"is_amended": "boolean", "original_accession": "string"},
)
DISPLACED_TRADES = Table("displaced_trades", TRADES.types | {"displaced_by": "string"})
AMENDMENT_OUTCOMES = Table(
    "amendment_outcomes",
    {"accession_number": "string", "outcome": "string", "original_accession": "string"},
)

_DAY_KEYS = ["symbol", "filed_date"]
_TARGET_KEYS = [*_DAY_KEYS, "name_key"]


def decide_amendments(downloads: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each amendment's ``outcome``, ``original_accession``, ``trades`` and ``winner``.

    An amendment takes effect as ``replacing`` if it has one candidate, or ``added`` if it has none.
    It is ``superseded`` by a later one with the same target or candidate, which becomes the winner.
    The rest are skipped with a null winner: ``failed``, ``malformed``, ``other_form``, ``empty``,
    ``rejected``, ``undated`` or ``ambiguous`` (multiple candidates).
    """
    amendments = materialize(_validate_amendments(downloads))
    pending = amendments.filter("outcome is null")
    matched = materialize(
        join_group_aggregates(
            pending, _find_earliest_filings(amendments, trades), _TARGET_KEYS, "left"
        )
        .withColumn(
            "found", F.expr("filter(earliest, f -> f.accepted < acceptance_datetime)")
        )
        .withColumn("outcome", F.expr("if(size(found) > 1, 'ambiguous', null)"))
        .withColumn(
            "original_accession", F.expr("if(size(found) = 1, found[0].filing, null)")
        )
        .drop("earliest", "found")
    )

    eligible = resolved = matched.filter("outcome is null")
    for name, keys in {
        "of_target": _TARGET_KEYS,
        "of_original": ["original_accession"],
    }.items():
        latest = F.expr(f"max((acceptance_datetime, accession_number)) as {name}")
        latest_per_key = eligible.dropna(subset=keys).groupBy(keys).agg(latest)
        resolved = join_group_aggregates(resolved, latest_per_key, keys, "left")
    outcome = """case when winner != accession_number then 'superseded'
                      when original_accession is null then 'added'
                      else 'replacing' end"""
    return (
        resolved.withColumn(
            "winner", F.expr("greatest(of_target, of_original).accession_number")
        )
        .withColumn("outcome", F.expr(outcome))
        .unionByName(matched.filter("outcome is not null"), allowMissingColumns=True)
        .unionByName(amendments.filter("outcome is not null"), allowMissingColumns=True)
        .select(*AMENDMENT_OUTCOMES.columns, "acceptance_datetime", "trades", "winner")
    )


def build_corrected_tables(
    downloads: DataFrame, trades: DataFrame, now: datetime
) -> tuple[dict[Table, DataFrame], dict[str, int]]:
    """Return the amended trades, displaced trades and outcomes tables, plus counts per outcome.

    If an amendment was loaded as a regular filing, those trades are displaced too, to avoid
    double counting.
    """
    resolved = materialize(decide_amendments(downloads, trades))
    is_effective = "winner = accession_number"
    n_trades = F.expr(f"sum(if({is_effective}, size(trades), 0))")
    counts = resolved.groupBy("outcome").agg(F.count("*"), n_trades).collect()

    displaced = (
        resolved.filter("winner is not null")
        .selectExpr(
            "winner",
            "explode(array_compact(array(accession_number, original_accession)))",
        )
        .groupBy(F.col("col").alias("accession_number"))
        .agg(F.max("winner").alias("displaced_by"))
    )
    restated = explode_trades(resolved.filter(is_effective)).withColumn(
        "filing_datetime", F.coalesce("filing_datetime", "acceptance_datetime")
    )
    max_id = trades.agg(F.max("id")).first()[0] or 0
    new_trades = (
        assign_trade_ids(restated, sum(n_rows for _, _, n_rows in counts), max_id, now)
        .join(
            resolved.select("accession_number", "original_accession"),
            "accession_number",
        )
        .withColumn("is_amended", F.lit(True))
    )
    possible_matches, unmatched = split_by_prefilter(
        trades, displaced, "accession_number"
    )
    unchanged_trades = without_filings(possible_matches, displaced).unionByName(
        unmatched
    )
    unchanged_trades = unchanged_trades.withColumn("is_amended", F.lit(False))
    tables = {
        AMENDED_TRADES: unchanged_trades.unionByName(
            new_trades, allowMissingColumns=True
        ),
        DISPLACED_TRADES: possible_matches.join(displaced, "accession_number"),
        AMENDMENT_OUTCOMES: resolved,
    }
    return tables, {outcome: n_amendments for outcome, n_amendments, _ in counts}


def apply_amendments(
    downloads: DataFrame, trades: DataFrame, store_path: str, now: datetime
) -> dict[str, int]:
    """Overwrite the tables produced by ``build_corrected_tables``, leaving ``trades`` unchanged."""
    store = Store(trades.sparkSession, store_path)
    tables, outcome_counts = build_corrected_tables(downloads, trades, now)
    store.commit(replace=tables)
    log.info("Applied amendments: %s", outcome_counts)
    return outcome_counts


def _validate_amendments(downloads: DataFrame) -> DataFrame:
    """Parse each amendment's trades and target keys, setting ``outcome`` if it fails validation."""
    filed_date = parse_trade_date(F.col("header.original_date")).alias("filed_date")
    documents = select_best_attempts(parse_attempts(downloads)).select(
        "*", "header.form", filed_date
    )
    outcome = f"""case when state != 'parsed' then state
                       when not form <=> '{AMENDMENT_FORM}' then 'other_form'
                       when size(trades) = 0 then 'empty'
                       when reasons != '' then 'rejected'
                       when filed_date is null then 'undated' end"""
    return validate_documents(
        documents, ["acceptance_datetime", "form", "filed_date"]
    ).withColumns(
        {
            "outcome": F.expr(outcome),
            "symbol": F.expr("upper(get(trades, 0).ticker)"),
            "name_key": name_key(F.expr("get(trades, 0).insider_name")),
        }
    )


def _find_earliest_filings(amendments: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the two earliest filings per target, enough to detect zero, one or many matches."""
    filed_date = filing_date("acceptance_datetime").alias("filed_date")
    target_days = amendments.filter("outcome is null").select(_DAY_KEYS).distinct()
    filings = (
        join_group_aggregates(
            trades.select("*", normalized_ticker(), filed_date),
            target_days,
            _DAY_KEYS,
            "left_semi",
        )
        .transform(without_filings, amendments.filter(F.col("form") == AMENDMENT_FORM))
        .withColumn("name_key", name_key("insider_name"))
        .groupBy(*_TARGET_KEYS, F.col("accession_number").alias("filing"))
        .agg(F.min("acceptance_datetime").alias("accepted"))
    )
    rank = F.row_number().over(
        Window.partitionBy(_TARGET_KEYS).orderBy("accepted", "filing")
    )
    return (
        filings.withColumn("rank", rank)
        .filter("rank <= 2")
        .groupBy(_TARGET_KEYS)
        .agg(F.expr("collect_list((accepted, filing)) as earliest"))
    )
