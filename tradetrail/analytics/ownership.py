"""Insider holdings over time, derived from filing lines (see ``extraction.holdings``).

An *account* is one owner's holding of one security of one company, on the same terms and in the
same form of ownership. Its reported balance should change only by its reported transactions, so an
unexplained change indicates a filing that was never discovered.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.times import filing_date, utc_date
from tradetrail.operators.running import (
    ROWS_PER_TASK,
    apply_with_skew_handling,
    with_running_aggregates,
)
from tradetrail.scratch import materialize, materialize_with_metrics, save

log = logging.getLogger(__name__)

_TOTAL_TYPE = "decimal(38,4)"
_ORDER_COLUMNS = ["as_of", "acceptance_datetime", "accession_number", "line"]
_ACCOUNT_KEY_EXPR = """(issuer_cik, owner_cik, is_derivative, exercise_price, expires,
    upper(security) as security, upper(ownership) as ownership, upper(nature) as nature)"""


def audit_holdings(
    lines: DataFrame, output_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Reconcile holdings and write ``findings`` and ``gaps`` under a new directory.

    The gaps are date ranges for discovery to search. Returns the findings and the line count per
    finding type, with unchecked lines counted as ``left_out``.
    """
    lines, metrics = materialize_with_metrics(lines, n_lines=F.count("*"))
    findings = save(continuity(lines), f"{output_dir}/findings")
    gaps = findings.filter("finding = 'gap'").selectExpr(
        "owner_cik", "issuer_cik", "previous_as_of as from_date", "as_of as to_date"
    )
    gaps.distinct().write.parquet(f"{output_dir}/gaps")
    report = dict(findings.groupBy("finding").count().collect())
    report["left_out"] = metrics["n_lines"] - sum(report.values())
    log.info("Checked holdings: %s", report)
    return findings, report


def continuity(lines: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Reconcile each reported balance with the account's previous one plus the transactions since.

    The ``finding`` is ``first``, ``ok``, ``unknown`` if an intervening quantity is null,
    ``inconsistent`` for a mismatch within one filing, or otherwise ``gap``.

    A running count of preceding balances splits an account into *steps* that each end in a balance.
    Each step is aggregated and joined to the previous one, so no task holds an entire large account.
    """

    def assign_steps(df: DataFrame, num_slices: int) -> DataFrame:
        balance_counter = {"step": F.expr("int(held is not null)")}
        return with_running_aggregates(
            df, ["account"], _ORDER_COLUMNS, num_slices, sums=balance_counter
        )

    closing_expr = (
        "if(held is not null, (accession_number, line, security, as_of, held), null)"
    )
    steps = materialize(
        apply_with_skew_handling(
            _assign_accounts(lines), ["account"], assign_steps, rows_per_task
        )
        .groupBy("account", "step")
        .agg(
            F.expr(f"max({closing_expr}) as closing"),
            F.expr("sum(if(is_transaction, qty, 0)) as change"),
            F.expr("bool_or(is_transaction and qty is null) as is_unknown"),
        )
        .filter("closing is not null")
    )
    previous_steps = steps.selectExpr(
        "account", "step + 1 as step", "closing as previous"
    )
    finding_expr = """case when previous is null then 'first'
                      when is_unknown then 'unknown'
                      when closing.held = expected then 'ok'
                      when closing.accession_number = previous.accession_number then 'inconsistent'
                      else 'gap' end"""
    return (
        steps.join(previous_steps, ["account", "step"], "left")
        .withColumn(
            "expected",
            F.expr("if(is_unknown, null, previous.held + change)").cast(_TOTAL_TYPE),
        )
        .selectExpr(
            "closing.accession_number",
            "closing.line",
            "account.issuer_cik",
            "account.owner_cik",
            "closing.security",
            "closing.as_of",
            "closing.held",
            "previous.accession_number as previous_accession",
            "previous.as_of as previous_as_of",
            "expected",
            f"cast(closing.held - expected as {_TOTAL_TYPE}) as gap",
            f"{finding_expr} as finding",
        )
    )


def compute_quarterly_ownership(lines: DataFrame) -> DataFrame:
    """Compute total insider holdings and the largest holder per company, share class and quarter.

    Results are point-in-time: each quarter uses only the filings accepted by its end. A balance is
    forward-filled until the account reports a newer one, or through the last quarter of the data.
    """
    balances, metrics = materialize_with_metrics(
        _assign_accounts(lines)
        .filter("held is not null and not is_derivative")
        .groupBy("account", _quarter_number("acceptance_datetime").alias("quarter"))
        .agg(F.max(F.struct(*_ORDER_COLUMNS, "held")).alias("newest")),
        last_quarter=F.max("quarter"),
    )
    account_window = Window.partitionBy("account").orderBy("quarter")
    end_quarter = F.coalesce(
        F.lead("quarter").over(account_window) - 1, F.lit(metrics["last_quarter"])
    )
    owner_totals = (
        balances.withColumns(
            {"held": F.max("newest").over(account_window)["held"], "until": end_quarter}
        )
        .selectExpr("account.*", "held", "explode(sequence(quarter, until)) as quarter")
        .groupBy("issuer_cik", "security", "quarter", "owner_cik")
        .agg(
            F.expr("sum(held) as owned"),
            F.expr("sum(if(ownership = 'D', held, 0)) as direct"),
        )
    )
    return (
        owner_totals.groupBy("issuer_cik", "security", "quarter")
        .agg(
            F.sum("owned").cast(_TOTAL_TYPE).alias("shares"),
            F.sum("direct").cast(_TOTAL_TYPE).alias("direct_shares"),
            F.expr("count_if(owned > 0) as n_owners"),
            F.expr(
                "min(if(owned > 0, (-owned, owner_cik), null)).owner_cik as top_owner_cik"
            ),
            F.expr("max(nullif(owned, 0))").cast(_TOTAL_TYPE).alias("top_shares"),
        )
        .withColumn(
            "quarter",
            F.expr("last_day(make_date(quarter div 4, quarter % 4 * 3 + 3, 1))"),
        )
        .withColumnRenamed("quarter", "quarter_end")
    )


def _assign_accounts(lines: DataFrame) -> DataFrame:
    """Add the ``account`` key and ``as_of`` date, dropping lines with no issuer, owner or security."""
    last_trade_date = F.max("trade_date").over(Window.partitionBy("accession_number"))
    as_of = F.coalesce(
        "trade_date", last_trade_date, filing_date("acceptance_datetime")
    )
    return (
        lines.withColumn("as_of", as_of)
        .dropna(subset=["issuer_cik", "owner_cik", "security"])
        .withColumn("account", F.expr(_ACCOUNT_KEY_EXPR))
    )


def _quarter_number(timestamp: str) -> Column:
    return F.year(utc_date(timestamp)) * 4 + F.quarter(utc_date(timestamp)) - 1
