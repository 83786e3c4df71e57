"""Predict late-filing risk from the filing history of the trade codes, company and insider.

The model is multiplicative: a base rate for the filing's set of trade codes, times the insider's
ratio of observed to expected late filings. Estimates with little data are shrunk towards the parent
level (insider to company to global average), which also handles unseen insiders. Fitting uses only
counts, so it is deterministic and takes a few aggregations at any scale.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.analytics.codes import with_symbol
from tradetrail.analytics.compliance import with_reporting_delay
from tradetrail.functions.times import timestamp_literal
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.scratch import materialize

# Prior strengths as pseudo-counts: filings for codes, expected late filings for the other two.
_CODES_PRIOR = 30
_COMPANY_PRIOR = 30
_INSIDER_PRIOR = 1


def predict_late_filing_risk(trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on filings accepted before the cutoff and predict a ``risk`` for each later filing."""
    filings = materialize(_aggregate_filings(trades, cutoff))
    train_df = filings.filter("is_past")

    global_rate = train_df.select(
        F.expr("(count_if(is_late) + 1) / (count(*) + 2)")
    ).scalar()
    code_counts = train_df.groupBy("codes").agg(
        F.expr("count(*) as n"), F.expr("count_if(is_late) as late")
    )
    rate = (F.expr("nvl(late, 0)") + _CODES_PRIOR * global_rate) / F.expr(
        f"nvl(n, 0) + {_CODES_PRIOR}"
    )
    # Cast to decimal so that sums of the rate do not depend on row order.
    with_rates = join_group_aggregates(filings, code_counts, ["codes"], "left").select(
        *filings.columns, rate.cast("decimal(10,9)").alias("rate")
    )

    scored = with_rates.filter("not is_past")
    for level in ("symbol", "insider"):
        level_stats = (
            with_rates.filter("is_past")
            .groupBy(level)
            .agg(
                F.expr(
                    f"(count_if(is_late) as late, double(sum(rate)) as due) as {level}_record"
                )
            )
        )
        scored = join_group_aggregates(scored, level_stats, [level], "left")

    def shrink_ratio(level: str, prior_weight: int, prior_mean: str) -> str:
        observed, expected = (
            f"nvl({level}_record.{field}, 0)" for field in ("late", "due")
        )
        return f"({observed} + {prior_weight} * {prior_mean}) / ({expected} + {prior_weight})"

    ratio = shrink_ratio(
        "insider", _INSIDER_PRIOR, shrink_ratio("symbol", _COMPANY_PRIOR, "1")
    )
    return scored.selectExpr(
        "accession_number", "is_late", f"round(least(rate * {ratio}, 1d), 5) as risk"
    )


def _aggregate_filings(trades: DataFrame, cutoff: datetime) -> DataFrame:
    return (
        with_reporting_delay(with_symbol(trades))
        .groupBy("accession_number")
        .agg(
            F.expr("bool_or(is_late) filter (where trade_date is not null) as is_late"),
            (F.min("acceptance_datetime") < timestamp_literal(cutoff)).alias("is_past"),
            F.regexp_replace(F.upper(F.min("insider_name")), r"[^\p{L}\d]", "").alias(
                "insider"
            ),
            F.expr("min(symbol) as symbol"),
            F.expr("concat_ws(' ', min(trade_type), max(trade_type)) as codes"),
        )
        .filter("is_late is not null")
    )


def risk_quality(risks: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve and the Brier score.

    Risks are rounded to five decimals, so the unpartitioned window runs over a bounded histogram.
    """
    histogram = risks.groupBy("risk").agg(
        F.expr("double(count_if(is_late)) as late"),
        F.expr("double(count_if(not is_late)) as timely"),
    )
    negatives_below = F.sum("timely").over(Window.orderBy("risk")) - F.col("timely") / 2
    return histogram.withColumn("outranked", negatives_below).selectExpr(
        "bigint(nvl(sum(late + timely), 0)) as n_filings",
        "try_divide(sum(late * outranked), sum(late) * sum(timely)) as auc",
        "sum(late * pow(1 - risk, 2) + timely * pow(risk, 2)) / sum(late + timely) as brier_score",
    )
