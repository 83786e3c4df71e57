"""Score trades for anomalies against per-insider and per-company baselines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.analytics.codes import EXERCISE, HOLDING_KEY, with_symbol
from tradetrail.analytics.compliance import with_reporting_delay
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.scratch import materialize

# Minimum spread per feature. All three are log-scaled, so 0.15 is about 15%.
_MIN_SPREAD = {"size": 0.7, "price": 0.15, "delay": 0.5}
# An insider's baseline gets 50% weight when it is based on this many other trades.
_MIN_BASELINE_TRADES = 4
# With fewer prices than this, a single bad price can shift a period's quartiles.
_MIN_BASELINE_PRICES = 5
# Cap the spread so that multiple bad prices cannot mask each other.
_MAX_PRICE_SPREAD = 0.75
_IQR_PER_SIGMA = 1.349


def compute_anomaly_scores(trades: DataFrame) -> DataFrame:
    """Compute robust z-scores for each trade's size, price and reporting delay.

    ``score`` is their Euclidean norm, and ``reason`` names the one with the largest magnitude.

    Size (shares) and delay (weekdays until reported) are compared with the insider's baseline for
    that company, shrunk toward the company's baseline for that trade type when the insider has few
    trades. Price is compared with the company's prices that quarter, falling back to the year or
    the full history when data is sparse. Exercise prices are excluded because they are set years
    earlier. Medians and quartiles keep the baselines robust to outliers.
    """
    features = with_reporting_delay(with_symbol(trades)).selectExpr(
        "id",
        "accession_number",
        *HOLDING_KEY,
        "trade_type",
        "trunc(filed_date, 'quarter') as quarter",
        "ln(abs(double(qty))) as size",
        f"if(trade_type = '{EXERCISE}', null, ln(price)) as price",
        "sign(n_weekdays) * log1p(abs(n_weekdays)) as delay",
    )
    features = materialize(features)
    joined = join_group_aggregates(
        features, _compute_price_baselines(features), ["symbol", "quarter"]
    )
    for scope, keys in {
        "own": HOLDING_KEY,
        "company": ["symbol", "trade_type"],
    }.items():
        baselines = (
            _baseline_stats(feature).alias(f"{scope}_{feature}")
            for feature in ("size", "delay")
        )
        joined = join_group_aggregates(
            joined, features.groupBy(keys).agg(*baselines), keys
        )

    price_spread = _spread("price", "level.q[0]", "level.q[2]")
    price_z = f"(price - level.q[1]) / least({price_spread}, {_MAX_PRICE_SPREAD})"
    z_scores = {
        "size_z": _robust_z_score("size"),
        "price_z": F.round(F.expr(price_z), 3),
        "delay_z": _robust_z_score("delay"),
    }
    sum_of_squares = " + ".join(f"nvl(pow({z}, 2), 0)" for z in z_scores)
    reason_structs = ", ".join(
        f"(abs({name}_z) as z, '{name}' as name)" for name in _MIN_SPREAD
    )
    return (
        joined.withColumns(z_scores)
        .withColumn("score", F.expr(f"round(sqrt({sum_of_squares}), 3)"))
        .withColumn(
            "reason", F.expr(f"if(score > 0, greatest({reason_structs}).name, null)")
        )
        .select(
            "id",
            "accession_number",
            *HOLDING_KEY,
            "trade_type",
            *z_scores,
            "score",
            "reason",
        )
    )


def _baseline_stats(feature: str) -> Column:
    """Build an aggregate expression for a feature's count and approximate quartiles."""
    quartiles = f"percentile_approx({feature}, array(0.25, 0.5, 0.75), 1000)"
    return F.expr(f"(count({feature}) as n, {quartiles} as q)")


def _compute_price_baselines(features: DataFrame) -> DataFrame:
    """Compute price baselines per symbol and quarter from the shortest period with enough data."""
    yearly_baseline = F.expr("max(if(quarter is null, habit, null))")
    overall_baseline = F.expr("max(if(year is null, habit, null))")
    baseline_sql = f"""case when habit.n >= {_MIN_BASELINE_PRICES} then habit
                     when of_year.n >= {_MIN_BASELINE_PRICES} then of_year
                     else of_all end as level"""
    return (
        features.withColumn("year", F.year("quarter"))
        .rollup("symbol", "year", "quarter")
        .agg(_baseline_stats("price").alias("habit"))
        .withColumn("of_all", overall_baseline.over(Window.partitionBy("symbol")))
        .withColumn(
            "of_year", yearly_baseline.over(Window.partitionBy("symbol", "year"))
        )
        .filter("quarter is not null")
        .selectExpr("symbol", "quarter", baseline_sql)
    )


def _robust_z_score(feature: str) -> Column:
    insider_col = f"own_{feature}"
    company_col = f"company_{feature}"
    weight = f"(({insider_col}.n - 1) / ({insider_col}.n - 1 + {_MIN_BASELINE_TRADES}))"
    q1, median, q3 = (
        f"({weight} * {insider_col}.q[{i}] + (1 - {weight}) * {company_col}.q[{i}])"
        for i in range(3)
    )
    return F.expr(f"round(({feature} - {median}) / {_spread(feature, q1, q3)}, 3)")


def _spread(feature: str, q1: str, q3: str) -> str:
    return f"greatest(({q3} - {q1}) / {_IQR_PER_SIGMA}, {_MIN_SPREAD[feature]})"
