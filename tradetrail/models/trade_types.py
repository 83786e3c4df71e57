"""Predict a trade's type from its amounts, its insider's roles and the rest of its filing."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.times import timestamp_literal
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.scratch import materialize, materialize_with_metrics

# Boolean features of a trade, as SQL predicates. Null is treated as false.
_FEATURES = {
    "acquired": "x = 'A'",
    "disposed": "x = 'D'",
    "free": "price = 0",
    "priced": "price > 0",
    "even_lot": "qty % 100 = 0",
    "small": "qty between -300 and 300",
    "large": "qty not between -1500 and 1500",
    "by_officer": "is_officer",
    "by_director": "is_dir",
    "by_large_owner": "is_10_percent_owner",
    "alone": "n_in_filing = 1",
    "mirrored": "qty in (-most_acquired, -most_disposed)",
    "beside_grant": "has_grant",
    "beside_surrender": "has_surrender",
    "beside_payment": "has_payment",
}


def predict_types(trades: DataFrame, cutoff: datetime, max_depth: int = 8) -> DataFrame:
    """Train on labelled trades accepted before the cutoff and predict the type of all others.

    A trade's features are packed into a bitmask, ``profile``. There are at most 2^15 profiles
    regardless of the trade count, so the tree is fitted to weighted profiles and scores each
    profile once; the trades themselves are only counted and joined.
    """
    encoded = materialize(_encode_profiles(trades, cutoff))
    to_predict = encoded.filter("not is_example")
    train_counts = encoded.filter("is_example").groupBy("profile", "trade_type").count()
    train_counts, metrics = materialize_with_metrics(
        train_counts, codes=F.sort_array(F.collect_set("trade_type"))
    )
    if not metrics["codes"]:
        return to_predict.selectExpr(
            "id", "trade_type", "string(null) as predicted_type"
        )

    # "keep" adds an extra class, without which a tree cannot be fitted to a single label.
    indexer = StringIndexerModel.from_labels(
        metrics["codes"], "trade_type", "label", "keep"
    )
    classifier = DecisionTreeClassifier(weightCol="count", maxDepth=max_depth, seed=0)
    model = classifier.fit(indexer.transform(_with_features(train_counts)))

    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    profile_predictions = decoder.transform(
        model.transform(_with_features(to_predict.select("profile").distinct()))
    )
    predictions = join_group_aggregates(
        to_predict, profile_predictions.select("profile", "predicted_type"), ["profile"]
    )
    return predictions.select("id", "trade_type", "predicted_type")


def _encode_profiles(trades: DataFrame, cutoff: datetime) -> DataFrame:
    filing_stats = trades.groupBy("accession_number").agg(
        F.expr("count(*) as n_in_filing"),
        F.expr("double(max(qty)) as most_acquired"),
        F.expr("double(min(qty)) as most_disposed"),
        F.expr("bool_or(x = 'A' and price = 0) as has_grant"),
        F.expr("bool_or(x = 'D' and price = 0) as has_surrender"),
        F.expr("bool_or(x = 'A' and price > 0) as has_payment"),
    )
    bitmask = " + ".join(
        f"if({predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(_FEATURES.values())
    )
    is_training = F.col("trade_type").isNotNull() & (
        F.col("acceptance_datetime") < timestamp_literal(cutoff)
    )
    return join_group_aggregates(trades, filing_stats, ["accession_number"]).select(
        "id",
        "trade_type",
        F.expr(bitmask).alias("profile"),
        is_training.alias("is_example"),
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    unpacked = (
        f"double(getbit(profile, {bit})) as {name}"
        for bit, name in enumerate(_FEATURES)
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return assembler.transform(profiles.selectExpr("*", *unpacked))


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy over the trades whose actual type is known."""
    return predictions.filter("trade_type is not null").selectExpr(
        "count(*) as n_trades", "avg(int(trade_type <=> predicted_type)) as accuracy"
    )
