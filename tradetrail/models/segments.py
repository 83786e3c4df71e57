"""Cluster insiders into segments by their distribution of trade types."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.analytics.codes import (
    AWARD,
    EXERCISE,
    PURCHASE,
    SALE,
    TAX_WITHHOLDING,
    is_type,
)
from tradetrail.operators.running import ROWS_PER_TASK
from tradetrail.scratch import materialize_with_metrics

_TYPES = {
    "purchases": PURCHASE,
    "sales": SALE,
    "awards": AWARD,
    "exercises": EXERCISE,
    "withholdings": TAX_WITHHOLDING,
}
SHARE_COLUMNS = [*_TYPES, "others"]


def segment_insiders(
    trades: DataFrame, n_segments: int = 5, min_trades: int = 5
) -> DataFrame:
    """Return each active insider's trade type shares (``SHARE_COLUMNS``) and k-means ``segment``.

    k-means samples its initial centroids per partition. The input is therefore repartitioned and
    sorted by insider first, so that the segments do not depend on file layout or executor count.
    """
    counts = {name: F.count_if(is_type(code)) for name, code in _TYPES.items()}
    counts["others"] = F.count("*") - F.count_if(is_type(*_TYPES.values()))
    type_shares = (
        trades.groupBy("insider_name")
        .agg(
            F.count("*").alias("n_rows"),
            *((count / F.count("*")).alias(name) for name, count in counts.items()),
        )
        .filter(F.col("n_rows") >= min_trades)
    )
    share_struct = F.struct(*SHARE_COLUMNS)
    type_shares, metrics = materialize_with_metrics(
        type_shares, n=F.count("*"), varied=F.min(share_struct) != F.max(share_struct)
    )
    if not metrics["varied"]:
        return type_shares.withColumn("segment", F.lit(0))

    features = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        type_shares
    )
    repartitioned = features.repartition(
        math.ceil(metrics["n"] / ROWS_PER_TASK), "insider_name"
    )
    kmeans = KMeans(
        k=n_segments, predictionCol="segment", initSteps=5, maxIter=50, tol=1e-3, seed=0
    )
    model = kmeans.fit(
        repartitioned.sortWithinPartitions("insider_name").select("features")
    )
    return model.transform(features).drop("features")


def segment_centres(segments: DataFrame) -> DataFrame:
    """Return each segment's size and mean trade type shares."""
    return segments.groupBy("segment").agg(
        F.count("*").alias("n_insiders"),
        *(F.avg(share).alias(share) for share in SHARE_COLUMNS),
    )
