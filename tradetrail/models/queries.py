"""Named queries that fit and apply models to the trades table in a data directory."""

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tradetrail.filesystem import Folder
from tradetrail.models import anomalies, lateness, segments, trade_types, volume
from tradetrail.schemas import TRADES
from tradetrail.scratch import materialize, new_scratch_path
from tradetrail.sources.tables import read_table

log = logging.getLogger(__name__)

# Models are trained on filings accepted before this timestamp and evaluated on the rest.
CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def late_filing_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each recent filing is late, without using date features."""
    risks = lateness.predict_late_filing_risk(
        read_table(spark, data_dir, TRADES), cutoff
    )
    return _report_metrics(risks, lateness.risk_quality)


def predict_trade_type(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the most likely type for recent trades and trades with a missing type."""
    predictions = trade_types.predict_types(read_table(spark, data_dir, TRADES), cutoff)
    return _report_metrics(predictions, trade_types.prediction_quality)


def insider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active insiders into five segments by their distribution of trade types."""
    segmented = segments.segment_insiders(read_table(spark, data_dir, TRADES))
    return _report_metrics(segmented, segments.segment_centres).drop(
        *segments.SHARE_COLUMNS
    )


def forecast_filing_volume(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast a year of monthly filings per ticker, as a baseline to detect gaps and spikes."""
    forecasts = volume.forecast_year(read_table(spark, data_dir, TRADES), cutoff)
    return _report_metrics(forecasts, volume.forecast_quality).drop("year_before")


def unusual_trade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trade's size, price and timing are."""
    return anomalies.compute_anomaly_scores(read_table(spark, data_dir, TRADES))


def _report_metrics(
    results: DataFrame, metrics_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize and return the results, logging and saving their summary metrics."""
    spark, results = results.sparkSession, materialize(results)
    metrics_json = json.dumps([row.asDict() for row in metrics_fn(results).collect()])
    folder = Folder(spark, new_scratch_path(spark, metrics_fn.__name__))
    folder.create_text("report.json", metrics_json)
    log.info("%s: %s (saved in %s)", metrics_fn.__name__, metrics_json, folder.uri)
    return results
