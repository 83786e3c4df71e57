"""Build validity periods (SCD Type 2) from state observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.times import utc_date


def build_validity_periods(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive rows of equal ``state`` into one with ``valid_from`` and ``valid_to``.

    ``observations`` has one row per key and ``valid_from``. A run ends where the next begins; the
    last has a null ``valid_to``. Runs are computed per day to spread a skewed key over many tasks.
    Only a day's first and last runs can cross a day boundary, so only they use the per-key window.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy("valid_from")
    daily_runs = (
        observations.withColumn("_day", utc_date("valid_from"))
        .withColumn("_previous", F.lag("state").over(day_window))
        .filter("not state <=> _previous")
        .withColumn("valid_to", F.lead("valid_from").over(day_window))
    )
    is_boundary = F.expr("_previous is null or valid_to is null")

    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    previous_state = F.coalesce("_previous", F.lag("state").over(key_window))
    merged_runs = (
        daily_runs.filter(is_boundary)
        .withColumns(
            {
                "_starts": (~F.col("state").eqNullSafe(previous_state)).cast("int"),
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(key_window)
                ),
            }
        )
        .withColumn("_run", F.sum("_starts").over(key_window))
        .groupBy(*keys, "_run", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
    columns = [*keys, "valid_from", "valid_to", "state"]
    return merged_runs.select(columns).unionByName(
        daily_runs.filter(~is_boundary).select(columns)
    )
