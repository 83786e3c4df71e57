"""Quarantine invalid input with a reason, without blocking valid rows."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_with_quarantine(parsed: DataFrame, folder: str) -> DataFrame:
    """Write parsed rows to a new folder in one pass, then read all of them back.

    Rows with a ``problem`` go to ``screening=quarantined`` and the others to ``screening=passed``.
    """
    counts = Observation()
    labelled = parsed.selectExpr(
        "*", "if(problem is null, 'passed', 'quarantined') as screening"
    )
    observed = labelled.observe(
        counts, F.count("*").alias("all"), F.count("problem").alias("bad")
    )
    observed.write.partitionBy("screening").parquet(folder)
    if counts.get["bad"]:
        log.warning(
            "Quarantined %d of %d rows in %s",
            counts.get["bad"],
            counts.get["all"],
            folder,
        )
    return (
        parsed.sparkSession.read.schema(labelled.schema)
        .parquet(folder)
        .drop("screening")
    )


def list_problems(parsed: DataFrame, source: str, id_column: str) -> DataFrame:
    """Return ``(source, item_id, problem)`` for each invalid item of one source."""
    return parsed.filter("problem is not null").select(
        F.lit(source).alias("source"), F.col(id_column).alias("item_id"), "problem"
    )
