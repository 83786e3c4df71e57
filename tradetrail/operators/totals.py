"""Build report tables with a grand total row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.amounts import total

ALL = "ALL"


def sum_with_grand_total(df: DataFrame, key: str) -> DataFrame:
    """Sum the non-key columns per key and add a grand total row keyed ``ALL``, in a single pass.

    Unlike ``rollup``, this returns a total row of zeros even when the input is empty.
    """
    exploded = df.withColumn(key, F.explode(F.array(key, F.lit(ALL))))
    placeholder_row = df.sparkSession.range(0, 1, 1, 1).select(F.lit(ALL).alias(key))
    sums = [total(column).alias(column) for column in df.columns if column != key]
    return (
        exploded.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy(key)
        .agg(*sums)
    )
