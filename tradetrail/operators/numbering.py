"""Generate surrogate ids without a global sort or a counting pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_ids(df: DataFrame, keys: Sequence[str], after: int, lanes: int) -> DataFrame:
    """Add a unique ``id`` greater than ``after``. ``keys`` must uniquely identify each row.

    Rows are hashed into ``lanes`` buckets, which are numbered independently and interleaved. The
    buckets are similar in size, so ids are nearly dense, and a retried task assigns the same ids.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(lanes))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return df.withColumn("id", (row_number - 1) * lanes + bucket + (after + 1))
