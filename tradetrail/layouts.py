"""Parquet layouts for the ledger and the backlog, so that a job on a few filings scans little data.

Each ``write_`` function writes a new directory and returns its *partitions*, which a store then
lists. The files contain all columns; partition paths are used only for partition pruning.

    processed_filings/<edition>/accession_year=24
    processed_filings/<edition>/buckets=64/accession_year=23
    to_process/<edition>/queued_from=2024-11-04/slice=7

Within a file, rows are sorted by accession number, which starts with the filer's id. Pages and row
groups are kept small, and each row group has a Bloom filter on the accession number.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tradetrail.filesystem import Folder
from tradetrail.functions.times import utc_date

KEY = "accession_number"
CLAIM_ORDER = ["created_at", KEY]
YEAR = "accession_year"
BUCKETS = "buckets"
FIRST_DAY = "queued_from"
SLICE = "slice"

# Low-volume days share a partition until it reaches MIN_ROWS_PER_DAY rows. A high-volume day is
# split into slices of about ROWS_PER_SLICE rows.
MIN_ROWS_PER_DAY = 2_000
ROWS_PER_SLICE = 250_000

# A full row group has 32 Bloom filter bits per key, for a false positive rate of about 1 in 30,000.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 2**15,
    "parquet.page.row.count.limit": 2**10,
    "parquet.bloom.filter.max.bytes": 2**17,
    "parquet.bloom.filter.adaptive.enabled": True,
    f"parquet.bloom.filter.enabled#{KEY}": True,
    f"parquet.bloom.filter.fpp#{KEY}": 1e-5,
    f"parquet.enable.dictionary#{KEY}": False,
}
_PARTITION_SUFFIX_PATTERN = re.compile(
    rf"(?:/(?:{YEAR}|{BUCKETS}|{FIRST_DAY}|{SLICE})=[^/=]+)*\Z"
)


def accession_year() -> Column:
    """Extract the two-digit year from an accession number, or ``other`` for nonstandard formats."""
    return F.expr(
        rf"if({KEY} rlike r'\A\d{{10}}-\d\d-', substr({KEY}, 12, 2), 'other')"
    )


def edition_of(partition: str) -> str:
    """Return the base directory shared by a partition and the others from the same write."""
    return _PARTITION_SUFFIX_PATTERN.sub("", partition)


def labels_of(partition: str) -> dict[str, str]:
    """Parse the partition values from a path. An externally written directory has none."""
    return dict(
        part.split("=")
        for part in _PARTITION_SUFFIX_PATTERN.search(partition)[0].split("/")[1:]
    )


def write_plain(rows: DataFrame, folder: str) -> list[str]:
    rows.write.parquet(folder)
    return [folder]


def write_keys(rows: DataFrame, folder: str) -> list[str]:
    """Write a single partition optimized for lookups by accession number."""
    _partitioned_writer(rows.hint("rebalance")).parquet(folder)
    return [folder]


def write_by_year(rows: DataFrame, folder: str) -> list[str]:
    """Write one partition per accession year. Rebalancing spreads a skewed year across tasks."""
    _partitioned_writer(
        rows.withColumn(YEAR, accession_year()).hint("rebalance", YEAR), YEAR
    ).parquet(folder)
    return Folder(rows.sparkSession, folder).paths(f"{YEAR}=*")


def write_bucketed(rows: DataFrame, folder: str, n_buckets: int) -> list[str]:
    """Like ``write_by_year``, with each year hash-bucketed by accession number."""
    spark = rows.sparkSession
    root = f"{folder}/{BUCKETS}={n_buckets}"
    writer = _partitioned_writer(
        rows.withColumn(YEAR, accession_year()).repartition(n_buckets, KEY), YEAR
    )
    with _temporary_external_table(spark) as table_name:
        writer.bucketBy(n_buckets, KEY).sortBy(KEY).saveAsTable(
            table_name, "parquet", path=root
        )
    return Folder(spark, root).paths(f"{YEAR}=*")


def read_bucketed(
    spark: SparkSession, edition: str, n_buckets: int, schema: str
) -> DataFrame:
    """Read the full output of ``write_bucketed`` so that Spark can join it without shuffling it."""
    with _temporary_external_table(spark) as table_name:
        spark.sql(
            f"""create table {table_name} ({schema}) using parquet options (recursiveFileLookup true)
                clustered by ({KEY}) into {n_buckets} buckets location :root""",
            args={"root": f"{edition}/{BUCKETS}={n_buckets}"},
        )
        return spark.table(table_name)


def write_by_queueing_day(rows: DataFrame, folder: str) -> list[str]:
    """Write size-bounded partitions in claim order, each named after its first UTC day.

    The input is scanned more than once. Only the daily row counts are collected and broadcast.
    """
    spark = rows.sparkSession
    dated_df = rows.withColumn("day", utc_date("created_at"))
    days = dated_df.groupBy("day").count().toArrow().sort_by("day")
    lookup = days.select(["day"]).append_column(
        FIRST_DAY, pa.array(_partition_start_days(days), pa.date32())
    )
    n_slices = max(1, math.ceil(sum(days["count"].to_pylist()) / ROWS_PER_SLICE))
    sliced_df = (
        dated_df.repartitionByRange(n_slices, *CLAIM_ORDER)
        .withColumn(SLICE, F.spark_partition_id())
        .join(F.broadcast(spark.createDataFrame(lookup)), "day", "left")
    )
    _partitioned_writer(sliced_df.drop("day"), FIRST_DAY, SLICE).parquet(folder)
    return Folder(spark, folder).paths(f"{FIRST_DAY}=*/{SLICE}=*")


def _partition_start_days(days: pa.Table) -> Iterator:
    """Yield the start day of each day's partition, given daily row counts in ascending date order."""
    start_day, n_rows = None, MIN_ROWS_PER_DAY
    for row in days.to_pylist():
        if n_rows >= MIN_ROWS_PER_DAY:
            start_day, n_rows = row["day"], 0
        n_rows += row["count"]
        yield start_day


def _partitioned_writer(rows: DataFrame, *partition_cols: str) -> DataFrameWriter:
    sorted_df = rows.sortWithinPartitions(*partition_cols, KEY)
    return sorted_df.write.options(**_LOOKUP_WRITE_OPTIONS).partitionBy(*partition_cols)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing needs a table. Dropping it keeps the data files."""
    table_name = f"tradetrail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
