"""Read Parquet tables as streaming sources."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradetrail.filesystem import Folder
from tradetrail.schemas import Table
from tradetrail.scratch import temporary_folder
from tradetrail.session import settings
from tradetrail.sources.files import MAX_FILE_AGE_OPTIONS
from tradetrail.sources.tables import read_table, table_paths

MAX_FILES_PER_BATCH = 1000

_BYTES_PER_FILE = 128 * 2**20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_BYTES_PER_TASK = 2**20


def stream_parquet(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files recursively from a folder, limiting the files per micro-batch."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **MAX_FILE_AGE_OPTIONS
    )
    return reader.schema(table.schema).parquet(folder, recursiveFileLookup=True)


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    start_query: Callable[..., StreamingQuery],
    min_batches: int = 3,
    max_files: int = MAX_FILES_PER_BATCH,
) -> None:
    """Replay existing tables in full as streams to ``start_query`` and wait for it to finish.

    Each micro-batch reads at most ``max_files`` files per table, regardless of table size. The
    limit is lowered when needed to spread the input over ``min_batches`` batches.

    Adaptive query execution cannot coalesce state store partitions. Since the input size is known
    up front, it determines the shuffle partition count (see ``_choose_partition_count``), capped at
    the session's setting.
    """
    folders = {
        table: _prepare_stream_source(spark, data_dir, table, min_batches)
        for table in tables
    }
    n_partitions = _choose_partition_count(
        sum(map(Folder.size, folders.values())), spark.sparkContext.defaultParallelism
    )
    streams = []
    for table, folder in folders.items():
        files_per_batch = math.ceil(folder.count("*.parquet") / min_batches)
        streams.append(
            stream_parquet(spark, folder.uri, table, min(files_per_batch, max_files))
        )
    with settings(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: str(
                min(n_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
            )
        },
    ):
        query = start_query(*streams)
    query.awaitTermination()


def _choose_partition_count(n_bytes: int, n_cores: int) -> int:
    """Return a shuffle partition count: one per core given enough input, then growing sublinearly.

    Each task of a stateful stream reports state store metrics to the driver for every partition,
    not just its own. That traffic is quadratic in the partition count, so the count must grow no
    faster than the square root of the input size.
    """
    max_partitions = math.ceil(n_bytes / _MIN_BYTES_PER_TASK)
    return max(2, min(max_partitions, n_cores), math.isqrt(max_partitions))


def _prepare_stream_source(
    spark: SparkSession, data_dir: str, table: Table, min_files: int
) -> Folder:
    """Return a folder to stream the table from.

    A file cannot be split across micro-batches, so the table is repartitioned into a temporary
    folder unless it is already a single folder with at least ``min_files`` files.
    """
    folder = Folder(spark, f"{data_dir}/{table.name}.parquet")
    paths = table_paths(spark, data_dir, table)
    if paths != [folder.uri] or folder.count("*.parquet") < min_files:
        folder = temporary_folder(spark)
        n_bytes = sum(Folder(spark, path).size() for path in paths)
        n_files = max(
            min_files * spark.sparkContext.defaultParallelism,
            n_bytes // _BYTES_PER_FILE,
        )
        df = read_table(spark, data_dir, table).repartition(n_files)
        df.write.mode("append").parquet(folder.uri)
    return folder
