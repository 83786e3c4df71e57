"""Input tables, stored as ``<folder>/<table name>.parquet``.

The folder may also be a store, which then supplies its current backlog, ledger and trades.
"""

from pyspark.sql import DataFrame, SparkSession

from tradetrail.filesystem import Folder
from tradetrail.schemas import BACKLOG, STORE_TABLES, Table
from tradetrail.store import Store, read_folders

_MIN_SPLIT_BYTES = 4 * 2**20


def table_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return the fully qualified paths of a table's Parquet files or folders."""
    return _resolve_paths(Store(spark, data_dir), table)


def store_paths(spark: SparkSession, data_dir: str) -> dict[Table, list[str]]:
    """Return the paths, per table, needed to initialize a new store from ``data_dir``."""
    store = Store(spark, data_dir)
    removals = {BACKLOG.removals: store.folders(BACKLOG.removals)}
    return {table: _resolve_paths(store, table) for table in STORE_TABLES} | removals


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = Store(spark, data_dir)
    return store.read(table, _resolve_paths(store, table))


def read_for_parsing(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table of raw text, repartitioning it if it is too small to split across all cores.

    Markup compresses so well that a table too small to split can take minutes to parse. Larger
    tables keep their input partitioning.
    """
    paths = table_paths(spark, data_dir, table)
    df = read_folders(spark, table, paths)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        sum(Folder(spark, path).size() for path in paths)
        < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism)
    return df


def _resolve_paths(store: Store, table: Table) -> list[str]:
    if store.version and table in STORE_TABLES:
        return store.folders(table)
    return [f"{store.path}/{table.name}.parquet"]
