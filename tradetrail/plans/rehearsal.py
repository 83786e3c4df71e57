"""Dry runs: run a job against a scratch store seeded from a folder of tables.

The named queries use this to preview a job's results without modifying the source tables.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tradetrail.schemas import Table
from tradetrail.scratch import new_scratch_path
from tradetrail.sources.tables import store_paths
from tradetrail.store import Store

# Default run timestamp for the named queries, fixed so that their results are reproducible.
RUN_TIME = datetime(2025, 2, 1, tzinfo=UTC)


class DryRun:
    """A new store in the scratch directory, with snapshots from before and after a job.

    ``data_dir`` only needs to contain the tables that the job reads.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._start = Store(spark, new_scratch_path(spark, "store"))
        self._start.publish(store_paths(spark, data_dir))
        self.path = self._start.path

    def before(self, table: Table) -> DataFrame:
        return self._start.read(table)

    def after(self, table: Table) -> DataFrame:
        return self._latest().read(table)

    def appended(self, table: Table) -> DataFrame:
        """Return the rows added to a table, assuming the job only appends to it."""
        latest = self._latest()
        initial_folders = self._start.folders(table)
        if latest.extends(self._start, table):
            return latest.read(table, latest.folders(table)[len(initial_folders) :])
        return latest.read(table).exceptAll(self.before(table))

    def _latest(self) -> Store:
        return Store(self._start.spark, self.path)
