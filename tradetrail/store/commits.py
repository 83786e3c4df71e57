"""A folder of Parquet tables with atomic multi-table commits.

A commit first writes its rows to new folders, then adds a small JSON manifest under ``_commits``
that lists the folders making up each table. Readers use the latest manifest, so partial writes
from an interrupted job are never visible. Files are never modified or deleted, so a DataFrame
created before a commit still reads the same snapshot after it.
"""

import json
import posixpath
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tradetrail.filesystem import Folder
from tradetrail.schemas import Table


class StoreConflict(RuntimeError):
    """Another job committed after this one opened the store. Nothing was changed; retry the job."""


class Store:
    """A snapshot of the store when opened, plus this handle's commits. Use one writer at a time.

    Pass a ``version`` to read the store as of an earlier commit.

    ``marks`` is a small JSON dictionary that is committed atomically with the rows. Jobs use it to
    record which input they have applied, so that they can detect replays.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self._commits = Folder(spark, f"{path}/_commits")
        self.path = posixpath.dirname(self._commits.uri)
        if version is None:
            version = int(
                (self._commits.last_name("[0-9]*.json") or "0").removesuffix(".json")
            )
        self.version = version
        manifest = {"folders": {}, "marks": {}}
        if self.version:
            manifest = json.loads(self._commits.read_text(_file_name(self.version)))
        self._folders: dict[str, list[str]] = manifest["folders"]
        self.marks: dict = manifest["marks"]

    def folders(self, table: Table) -> list[str]:
        """Return the Parquet folders that hold a table's rows, oldest first."""
        paths = self._folders.get(table.name, [])
        return [
            self.path + path[1:] if path.startswith("./") else path for path in paths
        ]

    def extends(self, snapshot: "Store", table: Table) -> bool:
        """Check whether a table has only been appended to since an earlier snapshot."""
        previous_folders = snapshot.folders(table)
        return self.folders(table)[: len(previous_folders)] == previous_folders

    def read(self, table: Table, folders: list[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its folders. A table that was never written is empty."""
        df = read_folders(
            self.spark, table, self.folders(table) if folders is None else folders
        )
        if table.removals and self.folders(table.removals):
            return df.join(
                self.read(table.removals), table.removals.columns, "left_anti"
            )
        return df

    def commit(
        self,
        append: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Atomically append to some tables and replace others. The writes run concurrently."""
        append, replace = append or {}, replace or {}
        changes = {**append, **replace}
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self.write), table, df
                )
                for table, df in changes.items()
            }
        written = {table: future.result() for table, future in futures.items()}
        appended = {table: self.folders(table) + written[table] for table in append}
        cleared_removals = {table.removals: [] for table in replace if table.removals}
        self.publish(written | appended | cleared_removals, marks)

    def new_folder(self, table: Table) -> str:
        """Return a unique folder path for a table. Its rows are not visible until published."""
        return (
            f"{self.path}/{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        )

    def publish(
        self, folders: Mapping[Table, list[str]], marks: Mapping | None = None
    ) -> None:
        """Atomically commit a manifest that points tables at the given, already written folders.

        Folders inside the store are recorded as relative paths so that the store can be relocated.
        """
        paths_by_table = {
            table.name: [path.replace(f"{self.path}/", "./", 1) for path in paths]
            for table, paths in folders.items()
        }
        manifest = {
            "folders": self._folders | paths_by_table,
            "marks": self.marks | dict(marks or {}),
        }
        try:
            self._commits.create_text(
                _file_name(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise StoreConflict(
                f"{self.path} has moved past version {self.version}"
            ) from exc
        self.version += 1
        self._folders, self.marks = manifest["folders"], manifest["marks"]

    def write(self, table: Table, df: DataFrame) -> list[str]:
        """Write rows in their table's layout, and return the folders to publish."""
        cast_exprs = [
            f"cast({column} as {data_type}) as {column}"
            for column, data_type in table.types.items()
        ]
        return table.write(df.selectExpr(*cast_exprs), self.new_folder(table))


def read_folders(spark: SparkSession, table: Table, folders: list[str]) -> DataFrame:
    """Read the given Parquet folders with the table's declared schema."""
    if folders:
        return spark.read.schema(table.schema).parquet(*folders)
    null_exprs = [
        f"cast(null as {data_type}) as {column}"
        for column, data_type in table.types.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
