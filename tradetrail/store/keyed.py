"""Stored tables with one row per key, kept current by upserts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.schemas import Table
from tradetrail.store.commits import Store


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, and reads merge them by key.

    A column takes its latest value unless ``merges`` gives an SQL aggregate for it. Once there are
    ``max_folders`` change sets, the next upsert compacts them into one, so reads stay cheap.
    """

    name: str
    key: dict[str, str]
    values: dict[str, str]
    merges: dict[str, str] = field(default_factory=dict)
    max_folders: int = 32

    def read(
        self, store: Store, narrow: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows. ``narrow`` may filter out keys before their changes are merged."""
        df = store.read(self._changes)
        if narrow:
            df = narrow(df)
        if len(store.folders(self._changes)) > 1:
            df = self._fold(df)
        return df.drop("version")

    def upsert(
        self, store: Store, updates: DataFrame, marks: Mapping | None = None
    ) -> None:
        """Commit changed rows, at most one per key, together with the given marks."""
        table = self._changes
        updates = updates.select(
            *self.key, *self.values, F.lit(store.version + 1).alias("version")
        )
        if len(store.folders(table)) < self.max_folders:
            store.commit(append={table: updates}, marks=marks)
        else:
            compacted = self._fold(store.read(table).unionByName(updates))
            store.commit(replace={table: compacted}, marks=marks)

    @property
    def _changes(self) -> Table:
        return Table(self.name, {**self.key, **self.values, "version": "bigint"})

    def _fold(self, changes: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(self.merges.get(column, f"max_by({column}, version)")).alias(column)
            for column in self.values
        ]
        return changes.groupBy(*self.key).agg(
            *agg_exprs, F.max("version").alias("version")
        )
