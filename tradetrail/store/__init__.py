"""Parquet tables with atomic multi-table commits."""

from tradetrail.store.commits import Store, StoreConflict, read_folders
from tradetrail.store.keyed import KeyedTable

__all__ = ["KeyedTable", "Store", "StoreConflict", "read_folders"]
