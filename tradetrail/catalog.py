"""Registry of stored tables and the queries in ``*/queries.py``, keyed by name."""

import inspect
from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tradetrail.plans.amendments import (
    AMENDED_TRADES,
    AMENDMENT_OUTCOMES,
    DISPLACED_TRADES,
)
from tradetrail.plans.archive import ARCHIVED_FILINGS, EXHIBITS, FORMS
from tradetrail.plans.committing import OUTCOMES
from tradetrail.plans.curation import CURATED_TRADES, DROPPED_DUPLICATES
from tradetrail.plans.discovery import DISCOVERY_SUMMARY, INVALID_FILES
from tradetrail.plans.publishing import DAILY_TOTALS, TRADES_BY_YEAR
from tradetrail.schemas import STORE_TABLES
from tradetrail.store import Store
from tradetrail.streaming.monitors import (
    DOWNLOAD_MATCHES,
    HOURLY_FILINGS,
    POSITIONS,
    buying_alerts,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("sources", "extraction", "plans", "analytics", "models", "streaming")

_REPORT_TABLES = (
    OUTCOMES,
    DISCOVERY_SUMMARY,
    INVALID_FILES,
    AMENDMENT_OUTCOMES,
    ARCHIVED_FILINGS,
)
_DERIVED_TABLES = (
    TRADES_BY_YEAR,
    AMENDED_TRADES,
    DISPLACED_TRADES,
    CURATED_TRADES,
    DROPPED_DUPLICATES,
)
_PLAIN_TABLES = (*STORE_TABLES, *_REPORT_TABLES, *_DERIVED_TABLES, FORMS, EXHIBITS)
_KEYED_TABLES = (DAILY_TOTALS, POSITIONS, HOURLY_FILINGS, DOWNLOAD_MATCHES)

STORED_TABLES: dict[str, Callable[[Store], DataFrame]] = {
    **{table.name: partial(Store.read, table=table) for table in _PLAIN_TABLES},
    **{table.name: table.read for table in _KEYED_TABLES},
    "buying_alerts": buying_alerts,
}


def get_named_queries(*areas: str) -> dict[str, Query]:
    """Return the queries for the given areas (all areas by default), keyed by name."""
    modules = (
        import_module(f"{__package__}.{area}.queries") for area in areas or AREAS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
