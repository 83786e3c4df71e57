"""The full refresh: discovery followed by ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame

from tradetrail.plans.committing import LoadReport
from tradetrail.plans.discovery import DiscoveryReport, discover
from tradetrail.plans.ingestion import ingest


def refresh(
    directory_files: DataFrame,
    submission_files: DataFrame,
    downloads: DataFrame,
    store_path: str,
    now: datetime,
    batch_size: int | None = None,
) -> tuple[DiscoveryReport, LoadReport]:
    """Run discovery and then ingestion on the same store.

    The jobs are idempotent and communicate only through the stored backlog, so rerunning the
    refresh recovers from an interruption at any point.
    """
    discovery_report = discover(directory_files, submission_files, store_path, now)
    return discovery_report, ingest(downloads, store_path, now, batch_size)
