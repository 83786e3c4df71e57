"""Streaming discovery and ingestion. Both write to the same tables, so run them one at a time.

Each micro-batch looks up only its own filings (see ``plans.lookups``). To support this, an imported
backlog and ledger are migrated to the store's layout once, before the first stream starts.
"""

from collections.abc import Mapping
from copy import copy
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradetrail.extraction.validation import validate_documents
from tradetrail.layouts import KEY
from tradetrail.operators.joins import prefilter
from tradetrail.plans.backlog import enqueue
from tradetrail.plans.committing import commit_decisions
from tradetrail.plans.ingestion import decide_validated_filings
from tradetrail.plans.lookups import looked_up
from tradetrail.plans.upkeep import compact_when_due, migrate_layouts
from tradetrail.schemas import REF_COLUMNS
from tradetrail.scratch import cached, staged
from tradetrail.sources.documents import parsed_documents
from tradetrail.sources.feed import feed_listings, parse_pages
from tradetrail.store import Store
from tradetrail.streaming.runner import start_stream


def queue_from_feed(
    pages: DataFrame,
    store_path: str,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Enqueue new filings from feed pages. If ``now`` is omitted, each batch uses the current time.

    The ledger and backlog are the only state, so late data is accepted and replays are idempotent.
    """

    def write_batch(store: Store, batch: DataFrame, _marks: Mapping) -> None:
        with cached(batch) as refs:
            enqueue(refs, store.path, now or datetime.now(UTC))
        compact_when_due(store)

    migrate_layouts(pages.sparkSession, store_path)
    feed_refs = feed_listings(parse_pages(pages)).select(REF_COLUMNS)
    return start_stream(
        feed_refs,
        store_path,
        "discovery",
        write_batch,
        interval=interval,
        repeatable=True,
    )


def ingest_downloads(
    downloads: DataFrame,
    store_path: str,
    now: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each queued filing when a parseable document for it lands.

    Failed and malformed attempts commit nothing, since a retry may succeed. A document that lands
    before its filing is queued is skipped without parsing and left to the batch job.
    """

    def write_batch(store: Store, batch: DataFrame, marks: Mapping) -> None:
        snapshot = copy(store)
        with cached(batch.select(KEY)) as keys, looked_up(store, keys) as (
            backlog,
            ledger,
        ):
            backlog_status = backlog.select(KEY, "acceptance_datetime").join(
                ledger, KEY, "left"
            )
            with staged(backlog_status) as queued, staged(
                _decide_queued_filings(queued, batch)
            ) as decisions:
                commit_decisions(store, decisions, now or datetime.now(UTC), marks)
        compact_when_due(snapshot)

    migrate_layouts(downloads.sparkSession, store_path)
    return start_stream(
        downloads,
        store_path,
        "ingestion",
        write_batch,
        interval=interval,
        repeatable=True,
    )


def _decide_queued_filings(queued: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return decisions for parseable queued filings. ``queued`` must include ``processed_at``."""
    validated = validate_documents(parsed_documents(prefilter(queued, KEY)(downloads)))
    processed = queued.filter("processed_at is not null")
    return decide_validated_filings(
        queued.drop("processed_at"), validated, processed, how="inner"
    )
