"""Run the jobs from a shell or a scheduler: ``python -m tradetrail --help``."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradetrail.analytics.ownership import audit_holdings
from tradetrail.catalog import STORED_TABLES, get_named_queries
from tradetrail.extraction.holdings import extract_reported_lines
from tradetrail.plans import (
    amendments,
    backlog,
    fetching,
    publishing,
    request_limits,
    upkeep,
)
from tradetrail.plans.archive import archive_downloads
from tradetrail.plans.committing import LoadReport, adopt_tables
from tradetrail.plans.curation import CurationReport, curate
from tradetrail.plans.discovery import DiscoveryReport, discover
from tradetrail.plans.ingestion import ingest
from tradetrail.plans.loading import load_payloads
from tradetrail.plans.refresh import refresh
from tradetrail.schemas import (
    AMENDMENTS,
    BACKLOG,
    DIRECTORY_FILES,
    DOWNLOADS,
    FEED_PAGES,
    HISTORIES,
    PAYLOADS,
    REFS,
    SUBMISSION_FILES,
    TRADES,
)
from tradetrail.session import build_session
from tradetrail.sources.files import FILE_PATTERNS, read_files, stream_files
from tradetrail.sources.tables import read_table
from tradetrail.store import Store
from tradetrail.streaming import filings, monitors
from tradetrail.streaming.inputs import stream_parquet


def _zoned_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.utcoffset() is None:
        raise ArgumentTypeError(f"{text} needs a zone, as in 2025-02-01T00:00:00Z")
    return timestamp


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


_INPUTS = {
    "directory": DIRECTORY_FILES,
    "submissions": SUBMISSION_FILES,
    "feed": FEED_PAGES,
    "documents": DOWNLOADS,
    "amendments": AMENDMENTS,
    "histories": HISTORIES,
    "payloads": PAYLOADS,
    "refs": REFS,
    "queued": BACKLOG,
    "trades": TRADES,
}

_OPTIONS = {
    **{
        name: {"required": True, "help": f"the {t.name} table"}
        for name, t in _INPUTS.items()
    },
    "store": {"required": True, "help": "the store's folder"},
    "data": {"required": True, "help": "a folder of tables, or a store"},
    "files": {
        "action": "store_true",
        "help": "downloads are raw files rather than Parquet",
    },
    "now": {
        "type": _zoned_time,
        "help": "the run time, with a zone (default: the clock)",
    },
    "batch-size": {"type": _positive, "help": "filings per commit (default: all)"},
    "count": {"type": _positive, "required": True, "help": "how many filings"},
    "host": {"required": True, "help": "the archive, such as https://filings.example"},
    "per-second": {
        "type": _positive,
        "default": request_limits.MAX_PER_SECOND,
        "help": "requests",
    },
    "pause": {
        "type": _positive,
        "default": request_limits.PAUSE_SECONDS,
        "help": "in seconds",
    },
    "years": {"type": int, "nargs": "+", "help": "the years to replace (default: all)"},
    "load-id": {
        "required": True,
        "help": "a name by which a replay of this load is recognised",
    },
    "to": {"required": True, "help": "a new folder to write to"},
    "output": {"help": "a new folder for the result (default: show its first rows)"},
    "files-per-batch": {"type": _positive, "default": 1000, "help": "default: 1000"},
    "every": {
        "help": "keep polling, such as '5 minutes' (default: take what is new and stop)"
    },
}
_STREAMING_OPTIONS = "store files-per-batch every"


@dataclass(frozen=True)
class _Call:
    """The Spark session and parsed arguments passed to a command."""

    spark: SparkSession
    args: Namespace

    @property
    def now(self) -> datetime:
        return self.args.now or datetime.now(UTC)

    @property
    def store(self) -> Store:
        """Return the store, or exit if it is missing. For commands that need an existing store."""
        store = Store(self.spark, self.args.store)
        if not store.version:
            raise SystemExit(f"There is no store at {store.path}")
        return store

    def read(self, option: str) -> DataFrame:
        table = _INPUTS[option]
        path = getattr(self.args, option)
        if table in FILE_PATTERNS and self.args.files:
            return read_files(self.spark, path, table)
        return self.spark.read.schema(table.schema).parquet(
            path, recursiveFileLookup=True
        )

    def stream(self, option: str) -> DataFrame:
        table = _INPUTS[option]
        path = getattr(self.args, option)
        reader = (
            stream_files
            if table in FILE_PATTERNS and self.args.files
            else stream_parquet
        )
        return reader(self.spark, path, table, self.args.files_per_batch)


_parser = ArgumentParser(
    prog="tradetrail", description="Form 4 insider trades on Spark."
)
_commands = _parser.add_subparsers(required=True, metavar="COMMAND")


def _command(options: str = "", names: Sequence[str] = ()) -> Callable:
    """Register a function as a subcommand, using its docstring as the help text.

    ``options`` is a space-separated list of ``_OPTIONS`` keys. ``names``, if given, lists the
    choices for a positional ``name`` argument.
    """

    def register(handler: Callable[[_Call], object]) -> Callable:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return handler

    return register


@_command("store data")
def _adopt(call: _Call) -> None:
    """Start a store from an existing backlog, ledger and trade table."""
    adopt_tables(call.spark, call.args.data, call.args.store)


@_command("store directory submissions files now")
def _discover(call: _Call) -> DiscoveryReport:
    """Queue every new Form 4 of every listed company."""
    return discover(
        call.read("directory"), call.read("submissions"), call.args.store, call.now
    )


@_command("store refs now")
def _enqueue(call: _Call) -> dict:
    """Queue the new filings among refs from other collectors."""
    return {"n_added": backlog.enqueue(call.read("refs"), call.args.store, call.now)}


@_command("store documents files host to")
def _manifest(call: _Call) -> None:
    """Write the addresses of the queued filings that have not been downloaded."""
    status = fetching.fetch_status(
        call.store.read(BACKLOG), call.read("documents"), call.args.host
    )
    fetching.write_manifest(status, call.args.to)


@_command("store documents files now batch-size")
def _ingest(call: _Call) -> LoadReport:
    """Turn the documents of all queued filings into stored trades."""
    return ingest(
        call.read("documents"), call.store.path, call.now, call.args.batch_size
    )


@_command("store directory submissions documents files now batch-size")
def _refresh(call: _Call) -> dict:
    """Discover, then ingest."""
    inputs = map(call.read, ("directory", "submissions", "documents"))
    discovery_report, load_report = refresh(
        *inputs, call.args.store, call.now, call.args.batch_size
    )
    return {"discovery": discovery_report, "ingestion": load_report}


@_command("store payloads now")
def _load(call: _Call) -> LoadReport:
    """Validate JSON payloads and store their trades."""
    return load_payloads(call.read("payloads"), call.args.store, call.now)


@_command("store count to")
def _claim(call: _Call) -> None:
    """Claim the oldest pending filings and write their refs for an outside extractor."""
    backlog.claim(call.spark, call.store.path, call.args.count).write.parquet(
        call.args.to
    )


@_command("store")
def _recover(call: _Call) -> None:
    """Drop committed filings from the backlog and set the rest back to pending."""
    backlog.recover(call.spark, call.store.path)


@_command("store documents files now output")
def _requeue(call: _Call) -> DataFrame:
    """Queue again the filings committed without trades whose document holds some."""
    return upkeep.requeue_empty(call.read("documents"), call.store.path, call.now)


@_command("store amendments now")
def _amend(call: _Call) -> dict:
    """Rebuild the table amended_trades from the stored trades and all Form 4/A downloads."""
    store = call.store
    trades = store.read(TRADES)
    return amendments.apply_amendments(
        call.read("amendments"), trades, store.path, call.now
    )


@_command("store amendments directory files")
def _curate(call: _Call) -> CurationReport:
    """Rebuild the table curated_trades: corrected, identified and without repeated reports."""
    store = call.store
    return curate(
        store.read(TRADES), call.read("amendments"), call.read("directory"), store.path
    )


@_command("store data")
def _archive(call: _Call) -> dict:
    """Keep the form and the exhibits of every downloaded filing, with checksums."""
    tables = (DOWNLOADS, AMENDMENTS, HISTORIES)
    downloads = {
        table.name: read_table(call.spark, call.args.data, table) for table in tables
    }
    return archive_downloads(downloads, call.args.store)


@_command("data per-second pause to")
def _audit_requests(call: _Call) -> dict:
    """Check all download logs against the archive's rate limit and its pause after throttling."""
    args = call.args
    logs = {
        table: read_table(call.spark, args.data, table)
        for table in request_limits.REQUEST_LOG_TABLES
    }
    _, report = request_limits.audit_requests(
        logs, args.to, args.per_second, args.pause
    )
    return report


@_command("histories to")
def _audit_holdings(call: _Call) -> dict:
    """Check that reported holdings add up, and list the gaps that point to missed filings."""
    _, report = audit_holdings(
        extract_reported_lines(call.read("histories")), call.args.to
    )
    return report


@_command("store")
def _compact(call: _Call) -> None:
    """Merge the small folders that recent commits added, and put the ledger into buckets."""
    upkeep.compact(call.spark, call.store.path)


@_command("store to")
def _export(call: _Call) -> None:
    """Write every committed filing as a loader payload."""
    publishing.export_payloads(call.spark, call.store.path, call.args.to)


@_command("store years output")
def _publish(call: _Call) -> DataFrame:
    """Publish the trades by acceptance year and give the control totals."""
    store, years = call.store, call.args.years
    publishing.publish_by_year(store.read(TRADES), store.path, years)
    return publishing.control_totals(
        publishing.read_published(call.spark, store.path, years)
    )


@_command("store trades load-id")
def _merge_totals(call: _Call) -> dict:
    """Add one load of trades to the daily totals."""
    merged = publishing.merge_load(
        call.read("trades"), call.args.store, call.args.load_id
    )
    return {"merged": merged}


@_command(f"feed files now {_STREAMING_OPTIONS}")
def _stream_discovery(call: _Call) -> StreamingQuery:
    """Queue new filings as feed pages land."""
    args = call.args
    return filings.queue_from_feed(
        call.stream("feed"), args.store, args.now, args.every
    )


@_command(f"documents files now {_STREAMING_OPTIONS}")
def _stream_ingest(call: _Call) -> StreamingQuery:
    """Load queued filings as their documents land."""
    args = call.args
    return filings.ingest_downloads(
        call.stream("documents"), call.store.path, args.now, args.every
    )


@_command(f"refs {_STREAMING_OPTIONS}")
def _stream_hourly(call: _Call) -> StreamingQuery:
    """Keep the table hourly_filings current."""
    return monitors.count_hourly(call.stream("refs"), call.args.store, call.args.every)


@_command(f"queued documents files {_STREAMING_OPTIONS}")
def _stream_matching(call: _Call) -> StreamingQuery:
    """Keep the table download_matches current."""
    streams = call.stream("queued"), call.stream("documents")
    return monitors.match_downloads(*streams, call.args.store, call.args.every)


@_command(f"trades {_STREAMING_OPTIONS}")
def _stream_positions(call: _Call) -> StreamingQuery:
    """Keep the table insider_positions current."""
    return monitors.track_positions(
        call.stream("trades"), call.args.store, call.args.every
    )


@_command(f"trades directory files {_STREAMING_OPTIONS}")
def _stream_alerts(call: _Call) -> StreamingQuery:
    """Keep the table buying_alerts current."""
    inputs = call.stream("trades"), call.read("directory")
    return monitors.watch_buying(*inputs, call.args.store, call.args.every)


@_command("store output", names=list(STORED_TABLES))
def _table(call: _Call) -> DataFrame:
    """Read one of a store's tables."""
    return STORED_TABLES[call.args.name](call.store)


@_command("data output", names=list(get_named_queries()))
def _query(call: _Call) -> DataFrame:
    """Run a named query."""
    return get_named_queries()[call.args.name](call.spark, call.args.data)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A job's report is printed as a line of JSON."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    match args.run(_Call(spark or build_session(), args)):
        case None:
            pass
        case StreamingQuery() as query:
            query.awaitTermination()
        case DataFrame() as df if args.output:
            df.write.parquet(args.output)
        case DataFrame() as df:
            df.show(truncate=60)
        case report:
            print(json.dumps(report, default=vars))
