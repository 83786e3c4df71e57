"""Tables maintained by streaming queries. Final results are independent of batch boundaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetrail.analytics.codes import HOLDING_KEY, PURCHASE, is_type, with_symbol
from tradetrail.functions.amounts import MONEY_TOTAL_TYPE, sum_money, total
from tradetrail.functions.times import MICROS_PER_DAY
from tradetrail.sources.directory import materialize_current_directory, with_cik
from tradetrail.sources.documents import succeeded
from tradetrail.store import KeyedTable, Store
from tradetrail.streaming.runner import BatchWriter, start_stream

POSITIONS = KeyedTable(
    "insider_positions",
    key={"insider_name": "string", "symbol": "string"},
    values={
        "n_rows": "bigint",
        "net_qty": "bigint",
        "last_accepted": "timestamp",
        "title": "string",
    },
)

HOURLY_FILINGS = KeyedTable(
    "hourly_filings",
    key={"hour_start": "timestamp"},
    values={"n_refs": "bigint", "n_filings": "bigint"},
    merges={"n_filings": "sum(n_filings)"},
)

BUYING_WINDOWS = KeyedTable(
    "buying_windows",
    key={"cik": "string", "window_start": "timestamp"},
    values={"n_buyers": "bigint", "n_buys": "bigint", "buy_value": MONEY_TOTAL_TYPE},
    merges={"n_buyers": "sum(n_buyers)"},
)

DOWNLOAD_MATCHES = KeyedTable(
    "download_matches",
    key={"accession_number": "string"},
    values={"is_matched": "boolean", "fetch_id": "bigint", "fetched_at": "timestamp"},
    merges={
        "is_matched": "bool_or(is_matched)",
        "fetch_id": "min_by(fetch_id, (not is_matched, fetched_at, fetch_id))",
        "fetched_at": "min(fetched_at)",
    },
)


def track_positions(
    trades: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``POSITIONS``: each holding's net shares and the title on its latest filing."""
    positions = (
        with_symbol(trades)
        .groupBy(HOLDING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            total("qty").alias("net_qty"),
            F.max("acceptance_datetime").alias("last_accepted"),
            F.expr("max((acceptance_datetime, id, title)).title as title"),
        )
    )
    return start_stream(
        positions, store_path, POSITIONS.name, POSITIONS.upsert, "update", interval
    )


def count_hourly(
    refs: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_FILINGS``: ref and distinct filing counts per UTC hour of acceptance."""
    hourly_refs = refs.withColumn(
        "hour_start", F.window("acceptance_datetime", "1 hour")["start"]
    )
    updates, write_batch = _aggregate_with_distinct_count(
        hourly_refs,
        HOURLY_FILINGS,
        {"n_refs": F.count("*")},
        "accession_number",
        "n_filings",
    )
    return start_stream(
        updates, store_path, HOURLY_FILINGS.name, write_batch, "update", interval
    )


def watch_buying(
    trades: DataFrame,
    directory_files: DataFrame,
    store_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``BUYING_WINDOWS``: purchases per listed company in 14-day sliding windows."""
    directory = materialize_current_directory(directory_files)
    # Windows align to the Unix epoch (a Thursday), so offset by four days to start on Mondays.
    sliding_window = F.window("acceptance_datetime", "14 days", "7 days", "4 days")
    purchases = (
        with_cik(trades.filter(is_type(PURCHASE)), directory)
        .filter("cik is not null")
        .withColumn("window_start", sliding_window["start"])
    )
    aggs = {"n_buys": F.count("*"), "buy_value": sum_money(F.abs("value"))}
    updates, write_batch = _aggregate_with_distinct_count(
        purchases, BUYING_WINDOWS, aggs, "insider_name", "n_buyers"
    )
    return start_stream(
        updates, store_path, BUYING_WINDOWS.name, write_batch, "update", interval
    )


def buying_alerts(store: Store, min_buyers: int = 3) -> DataFrame:
    """Return stored windows in which at least ``min_buyers`` insiders of a company bought."""
    return BUYING_WINDOWS.read(store).filter(F.col("n_buyers") >= min_buyers)


def match_downloads(
    backlog: DataFrame,
    downloads: DataFrame,
    store_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``DOWNLOAD_MATCHES``: a filing's first successful download within a day of queueing.

    Uses a stream-stream join with no watermark, since either side may arrive first and the other
    arbitrarily late. The state holds an ID and timestamp per filing and per successful attempt, but
    no response body. Outer joins are unsupported without a watermark, so every filing is also
    upserted as unmatched on arrival, and the table's merge rules give precedence to a match.
    """
    key = "accession_number"
    within_one_day = (
        f"abs(unix_micros(fetched_at) - unix_micros(created_at)) <= {MICROS_PER_DAY}"
    )
    earliest_fetch_expr = (
        "min((fetched_at, fetch_id)) filter (where fetched_at is not null) as best"
    )

    def write_batch(store: Store, batch: DataFrame, marks: Mapping) -> None:
        earliest_fetches = batch.groupBy(key).agg(F.expr(earliest_fetch_expr))
        matches = earliest_fetches.selectExpr(
            key, "best is not null as is_matched", "best.*"
        )
        DOWNLOAD_MATCHES.upsert(store, matches, marks)

    filings = backlog.select(key, "created_at")
    attempts = downloads.filter(succeeded()).select(key, "fetch_id", "fetched_at")
    updates = (
        filings.join(attempts, key)
        .filter(within_one_day)
        .unionByName(filings, allowMissingColumns=True)
    )
    return start_stream(
        updates, store_path, DOWNLOAD_MATCHES.name, write_batch, interval=interval
    )


def _aggregate_with_distinct_count(
    df: DataFrame,
    table: KeyedTable,
    aggs: Mapping[str, Column],
    distinct_col: str,
    count_col: str,
) -> tuple[DataFrame, BatchWriter]:
    """Return a stream and batch writer that compute running aggregates and an exact distinct count.

    Streaming aggregations do not support exact distinct counts. The state holds one row per group
    and one per distinct value in it, rather than a set, so large groups are spread across all tasks
    and duplicates are combined before the shuffle. A value is new if it was first and last seen at
    the same batch timestamp, which Spark logs and reuses on replay. Each batch upserts the group's
    running aggregates and its count of new values, and the table sums those counts on merge.
    """
    updates = (
        df.withColumn("member", F.expr(f"explode(array(null, {distinct_col}))"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*table.key, "member")
        .agg(
            F.expr("min(batch_time) = max(batch_time) as is_new"),
            *(aggregate.alias(name) for name, aggregate in aggs.items()),
        )
    )

    def write_batch(store: Store, batch: DataFrame, marks: Mapping) -> None:
        group_totals = batch.groupBy(*table.key).agg(
            F.expr(f"count_if(is_new and member is not null) as {count_col}"),
            *(
                F.expr(f"max({name}) filter (where member is null) as {name}")
                for name in aggs
            ),
        )
        table.upsert(store, group_totals, marks)

    return updates, write_batch
