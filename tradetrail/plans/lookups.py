"""Look up filings in the ledger and backlog without a full scan or shuffle.

Both lookups may return false positives, so callers still need an exact join. How much data is
skipped depends on the table ``layouts``, but the join result does not.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail import layouts
from tradetrail.layouts import BUCKETS, KEY, YEAR, edition_of, labels_of
from tradetrail.operators.joins import prefilter
from tradetrail.schemas import BACKLOG, DEQUEUED, LEDGER
from tradetrail.session import settings
from tradetrail.store import Store, read_folders

# With many more keys than this, most Bloom filters would return a false positive.
MAX_PUSHED_KEYS = 2_000

# Up to this many keys are checked individually against each page's min/max statistics.
_IN_FILTER_PUSHDOWN_CONF = {"spark.sql.parquet.pushdown.inFilterThreshold": "200"}


@contextmanager
def looked_up(store: Store, batch: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the backlog and ledger prefiltered to a batch's filings. Read them inside the block.

    Ledger partitions are pruned to the batch's accession years before file listing. For batches of
    up to ``MAX_PUSHED_KEYS`` rows, keys are pushed down to Parquet, which skips row groups and
    pages using statistics and Bloom filters. Larger batches use a hashed filter on the executors.
    """
    spark = store.spark
    n_rows, years = batch.agg(
        F.count("*"), F.collect_set(layouts.accession_year())
    ).first()
    key_filter = (
        _build_pushdown_filter(batch)
        if n_rows <= MAX_PUSHED_KEYS
        else prefilter(batch, KEY)
    )
    ledger_folders = [
        f for f in store.folders(LEDGER) if labels_of(f).get(YEAR) in (None, *years)
    ]
    enqueued = key_filter(read_folders(spark, BACKLOG, store.folders(BACKLOG)))
    backlog = enqueued.join(key_filter(store.read(DEQUEUED)), KEY, "left_anti")
    with settings(spark, _IN_FILTER_PUSHDOWN_CONF):
        yield backlog, key_filter(store.read(LEDGER, ledger_folders))


def lookup_ledger(filings: DataFrame, folders: list[str]) -> DataFrame:
    """Read the ledger from ``folders``, prefiltered to ``filings``, which can be any size.

    Most of a compacted ledger is bucketed. The lookup keys are deduplicated and repartitioned to
    match the buckets, so only matching and recent entries are passed downstream.
    """
    spark = filings.sparkSession
    bucketed_folders = [f for f in folders if BUCKETS in labels_of(f)]
    entries = read_folders(
        spark, LEDGER, [f for f in folders if f not in bucketed_folders]
    )
    for base_path, n_buckets in {
        edition_of(f): int(labels_of(f)[BUCKETS]) for f in bucketed_folders
    }.items():
        bucketed_entries = layouts.read_bucketed(
            spark, base_path, n_buckets, LEDGER.schema
        )
        keys = filings.select(KEY).distinct().repartition(n_buckets, KEY)
        entries = entries.union(bucketed_entries.join(keys, KEY, "left_semi"))
    return entries


def _build_pushdown_filter(batch: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build an IN filter on the batch's keys.

    Keys are hex-encoded so they need no escaping and can be sent to the JVM in a single call.
    """
    hex_keys = {row[0] for row in batch.select(F.hex(KEY)).dropna().collect()}
    literals = ", ".join(f"cast(x'{key}' as string)" for key in hex_keys)
    predicate = F.expr(f"{KEY} in ({literals or 'null'})")
    return lambda df: df.filter(predicate)
