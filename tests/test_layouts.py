"""Small batches read and rewrite only a fraction of a large store. All test data is synthetic."""

import random
import re
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import (
    NOW,
    make_document,
    make_download,
    entry,
    page,
    processed,
    queued,
    ref,
    transaction,
)
from tests.support import (
    assert_rows_equal,
    by,
    measure_bytes_read,
    run_sql_definition,
    load,
    stop_at_commit,
    utc,
    write_rows,
)
from tests.test_plans import LARGE_SCALE_CONF, get_executed_plan, plan_of
from tradetrail import layouts
from tradetrail.filesystem import Folder
from tradetrail.layouts import (
    BUCKETS,
    FIRST_DAY,
    KEY,
    SLICE,
    YEAR,
    edition_of,
    labels_of,
)
from tradetrail.operators.joins import flag_members
from tradetrail.plans import backlog, lookups, queries, upkeep
from tradetrail.plans.committing import adopt_tables
from tradetrail.plans.rehearsal import DryRun
from tradetrail.schemas import (
    BACKLOG,
    DEQUEUED,
    DOWNLOADS,
    FEED_PAGES,
    LEDGER,
    PAYLOADS,
    REFS,
    TRADES,
    Table,
)
from tradetrail.scratch import materialize
from tradetrail.session import settings
from tradetrail.sources.tables import read_table
from tradetrail.store import Store
from tradetrail.streaming import filings
from tradetrail.streaming.inputs import stream_parquet

N_FILERS = 97
EDGE_CASE_KEYS = [
    "",
    " ",
    "it's",
    "back\\slash",
    "${env:HOME}",
    "é/=%",
    "0000000001-2x-000001",
]


def accession(number: int, year: int = 24) -> str:
    return f"{number % N_FILERS:010d}-{year}-{number // N_FILERS * 7:06d}"


def generate_filings(
    spark, n_rows: int, year: int = 24, per_day: int = 10_000
) -> DataFrame:
    """Generate filings for the first n_rows ``accession`` keys, with backlog and ledger columns."""
    return spark.range(n_rows).selectExpr(
        f"printf('%010d-{year}-%06d', id % {N_FILERS}, id div {N_FILERS} * 7) as {KEY}",
        "printf('%010d', pmod(hash(id), 5000)) as cik",
        "'pending' as status",
        "timestamp_seconds(1700000000 + pmod(hash(id), 10000000)) as acceptance_datetime",
        f"timestamp_seconds(1704067200 + id div {per_day} * 86400) as created_at",
        "timestamp_seconds(1704067200 + id) as processed_at",
    )


def get_total_table_size(store: Store, *tables: Table) -> int:
    return sum(
        Folder(store.spark, f).size() for table in tables for f in store.folders(table)
    )


def run_stream_batch(
    spark, job, table: Table, rows: list[dict], landing_dir: Path, store: Store
) -> int:
    """Write one batch to the landing directory, run the streaming job and return the bytes read."""
    write_rows(landing_dir / f"{store.version}.parquet", table, rows)
    stream = stream_parquet(spark, str(landing_dir), table, 1)
    return measure_bytes_read(
        spark, lambda: job(stream, store.path, NOW).awaitTermination()
    )


def test_poll_bytes_read_stay_constant_when_older_years_grow_tenfold(spark, tmp_path):
    listed_keys = [accession(number) for number in range(19_950, 20_050)]
    feed_page = page(
        *(entry(f"data/42/{key.replace('-', '')}/index.htm") for key in listed_keys)
    )
    n_bytes = []
    for rows_per_old_year in (20_000, 200_000):
        store = Store(spark, str(tmp_path / f"store-{rows_per_old_year}"))
        history_df = generate_filings(spark, rows_per_old_year, 22).union(
            generate_filings(spark, rows_per_old_year, 23)
        )
        store.commit(append={LEDGER: history_df.union(generate_filings(spark, 20_000))})
        n_bytes.append(
            run_stream_batch(
                spark,
                filings.queue_from_feed,
                FEED_PAGES,
                [feed_page],
                tmp_path / "feed",
                store,
            )
        )
        assert set(by(KEY, Store(spark, store.path).read(BACKLOG))) == set(
            listed_keys[50:]
        )
    assert n_bytes[1] < 1.02 * n_bytes[0] < 0.1 * get_total_table_size(store, LEDGER)


def test_single_filer_lookup_reads_fraction_of_year_partition(
    spark, store_path, tables
):
    store = Store(spark, store_path)
    store.commit(append={LEDGER: generate_filings(spark, 500_000)})
    filer_refs = [ref(accession(5 + N_FILERS * n)) for n in range(5_140, 5_170)]
    refs_df = read_table(spark, tables(filing_refs=filer_refs), REFS)
    n_added = []
    n_bytes = measure_bytes_read(
        spark, lambda: n_added.append(backlog.enqueue(refs_df, store_path, NOW))
    )
    assert n_added == [15]
    assert n_bytes < 0.05 * get_total_table_size(store, LEDGER)


def test_small_batch_reads_fraction_of_large_backlog(
    spark, tmp_path, store_path, monkeypatch
):
    # Avoid slicing: slice boundaries are sampled, so the bytes read would vary between runs.
    monkeypatch.setattr(layouts, "ROWS_PER_SLICE", 1_000_000)
    store = Store(spark, store_path)
    committed_df = generate_filings(spark, 90_000)
    backlog_df = generate_filings(spark, 1_000_000, per_day=500_000)
    store.commit(
        append={BACKLOG: backlog_df, DEQUEUED: committed_df, LEDGER: committed_df}
    )
    dequeued, first, second, unknown = (
        accession(N_FILERS * n) for n in (9, 2_000, 9_000, 20_000)
    )
    batch = [
        make_download(key, make_document(transaction()))
        for key in (dequeued, first, second, unknown)
    ]
    n_bytes = run_stream_batch(
        spark, filings.ingest_downloads, DOWNLOADS, batch, tmp_path / "texts", store
    )
    assert set(by(KEY, Store(spark, store_path).read(TRADES))) == {first, second}
    assert n_bytes < get_total_table_size(store, BACKLOG, DEQUEUED) / 8


@pytest.mark.parametrize(
    "table", [BACKLOG, DEQUEUED, LEDGER], ids=lambda table: table.name
)
def test_bloom_filters_skip_data_that_statistics_cannot(
    spark, store_path, tables, table
):
    store = Store(spark, store_path)
    store.commit(append={table: generate_filings(spark, 60_000, per_day=30_000)})
    missing_keys_in_range = [f"{filer:010d}-24-000701" for filer in range(N_FILERS)]
    n_scanned = {}
    for enabled in ("true", "false"):
        df = store.read(table)
        matched_df = df.filter(df[KEY].isin(missing_keys_in_range))
        with settings(spark, {"parquet.filter.bloom.enabled": enabled}):
            assert matched_df.collect() == []
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        n_scanned[enabled] = scan.metrics().apply("numOutputRows").value()
    assert n_scanned["true"] == 0 and n_scanned["false"] > 50_000


def test_small_batch_keys_are_pushed_down_to_all_three_tables(spark, store_path):
    store = Store(spark, store_path)
    batch_df = generate_filings(spark, 30)
    store.commit(append={BACKLOG: batch_df, DEQUEUED: batch_df, LEDGER: batch_df})
    with lookups.looked_up(store, batch_df) as filtered_dfs:
        plans = "".join(map(plan_of, filtered_dfs))
    assert len(re.findall(rf"PushedFilters: \[[^\]]*In\({KEY}", plans)) == 3


@pytest.mark.parametrize(
    "max_keys", [0, lookups.MAX_PUSHED_KEYS], ids=["hashed", "pushed"]
)
def test_hash_and_pushdown_lookups_find_edge_case_keys(
    spark, tables, monkeypatch, max_keys
):
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", max_keys)
    processed_keys, queued_keys, new_keys = (
        [f"{key}{suffix}" for key in (*EDGE_CASE_KEYS, accession(1, 21), accession(1))]
        for suffix in ("", "1", "2")
    )
    folder = tables(
        processed_filings=list(map(processed, processed_keys)),
        to_process=list(map(queued, queued_keys)),
        filing_refs=list(map(ref, processed_keys + queued_keys + new_keys)) * 2,
    )
    run = DryRun(spark, folder)
    refs_df = read_table(spark, folder, REFS)
    upkeep.migrate_layouts(spark, run.path)
    assert [
        backlog.enqueue(df, run.path, NOW) for df in (refs_df, refs_df.limit(0))
    ] == [len(new_keys), 0]
    assert set(by(KEY, run.appended(BACKLOG))) == set(new_keys)


def test_layout_migration_is_lossless_crash_safe_and_idempotent(spark, small_dir):
    run = DryRun(spark, small_dir)
    with stop_at_commit(1):
        upkeep.migrate_layouts(spark, run.path)
    for _ in range(2):
        upkeep.migrate_layouts(spark, run.path)
    store = Store(spark, run.path)
    assert store.version == 2
    assert [labels_of(folder)[YEAR] for folder in store.folders(LEDGER)] == [
        "21",
        "22",
        "23",
        "24",
    ]
    for table in (BACKLOG, LEDGER):
        assert_rows_equal(store.read(table), load(small_dir, table))


def test_small_daily_partitions_are_merged_and_large_ones_split(
    spark, store_path, monkeypatch
):
    monkeypatch.setattr(layouts, "ROWS_PER_SLICE", 10_000)
    store = Store(spark, store_path)
    merged_folders = store.write(BACKLOG, generate_filings(spark, 6_000, per_day=500))
    assert [labels_of(f)[FIRST_DAY] for f in merged_folders] == [
        "2024-01-01",
        "2024-01-05",
        "2024-01-09",
    ]
    split_folders = store.write(
        BACKLOG, generate_filings(spark, 50_000, per_day=50_000)
    )
    assert [labels_of(f)[FIRST_DAY] for f in split_folders] == ["2024-01-01"] * 5


@pytest.mark.parametrize("per_day", [10_000, 300_000], ids=["thirty days", "one day"])
def test_claim_rewrites_only_affected_partition(
    spark, store_path, monkeypatch, per_day
):
    monkeypatch.setattr(layouts, "ROWS_PER_SLICE", 30_000)
    before = Store(spark, store_path)
    df = generate_filings(spark, 300_000, per_day=per_day)
    before.commit(append={BACKLOG: df})
    n_bytes = measure_bytes_read(spark, lambda: backlog.claim(spark, store_path, 20))

    after = Store(spark, store_path)
    [rewritten] = set(before.folders(BACKLOG)) - set(after.folders(BACKLOG))
    claimed = by(KEY, after.read(BACKLOG).filter("status = 'in_progress'"))
    assert sorted(claimed) == sorted(map(accession, range(per_day)))[:20]
    assert after.read(BACKLOG).count() == 300_000
    # A day split into slices needs an extra scan to find the first slice's upper bound.
    assert n_bytes < (5 if per_day < 300_000 else 6) * Folder(spark, rewritten).size()


def test_claim_skips_later_slices_of_high_volume_day(spark, store_path, monkeypatch):
    monkeypatch.setattr(layouts, "ROWS_PER_SLICE", 500)
    store = Store(spark, store_path)
    store.commit(append={BACKLOG: generate_filings(spark, 6_000)})
    for folder in store.folders(BACKLOG):
        if labels_of(folder)[SLICE] != "0":
            # Add a deliberately corrupt file so that any read of this slice fails.
            Folder(spark, folder).create_text("damaged.parquet", "not Parquet at all")
    claimed = by(KEY, backlog.claim(spark, store_path, 20))
    assert sorted(claimed) == sorted(map(accession, range(6_000)))[:20]


def test_claim_preserves_order_when_first_slice_is_exhausted(
    spark, store_path, monkeypatch
):
    monkeypatch.setattr(layouts, "ROWS_PER_SLICE", 50)
    store = Store(spark, store_path)
    keys = sorted(map(accession, range(700)))
    status = F.expr(f"if({KEY} < '{keys[120]}', 'in_progress', status)")
    df = generate_filings(spark, 700).withColumn("status", status)
    for predicate in (df[KEY] < keys[600], df[KEY] >= keys[600]):
        store.commit(append={BACKLOG: df.filter(predicate)})
    assert sorted(by(KEY, backlog.claim(spark, store_path, 20))) == keys[120:140]


def test_claims_are_correct_with_overlapping_commits_and_dequeued_rows(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(layouts, "MIN_ROWS_PER_DAY", 9)
    monkeypatch.setattr(layouts, "ROWS_PER_SLICE", 25)
    choice = random.Random(3).choice
    timestamps = [
        utc("2024-01-01") + timedelta(hours=12 * n, seconds=-(n % 3)) for n in range(40)
    ]
    statuses = ["pending"] * 3 + ["in_progress"]
    rows = [queued(f"k{n}", choice(statuses), choice(timestamps)) for n in range(150)]
    store = Store(spark, DryRun(spark, tables(to_process=rows[:30])).path)
    for batch in (rows[30:90], rows[90:]):
        store.commit(
            append={BACKLOG: read_table(spark, tables(to_process=batch), BACKLOG)}
        )
    store.commit(
        append={DEQUEUED: read_table(spark, tables(to_process=rows[::5]), BACKLOG)}
    )
    del rows[::5]

    pending = sorted(
        (row["created_at"], row[KEY]) for row in rows if row["status"] == "pending"
    )
    for n in (1, 7, 30, 1000, 1):
        expected, pending = {key for _, key in pending[:n]}, pending[n:]
        assert set(by(KEY, backlog.claim(spark, store.path, n))) == expected
    after = Store(spark, store.path)
    assert after.version == store.version + 4
    assert_rows_equal(
        after.read(BACKLOG), [row | {"status": "in_progress"} for row in rows]
    )


def test_compaction_merges_only_recent_commits(spark, store_path, tables):
    store = Store(spark, store_path)
    store.commit(
        append={
            LEDGER: generate_filings(spark, 60_000, 23),
            BACKLOG: generate_filings(spark, 9),
        }
    )
    upkeep.compact(spark, store_path)
    baseline = Store(spark, store_path)
    for number in range(100, 103):
        folder = tables(
            filing_refs=[ref(accession(number))],
            processed_filings=[processed(accession(-number))],
        )
        backlog.enqueue(read_table(spark, folder, REFS), store_path, NOW)
        Store(spark, store_path).commit(
            append={LEDGER: read_table(spark, folder, LEDGER)}
        )
    for _ in range(2):
        upkeep.compact(spark, store_path)

    merged = Store(spark, store_path)
    assert merged.version == baseline.version + 7
    assert all(BUCKETS in labels_of(folder) for folder in baseline.folders(LEDGER))
    for table, n_rows in {LEDGER: 60_003, BACKLOG: 12}.items():
        assert merged.folders(table)[:-1] == baseline.folders(table)
        assert merged.read(table).count() == n_rows


@pytest.fixture(scope="module")
def compacted(spark, small_dir, tmp_path_factory) -> str:
    """Return the path of a relocated sample store with bucketed and uncompacted ledger data."""
    root = tmp_path_factory.mktemp("compacted")
    store = adopt_tables(spark, small_dir, str(root / "store"))
    ledger_df = store.read(LEDGER)
    is_recent = f"endswith({KEY}, '7')"
    store.commit(replace={LEDGER: ledger_df.filter(f"not {is_recent}")})
    upkeep.compact(spark, store.path)
    Store(spark, store.path).commit(append={LEDGER: ledger_df.filter(is_recent)})
    relocated_path = shutil.copytree(root / "store", root / "the team's store")
    for table in (REFS, PAYLOADS):
        write_rows(
            relocated_path / f"{table.name}.parquet", table, load(small_dir, table)
        )
    return str(relocated_path)


@pytest.mark.parametrize(
    "name",
    [
        "unprocessed_filings",
        "processed_flag",
        "reject_reprocessed",
        "dequeue_committed",
    ],
)
def test_bucketed_ledger_is_joined_without_shuffle(spark, small_dir, compacted, name):
    with settings(spark, LARGE_SCALE_CONF):
        result_df = getattr(queries, name)(spark, compacted)
        above_scan, _ = plan_of(result_df).split("Bucketed: true")
        assert "Exchange" not in above_scan.rpartition("Join")[2]
        assert_rows_equal(result_df, run_sql_definition(small_dir, name))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_skew_join_still_applies_with_bucketed_ledger(spark, compacted):
    folders = Store(spark, compacted).folders(LEDGER)
    assert len(set(map(edition_of, folders))) == 2
    hot_key = Store(spark, compacted).read(LEDGER).first()[KEY]
    key_expr = f"if(id % 3 = 0, '{hot_key}', string(id)) as {KEY}"
    refs_df = materialize(
        spark.range(0, 300_000, numPartitions=8).selectExpr(key_expr, "hash(id) as x")
    )
    with settings(spark, LARGE_SCALE_CONF):
        flagged_df = flag_members(
            refs_df, lookups.lookup_ledger(refs_df, folders), KEY, "is_processed"
        )
        assert "skew=true" in get_executed_plan(flagged_df)
    assert flagged_df.filter("is_processed").count() == 100_000
