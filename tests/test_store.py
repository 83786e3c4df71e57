import shutil
from dataclasses import replace

import pytest

from tests.samples import trade
from tests.support import (
    assert_rows_equal,
    by,
    run_sql_definition,
    collect_rows,
    stop_at_commit,
    utc,
)
from tradetrail.plans import publishing
from tradetrail.plans.committing import adopt_tables
from tradetrail.schemas import TRADES, Table
from tradetrail.sources.tables import read_table
from tradetrail.store import KeyedTable, Store, StoreConflict

LEFT = Table("left", {"id": "bigint"})
RIGHT = Table("right", {"id": "bigint"})


def test_failed_commit_leaves_all_tables_unchanged(spark, store_path):
    store = Store(spark, store_path)
    store.commit(append={LEFT: spark.range(2)})
    failing_df = spark.range(1).selectExpr("raise_error('disk full') as id")
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            append={LEFT: spark.range(5)},
            replace={RIGHT: failing_df},
            marks={"seen": 1},
        )
    reopened = Store(spark, store_path)
    assert (
        reopened.read(LEFT).count(),
        reopened.read(RIGHT).count(),
        reopened.marks,
    ) == (2, 0, {})


def test_stale_writer_is_rejected_and_old_versions_stay_readable(spark, store_path):
    writer = Store(spark, store_path)
    stale_writer = Store(spark, store_path)
    writer.commit(append={LEFT: spark.range(2)})
    with pytest.raises(StoreConflict):
        stale_writer.commit(append={LEFT: spark.range(7)})
    writer.commit(replace={LEFT: spark.range(3)})
    assert [
        Store(spark, store_path, v).read(LEFT).count() for v in (0, 1, 2, None)
    ] == [0, 2, 3, 3]


def test_copied_store_reads_its_own_files(spark, store_path, tmp_path):
    Store(spark, store_path).commit(append={LEFT: spark.range(2)})
    copy_path = str(shutil.copytree(store_path, tmp_path / "copy"))
    df = Store(spark, copy_path).read(LEFT)
    assert df.count() == 2 and all(copy_path in path for path in df.inputFiles())
    assert read_table(spark, copy_path, TRADES).isEmpty()


def test_store_requires_only_latest_commit_file(spark, store_path, tmp_path):
    store = Store(spark, store_path)
    for _ in range(3):
        store.commit(append={LEFT: spark.range(1)})
    ignore_first_commit = shutil.ignore_patterns("0000000001.json")
    copied_store = Store(
        spark,
        str(shutil.copytree(store_path, tmp_path / "copy", ignore=ignore_first_commit)),
    )
    assert (copied_store.version, copied_store.read(LEFT).count()) == (3, 3)


def test_adopt_tables_rejects_existing_store(spark, small_dir, store_path):
    adopt_tables(spark, small_dir, store_path)
    with pytest.raises(FileExistsError):
        adopt_tables(spark, small_dir, store_path)


def test_compaction_preserves_upsert_results(spark, store_path):
    table = KeyedTable(
        "t", {"id": "bigint"}, {"latest": "int", "n": "bigint"}, {"n": "sum(n)"}
    )
    table, store = replace(table, max_folders=2), Store(spark, store_path)
    for n_rows, latest in [(4, 1), (3, 2), (2, "null"), (1, 4)]:
        table.upsert(
            store,
            spark.range(n_rows).selectExpr("id", f"int({latest}) as latest", "1 as n"),
        )
    assert [
        tuple(row.values()) for row in collect_rows(table.read(store).orderBy("id"))
    ] == [
        (0, 4, 4),
        (1, None, 3),
        (2, 2, 2),
        (3, 1, 1),
    ]


def test_publish_overwrites_all_or_selected_year_partitions(spark, tables, store_path):
    def make_trades(*years: int):
        rows = [trade(acceptance_datetime=utc(f"{year}-12-31 23:59")) for year in years]
        return read_table(spark, tables(filing_transactions=rows), TRADES)

    def count_rows_by_year(*years: int) -> dict:
        published = publishing.read_published(spark, store_path, years or None)
        return by("acceptance_year", publishing.control_totals(published), "n_rows")

    original = make_trades(2022, 2023, 2024)
    for _ in range(2):
        publishing.publish_by_year(original, store_path)
    assert_rows_equal(publishing.read_published(spark, store_path), original)

    unchanged_partition = Store(spark, store_path).folders(publishing.TRADES_BY_YEAR)[0]
    publishing.publish_by_year(
        make_trades(2022, 2022, 2023, 2023), store_path, years=[2023, 2024]
    )
    assert (count_rows_by_year(), count_rows_by_year(2023)) == (
        {2022: 1, 2023: 2},
        {2023: 2},
    )
    assert (
        Store(spark, store_path).folders(publishing.TRADES_BY_YEAR)[0]
        == unchanged_partition
    )


def test_replayed_or_interrupted_load_is_applied_exactly_once(
    spark, small_dir, store_path
):
    trades = read_table(spark, small_dir, TRADES)
    early_batch = trades.filter("id < 300")
    late_batch = trades.filter("id >= 300")
    assert publishing.merge_load(early_batch, store_path, "early")
    with stop_at_commit(1):
        publishing.merge_load(late_batch, store_path, "late")
    assert publishing.merge_load(late_batch, store_path, "late")
    assert not publishing.merge_load(early_batch, store_path, "early")
    totals = publishing.DAILY_TOTALS.read(Store(spark, store_path))
    assert_rows_equal(totals, run_sql_definition(small_dir, "merge_daily_totals"))
