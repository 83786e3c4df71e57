"""Tests for trade curation. All inline trades and filings are synthetic."""

from dataclasses import asdict
from operator import itemgetter

import pytest

from tests.brute_force import histories, trading
from tests.brute_force.filings import build_filings
from tests.brute_force.values import group_by, select_columns
from tests.samples import (
    NOW,
    make_low_cardinality_trades,
    directory,
    make_document,
    make_download,
    tag,
    trade,
    transaction,
)
from tests.support import (
    assert_rows_equal,
    by,
    run_sql_definition,
    load,
    stop_at_commit,
    utc,
)
from tradetrail import scratch
from tradetrail.plans import curation, queries
from tradetrail.plans.curation import (
    CURATED_TRADES,
    DROPPED_DUPLICATES,
    CurationReport,
    curate,
)
from tradetrail.schemas import AMENDMENTS, DIRECTORY_FILES, TRADES
from tradetrail.sources.tables import read_table
from tradetrail.store import Store


def brute_force_curation(input_dir: str, tables) -> list[dict]:
    _, amended = histories.amended(
        build_filings(load(input_dir, AMENDMENTS)), load(input_dir, TRADES), NOW
    )
    rows = [
        row | {"id": index, "stored_id": None if row["is_amended"] else row["id"]}
        for index, row in enumerate(amended)
    ]
    cik_lookup_dir = tables(
        filing_transactions=rows, directory_files=load(input_dir, DIRECTORY_FILES)
    )
    for match in run_sql_definition(cik_lookup_dir, "ticker_to_cik_as_of"):
        rows[match["id"]]["cik"] = match["cik"]
    name_lookup = {
        (n["symbol"], n["insider_name"]): n for n in trading.group_similar_names(rows)
    }
    rows = [
        row | name_lookup[row["ticker"].upper(), row["insider_name"]] for row in rows
    ]

    dedup_key = itemgetter(
        "symbol", "main_name", "trade_date", "x", "trade_type", "qty", "price"
    )
    deduplicated = [row for row in rows if not (row["trade_date"] and row["qty"])]
    for group in group_by(
        (r for r in rows if r["trade_date"] and r["qty"]), dedup_key
    ).values():
        _, earliest_accession = min(
            map(itemgetter("acceptance_datetime", "accession_number"), group)
        )
        deduplicated += [
            row for row in group if row["accession_number"] == earliest_accession
        ]
    outliers = group_by(
        run_sql_definition(tables(filing_transactions=deduplicated), "price_outliers"),
        "id",
    )
    columns = " ".join(CURATED_TRADES.columns)
    return [
        select_columns(row | {"is_outlier": row["id"] in outliers}, columns)
        for row in deduplicated
    ]


def run(spark, input_dir: str, store_path: str) -> CurationReport:
    input_dfs = (
        read_table(spark, input_dir, table)
        for table in (TRADES, AMENDMENTS, DIRECTORY_FILES)
    )
    return curate(*input_dfs, store_path)


def test_curation_matches_brute_force_on_sample_tables(spark, data_dir, tables):
    assert_rows_equal(
        queries.curate_trades(spark, data_dir), brute_force_curation(data_dir, tables)
    )


def test_curation_matches_brute_force_with_ties_and_nulls(spark, tables):
    directory_files = [
        directory((1, "ACME"), at=utc("2022-01-01")),
        directory((2, "acme")),
    ]
    input_dir = tables(
        filing_transactions=make_low_cardinality_trades(seed=8, n=4000),
        directory_files=directory_files,
    )
    expected = brute_force_curation(input_dir, tables)
    assert len(expected) < 4000 and any(row["is_outlier"] for row in expected)
    assert_rows_equal(queries.curate_trades(spark, input_dir), expected)


def test_report_counts_reconcile_and_failed_commit_preserves_tables(
    spark, tables, store_path
):
    amendment_tags = tag("documentType", "4/A") + tag(
        "dateOfOriginalSubmission", "2024-01-05"
    )
    amendment = make_document(
        transaction("7"),
        transaction("8", code="G"),
        ticker="BOLT",
        extra=amendment_tags,
    )
    accepted_later = {"acceptance_datetime": utc("2024-02-01")}
    input_dir = tables(
        filing_transactions=[
            *(
                trade(accession_number="first", insider_name="Doe Alexis")
                for _ in range(2)
            ),
            trade(
                accession_number="again", insider_name="DOE, ALEXIS", **accepted_later
            ),
            trade(accession_number="wrong", ticker="BOLT"),
        ],
        amendment_texts=[make_download("right", amendment, **accepted_later)],
    )
    report = run(spark, input_dir, store_path)
    assert report == CurationReport(
        n_read=4, n_displaced=1, n_added=2, n_repeats=1, n_published=4
    )
    with stop_at_commit(1):
        run(spark, tables(filing_transactions=[trade()]), store_path)

    store = Store(spark, store_path)
    assert by("accession_number", store.read(DROPPED_DUPLICATES), "repeats") == {
        "again": "first"
    }
    published_counts_df = store.read(CURATED_TRADES).groupBy("accession_number").count()
    assert by("accession_number", published_counts_df, "count") == {
        "first": 2,
        "right": 2,
    }
    assert store.marks == {CURATED_TRADES.name: asdict(report)}


def test_all_trades_are_staged_only_once(spark, tables, store_path, monkeypatch):
    trades = [trade(qty=qty) for qty in (*range(1, 50), 7)]
    original_save, row_counts = scratch.save, []

    def save_spy(df, *args):
        staged_df = original_save(df, *args)
        if "accession_number" in staged_df.columns:
            row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(scratch, "save", save_spy)
    assert run(spark, tables(filing_transactions=trades), store_path).n_repeats == 1
    assert [count for count in row_counts if count] == [50, 2]


def test_hash_collisions_are_not_flagged_as_duplicates(spark):
    # Hashing skips nulls, so the same value in a different column produces the same hash.
    trades_df = spark.sql(
        """select *, 'ACME' as symbol, 'Doe Alex' as main_name, date'2024-01-03' as trade_date,
                  5 as qty, 1.5 as price, timestamp_seconds(id) as acceptance_datetime
           from values (1, 'a', 'A', null), (2, 'b', null, 'A'), (3, 'c', 'A', null)
             as trades(id, accession_number, x, trade_type)"""
    )
    assert by("id", curation.flag_duplicates(trades_df), "repeats") == {
        1: None,
        2: None,
        3: "a",
    }


def test_row_count_mismatch_aborts_publish(spark, tables, store_path):
    with pytest.raises(ValueError, match="lost or repeated"):
        run(spark, tables(filing_transactions=[trade(id=1), trade(id=1)]), store_path)
    assert not Store(spark, store_path).version
