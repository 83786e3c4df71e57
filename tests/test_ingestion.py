from collections import Counter

import pytest
from pyspark import TaskContext

from tests.brute_force.filings import build_filings, simulate_ingestion
from tests.brute_force.values import group_by, select_columns
from tests.odd_filings import make_edge_case_downloads, make_structural_variants
from tests.samples import (
    ACCEPTED_AT,
    NOW,
    make_document,
    downloads,
    processed,
    queued,
    trade,
    transaction,
)
from tests.support import (
    assert_new_trades,
    assert_rows_equal,
    by,
    run_sql_definition,
    load,
    collect_rows,
    stop_at_commit,
    utc,
)
from tradetrail.layouts import edition_of
from tradetrail.plans import ingestion, queries
from tradetrail.plans.committing import OUTCOMES
from tradetrail.plans.ingestion import ingest
from tradetrail.plans.refresh import refresh
from tradetrail.plans.rehearsal import DryRun
from tradetrail.plans.upkeep import compact, requeue_empty
from tradetrail.schemas import (
    BACKLOG,
    DIRECTORY_FILES,
    DOWNLOADS,
    LEDGER,
    SUBMISSION_FILES,
    TRADES,
)
from tradetrail.sources.tables import read_table
from tradetrail.store import Store


def brute_force_ingestion(
    input_dir: str, backlog: list[dict] | None = None
) -> tuple[list[dict], list[dict]]:
    filings = build_filings(load(input_dir, DOWNLOADS))
    return simulate_ingestion(
        filings, backlog or load(input_dir, BACKLOG), load(input_dir, LEDGER), NOW
    )


def assert_ingestion_complete(
    run: DryRun, input_dir: str, backlog: list[dict] | None = None
) -> None:
    """Assert that the store matches the result of a single uninterrupted run."""
    outcomes, trades = brute_force_ingestion(input_dir, backlog)
    assert_new_trades(run.appended(TRADES), trades, input_dir)
    committed = [
        processed(o["accession_number"], NOW) for o in outcomes if o["committed"]
    ]
    assert_rows_equal(run.after(LEDGER), load(input_dir, LEDGER) + committed)
    assert by("accession_number", run.after(BACKLOG), "status") == {
        o["accession_number"]: "in_progress" for o in outcomes if not o["committed"]
    }


def test_ingestion_matches_brute_force(spark, data_dir):
    outcomes, trades = brute_force_ingestion(data_dir)
    assert_rows_equal(queries.ingest_outcomes(spark, data_dir), outcomes)
    assert_new_trades(queries.ingest_backlog(spark, data_dir), trades, data_dir)
    assert_new_trades(queries.assign_ids(spark, data_dir), trades, data_dir)
    assert_rows_equal(
        queries.processing_summary(spark, data_dir),
        [
            {
                "outcome": outcome,
                "n_filings": len(rows),
                "n_committed": sum(row["committed"] for row in rows),
                "n_rows": sum(row["n_rows"] for row in rows),
            }
            for outcome, rows in (
                group_by(outcomes, "outcome") | {"ALL": outcomes}
            ).items()
        ],
    )


def test_edge_case_documents_are_ingested_or_rejected_with_reasons(spark, tables):
    download_rows = make_edge_case_downloads()
    accessions = {download["accession_number"] for download in download_rows} | {
        "never-fetched"
    }
    input_dir = tables(
        filing_texts=download_rows,
        to_process=[queued(accession) for accession in accessions],
        processed_filings=[processed("odd-0")],
    )
    run = DryRun(spark, input_dir)
    report = ingest(read_table(spark, input_dir, DOWNLOADS), run.path, NOW)
    assert_ingestion_complete(run, input_dir)
    assert report.outcomes == Counter(
        row["outcome"] for row in brute_force_ingestion(input_dir)[0]
    )
    assert len(report.outcomes) == 7
    rejected = collect_rows(run.after(OUTCOMES).filter("outcome = 'rejected'"))
    assert {reason for row in rejected for reason in row["reasons"].split(",")} >= {
        *("bad_amount", "bad_x", "long_ticker", "price_range", "qty_range")
    }


def test_structural_variants_produce_the_same_trade(spark, tables):
    bodies = make_structural_variants()
    input_dir = tables(
        filing_texts=downloads(**bodies), to_process=list(map(queued, bodies))
    )
    stored_trades = by("accession_number", queries.ingest_backlog(spark, input_dir))
    assert {
        key: tuple(
            select_columns(
                row, "ticker insider_name title x trade_type qty price"
            ).values()
        )
        for key, row in stored_trades.items()
    } == dict.fromkeys(
        bodies, ("ACME", "Doe Alex", "Chief Widget Officer", "D", "S", -100, 10)
    )


def test_resumed_run_reports_all_filings_in_store(spark, data_dir):
    outcomes, new_trades = brute_force_ingestion(data_dir)
    trades = group_by(load(data_dir, TRADES) + new_trades, "accession_number")
    processed_times = {
        row["accession_number"]: row["processed_at"] for row in load(data_dir, LEDGER)
    }
    processed_times |= {o["accession_number"]: NOW for o in outcomes if o["committed"]}
    statuses = {
        o["accession_number"]: "in_progress" for o in outcomes if not o["committed"]
    }
    assert_rows_equal(
        queries.resume_ingest(spark, data_dir),
        [
            {
                "accession_number": key,
                "n_rows": len(trades[key]),
                "net_qty": sum(row["qty"] or 0 for row in trades[key]),
                "processed_at": processed_times.get(key),
                "status": statuses.get(key),
            }
            for key in {*trades, *processed_times, *statuses}
        ],
    )


@pytest.mark.parametrize(
    "commit, after", [(1, False), (2, False), (2, True), (3, False), (4, True)]
)
def test_crash_at_any_commit_causes_no_data_loss_or_duplicates(
    spark, small_dir, commit, after
):
    run = DryRun(spark, small_dir)
    downloads_df = read_table(spark, small_dir, DOWNLOADS)
    with stop_at_commit(commit, after):
        ingest(downloads_df, run.path, NOW, batch_size=30)
    assert (
        run.appended(TRADES)
        .join(run.after(LEDGER), "accession_number", "left_anti")
        .isEmpty()
    )
    ingest(downloads_df, run.path, NOW)
    assert_ingestion_complete(run, small_dir)


def test_task_retries_do_not_change_results(spark, small_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    downloads_df = read_table(spark, small_dir, DOWNLOADS).repartition(4)
    run = DryRun(spark, small_dir)
    ingest(
        downloads_df.mapInArrow(fail_first_attempt, downloads_df.schema), run.path, NOW
    )
    assert_ingestion_complete(run, small_dir)


def test_partial_run_processes_oldest_filings_first(spark, small_dir):
    run = DryRun(spark, small_dir)
    ingest(
        read_table(spark, small_dir, DOWNLOADS),
        run.path,
        NOW,
        batch_size=30,
        max_batches=1,
    )
    sorted_backlog = sorted(
        (r["created_at"], r["accession_number"]) for r in load(small_dir, BACKLOG)
    )
    accessions = [accession for _, accession in sorted_backlog]
    assert set(by("accession_number", run.after(OUTCOMES))) == set(accessions[:30])
    uncommitted = set(accessions) - set(by("accession_number", run.appended(LEDGER)))
    statuses = by("accession_number", run.after(BACKLOG), "status")
    assert statuses == dict.fromkeys(uncommitted, "in_progress")


def test_partial_and_resumed_runs_parse_each_document_once(spark, tables, monkeypatch):
    bodies = dict.fromkeys("abcde", make_document(transaction()))
    input_dir = tables(
        filing_texts=downloads(**bodies), to_process=list(map(queued, bodies))
    )
    original_parse = ingestion.parse_attempts
    parsed_accessions = []

    def parse_spy(df):
        parsed_accessions.append(set(by("accession_number", df)))
        return original_parse(df)

    monkeypatch.setattr(ingestion, "parse_attempts", parse_spy)
    row_counts = by(
        "accession_number", queries.resume_ingest(spark, input_dir), "n_rows"
    )
    assert row_counts == dict.fromkeys(bodies, 1)
    assert parsed_accessions == [set("abc"), set("de")]


def test_batches_avoid_rescans_and_backlog_rewrites_and_compaction_preserves_rows(
    spark, small_dir
):
    run = DryRun(spark, small_dir)
    downloads_df = read_table(spark, small_dir, DOWNLOADS)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    ingest(
        downloads_df.mapInArrow(count_rows, downloads_df.schema),
        run.path,
        NOW,
        batch_size=29,
    )
    assert_ingestion_complete(run, small_dir)
    assert n_read.value == downloads_df.count()
    claim_snapshot = Store(spark, run.path, version=2)
    final_snapshot = Store(spark, run.path)
    assert final_snapshot.version > 4 and final_snapshot.folders(
        BACKLOG
    ) == claim_snapshot.folders(BACKLOG)
    assert_rows_equal(DryRun(spark, run.path).before(BACKLOG), run.after(BACKLOG))
    assert_rows_equal(read_table(spark, run.path, BACKLOG), run.after(BACKLOG))

    rows_before_compaction = {
        table: collect_rows(run.after(table)) for table in (BACKLOG, LEDGER, TRADES)
    }
    compact(spark, run.path)
    assert not Store(spark, run.path).folders(BACKLOG.removals)
    for table, rows in rows_before_compaction.items():
        assert len(set(map(edition_of, Store(spark, run.path).folders(table)))) == 1
        assert_rows_equal(run.after(table), rows)


def test_refresh_matches_brute_force(spark, data_dir):
    backlog = run_sql_definition(data_dir, "discover_filings")
    outcomes, new_trades = brute_force_ingestion(data_dir, backlog)
    trades = group_by(new_trades, "accession_number")
    assert_rows_equal(
        queries.discover_and_ingest(spark, data_dir),
        [
            select_columns(row | outcome, "accession_number cik is_new outcome n_rows")
            | {
                f"net_{c}": sum(t[c] for t in trades[row["accession_number"]])
                for c in ("qty", "value")
            }
            for row, outcome in zip(backlog, outcomes, strict=True)
        ],
    )


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_refresh_is_restartable_and_idempotent(spark, small_dir, commit):
    run = DryRun(spark, small_dir)
    input_dfs = [
        read_table(spark, small_dir, t)
        for t in (DIRECTORY_FILES, SUBMISSION_FILES, DOWNLOADS)
    ]
    with stop_at_commit(commit, after=commit == 3):
        refresh(*input_dfs, run.path, NOW)
    discovery_report, ingestion_report = refresh(*input_dfs, run.path, NOW)
    assert (discovery_report.n_added > 0, ingestion_report.n_committed > 0) == (
        commit == 1,
        commit < 3,
    )
    assert_ingestion_complete(
        run, small_dir, run_sql_definition(small_dir, "discover_filings")
    )


def test_requeueing_matches_brute_force(spark, data_dir):
    filings = build_filings(load(data_dir, DOWNLOADS))
    trades_by_accession, backlog_by_accession = (
        group_by(load(data_dir, t), "accession_number") for t in (TRADES, BACKLOG)
    )
    expected = [
        row
        | {
            "cik": filings[key].attempt["cik"],
            "n_rows": len(extracted_trades),
            "was_queued": key in backlog_by_accession,
        }
        for row in load(data_dir, LEDGER)
        if (key := row["accession_number"]) in filings
        and key not in trades_by_accession
        and (extracted_trades := filings[key].combined())
    ]
    assert expected
    assert_rows_equal(queries.requeue_empty_filings(spark, data_dir), expected)


def test_filings_are_requeued_atomically_and_then_ingested(spark, tables):
    with_timestamp = make_document(transaction())
    without_timestamp = make_document(transaction(), time=None)
    bodies = {
        "timed": with_timestamp,
        "untimed": without_timestamp,
        "held": with_timestamp,
        "bare": make_document(),
        "kept": with_timestamp,
    }
    input_dir = tables(
        filing_texts=downloads(**bodies),
        processed_filings=[processed(key, utc("2024-03-01")) for key in bodies],
        to_process=[queued("held", "in_progress"), queued("other", "in_progress")],
        filing_transactions=[trade(accession_number="kept")],
    )
    run = DryRun(spark, input_dir)
    downloads_df = read_table(spark, input_dir, DOWNLOADS)
    with stop_at_commit(1):
        requeue_empty(downloads_df, run.path, NOW)
    assert requeue_empty(downloads_df, run.path, NOW).count() == 3
    assert set(by("accession_number", run.after(LEDGER))) == {"bare", "kept"}
    assert_rows_equal(
        run.after(BACKLOG),
        [
            queued("held", at=ACCEPTED_AT),
            queued("other", "in_progress"),
            queued("timed", at=NOW) | {"acceptance_datetime": utc("2024-01-05 16:30")},
            queued("untimed", at=NOW) | {"acceptance_datetime": utc("2024-03-01")},
        ],
    )
    assert requeue_empty(downloads_df, run.path, NOW).isEmpty()
    assert ingest(downloads_df, run.path, NOW).n_trades == 3
