from pathlib import Path

import pytest

from tests.samples import (
    NOW,
    directory,
    make_download,
    processed,
    queued,
    ref,
    submissions,
)
from tests.support import assert_rows_equal, by, load, utc, write_rows
from tradetrail.plans import backlog, fetching, queries
from tradetrail.plans.discovery import INVALID_FILES, discover
from tradetrail.plans.rehearsal import DryRun
from tradetrail.schemas import BACKLOG, DIRECTORY_FILES, REFS, SUBMISSION_FILES
from tradetrail.sources.tables import read_table

EARLY = "2024-01-01T00:00:00Z"
LATE = "2024-01-02T00:00:00Z"


def test_discovery_deduplicates_new_form_4_filings_keeping_earliest(spark, tables):
    input_dir = tables(
        directory_files=[directory((1, "ONE"), (2, "TWO"), (2, "TWO-B"), (3, "IDLE"))],
        submission_files=[
            submissions(
                "0000000001",
                ("joint", "4", LATE),
                ("amended", "4/A", LATE),
                ("old", "4", LATE),
            ),
            submissions("0000000002", ("joint", "4", LATE), ("waiting", "4", LATE)),
            submissions("0000000002", ("joint", "4", EARLY)),
            submissions("0000000002", body="<html>"),
            submissions("0000000009", ("unlisted", "4", EARLY)),
        ],
        processed_filings=[processed("old")],
        to_process=[queued("waiting", "in_progress")],
    )
    summary = by("cik", queries.discovery_summary(spark, input_dir))
    assert {
        cik[-3:]: (r["n_ciks"], r["n_found"], r["n_added"])
        for cik, r in summary.items()
    } == {
        "001": (1, 2, 0),
        "002": (1, 2, 1),
        "003": (1, 0, 0),
        "ALL": (3, 4, 1),
    }

    dry_run = DryRun(spark, input_dir)
    source_dfs = [
        read_table(spark, input_dir, table)
        for table in (DIRECTORY_FILES, SUBMISSION_FILES)
    ]
    first = discover(*source_dfs, dry_run.path, NOW)
    second = discover(*source_dfs, dry_run.path, NOW)
    assert (first.n_companies, first.n_found, first.n_added, first.n_invalid_files) == (
        3,
        4,
        1,
        1,
    )
    assert second.n_added == 0
    added_row = queued("joint", cik="0000000002", at=NOW) | {
        "acceptance_datetime": utc("2024-01-01")
    }
    assert_rows_equal(
        dry_run.after(BACKLOG), [queued("waiting", "in_progress"), added_row]
    )
    assert by("source", dry_run.after(INVALID_FILES), "problem") == {
        "submission_files": "unreadable"
    }


def test_enqueue_creates_store_and_is_idempotent(spark, tables, store_path):
    refs_df = read_table(
        spark, tables(filing_refs=[ref("a"), ref("a", cik="1"), ref("A")]), REFS
    )
    assert [backlog.enqueue(refs_df, store_path, NOW) for _ in range(2)] == [2, 0]
    assert len(list(Path(store_path, BACKLOG.name).iterdir())) == 1


def test_claims_are_oldest_first_and_do_not_overlap(spark, tables):
    rows = [
        queued("c", at=utc("2024-01-01")),
        queued("b", at=utc("2024-01-02")),
        queued("a", at=utc("2024-01-02")),
        queued("taken", "in_progress", at=utc("2023-01-01")),
    ]
    dry_run = DryRun(spark, tables(to_process=rows))
    claims = [
        set(by("accession_number", backlog.claim(spark, dry_run.path, n)))
        for n in (2, 5, 1)
    ]
    assert claims == [{"c", "a"}, {"b"}, set()]
    with pytest.raises(ValueError):
        backlog.claim(spark, dry_run.path, 0)
    backlog.recover(spark, dry_run.path)
    assert_rows_equal(
        dry_run.after(BACKLOG), [row | {"status": "pending"} for row in rows]
    )


def test_dry_run_requires_only_tables_read_by_job(spark, tmp_path):
    write_rows(tmp_path / "to_process.parquet", BACKLOG, [queued("a")])
    claimed_df = queries.claim_batch(spark, str(tmp_path))
    assert by("status", claimed_df, "claimed") == {"in_progress": True}


def test_claim_is_exact_when_exceeding_rows_per_task(spark, data_dir):
    pending = [row for row in load(data_dir, BACKLOG) if row["status"] == "pending"]
    pending.sort(key=lambda row: (row["created_at"], row["accession_number"]))
    claimed_df = backlog.oldest_pending(
        read_table(spark, data_dir, BACKLOG), 333, rows_per_task=50
    )
    assert_rows_equal(claimed_df, pending[:333])


def test_manifest_excludes_downloaded_filings(spark, tables, store_path):
    input_dir = tables(
        to_process=[queued("0000000042-24-000001"), queued("landed")],
        filing_texts=[
            make_download("0000000042-24-000001", None),
            make_download("landed", "text"),
        ],
    )
    fetching.write_manifest(
        queries.fetch_manifest(spark, input_dir, "https://host.example"), store_path
    )
    assert "".join(part.read_text() for part in Path(store_path).glob("part-*")) == (
        "https://host.example/Archives/edgar/data/"
        "0000000042/000000004224000001/0000000042-24-000001.txt\n"
    )
