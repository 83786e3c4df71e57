"""Tests for archiving forms and exhibits. All filings, including malformed ones, are synthetic."""

import random
import re
from hashlib import sha256

from tests.brute_force.filings import Filing
from tests.brute_force.values import group_by
from tests.samples import ACCEPTED_AT, make_document, make_download, downloads
from tests.support import (
    assert_rows_equal,
    by,
    measure_bytes_read,
    load,
    collect_rows,
    stop_at_commit,
    utc,
)
from tradetrail.filesystem import Folder
from tradetrail.plans import archive, queries
from tradetrail.schemas import AMENDMENTS, DOWNLOADS, HISTORIES
from tradetrail.sources.tables import read_table
from tradetrail.store import Store


def part(part_type: str, content: str) -> str:
    return f"<DOCUMENT>\n<TYPE>{part_type}\n<TEXT>{content}</TEXT>\n</DOCUMENT>\n"


COMPLETE_BODY = part("4", make_document()) + part("EX-24", "Power of attorney")
TRUNCATED_BODY = COMPLETE_BODY[:120]


def extract_parts(attempts: list[dict]) -> list[dict]:
    successful = [
        attempt for attempt in attempts if Filing("", [attempt]).state != "failed"
    ]
    longest = min(
        successful, key=lambda a: (-len(a["body"]), a["fetch_id"]), default=None
    )
    best_attempt = Filing("", attempts).attempt or longest
    parts = []
    pattern = r"(?s)<DOCUMENT>(.*?)(?=(</DOCUMENT>)|<DOCUMENT>|\Z)"
    for pos, (text, end_tag) in enumerate(
        re.findall(pattern, best_attempt["body"] if best_attempt else "")
    ):
        type_match = re.search(r"<TYPE>([^\n]*)", text)
        content_match = re.search(r"(?s)<TEXT>(.*?)(?:</TEXT>|\Z)", text)
        parts.append(
            {
                "pos": pos,
                "fetch_id": best_attempt["fetch_id"],
                "part_type": type_match and type_match[1].strip(" \t\r") or None,
                "is_complete": bool(end_tag),
                "content": content_match and content_match[1],
                "sha256": content_match
                and sha256(content_match[1].encode()).hexdigest(),
            }
        )
    return parts


def brute_force_archive(input_dir: str) -> list[dict]:
    return [
        {"source": table.name, "accession_number": accession} | part_row
        for table in (DOWNLOADS, AMENDMENTS, HISTORIES)
        for accession, attempts in group_by(
            load(input_dir, table), "accession_number"
        ).items()
        for part_row in extract_parts(attempts)
    ]


def test_sample_tables_match_brute_force(spark, data_dir):
    assert_rows_equal(
        queries.archive_filing_parts(spark, data_dir), brute_force_archive(data_dir)
    )


def test_edge_case_envelopes_match_brute_force(spark, tables):
    attempts = downloads(
        twice=COMPLETE_BODY * 2,
        unclosed=COMPLETE_BODY.replace("</DOCUMENT>", "", 1).replace("</TEXT>", "", 1),
        bare="</DOCUMENT><DOCUMENT><DOCUMENT></DOCUMENT></DOCUMENT><TEXT>x<DOCUMENT>",
        padded=part(" \tEX 99\r", " é&amp;\r\n<TYPE>5<TEXT>") + part(" \r", ""),
        miscased="<document>a</DOCUMENT><DOCUMENT></TEXT><text>b<TYPE>4</DOCUMENT>x\n",
        empty="",
    )
    attempts += [
        make_download("cut", body)
        for body in (
            TRUNCATED_BODY[:60],
            f"{TRUNCATED_BODY}a",
            f"{TRUNCATED_BODY}é",
            TRUNCATED_BODY,
        )
    ] * 2
    attempts += [
        make_download("read", COMPLETE_BODY * 3),
        make_download("read", COMPLETE_BODY, at=utc("2024-01-01")),
    ]
    attempts += [
        make_download("failed", COMPLETE_BODY, status=404),
        make_download("failed", None),
    ]
    history_attempts = [
        make_download("twice", TRUNCATED_BODY, acceptance_datetime=ACCEPTED_AT)
    ]
    input_dir = tables(filing_texts=attempts, history_texts=history_attempts)
    assert_rows_equal(
        queries.archive_filing_parts(spark, input_dir), brute_force_archive(input_dir)
    )


def test_incremental_runs_add_only_new_filings_and_better_attempts(
    spark, tables, store_path
):
    def run_archive(attempts: list[dict]) -> dict:
        downloads_df = read_table(spark, tables(filing_texts=attempts), DOWNLOADS)
        return archive.archive_downloads({DOWNLOADS.name: downloads_df}, store_path)

    first_batch = downloads(
        good=COMPLETE_BODY, mended=TRUNCATED_BODY, found=None, plain=make_document()
    )
    second_batch = downloads(
        good=COMPLETE_BODY * 2,
        mended=COMPLETE_BODY,
        found=COMPLETE_BODY,
        new=TRUNCATED_BODY,
    )
    assert run_archive(first_batch) == {
        "whole": 1,
        "incomplete": 1,
        "failed": 1,
        "no_part": 1,
    }
    with stop_at_commit(1):
        run_archive(second_batch)
    assert [run_archive(second_batch), run_archive(first_batch)] == [
        {"whole": 2, "incomplete": 1},
        {},
    ]

    store = Store(spark, store_path)
    assert store.version == 2
    assert_rows_equal(
        archive.read_archived_parts(store),
        brute_force_archive(tables(filing_texts=first_batch + second_batch)),
    )
    invalid_df = store.read(archive.ARCHIVED_FILINGS).filter("finding != 'whole'")
    assert by("accession_number", invalid_df, "finding") == {
        "plain": "no_part",
        "new": "incomplete",
    }
    exhibits_df = store.read(archive.EXHIBITS)
    assert [row["part_type"] for row in collect_rows(exhibits_df)] == ["EX-24"] * 3
    assert not any(archive.FORMS.name in path for path in exhibits_df.inputFiles())


def test_each_filing_body_is_read_back_once(spark, tables, store_path):
    # Random content does not compress, so every scan of the bodies reads as much as the first.
    rng = random.Random(1)
    bodies = (
        part(part_type, rng.randbytes(20_000).hex())
        for part_type in ["4", "EX-24"] * 50
    )
    input_dir = tables(
        filing_texts=[make_download(str(i), body) for i, body in enumerate(bodies)]
    )
    sources = {DOWNLOADS.name: read_table(spark, input_dir, DOWNLOADS)}
    bytes_read = measure_bytes_read(
        spark, lambda: archive.archive_downloads(sources, store_path)
    )
    assert bytes_read < 2.5 * Folder(spark, input_dir).size()


def test_each_filing_is_recorded_once_regardless_of_parts(spark, tables, store_path):
    attempts = downloads(
        whole=COMPLETE_BODY * 2,
        exhibit_first=part("EX-24", "a") + part("4/A", "b"),
        untyped=part("", "c") + part("", "d"),
        plain="no envelope",
        failed=None,
    )
    attempts = [*attempts, make_download(None, part("4", "e"))] * 2
    downloads_df = read_table(spark, tables(filing_texts=attempts), DOWNLOADS)
    report = archive.archive_downloads({DOWNLOADS.name: downloads_df}, store_path)
    assert report == {"whole": 4, "no_part": 1, "failed": 1}

    store = Store(spark, store_path)
    part_counts = by(
        "accession_number", store.read(archive.ARCHIVED_FILINGS), "n_parts"
    )
    assert part_counts == {
        "whole": 4,
        "exhibit_first": 2,
        "untyped": 2,
        "plain": 0,
        "failed": 0,
        None: 1,
    }
    forms, exhibits = (
        {
            (row["accession_number"], row["pos"])
            for row in collect_rows(store.read(table))
        }
        for table in (archive.FORMS, archive.EXHIBITS)
    )
    assert forms == {
        ("whole", 0),
        ("whole", 2),
        ("exhibit_first", 1),
        ("untyped", 0),
        (None, 0),
    }
    assert exhibits == {
        ("whole", 1),
        ("whole", 3),
        ("exhibit_first", 0),
        ("untyped", 1),
    }


def test_empty_input_creates_no_commit(spark, tables, store_path):
    downloads_df = read_table(spark, tables(), DOWNLOADS)
    assert archive.archive_downloads({DOWNLOADS.name: downloads_df}, store_path) == {}
    assert Store(spark, store_path).version == 0
