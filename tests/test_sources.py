import json
from pathlib import Path

import pytest

from tests.brute_force.feed import parse_feed_refs
from tests.brute_force.values import group_by
from tests.samples import (
    ACCEPTED_AT,
    directory,
    make_document,
    entry,
    page,
    queued,
    ref,
    submissions,
    trade,
)
from tests.support import (
    assert_rows_equal,
    by,
    run_sql_definition,
    load,
    collect_rows,
    utc,
)
from tradetrail.plans.queries import feed_index_reconciliation
from tradetrail.schemas import DIRECTORY_FILES, DOWNLOADS, FEED_PAGES, SUBMISSION_FILES
from tradetrail.sources import queries
from tradetrail.sources.files import read_files
from tradetrail.sources.screening import write_with_quarantine

TIME = "2024-01-05T21:30:00.000Z"


def collect_problems(spark, folder: str) -> list[str]:
    problems = by("item_id", queries.invalid_inputs(spark, folder), "problem")
    return [problems[item_id] for item_id in sorted(problems)]


def test_directory_uses_latest_valid_file_in_document_order(spark, tables):
    body = """{"9": {"cik_str": 42, "ticker": "ACME", "title": 1},
               "1": {"cik_str": "0000000042", "ticker": " acme-b"},
               "1": {"cik_str": 12345678901, "ticker": ""}}"""
    later = utc("2024-06-01")
    # Each of the later files is deliberately malformed in one way.
    unreadable = [
        body[:50],
        body + " junk",
        body + "}",
        "[]",
        '{"0": 5}',
        "",
        "{'0': {}}",
    ]
    bad_entries = [
        (1, None),
        (None, "A"),
        (1.5, "A"),
        (1e30, "A"),
        (True, "A"),
        (1, 5),
        ([1], "A"),
    ]
    folder = tables(
        directory_files=[
            directory((1, "OLDER")),
            directory(body=body),
            directory(body=None, at=later),
            *(directory(body=text, at=later) for text in unreadable),
            *(directory((2, "FINE"), bad_entry, at=later) for bad_entry in bad_entries),
            directory(body='{"0": null}', at=later),
        ]
    )
    assert collect_rows(queries.company_directory(spark, folder).orderBy("pos")) == [
        {"pos": 0, "cik": "0000000042", "ticker": "ACME"},
        {"pos": 1, "cik": "0000000042", "ticker": " acme-b"},
        {"pos": 2, "cik": "12345678901", "ticker": ""},
    ]
    assert (
        collect_problems(spark, folder)
        == ["no_body"] + ["unreadable"] * 7 + ["bad_entry"] * 8
    )


def test_empty_directory_is_valid(spark, tables):
    folder = tables(directory_files=[directory((1, "ACME")), directory()])
    assert queries.company_directory(spark, folder).isEmpty()


def test_lookups_ignore_case_but_not_padding_and_use_last_match(spark, tables):
    folder = tables(
        directory_files=[directory((41, "ACME"), (42, "acme"), (42, "acme-b"))],
        filing_transactions=[
            trade(ticker=ticker) for ticker in ("Acme", "ACME ", "ACME-B")
        ],
        to_process=[queued("short", cik="42"), queued("long", cik="00000000042")],
    )
    assert by("ticker", queries.ticker_to_cik(spark, folder), "cik") == {
        "Acme": "0000000042",
        "ACME ": None,
        "ACME-B": "0000000042",
    }
    assert by("cik", queries.cik_to_ticker(spark, folder), "ticker") == {
        "0000000042": "acme-b",
        "00000000042": None,
    }


def test_submission_timestamps_require_timezone(spark, tables):
    valid = [TIME, "2024-01-05T16:30:00-05:00", "2024-01-06T03:00:00.000000+0530"]
    invalid = [
        "2024-01-05T21:30:00",
        "2024-02-30T00:00:00Z",
        "2024-01-05T21:30:00.0000000Z",
    ]
    invalid += ["2024-01-05T24:00:00Z", TIME + "\n", " " + TIME, "2024-01-05", ""]
    submission_file = submissions(
        "1", *((time, "8-K", time) for time in valid + invalid)
    )
    index = queries.submissions_index(spark, tables(submission_files=[submission_file]))
    assert by("accession_number", index, "acceptance_datetime") == (
        dict.fromkeys(valid, ACCEPTED_AT) | dict.fromkeys(invalid)
    )


def test_bad_form4_entry_invalidates_file_unless_beyond_shortest_array(spark, tables):
    def make_submission_file(**recent) -> dict:
        return submissions("1", body=json.dumps({"filings": {"recent": recent}}))

    folder = tables(
        submission_files=[
            make_submission_file(
                accessionNumber=["a", "b"],
                form=["4", "4/A", "4"],
                acceptanceDateTime=[TIME, "", ""],
            ),
            make_submission_file(accessionNumber=[], form=[], acceptanceDateTime=[]),
            make_submission_file(accessionNumber=["c"], form=["4"]),
            make_submission_file(
                accessionNumber=["c"], form="4", acceptanceDateTime=[TIME]
            ),
            submissions("1", ("d", "4", TIME), ("e", "4", "2024-01-05T21:30:00")),
            submissions("1", ("f", "4", TIME), (None, "4", TIME)),
        ]
    )
    index = queries.submissions_index(spark, folder)
    assert by("pos", index, "accession_number") == {0: "a", 1: "b"}
    assert list(by("accession_number", queries.form4_filter(spark, folder))) == ["a"]
    assert collect_problems(spark, folder) == [
        "unreadable",
        "unreadable",
        "bad_entry",
        "bad_entry",
    ]


def test_feed_matches_brute_force(spark, data_dir):
    assert_rows_equal(
        queries.current_feed(spark, data_dir),
        parse_feed_refs(load(data_dir, FEED_PAGES)),
    )


def test_feed_page_edge_cases(spark, tables):
    valid_body = page(entry())["body"]
    prefixed = valid_body.replace("xmlns", "xmlns:a")
    for tag in ("feed", "entry", "link", "updated"):
        prefixed = prefixed.replace(f"<{tag}", f"<a:{tag}").replace(
            f"</{tag}", f"</a:{tag}"
        )
    partially_valid_page = page(
        entry(path=None, updated="junk"),
        entry(updated=None),
        entry("metadata/42/1"),
        entry("data/42"),
        entry("data/12345678901/123"),
        entry().replace("<link", '<link rel="self" href="data/1/1"/><link'),
    )
    # The last five pages are deliberately malformed.
    pages = [
        partially_valid_page,
        partially_valid_page,
        page(body=prefixed),
        page(body=valid_body + "<!-- served in 3 ms -->\n"),
        page(),
        page(entry(), entry("no/match", updated="")),
        page(body=valid_body[:-9]),
        page(body=valid_body + "junk"),
        page(body=valid_body.replace("index", "a&b")),
        page(body=None),
    ]
    folder = tables(feed_pages=pages)
    actual = collect_rows(queries.current_feed(spark, folder))
    assert_rows_equal(actual, parse_feed_refs(pages))
    assert sorted(
        (row["pos"], row["cik"], row["accession_number"]) for row in actual
    ) == [
        (0, "0000000042", "0000000042-24-000001"),
        (0, "0000000042", "0000000042-24-000001"),
        (4, "12345678901", "123--"),
        (5, "0000000042", "0000000042-24-000001"),
    ]
    assert collect_problems(spark, folder) == ["bad_entry"] + ["unreadable"] * 3 + [
        "no_body"
    ]


def test_reconciles_feed_with_submissions_index(spark, data_dir):
    def get_earliest_times(rows) -> dict:
        groups = group_by(rows, "accession_number")
        return {
            key: min(row["acceptance_datetime"] for row in rows)
            for key, rows in groups.items()
        }

    index_rows = run_sql_definition(data_dir, "submissions_index")
    feed_times = get_earliest_times(parse_feed_refs(load(data_dir, FEED_PAGES)))
    index_times = get_earliest_times(row for row in index_rows if row["form"] == "4")
    start = min(feed_times.values())
    end = max(feed_times.values())
    findings = (
        {key: "index_only" for key, time in index_times.items() if start <= time <= end}
        | dict.fromkeys(feed_times, "feed_only")
        | {
            row["accession_number"]: "other_form"
            for row in index_rows
            if row["accession_number"] in feed_times
        }
        | {
            key: "match" if feed_times[key] == index_times[key] else "time_differs"
            for key in feed_times.keys() & index_times
        }
    )
    assert_rows_equal(
        feed_index_reconciliation(spark, data_dir),
        [
            {
                "accession_number": key,
                "feed_time": feed_times.get(key),
                "index_time": index_times.get(key),
                "finding": finding,
            }
            for key, finding in findings.items()
        ],
    )


def test_pagination_handles_partial_and_out_of_range_pages(spark, tables):
    folder = tables(filing_refs=[ref(f"{n:03d}") for n in range(130)] * 2)
    second_page = queries.feed_page(spark, folder, first_page=1, n_pages=1)
    assert by("pos", second_page, "accession_number") == {
        n: str(100 + n) for n in range(30)
    }
    assert queries.feed_page(spark, folder, first_page=2).isEmpty()
    with pytest.raises(ValueError):
        queries.feed_page(spark, folder, first_page=-1)


@pytest.mark.parametrize(
    "table, name, body, expected",
    [
        (DIRECTORY_FILES, "2024/companies.json", '{\n"0": {}\n}', {}),
        (SUBMISSION_FILES, "CIK42.json", "{\n}", {"cik": "0000000042"}),
        (FEED_PAGES, "poll.atom", page()["body"], {}),
        (
            DOWNLOADS,
            "42/000000000724000001/0000000007-24-000001.txt",
            make_document(),
            {
                "cik": "0000000042",
                "accession_number": "0000000007-24-000001",
                "http_status": 200,
            },
        ),
        (DOWNLOADS, "0000000007-24-000001.txt", make_document(), {"cik": "0000000007"}),
    ],
    ids=["directory", "submissions", "feed", "archive", "flat"],
)
def test_read_files_returns_rows_with_table_schema(
    spark, tmp_path, table, name, body, expected
):
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / name).write_text(body)
    (tmp_path / "notes.md").write_text("not a download")
    files = read_files(spark, str(tmp_path), table)
    assert dict(files.dtypes) == table.types
    [row] = collect_rows(files)
    assert row == row | expected | {"body": body}


def test_quarantines_and_logs_invalid_rows(spark, store_path, caplog):
    df = spark.sql("values (1, null), (2, 'unreadable') as rows(id, problem)")
    assert_rows_equal(write_with_quarantine(df, store_path), df)
    quarantined = spark.read.parquet(str(Path(store_path, "screening=quarantined")))
    assert collect_rows(quarantined) == [{"id": 2, "problem": "unreadable"}]
    assert "Quarantined 1 of 2" in caplog.text


def test_json_with_trailing_members_is_unreadable(spark, tables):
    valid_directory = directory((1, "GOOD"))
    submission_file = submissions("1", ("a", "4", TIME))
    malformed_directory = directory(
        body=valid_directory["body"] + ',"1":{"cik_str": 2, "ticker": "BAD"}'
    )
    files = {
        "submission_files": [
            submission_file | {"body": submission_file["body"] + ',"x":1'}
        ]
    }
    assert (
        collect_problems(
            spark,
            tables(directory_files=[valid_directory, malformed_directory], **files),
        )
        == ["unreadable"] * 2
    )
