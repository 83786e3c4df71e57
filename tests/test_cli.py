import json
from pathlib import Path

import pytest

from tests.samples import (
    directory,
    make_document,
    entry,
    page,
    payload,
    record,
    submissions,
    transaction,
)
from tests.support import (
    assert_rows_equal,
    by,
    run_sql_definition,
    load,
    collect_rows,
    write_rows,
)
from tradetrail.cli import main
from tradetrail.schemas import BACKLOG, INPUT_TABLES, TRADES
from tradetrail.store import Store

LISTED = "0000000042-24-000001"
ANNOUNCED = "0000000042-24-000002"


@pytest.fixture
def run(spark, tmp_path, store_path):
    """Return a CLI runner for the test's store; ``@`` expands to the test's temporary directory."""
    return lambda command: main(
        [*command.replace("@", f"{tmp_path}/").split(), "--store", store_path], spark
    )


def test_end_to_end_from_raw_files_to_query(
    spark, tmp_path, tables, store_path, run, capsys
):
    def write_raw_file(name: str, text: str) -> None:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    write_raw_file("directory/all.json", directory((42, "ACME"))["body"])
    write_raw_file(
        "lists/CIK0000000042.json",
        submissions("", (LISTED, "4", "2024-01-05T21:30:00Z"))["body"],
    )
    write_raw_file(
        "feed/1.xml", page(entry("data/42/000000004224000002/index.htm"))["body"]
    )
    write_raw_file(f"documents/{LISTED}.txt", make_document(transaction("100")))

    run(
        "refresh --files --directory @directory --submissions @lists --documents @documents"
    )
    assert json.loads(capsys.readouterr().out)["ingestion"]["outcomes"] == {"loaded": 1}
    run("stream-discovery --files --feed @feed")
    run(
        "manifest --files --documents @documents --host https://host.example --to @manifest"
    )
    [url] = spark.read.text(str(tmp_path / "manifest")).collect()
    assert url.value.endswith(f"/{ANNOUNCED}.txt")

    write_raw_file(f"documents/{ANNOUNCED}.txt", make_document(transaction("50")))
    run("stream-ingest --files --documents @documents")
    payloads_dir = tables(filing_payloads=[payload("sent", [record()])])
    run(f"load --payloads {payloads_dir}/filing_payloads.parquet")
    for command in ("recover", "compact", "publish", "export --to @export"):
        run(command)
    run("table trades_by_year --output @published")
    assert spark.read.parquet(str(tmp_path / "published")).count() == 3

    store = Store(spark, store_path)
    assert by("accession_number", store.read(TRADES), "qty") == {
        LISTED: -100,
        ANNOUNCED: -50,
        "sent": 1,
    }
    assert store.read(BACKLOG).isEmpty()
    assert spark.read.parquet(str(tmp_path / "export")).count() == 3

    output_path = str(Path(tmp_path, "positions"))
    main(
        ["query", "running_positions", "--data", store_path, "--output", output_path],
        spark,
    )
    assert [
        row["running_qty"] for row in collect_rows(spark.read.parquet(output_path))
    ] == [-150]


@pytest.mark.parametrize(
    "command, table, definition",
    [
        (
            "stream-hourly --refs @filing_refs",
            "hourly_filings",
            "stream_hourly_filings",
        ),
        (
            "stream-positions --trades @trades",
            "insider_positions",
            "stream_insider_positions",
        ),
        (
            "merge-totals --trades @trades --load-id all",
            "daily_totals",
            "merge_daily_totals",
        ),
        (
            "stream-matching --queued @to_process --documents @filing_texts",
            "download_matches",
            "stream_download_matching",
        ),
        (
            "stream-alerts --trades @trades --directory @directory_files",
            "buying_alerts",
            "stream_buying_alerts",
        ),
    ],
    ids=["hourly", "positions", "totals", "matching", "alerts"],
)
def test_materialized_tables_match_sql_definitions(
    spark, small_dir, tmp_path, run, command, table, definition
):
    for source in INPUT_TABLES:
        source_dir = tmp_path / ("trades" if source is TRADES else source.name)
        write_rows(source_dir / "2024/landed.parquet", source, load(small_dir, source))
    run(command)
    run(f"table {table} --output @result")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql_definition(small_dir, definition),
    )


def test_backlog_commands_after_adopt(spark, small_dir, tmp_path, store_path, run):
    def get_table_path(name: str) -> str:
        return f"{small_dir}/{name}.parquet"

    run(f"adopt --data {small_dir}")
    run("claim --count 20 --to @claimed")
    discovery_args = f"--directory {get_table_path('directory_files')} --submissions {get_table_path('submission_files')}"
    run(f"discover {discovery_args} --now 2025-02-01T00:00:00Z")
    run(f"enqueue --refs {get_table_path('filing_refs')}")
    run(f"requeue --documents {get_table_path('filing_texts')} --output @requeued")

    def get_expected_accessions(name: str) -> set[str]:
        return {row["accession_number"] for row in run_sql_definition(small_dir, name)}

    def read_output_accessions(name: str) -> set[str]:
        return set(by("accession_number", spark.read.parquet(str(tmp_path / name))))

    assert read_output_accessions("claimed") == get_expected_accessions(
        "oldest_pending"
    )
    queued = set(by("accession_number", Store(spark, store_path).read(BACKLOG)))
    assert queued == get_expected_accessions(
        "discover_filings"
    ) | get_expected_accessions("enqueue_filings") | read_output_accessions("requeued")


@pytest.mark.parametrize(
    "arguments",
    ["claim --count 0 --to out", "enqueue --refs refs --now 2025-02-01T00:00:00"],
)
def test_rejects_invalid_arguments_before_execution(arguments, store_path):
    with pytest.raises(SystemExit):
        main([*arguments.split(), "--store", store_path])
    assert not Path(store_path).exists()


def test_invalid_paths_and_formats_raise_errors(spark, tmp_path, store_path):
    with pytest.raises(SystemExit, match="no store"):
        main(["recover", "--store", store_path], spark)
    with pytest.raises(FileNotFoundError):
        main(["adopt", "--store", store_path, "--data", str(tmp_path)], spark)

    (tmp_path / "refs/2024").mkdir(parents=True)
    (tmp_path / "refs/2024/refs.csv").write_text("accession_number,cik\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        main(
            ["enqueue", "--store", store_path, "--refs", str(tmp_path / "refs")], spark
        )
    assert not Path(store_path).exists()


def test_curate_archive_and_audit_requests_commands(
    spark, small_dir, tmp_path, run, capsys
):
    def read_report() -> dict:
        return json.loads(capsys.readouterr().out)

    run(f"adopt --data {small_dir}")
    amendments_path = f"{small_dir}/amendment_texts.parquet"
    run(
        f"curate --amendments {amendments_path} --directory {small_dir}/directory_files.parquet"
    )
    run("table curated_trades --output @curated")
    assert (
        read_report()["n_published"]
        == spark.read.parquet(str(tmp_path / "curated")).count()
        > 0
    )

    run(f"archive --data {small_dir}")
    assert read_report()["whole"] > 0
    main(
        f"audit-requests --data {small_dir} --per-second 1 --to {tmp_path}/audit".split(),
        spark,
    )
    rate_limit_violations = [
        r
        for r in run_sql_definition(small_dir, "download_limit_audit")
        if r["n_in_second"] > 1
    ]
    assert (
        sum(counts["n_too_fast"] for counts in read_report().values())
        == len(rate_limit_violations)
        > 0
    )


def test_amend_and_audit_holdings_commands(spark, small_dir, tmp_path, run, capsys):
    run(f"adopt --data {small_dir}")
    run(f"amend --amendments {small_dir}/amendment_texts.parquet")
    assert json.loads(capsys.readouterr().out)["replacing"] > 0
    run("table amended_trades --output @amended")
    assert (
        not spark.read.parquet(str(tmp_path / "amended")).filter("is_amended").isEmpty()
    )

    histories_path = f"{small_dir}/history_texts.parquet"
    main(
        [
            "audit-holdings",
            "--histories",
            histories_path,
            "--to",
            str(tmp_path / "audit"),
        ],
        spark,
    )
    assert json.loads(capsys.readouterr().out)["ok"] > 0
