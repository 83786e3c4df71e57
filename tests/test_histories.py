"""Tests for holdings, footnotes and amendments. All inline filings are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.brute_force import histories as brute_force
from tests.brute_force.filings import build_filings
from tests.odd_filings import make_edge_case_downloads
from tests.samples import (
    ACCEPTED_AT,
    NOW,
    make_document,
    make_download,
    owner,
    tag,
    trade,
    transaction,
)
from tests.support import assert_rows_equal, by, load, collect_rows, stop_at_commit, utc
from tradetrail.analytics import ownership
from tradetrail.analytics.queries import holdings_continuity, insider_ownership
from tradetrail.extraction.queries import footnoted_transactions, reported_holdings
from tradetrail.plans import amendments, queries
from tradetrail.schemas import AMENDMENTS, HISTORIES, TRADES
from tradetrail.scratch import materialize
from tradetrail.sources.tables import read_table
from tradetrail.store import Store


def expected(input_dir: str, reference_fn) -> list[dict]:
    return [
        row
        for filing in build_filings(load(input_dir, HISTORIES)).values()
        for row in reference_fn(filing)
    ]


def make_history_download(accession: str, accepted_at: str, body: str | None) -> dict:
    return make_download(accession, body, acceptance_datetime=utc(accepted_at))


def line(
    shares: str, shares_owned: str | None, day: str, side: str = "A", extra: str = ""
) -> str:
    holding_tags = (
        tag("securityTitle", " Stock\n")
        + tag("sharesOwnedFollowingTransaction", shares_owned)
        + extra
    )
    transaction_xml = transaction(shares, side=side, day=day)
    return transaction_xml.replace(
        "<transactionCoding>", f"{holding_tags}<transactionCoding>"
    )


def test_holdings_and_footnotes_match_brute_force(spark, data_dir):
    assert_rows_equal(
        reported_holdings(spark, data_dir), expected(data_dir, brute_force.lines_of)
    )
    assert_rows_equal(
        footnoted_transactions(spark, data_dir),
        expected(data_dir, brute_force.footnoted),
    )


def test_edge_case_holdings_and_footnotes_match_brute_force(spark, tables):
    footnote_refs = """<footnoteId id='b'/><footnoteId x="id='c'" id = "a&amp;"/><footnoteId id="b"/>
               <footnoteId/><footnoteId id=""/>"""
    footnotes = """<footnote id="a&#38;">Under <i>Rule 10B5-1</i> </footnote><footnote id="b"/>
               <footnote id="b">second</footnote><footnote id="c">no</footnote><footnote/>"""
    numbers = [
        "0.00005",
        "1.",
        ".5",
        "+1",
        "1e3",
        "9" * 18 + ".99995",
        "1." + "0" * 50,
        " 7 ",
    ]
    transactions = [
        line("1", "1", "2024-01-03", extra=footnote_refs),
        *(line(n, n, "") for n in numbers),
    ]
    download_rows = [
        download | {"acceptance_datetime": ACCEPTED_AT}
        for download in make_edge_case_downloads()
    ]
    footnoted_download = make_history_download(
        "noted", "2024-01-05", make_document(*transactions, extra=footnotes)
    )
    input_dir = tables(history_texts=[*download_rows, footnoted_download])

    assert_rows_equal(
        reported_holdings(spark, input_dir), expected(input_dir, brute_force.lines_of)
    )
    footnoted_rows = collect_rows(footnoted_transactions(spark, input_dir))
    assert_rows_equal(footnoted_rows, expected(input_dir, brute_force.footnoted))
    [plan_trade] = [row for row in footnoted_rows if row["cites_plan"]]
    assert (plan_trade["footnotes"], plan_trade["n_unresolved"]) == (
        "Under Rule 10B5-1 \n",
        1,
    )


def test_continuity_and_ownership_match_brute_force(spark, data_dir):
    holdings = expected(data_dir, brute_force.lines_of)
    assert_rows_equal(
        holdings_continuity(spark, data_dir), brute_force.check_continuity(holdings)
    )
    assert_rows_equal(
        insider_ownership(spark, data_dir), brute_force.ownership(holdings)
    )


def test_holdings_audit_and_ownership_match_hand_computed_values(
    spark, tables, store_path
):
    transactions_by_time = {
        "2024-01-05": [line("100", "100", "2024-01-03")],
        "2024-02-05": [
            line("5", None, "2024-02-01"),
            line("0.5", "104.5", "2024-02-02", "D"),
        ],
        "2024-03-31 23:59": [
            line("1", "200", "2024-03-28"),
            line("1", "9", "2024-03-29"),
        ],
        "2024-07-01": [line("1,000", "150", "2024-03-01")],
    }
    download_rows = [
        make_history_download(ts, ts, make_document(*txns))
        for ts, txns in transactions_by_time.items()
    ]
    holdings_df = materialize(
        reported_holdings(spark, tables(history_texts=download_rows))
    )
    findings_df, report = ownership.audit_holdings(holdings_df, store_path)
    assert by("held", findings_df, "finding") == {
        100: "first",
        Decimal("104.5"): "ok",
        150: "unknown",
        200: "gap",
        9: "inconsistent",
    }
    assert report == dict.fromkeys(
        ["first", "ok", "unknown", "gap", "inconsistent", "left_out"], 1
    )
    gaps_df = spark.read.parquet(f"{store_path}/gaps")
    assert by("from_date", gaps_df, "to_date") == {date(2024, 3, 1): date(2024, 3, 28)}
    assert_rows_equal(ownership.continuity(holdings_df, rows_per_task=2), findings_df)
    assert by(
        "quarter_end", ownership.compute_quarterly_ownership(holdings_df), "shares"
    ) == {date(2024, 3, 31): 9, date(2024, 6, 30): 9, date(2024, 9, 30): 9}


def test_amendments_match_brute_force(spark, data_dir):
    stored_trades = load(data_dir, TRADES)
    outcomes, trades = brute_force.amended(
        build_filings(load(data_dir, AMENDMENTS)), stored_trades, NOW
    )
    assert_rows_equal(queries.amendment_outcomes(spark, data_dir), outcomes)
    amended_df = queries.apply_amendments(spark, data_dir)
    assert_rows_equal(
        amended_df.withColumn("id", F.expr("if(is_amended, null, id)")), trades
    )
    assert min(by("id", amended_df.filter("is_amended"))) > max(
        trade["id"] for trade in stored_trades
    )


@pytest.fixture
def corrections(spark, tables):
    def make_amendment(
        shares="7", original_date="2024-01-05", name="DOE, Alex", form="4/A", **fields
    ) -> str:
        extra = tag("documentType", form) + tag(
            "dateOfOriginalSubmission", original_date
        )
        return make_document(
            transaction(shares, **fields), owners=[owner(name)], extra=extra
        )

    download_rows = [
        make_history_download("superseded", "2024-02-01", make_amendment()),
        make_history_download("replacing", "2024-02-02", make_amendment("8")),
        make_history_download(
            "added", "2024-02-01", make_amendment("9", original_date="2024-01-06")
        ),
        make_history_download(
            "ambiguous", "2024-02-01", make_amendment(name="Roe Sam")
        ),
        make_history_download(
            "undated", "2024-03-01", make_amendment(original_date="2024-02-30")
        ),
        make_history_download("rejected", "2024-03-01", make_amendment(side="?")),
        make_history_download("other_form", "2024-03-01", make_amendment(form="4")),
        make_history_download("failed", "2024-03-01", None),
    ]
    trades = [
        trade(
            qty=1,
            accession_number="original",
            acceptance_datetime=utc("2024-01-06 04:59"),
        ),
        trade(qty=2, accession_number="superseded"),
        *(trade(qty=qty, insider_name="Roe Sam") for qty in (3, 4)),
    ]
    input_dir = tables(amendment_texts=download_rows, filing_transactions=trades)
    return [read_table(spark, input_dir, table) for table in (AMENDMENTS, TRADES)]


def test_amendments_commit_atomically_with_audit_trail(spark, corrections, store_path):
    with stop_at_commit(1):
        amendments.apply_amendments(*corrections, store_path, NOW)
    assert Store(spark, store_path).read(amendments.AMENDED_TRADES).isEmpty()

    report = amendments.apply_amendments(*corrections, store_path, NOW)
    store = Store(spark, store_path)
    outcomes = by(
        "accession_number", store.read(amendments.AMENDMENT_OUTCOMES), "outcome"
    )
    assert list(outcomes) == list(outcomes.values()) and report == Counter(
        list(outcomes)
    )
    assert by("qty", store.read(amendments.AMENDED_TRADES), "original_accession") == {
        3: None,
        4: None,
        -8: "original",
        -9: None,
    }
    displaced_df = store.read(amendments.DISPLACED_TRADES)
    assert by("qty", displaced_df, "displaced_by") == {1: "replacing", 2: "replacing"}
