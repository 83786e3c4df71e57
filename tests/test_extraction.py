from datetime import date
from decimal import Decimal

import pytest

from tests.brute_force.filings import Filing, build_filings
from tests.brute_force.values import group_by, select_columns
from tests.odd_filings import make_edge_case_downloads
from tests.samples import (
    ACCEPTED_AT,
    make_document,
    make_download,
    downloads,
    owner,
    queued,
    tag,
    transaction,
)
from tests.support import assert_rows_equal, by, load, collect_rows, utc
from tradetrail.extraction import queries
from tradetrail.schemas import BACKLOG, DOWNLOADS
from tradetrail.sources.queries import filing_documents

REFERENCE_BY_QUERY = {
    filing_documents: Filing.inventory,
    queries.insider_roles: Filing.roles,
    queries.reporting_owners: Filing.owners,
    queries.all_transactions: Filing.written,
    queries.transaction_fields: Filing.typed,
    queries.combine_transactions: Filing.combined,
    queries.extraction_loss_audit: Filing.losses,
}


def expected(input_dir: str, reference_fn) -> list[dict]:
    return [
        row
        for filing in build_filings(load(input_dir, DOWNLOADS)).values()
        for row in reference_fn(filing)
    ]


@pytest.mark.parametrize("query", REFERENCE_BY_QUERY)
def test_matches_brute_force(spark, data_dir, query):
    assert_rows_equal(
        query(spark, data_dir), expected(data_dir, REFERENCE_BY_QUERY[query])
    )


@pytest.mark.parametrize(
    "query, step",
    [*REFERENCE_BY_QUERY.items(), (queries.filing_headers, Filing.header)],
)
def test_edge_case_documents_match_brute_force(spark, tables, query, step):
    input_dir = tables(filing_texts=make_edge_case_downloads())
    assert_rows_equal(query(spark, input_dir), expected(input_dir, step))


def test_headers_match_brute_force(spark, data_dir):
    acceptance_times = {
        row["accession_number"]: row["acceptance_datetime"]
        for row in load(data_dir, BACKLOG)
    }
    expected_rows = expected(
        data_dir, lambda f: f.header(acceptance_times.get(f.key["accession_number"]))
    )
    assert_rows_equal(queries.filing_headers(spark, data_dir), expected_rows)


def test_derivative_and_nonderivative_rows_cover_all_transactions(spark, small_dir):
    acceptance_times = {
        r["accession_number"]: r["acceptance_datetime"]
        for r in load(small_dir, BACKLOG)
    }

    def build_expected_rows(filing: Filing, is_derivative: bool) -> list[dict]:
        accepted_at = acceptance_times.get(filing.key["accession_number"])
        return [
            select_columns(header, "ticker insider_name filing_datetime")
            | {"acceptance_datetime": accepted_at}
            | filing.roles()[0]
            | row
            for header in filing.header(accepted_at)
            for row in filing.written()
            if row.pop("is_derivative") == is_derivative
        ]

    expected_nonderivative = expected(
        small_dir, lambda filing: build_expected_rows(filing, False)
    )
    assert_rows_equal(
        queries.nonderivative_rows(spark, small_dir), expected_nonderivative
    )
    expected_derivative = expected(
        small_dir, lambda filing: build_expected_rows(filing, True)
    )
    assert_rows_equal(queries.derivative_rows(spark, small_dir), expected_derivative)


def test_merges_matching_derivative_and_nonderivative_transactions(spark, tables):
    body = make_document(
        transaction("100", "10.00"),
        transaction("300", "12.00", derivative=True, bare=True),
        owners=[owner(isDirector="1", isOfficer="true", officerTitle="See Remarks")],
        extra=tag("remarks", "Chief Widget Officer"),
    )
    assert collect_rows(
        queries.combine_transactions(spark, tables(filing_texts=downloads(a=body)))
    ) == [
        {
            "accession_number": "a",
            "x": "D",
            "trade_date": date(2024, 1, 3),
            "trade_type": "S",
            "ticker": "ACME",
            "insider_name": "Doe Alex",
            "title": "Chief Widget Officer, Director",
            "n_merged": 2,
            "price": Decimal("11.50"),
            "qty": -400,
            "value": Decimal("-4600.00"),
        }
    ]


def test_combined_amounts_match_hand_computed_values(spark, tables):
    def make_acquisition_document(*lots: tuple) -> str:
        return make_document(
            *(transaction(shares, price, side="A") for shares, price in lots)
        )

    download_rows = downloads(
        fractional_shares=make_acquisition_document(("10.5", "10"), ("100.0", "20")),
        no_price=make_acquisition_document(("100", "10"), ("100", None)),
        negative_price=make_acquisition_document(("10", "-2")),
        half_cent=make_acquisition_document(("3", "0.415")),
        just_under_half=make_acquisition_document(("3", "1.005"), ("2", "1.004999")),
        not_finite=make_acquisition_document(("1", "NaN"), ("1", "2")),
        endless_exponent=make_acquisition_document(("1", "1e-999999999")),
    )
    combined = by(
        "accession_number",
        queries.combine_transactions(spark, tables(filing_texts=download_rows)),
    )
    assert {
        key: f"{r['qty']} {r['price']} {r['value']}" for key, r in combined.items()
    } == {
        "fractional_shares": "0 15.00 0.00",
        "no_price": "200 5.00 1000.00",
        "negative_price": "10 2.00 -20.00",
        "half_cent": "3 0.42 1.25",
        "just_under_half": "5 1.00 5.02",
        "not_finite": "None None None",
        "endless_exponent": "1 0.00 0.00",
    }


def test_only_uppercase_d_negates_amount(spark, tables):
    body = make_document(*(transaction("2", "3", side) for side in ("D", "d", "A")))
    amounts_df = queries.signed_amounts(spark, tables(filing_texts=downloads(a=body)))
    assert by("x", amounts_df, "value") == {"D": -6, "d": 6, "A": 6}


def test_filing_datetime_uses_first_available_source(spark, tables):
    filing_date_tag = tag("filingDate", "2024-07-04")
    download_rows = downloads(
        header=make_document(extra=filing_date_tag),
        date=make_document(time=None, extra=filing_date_tag),
        ref=make_document(time=None),
        unreal=make_document(time="20249999999999", extra=filing_date_tag),
    )
    filing_times_df = queries.filing_datetime(
        spark, tables(filing_texts=download_rows, to_process=[queued("ref")])
    )
    assert {
        source: (r["filing_datetime"], r["filed_at"])
        for source, r in by("time_source", filing_times_df).items()
    } == {
        "header": (utc("2024-01-05 16:30"), utc("2024-01-05 21:30")),
        "filing_date": (utc("2024-07-04"), utc("2024-07-04 04:00")),
        "ref": (ACCEPTED_AT, ACCEPTED_AT),
    }


def test_salvage_returns_correct_values_or_nulls_for_truncated_documents(spark, tables):
    # A synthetic document, deliberately truncated at every seventh character.
    full_body = make_document(
        transaction("123", "45.67"),
        transaction("890", "1.25", "A", "P", bare=True),
        owners=[owner(isDirector="1", isOfficer="1", officerTitle="Treasurer")],
    )
    end = full_body.index("</ownershipDocument>")
    truncated_downloads = [
        make_download(str(length), full_body[:length]) for length in range(0, end, 7)
    ]
    rows = collect_rows(
        queries.salvage_malformed_filings(
            spark, tables(filing_texts=truncated_downloads)
        )
    )

    reference = Filing("whole", [make_download("whole", full_body)])
    for accession, filing_rows in group_by(rows, "accession_number").items():
        n_complete = full_body[: int(accession)].count(
            "</transactionAcquiredDisposedCode>"
        )
        assert sum(row["is_complete"] for row in filing_rows) == n_complete
        for row in filing_rows:
            expected_row = (
                reference.header()[0]
                | reference.roles()[0]
                | reference.typed()[row["pos"] or 0]
            )
            fields = select_columns(
                row, "ticker insider_name title x trade_date trade_type price qty value"
            )
            assert all(
                value in (None, expected_row[name]) for name, value in fields.items()
            )
    assert {row["accession_number"] for row in rows} == {
        d["accession_number"] for d in truncated_downloads
    }
    assert {row["damage"] for row in rows} == {"no_xml", "cut"}


def test_salvage_recovers_all_transactions_despite_mismatched_tag(
    spark, tables, small_dir
):
    filings = [
        f for f in build_filings(load(small_dir, DOWNLOADS)).values() if f.attempt
    ]
    # The closing tag is deliberately misspelled for the test.
    malformed = [
        f.attempt | {"body": f.attempt["body"].replace("</issuer>", "</x>")}
        for f in filings
    ]
    salvaged_df = queries.salvage_malformed_filings(
        spark, tables(filing_texts=malformed)
    )
    columns = "accession_number pos x trade_date qty"
    assert_rows_equal(
        salvaged_df.filter("is_complete and damage = 'ill_formed'").select(
            columns.split()
        ),
        [
            select_columns(row, columns)
            for filing in filings
            for row in filing.typed()
            if row["trade_date"] and row["x"] and not row["qty_defaulted"]
        ],
    )


def test_salvage_tolerates_illegal_characters_and_unclosed_comments(spark, tables):
    # A synthetic document, deliberately corrupted in its remarks or before its tables.
    officer = owner(isOfficer="1", officerTitle="See Remarks")
    remarks = tag("remarks", "<b>C</b>&#70;O")
    valid_body = make_document(
        transaction("1"), transaction("2"), owners=[officer], extra=remarks
    )
    invalid_tokens = [
        "&#12;",
        "&#x0;",
        "&#xD800;",
        "&#99999999999999999999;",
        "&#x1000000041;",
        "]]>",
    ]
    bodies = {
        token: valid_body.replace("O</remarks>", f"{token}O</remarks>")
        for token in invalid_tokens
    }
    bodies["comment"] = valid_body.replace(
        "<derivativeTable>", "<!-- <derivativeTable>"
    )
    salvaged_df = queries.salvage_malformed_filings(
        spark, tables(filing_texts=downloads(**bodies))
    )
    assert_rows_equal(
        salvaged_df.select("accession_number", "ticker", "title", "qty"),
        [
            {"accession_number": key, "ticker": "ACME", "title": "CFO", "qty": qty}
            for key in bodies
            for qty in (-1, -2)
        ],
    )


def test_salvage_covers_exactly_the_malformed_filings(spark, data_dir):
    salvaged_rows = collect_rows(queries.salvage_malformed_filings(spark, data_dir))
    filings = build_filings(load(data_dir, DOWNLOADS))
    assert {row["accession_number"] for row in salvaged_rows} == {
        accession
        for accession, filing in filings.items()
        if filing.state == "malformed"
    }
