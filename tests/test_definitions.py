"""Check that each query with a SQL definition returns the same rows as that definition."""

import random
from datetime import timedelta

import pytest

from tests.samples import (
    NOW,
    make_low_cardinality_trades,
    directory,
    make_download,
    processed,
    queued,
    ref,
)
from tests.support import assert_rows_equal, run_sql_definition, utc, write_tables
from tradetrail.catalog import get_named_queries
from tradetrail.definitions import list_sql_definitions

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_definitions()]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write synthetic tables with many ties, nulls, duplicates and boundary values."""
    choice = random.Random(5).choice
    trades = make_low_cardinality_trades(seed=5)
    accessions = sorted({trade["accession_number"] for trade in trades})
    ciks = ["1", "0000000002", "0000000003"]

    def sample_timestamp():
        return NOW + timedelta(
            days=choice([-14, -7, -2, -1, 0, 1, 7]), microseconds=choice([-1, 0, 0, 1])
        )

    tied_timestamp = trades[0]["acceptance_datetime"]
    rows_by_table = {
        "filing_transactions": trades,
        "processed_filings": [
            processed(key, choice([sample_timestamp(), tied_timestamp]))
            for key in accessions[::2]
        ],
        "to_process": [
            queued(
                key,
                choice(["pending", "in_progress"]),
                sample_timestamp(),
                choice(ciks),
            )
            for key in accessions[::3]
        ],
        "filing_refs": [
            ref(choice(accessions), choice(ciks), sample_timestamp())
            for _ in range(400)
        ]
        * 2,
        "filing_texts": [
            make_download(
                choice(accessions[:60]),
                choice(["text", None]),
                choice([200, 399, 400, None]),
                sample_timestamp(),
            )
            for _ in range(400)
        ]
        * 2,
        "directory_files": [
            directory((1, "ACME"), (2, "BOLT"), at=utc("2021-09-01")),
            directory((9, "ACME"), at=tied_timestamp),
            directory((1, "ACME"), (3, "acme"), (1, "Acme"), at=tied_timestamp),
            directory(body="{", at=utc("2023-01-01")),
            directory(at=utc("2023-06-01")),
            directory(
                (1, "ACME"), (2, "BOLT"), (3, "crag"), (2, ""), at=utc("2024-03-01")
            ),
            directory((4, None), at=utc("2024-09-01")),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), rows_by_table)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_dir, name):
    expected = run_sql_definition(data_dir, name)
    assert expected
    assert_rows_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, crowded_dir, name):
    assert_rows_equal(
        QUERIES[name](spark, crowded_dir), run_sql_definition(crowded_dir, name)
    )
