import pytest

from tests.support import collect_rows
from tradetrail.catalog import get_named_queries

QUERIES = get_named_queries()
TOTALS = {
    "discovery_summary": [{"cik": "ALL", "n_ciks": 0, "n_found": 0, "n_added": 0}],
    "processing_summary": [
        {"outcome": "ALL", "n_filings": 0, "n_committed": 0, "n_rows": 0}
    ],
}


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_except_totals(spark, tables, name):
    assert collect_rows(QUERIES[name](spark, tables())) == TOTALS.get(name, [])
