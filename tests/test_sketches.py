import math
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest

from tests.brute_force.values import group_by
from tests.samples import make_low_cardinality_trades, processed, ref, trade
from tests.support import by, load, collect_rows
from tradetrail.analytics import queries
from tradetrail.operators.bloom import build_bloom_filter
from tradetrail.schemas import LEDGER, REFS, TRADES
from tradetrail.sources.tables import read_table


@pytest.fixture(params=["large", "odd rows"])
def folder(request, data_root, tables) -> str:
    if request.param == "large":
        return str(data_root / "sf0.1")
    outlier = trade("Z", value=Decimal("-9999999999999999.99"))
    return tables(
        filing_transactions=[*make_low_cardinality_trades(seed=2), outlier],
        processed_filings=[processed(key) for key in ("", " ", "a", "é")],
        filing_refs=[ref(key) for key in ("", "", " ", "a", "A", "a ", "é")],
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    rows_by_period = defaultdict(list)
    for row in load(folder, TRADES):
        for period in (
            f"{row['acceptance_datetime']:%Y-%m}",
            f"{row['acceptance_datetime']:%Y}",
            "ALL",
        ):
            rows_by_period[period].append(
                (row["insider_name"], row["ticker"].upper(), row["accession_number"])
            )
    estimates = by("period", queries.approx_active_insiders(spark, folder))
    assert set(estimates) == set(rows_by_period)
    for period, rows in rows_by_period.items():
        _, n_rows, *counts = estimates[period].values()
        assert n_rows == len(rows)
        assert counts == pytest.approx(
            [len(set(column)) for column in zip(*rows)], rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    valid_trades = (
        row for row in load(folder, TRADES) if row["trade_type"] and row["value"]
    )
    groups = group_by(
        valid_trades, lambda row: (row["acceptance_datetime"].year, row["trade_type"])
    )
    estimates = collect_rows(queries.approx_value_quantiles(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        sizes = [
            abs(trade["value"])
            for trade in groups[row["acceptance_year"], row["trade_type"]]
        ]
        assert row["n_rows"] == len(sizes)
        assert min(sizes) <= row["p50"] <= row["p90"] <= row["p99"] <= max(sizes)
        for percent in (50, 90, 99):
            estimate = row[f"p{percent}"]
            assert sum(s <= estimate for s in sizes) >= math.floor(
                (percent - 0.5) / 100 * len(sizes)
            )
            assert sum(s < estimate for s in sizes) <= math.ceil(
                (percent + 0.5) / 100 * len(sizes)
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    processed_keys = {row["accession_number"] for row in load(folder, LEDGER)}
    flags = by(
        "accession_number",
        queries.approx_processed_flag(spark, folder),
        "maybe_processed",
    )
    assert set(flags) == {row["accession_number"] for row in load(folder, REFS)}
    assert all(flags[key] is True for key in flags.keys() & processed_keys)
    unprocessed_flags = [flags[key] for key in flags.keys() - processed_keys]
    assert sum(unprocessed_flags) <= 0.005 * len(unprocessed_flags)


def test_bloom_filter_uses_under_four_bytes_per_filing(spark, folder, store_path):
    ledger = read_table(spark, folder, LEDGER)
    build_bloom_filter(ledger, "accession_number").write.parquet(store_path)
    n_bytes = sum(part.stat().st_size for part in Path(store_path).iterdir())
    assert n_bytes <= 4 * ledger.count() + 4096
