"""Tests for realized gains and short-swing profit."""

import random
from datetime import date, timedelta
from decimal import localcontext

import pytest

from tests.brute_force import trading as brute_force
from tests.samples import make_low_cardinality_trades, trade
from tests.support import assert_rows_equal, load, collect_rows
from tradetrail.analytics import queries
from tradetrail.analytics.gains import fifo_gains
from tradetrail.analytics.short_swing import swing_profits
from tradetrail.schemas import TRADES
from tradetrail.session import settings
from tradetrail.sources.tables import read_table


def test_gains_and_short_swing_profit_match_brute_force(spark, data_dir):
    trades = load(data_dir, TRADES)
    assert_rows_equal(
        queries.realized_gains(spark, data_dir), brute_force.compute_fifo_gains(trades)
    )
    assert_rows_equal(
        queries.short_swing_profit(spark, data_dir),
        brute_force.compute_short_swing_profits(trades),
    )


@pytest.mark.parametrize("seed, rows_per_task", [(1, 10_000), (2, 40), (3, 13)])
def test_splitting_large_holdings_preserves_results(spark, tables, seed, rows_per_task):
    rows = make_low_cardinality_trades(seed, n=3000)
    trades_df = read_table(spark, tables(filing_transactions=rows), TRADES)
    assert_rows_equal(
        fifo_gains(trades_df, rows_per_task), brute_force.compute_fifo_gains(rows)
    )
    assert_rows_equal(
        swing_profits(trades_df, rows_per_task),
        brute_force.compute_short_swing_profits(rows),
    )


def test_skewed_holdings_with_long_date_gaps_match_brute_force(spark, tables):
    choice = random.Random(9).choice
    dates = [
        str(date(2021, 1, 1) + timedelta(n)) for n in (0, 1, 183, 366, 400, 900, 1082)
    ]
    rows = [
        trade(
            code,
            sign * choice([1, 5, 9]),
            str(choice(range(1, 20))),
            choice(dates),
            insider_name=name,
        )
        for name in ["hot"] * 150 + [f"small {n % 100}" for n in range(300)]
        for code, sign in [("P", 1), ("S", -1)]
    ]
    trades_df = read_table(spark, tables(filing_transactions=rows), TRADES)
    assert_rows_equal(fifo_gains(trades_df, 30), brute_force.compute_fifo_gains(rows))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            swing_profits(trades_df, 30), brute_force.compute_short_swing_profits(rows)
        )


def test_sales_exceeding_holdings_do_not_match_later_purchases(spark, tables):
    trades = [
        trade("S", -15, "3.00", "2024-01-02"),
        trade("P", 10, "1.00", "2024-01-02"),
        trade("P", 10, "2.00", "2024-01-03"),
        trade("P", 10, "5.00", "2024-01-04"),
        trade("S", -12, "4.00", "2024-01-05"),
    ]
    gains = collect_rows(
        queries.realized_gains(spark, tables(filing_transactions=trades)).orderBy("id")
    )
    assert [tuple(row.values())[1:] for row in gains] == [
        (10, 5, 10, 20),
        (12, 0, 30, 18),
    ]


def test_short_swing_window_is_182_days_in_either_direction(spark, tables):
    trades = [
        trade("S", -100, "10.00", "2024-07-01"),
        trade("P", 1, "1.00", "2023-12-31"),
        trade("P", 2, "4.00", "2024-01-01"),
        trade("P", 4, "10.00", "2024-07-01"),
        trade("P", 8, "9.00", "2024-12-30"),
        trade("P", 16, "1.00", "2024-12-31"),
    ]
    [swing] = collect_rows(
        queries.short_swing_profit(spark, tables(filing_transactions=trades))
    )
    assert (swing["matched_qty"], swing["n_purchases"], swing["profit"]) == (10, 2, 20)


def test_very_large_amounts_keep_full_precision(spark, tables):
    shares = 2**62 + 1
    trades = [
        *(
            trade("P", shares, price, value=None)
            for price in ("0.01", "999999999999.98", "7.77")
        ),
        *(trade("S", -shares - 5, "999999999999.99", value=None) for _ in range(3)),
    ]
    folder = tables(filing_transactions=trades)
    with localcontext(prec=60):
        assert_rows_equal(
            queries.realized_gains(spark, folder),
            brute_force.compute_fifo_gains(trades),
        )
        assert_rows_equal(
            queries.short_swing_profit(spark, folder),
            brute_force.compute_short_swing_profits(trades),
        )
