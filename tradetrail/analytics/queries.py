"""Named analytics queries over the trades stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tradetrail.analytics import (
    compliance,
    flows,
    gains,
    identities,
    names,
    networks,
    ownership,
    patterns,
    prices,
    short_swing,
    sketches,
    tickers,
)
from tradetrail.extraction.holdings import extract_reported_lines
from tradetrail.operators.bloom import build_bloom_filter, probe_bloom_filter
from tradetrail.schemas import DIRECTORY_FILES, HISTORIES, LEDGER, REFS, TRADES
from tradetrail.scratch import materialize, new_scratch_path, save
from tradetrail.sources.directory import parse_directories, read_current_directory
from tradetrail.sources.documents import read_documents
from tradetrail.sources.tables import read_for_parsing, read_table


def monthly_insider_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open-market insider purchases and sales by company and month."""
    return flows.aggregate_monthly_flow(
        _read_trades(spark, data_dir), read_current_directory(spark, data_dir)
    )


def role_trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by year, insider role and trade type, with all subtotals."""
    return flows.aggregate_by_role(_read_trades(spark, data_dir))


def insider_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each insider's filings, companies, purchases and sales."""
    return flows.build_insider_profiles(_read_trades(spark, data_dir))


def top_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten largest purchases and ten largest sales."""
    return flows.get_largest_trades(_read_trades(spark, data_dir))


def market_buy_sell_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market-wide insider sentiment as the rolling 30-day buy/sell ratio."""
    return flows.compute_buy_sell_ratio(_read_trades(spark, data_dir))


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insider's cumulative net shares in each company over time."""
    return patterns.compute_daily_positions(_read_trades(spark, data_dir))


def selling_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive sales at most a week apart into streaks."""
    return patterns.find_sale_streaks(_read_trades(spark, data_dir))


def exercise_and_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the shares sold, withheld or retained on the day of each option exercise."""
    return patterns.summarize_exercise_days(_read_trades(spark, data_dir))


def cluster_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which three or more insiders of one company had bought within two weeks."""
    return patterns.find_buying_clusters(_read_trades(spark, data_dir))


def routine_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each purchase and sale as routine (recurring yearly), opportunistic or unknown."""
    return patterns.classify_routine_trades(_read_trades(spark, data_dir))


def insider_role_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each insider's title and roles at each company."""
    return patterns.build_role_history(_read_trades(spark, data_dir))


def weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity-weighted price per ticker, day, side and trade type, across filings."""
    return prices.compute_weighted_prices(_read_trades(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos: prices at least ten times above or below the ticker's yearly median."""
    return prices.outlying_prices(_read_trades(spark, data_dir))


def value_unpriced_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of unpriced awards and gifts from the latest insider trade price."""
    return prices.estimate_award_values(_read_trades(spark, data_dir))


def price_change_after_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change after each purchase or sale, using later insider trades as quotes."""
    return prices.later_prices(_read_trades(spark, data_dir))


def late_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades reported after the deadline of two business days."""
    return compliance.find_late_trades(_read_trades(spark, data_dir))


def repeated_trade_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades duplicated under another accession number, which would be double-counted."""
    return compliance.find_duplicate_reports(_read_trades(spark, data_dir))


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's realized gain by FIFO matching against the insider's earlier purchases."""
    return gains.fifo_gains(_read_trades(spark, data_dir))


def short_swing_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profits from buying and selling within six months."""
    return short_swing.swing_profits(_read_trades(spark, data_dir))


def holdings_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported holding with the previous one; a gap indicates a missed filing."""
    findings, _ = ownership.audit_holdings(
        _lines(spark, data_dir), new_scratch_path(spark, "holdings")
    )
    return findings


def insider_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total insider holdings and the largest holder per company and quarter."""
    return ownership.compute_quarterly_ownership(_lines(spark, data_dir))


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods of each company-to-ticker mapping."""
    return tickers.build_listing_periods(_read_directories(spark, data_dir))


def ticker_to_cik_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trade's point-in-time CIK, unaffected by later ticker renames and reuse."""
    return tickers.lookup_ciks_as_of_acceptance(
        _read_trades(spark, data_dir), _read_directories(spark, data_dir)
    )


def company_interlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listed companies that share directors."""
    return networks.find_interlocks(_load_board_sets(spark, data_dir))


def company_interlock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of companies linked by shared directors."""
    return networks.find_interlock_groups(_load_board_sets(spark, data_dir))


def company_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's centrality in the network of shared directors."""
    return networks.compute_centrality(_load_board_sets(spark, data_dir))


def joint_filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners connected by joint filings, such as funds and their managers."""
    return networks.group_joint_filers(read_documents(spark, data_dir))


def insider_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of each insider's name within a company."""
    return names.group_similar_names(_read_trades(spark, data_dir))


def resolve_insider_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names in trades and documents to distinct people or funds, across companies."""
    return identities.resolve_identities(
        _read_trades(spark, data_dir), read_documents(spark, data_dir)
    )


def approx_active_insiders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct insiders, tickers and filings per period from stored monthly sketches."""
    monthly_sketches = sketches.monthly_sketches(_read_trades(spark, data_dir))
    return sketches.estimate_activity_by_period(
        save(monthly_sketches, new_scratch_path(spark, "monthly-sketches"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value percentiles per year and trade type."""
    return sketches.estimate_value_quantiles(_read_trades(spark, data_dir))


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for a large share of all stored trades."""
    return sketches.find_frequent_symbols(_read_trades(spark, data_dir))


def approx_processed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ref's filing against a stored Bloom filter of the ledger; false means unprocessed."""
    key = "accession_number"
    bloom_filter = build_bloom_filter(read_table(spark, data_dir, LEDGER), key)
    stored_filter = save(bloom_filter, new_scratch_path(spark, "ledger-filter"))
    filings = read_table(spark, data_dir, REFS).select(key).distinct()
    return probe_bloom_filter(filings, key, stored_filter, "maybe_processed")


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRADES)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_reported_lines(read_for_parsing(spark, data_dir, HISTORIES))


def _read_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        parse_directories(read_for_parsing(spark, data_dir, DIRECTORY_FILES))
    )


def _load_board_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.build_board_sets(
        _read_trades(spark, data_dir), read_current_directory(spark, data_dir)
    )
