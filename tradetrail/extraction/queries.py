"""Named extraction queries over the documents and payloads in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tradetrail.extraction import headers, holdings, salvage, transactions, validation
from tradetrail.functions.times import FILING_TIMEZONE
from tradetrail.schemas import BACKLOG, DOWNLOADS, HISTORIES, PAYLOADS, ROLE_FLAGS
from tradetrail.scratch import new_scratch_path
from tradetrail.sources.documents import read_documents
from tradetrail.sources.screening import write_with_quarantine
from tradetrail.sources.tables import read_for_parsing, read_table


def filing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's ticker, insider and filing time."""
    backlog = read_table(spark, data_dir, BACKLOG)
    return headers.select_usable_headers(read_documents(spark, data_dir), backlog)


def filing_datetime(
    spark: SparkSession, data_dir: str, timezone: str = FILING_TIMEZONE
) -> DataFrame:
    """Return each filing's time both as stored and converted from the archive's timezone to UTC."""
    localized = headers.localize_filing_times(filing_headers(spark, data_dir), timezone)
    return localized.select(
        "accession_number", "time_source", "filing_datetime", "filed_at"
    )


def insider_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's role flags and the insider's title."""
    documents = headers.with_headers(read_documents(spark, data_dir))
    return documents.select("accession_number", "title", *ROLE_FLAGS)


def reporting_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all owners of each filing; stored trades are attributed only to the first."""
    return headers.explode_owners(read_documents(spark, data_dir))


def all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction of every filing, with its raw text fields."""
    return transactions.extract_raw_transactions(read_documents(spark, data_dir))


def nonderivative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-derivative transactions, with their filing's header."""
    backlog = read_table(spark, data_dir, BACKLOG)
    return transactions.extract_table_rows(
        read_documents(spark, data_dir), backlog, derivative=False
    )


def derivative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions in options and other derivatives, with their filing's header."""
    backlog = read_table(spark, data_dir, BACKLOG)
    return transactions.extract_table_rows(
        read_documents(spark, data_dir), backlog, derivative=True
    )


def transaction_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's date, price and signed quantity as typed columns."""
    return transactions.extract_typed_transactions(read_documents(spark, data_dir))


def signed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's quantity and value, negative for disposals."""
    typed_transactions = transaction_fields(spark, data_dir)
    return typed_transactions.select("accession_number", "pos", "x", "qty", "value")


def combine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total quantity, total value and weighted price per filing, side, date and type."""
    return transactions.extract_combined_trades(read_documents(spark, data_dir))


def extraction_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings in which extraction drops transactions or defaults quantities to zero."""
    return transactions.count_extraction_losses(read_documents(spark, data_dir))


def salvage_malformed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data recoverable from truncated or malformed documents."""
    return salvage.salvage_filings(read_for_parsing(spark, data_dir, DOWNLOADS))


def reported_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insider's reported holdings, one row per line, with any option terms."""
    return holdings.extract_reported_lines(read_for_parsing(spark, data_dir, HISTORIES))


def footnoted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its header, footnotes and trading plan flag."""
    return holdings.with_footnotes(read_for_parsing(spark, data_dir, HISTORIES))


def validate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's validation result.

    Valid payloads are written in full and the rest are quarantined.
    """
    validated = validation.validate_payloads(
        read_for_parsing(spark, data_dir, PAYLOADS)
    )
    flagged = validated.selectExpr("*", "nullif(reasons, '') as problem")
    return write_with_quarantine(
        flagged, new_scratch_path(spark, "validated")
    ).selectExpr(
        "payload_id",
        "accession_number",
        "bigint(size(trades)) as n_rows",
        "reasons = '' as is_valid",
        "reasons",
    )
