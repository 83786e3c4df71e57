"""Named queries over the landed downloads and payloads in a folder of tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradetrail.schemas import (
    BACKLOG,
    DIRECTORY_FILES,
    DOWNLOADS,
    FEED_PAGES,
    PAYLOADS,
    REF_COLUMNS,
    REFS,
    SUBMISSION_FILES,
    TRADES,
)
from tradetrail.scratch import new_scratch_path
from tradetrail.sources import directory, documents, feed, payloads, submissions
from tradetrail.sources.screening import list_problems, write_with_quarantine
from tradetrail.sources.tables import read_for_parsing, read_table

_PAYLOAD_PROBLEM = "if(records is null, 'unreadable', null) as problem"
_DOCUMENT_PROBLEM = "nullif(state, 'parsed') as problem"


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CIKs and tickers from the latest valid directory download."""
    parsed = directory.parse_directories(
        read_for_parsing(spark, data_dir, DIRECTORY_FILES)
    )
    return directory.current_directory(
        write_with_quarantine(parsed, new_scratch_path(spark, "directories"))
    )


def directory_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker-to-CIK and CIK-to-ticker lookups, with counts that show ambiguous keys."""
    return directory.build_combined_lookups(
        directory.read_current_directory(spark, data_dir)
    )


def distinct_ciks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CIKs whose submission files a downloader has to fetch."""
    return directory.listed_companies(directory.read_current_directory(spark, data_dir))


def ticker_to_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored trade with its company's CIK."""
    trades = read_table(spark, data_dir, TRADES).select("id", "ticker")
    return directory.with_cik(trades, directory.read_current_directory(spark, data_dir))


def cik_to_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every queued filing with its company's ticker."""
    queued = read_table(spark, data_dir, BACKLOG).select("accession_number", "cik")
    return directory.with_ticker(
        queued, directory.read_current_directory(spark, data_dir)
    )


def submissions_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every filing in the valid submission files, with its acceptance time in UTC."""
    parsed = submissions.parse_submissions(
        read_for_parsing(spark, data_dir, SUBMISSION_FILES)
    )
    return submissions.listed_filings(
        write_with_quarantine(parsed, new_scratch_path(spark, "submissions"))
    )


def form4_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct Form 4 refs in the submission files, excluding amendments."""
    filings = submissions.read_listed_filings(spark, data_dir)
    return submissions.filter_insider_filings(filings).select(REF_COLUMNS).distinct()


def current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refs from every valid feed page."""
    parsed = feed.parse_pages(read_for_parsing(spark, data_dir, FEED_PAGES))
    return feed.feed_listings(
        write_with_quarantine(parsed, new_scratch_path(spark, "feed"))
    ).distinct()


def feed_page(
    spark: SparkSession, data_dir: str, first_page: int = 0, n_pages: int = 3
) -> DataFrame:
    """Return the latest known refs in pages of 100."""
    return feed.paginate_latest_refs(
        read_table(spark, data_dir, REFS), first_page, n_pages
    )


def filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded filing's state (parsed, malformed or failed) and element counts."""
    inventory = documents.document_inventory(
        read_for_parsing(spark, data_dir, DOWNLOADS)
    )
    flagged = inventory.selectExpr("*", _DOCUMENT_PROBLEM)
    return write_with_quarantine(flagged, new_scratch_path(spark, "documents")).drop(
        "problem"
    )


def payload_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of every valid payload."""
    parsed = payloads.parse_payloads(read_for_parsing(spark, data_dir, PAYLOADS))
    flagged = parsed.selectExpr("*", _PAYLOAD_PROBLEM)
    return payloads.payload_records(
        write_with_quarantine(flagged, new_scratch_path(spark, "payloads"))
    )


def invalid_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid download and payload that has to be refetched, with the reason."""
    parsers = {
        DIRECTORY_FILES: directory.parse_directories,
        SUBMISSION_FILES: submissions.parse_submissions,
        FEED_PAGES: feed.parse_pages,
        DOWNLOADS: lambda df: documents.parse_attempts(df).selectExpr(
            "*", _DOCUMENT_PROBLEM
        ),
        PAYLOADS: lambda df: payloads.parse_payloads(df).selectExpr(
            "*", _PAYLOAD_PROBLEM
        ),
    }
    problems = (
        list_problems(
            parse(read_for_parsing(spark, data_dir, table)),
            table.name,
            table.columns[0],
        )
        for table, parse in parsers.items()
    )
    return reduce(DataFrame.union, problems).distinct()
