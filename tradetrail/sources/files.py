"""Read folders of downloaded files into the schemas of the matching tables.

A file's id is a hash of its path and its fetch time is its modification time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.functions.text import null_if_empty, pad_cik
from tradetrail.schemas import (
    DIRECTORY_FILES,
    DOWNLOADS,
    FEED_PAGES,
    SUBMISSION_FILES,
    Table,
)

# File name globs for each download type, matched recursively under its folder.
FILE_PATTERNS = {
    DIRECTORY_FILES: "*.json",
    SUBMISSION_FILES: "CIK*.json",
    FEED_PAGES: "*.{xml,atom}",
    DOWNLOADS: "*.txt",
}

# By default a file stream skips files more than a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_files(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one row per file. Filings are ``<accession>.txt``, optionally in ``<cik>/<digits>/``."""
    files = spark.read.text(folder, **_reader_options(table))
    return _conform_to_schema(files, table)


def stream_files(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream files as they land in the folder, with the same schema as ``read_files``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _conform_to_schema(
        reader.options(**MAX_FILE_AGE_OPTIONS).text(folder, **_reader_options(table)),
        table,
    )


def _reader_options(table: Table) -> dict:
    return {
        "wholetext": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": FILE_PATTERNS[table],
    }


def _conform_to_schema(files: DataFrame, table: Table) -> DataFrame:
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    # Fall back to the accession number prefix when the path has no CIK folder.
    cik = F.coalesce(
        null_if_empty(F.regexp_extract(name, r"\ACIK(\d+)", 1)),
        null_if_empty(F.regexp_extract(path, r"/(\d+)/\d{18}/[^/]+\z", 1)),
        F.regexp_extract(name, r"\A\d*", 0),
    )
    columns = {
        table.columns[0]: F.xxhash64(path),
        "accession_number": F.regexp_replace(name, r"\.txt\z", ""),
        "cik": pad_cik(cik),
        "fetched_at": F.col("_metadata.file_modification_time"),
        "http_status": F.lit(200),
        "body": F.col("value"),
    }
    return files.select(*(columns[column].alias(column) for column in table.columns))
