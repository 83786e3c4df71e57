"""Schemas of the tables that the jobs read and write.

A *CIK* is a filer's id and an *accession number* is a filing's id. A *ref* is the triple of CIK,
accession number and acceptance time, which is sufficient to fetch and load a filing.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradetrail import layouts


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and its column types, in column order.

    In a store, ``removals`` is an optional tombstone table holding the keys deleted since the last
    full rewrite. Those keys must not be appended again until the next full rewrite. ``write``
    writes rows in the table's physical layout.
    """

    name: str
    types: dict[str, str]
    removals: "Table | None" = None
    write: Callable[[DataFrame, str], list[str]] = layouts.write_plain

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


REF_COLUMNS = ["cik", "accession_number", "acceptance_datetime"]
ROLE_FLAGS = ["is_officer", "is_dir", "is_10_percent_owner"]

DIRECTORY_FILES = Table(
    "directory_files",
    {"file_id": "bigint", "fetched_at": "timestamp", "body": "string"},
)

SUBMISSION_FILES = Table(
    "submission_files",
    {"file_id": "bigint", "cik": "string", "fetched_at": "timestamp", "body": "string"},
)

FEED_PAGES = Table(
    "feed_pages", {"page_id": "bigint", "fetched_at": "timestamp", "body": "string"}
)

REFS = Table(
    "filing_refs",
    {
        "accession_number": "string",
        "cik": "string",
        "acceptance_datetime": "timestamp",
        "seen_at": "timestamp",
    },
)

DOWNLOADS = Table(
    "filing_texts",
    {
        "fetch_id": "bigint",
        "accession_number": "string",
        "cik": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
)

AMENDMENTS = Table(
    "amendment_texts", DOWNLOADS.types | {"acceptance_datetime": "timestamp"}
)
HISTORIES = Table("history_texts", AMENDMENTS.types)

PAYLOADS = Table(
    "filing_payloads",
    {
        "payload_id": "bigint",
        "accession_number": "string",
        "acceptance_datetime": "timestamp",
        "received_at": "timestamp",
        "payload": "string",
    },
)

DEQUEUED = Table("dequeued", {"accession_number": "string"}, write=layouts.write_keys)

BACKLOG = Table(
    "to_process",
    {
        "accession_number": "string",
        "cik": "string",
        "status": "string",
        "acceptance_datetime": "timestamp",
        "created_at": "timestamp",
    },
    removals=DEQUEUED,
    write=layouts.write_by_queueing_day,
)

LEDGER = Table(
    "processed_filings",
    {"accession_number": "string", "processed_at": "timestamp"},
    write=layouts.write_by_year,
)

TRADES = Table(
    "filing_transactions",
    {
        "id": "bigint",
        "x": "string",
        "acceptance_datetime": "timestamp",
        "filing_datetime": "timestamp",
        "trade_date": "date",
        "ticker": "string",
        "accession_number": "string",
        "insider_name": "string",
        "title": "string",
        "is_officer": "boolean",
        "is_dir": "boolean",
        "is_10_percent_owner": "boolean",
        "trade_type": "string",
        "price": "decimal(14,2)",
        "qty": "bigint",
        "value": "decimal(18,2)",
        "created_at": "timestamp",
    },
)

STORE_TABLES = (BACKLOG, LEDGER, TRADES)
LANDED_TABLES = (
    DIRECTORY_FILES,
    SUBMISSION_FILES,
    FEED_PAGES,
    REFS,
    DOWNLOADS,
    PAYLOADS,
)
INPUT_TABLES = (*LANDED_TABLES, AMENDMENTS, HISTORIES, *STORE_TABLES)
