"""Extract filing headers: the insider, issuer, roles and filing time.

The functions here take parsed documents (see ``sources.documents``).
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.text import is_checked
from tradetrail.functions.times import parse_compact_time, parse_date_as_utc_midnight
from tradetrail.schemas import ROLE_FLAGS

# Standard title labels. Filers also use the first to refer to a title given in their remarks.
SEE_REMARKS = "See Remarks"
DIRECTOR = "Director"
TEN_PERCENT_OWNER = "10% Owner"
NO_TITLE = "No Title"

HEADER_COLUMNS = ["ticker", "insider_name", "filing_datetime", "title", *ROLE_FLAGS]


def with_headers(documents: DataFrame) -> DataFrame:
    """Add ``HEADER_COLUMNS``, ``time_source`` and ``has_header``.

    A joint filing is attributed to its first named owner and uses the first relationship listed.
    The filing time comes from the first available source and is parsed as UTC; if that source is
    the ref, it is left null for the caller to fill in. A header is unusable if the ticker or name
    is missing, or if its time source is present but is not a valid timestamp.
    """
    return (
        documents.withColumns(_role_flags("header"))
        .withColumns(_header_columns())
        .selectExpr(
            "*",
            """ticker is not null and insider_name is not null
               and (filing_datetime is not null or time_source = 'ref') as has_header""",
        )
    )


@cache
def _role_flags(record: str) -> dict[str, Column]:
    return {flag: is_checked(F.col(record)[flag]) for flag in ROLE_FLAGS}


@cache
def _header_columns() -> dict[str, Column]:
    header_time = F.col("header_time")
    filing_date = F.col("header.filing_date")
    raw_title = f"coalesce(header.officer_title, '{SEE_REMARKS}')"
    officer_title = f"coalesce(if(contains({raw_title}, '{SEE_REMARKS}'), header.remarks, null), {raw_title})"
    title = f"""if(
        is_officer or is_dir or is_10_percent_owner,
        concat_ws(', ',
            if(is_officer, {officer_title}, null),
            if(is_dir, '{DIRECTOR}', null),
            if(is_10_percent_owner, '{TEN_PERCENT_OWNER}', null)),
        '{NO_TITLE}')"""
    time_source = """case when header_time is not null then 'header'
                          when header.filing_date is not null then 'filing_date'
                          else 'ref' end"""
    header_timestamp = F.when(header_time.isNotNull(), parse_compact_time(header_time))
    return {
        "ticker": F.col("header.ticker"),
        "insider_name": F.col("header.owner_name"),
        "filing_datetime": header_timestamp.otherwise(
            parse_date_as_utc_midnight(filing_date)
        ),
        "time_source": F.expr(time_source),
        "title": F.expr(title),
    }


def with_usable_headers(documents: DataFrame, refs: DataFrame) -> DataFrame:
    """Return the documents with a usable header, filling missing filing times from ``refs``.

    ``refs`` must have one row per filing.
    """
    return (
        with_headers(documents)
        .filter("has_header")
        .join(
            refs.select("accession_number", "acceptance_datetime"),
            "accession_number",
            "left",
        )
        .withColumn(
            "filing_datetime", F.coalesce("filing_datetime", "acceptance_datetime")
        )
    )


def select_usable_headers(documents: DataFrame, refs: DataFrame) -> DataFrame:
    """Return the ticker, insider and filing time of each usable header."""
    return with_usable_headers(documents, refs).select(
        "accession_number", "ticker", "insider_name", "filing_datetime", "time_source"
    )


def localize_filing_times(headers: DataFrame, timezone: str) -> DataFrame:
    """Add ``filed_at`` in UTC, interpreting the documents' naive timestamps in ``timezone``."""
    utc_time = F.when(
        F.col("time_source") != "ref", F.to_utc_timestamp("filing_datetime", timezone)
    )
    return headers.withColumn("filed_at", utc_time.otherwise(F.col("filing_datetime")))


def explode_owners(documents: DataFrame, *keep: str) -> DataFrame:
    """Return one row per owner of each document, with that owner's CIK, name and role flags."""
    owners = documents.selectExpr("*", "posexplode(owners) as (pos, owner)")
    return owners.withColumns(_role_flags("owner")).selectExpr(
        "accession_number",
        "pos",
        "nullif(header.issuer_cik, '') as issuer_cik",
        "nullif(owner.owner_cik, '') as owner_cik",
        "nullif(owner.owner_name, '') as owner_name",
        *ROLE_FLAGS,
        *keep,
    )
