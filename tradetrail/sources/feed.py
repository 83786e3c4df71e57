"""Parsing and pagination for the Atom feed of the latest filings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.markup import (
    ATTRIBUTE_TYPE,
    COMMENT,
    TEXT_TYPE,
    get_first_child,
    is_well_formed,
    evaluate_once,
    parse_xml,
)
from tradetrail.functions.text import pad_cik
from tradetrail.functions.times import parse_zoned_time
from tradetrail.schemas import REF_COLUMNS

PAGE_SIZE = 100

_XML_SCHEMA = {
    "entry": {
        "link": {"_rel": ATTRIBUTE_TYPE, "_href": ATTRIBUTE_TYPE},
        "updated": TEXT_TYPE,
    }
}
_NAMESPACE_PREFIX = r"<(/?)[\w.-]++:(?=(?:feed|entry|link|updated)[\s/>])"
_CONTENT_AFTER_ROOT = rf"(?s)</feed\s*>(?:\s|{COMMENT}|<\?.*?\?>)*+."
_CIK_AND_ACCESSION = r"(?:\A|/)data/([^/]*)/([^/]*)"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each landed page into a row with its ``entries`` and any ``problem``.

    A single linked entry with an unparseable timestamp invalidates the whole page.
    """
    xml, feed = F.col("xml"), F.col("feed")
    single_document = F.when(~xml.rlike(_CONTENT_AFTER_ROOT), xml)
    return (
        pages.select(
            "page_id", F.regexp_replace("body", _NAMESPACE_PREFIX, "<$1").alias("xml")
        )
        .select(
            "page_id",
            xml.isNull().alias("no_body"),
            evaluate_once(parse_xml(single_document, _XML_SCHEMA)).alias("feed"),
        )
        .select(
            "page_id",
            "no_body",
            is_well_formed(feed).alias("well_formed"),
            evaluate_once(F.transform(feed["entry"], _parse_entry)).alias("entries"),
        )
        .selectExpr(
            "page_id",
            """case
                 when no_body then 'no_body'
                 when not well_formed then 'unreadable'
                 when exists(entries, e -> e.is_dated_link and e.updated is null) then 'bad_entry'
               end as problem""",
            "entries",
        )
    )


def _parse_entry(entry: Column) -> Column:
    link = F.get(F.filter(entry["link"], lambda link: link["_rel"] == "alternate"), 0)
    updated = get_first_child(entry, "updated")
    return F.struct(
        (link.isNotNull() & updated.isNotNull()).alias("is_dated_link"),
        link["_href"].alias("url"),
        parse_zoned_time(updated).alias("updated"),
    )


def feed_listings(pages: DataFrame) -> DataFrame:
    """Extract a filing ref from each usable entry of the valid pages, without deduplicating."""
    url = F.col("entry.url")
    return (
        pages.filter("problem is null")
        .select("page_id", F.posexplode("entries").alias("pos", "entry"))
        .filter(F.col("entry.is_dated_link") & url.rlike(_CIK_AND_ACCESSION))
        .withColumn("digits", F.regexp_extract(url, _CIK_AND_ACCESSION, 2))
        .select(
            "page_id",
            "pos",
            pad_cik(F.regexp_extract(url, _CIK_AND_ACCESSION, 1)).alias("cik"),
            F.expr(
                "concat_ws('-', left(digits, 10), substr(digits, 11, 2), substr(digits, 13))"
            ).alias("accession_number"),
            F.col("entry.updated").alias("acceptance_datetime"),
        )
    )


def paginate_latest_refs(
    refs: DataFrame, first_page: int = 0, n_pages: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return consecutive pages of distinct refs, newest first, with ``page`` and ``pos`` columns.

    Each task keeps only its top N rows, so the window only numbers rows up to the last page.
    """
    if first_page < 0 or n_pages < 1 or page_size < 1:
        raise ValueError(
            "first_page must not be negative; n_pages and page_size must be positive"
        )
    sort_cols = [F.desc("acceptance_datetime"), "accession_number", "cik"]
    return (
        refs.select(REF_COLUMNS)
        .distinct()
        .orderBy(*sort_cols)
        .limit((first_page + n_pages) * page_size)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_cols)) - 1)
        .selectExpr(
            f"int(place div {page_size}) as page",
            f"place % {page_size} as pos",
            *REF_COLUMNS,
        )
        .filter(F.col("page") >= first_page)
    )
