"""Recover data from truncated or malformed filing documents.

Every field whose XML element is intact is copied into a new, well-formed document, which then
goes through the regular extraction. Nothing is inferred: a truncated field stays null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.extraction.headers import with_headers
from tradetrail.extraction.transactions import (
    with_typed_columns,
    extract_raw_transactions,
)
from tradetrail.functions.elements import split_on_references, parse_code_point, let
from tradetrail.functions.markup import CDATA, COMMENT, TEXT_TYPE, Layout
from tradetrail.sources.documents import (
    HEADER_TIME_PATTERN,
    ROOT_END,
    ROOT_START,
    parse_attempts,
    succeeded,
)

# The fields to recover, nested under their parent elements.
_TRANSACTION_LAYOUT = {
    "transactionDate": TEXT_TYPE,
    "transactionCode": TEXT_TYPE,
    "transactionShares": TEXT_TYPE,
    "transactionPricePerShare": TEXT_TYPE,
    "transactionAcquiredDisposedCode": TEXT_TYPE,
}
_LAYOUT = {
    "filingDate": TEXT_TYPE,
    "issuerCik": TEXT_TYPE,
    "issuerTradingSymbol": TEXT_TYPE,
    "rptOwnerCik": TEXT_TYPE,
    "rptOwnerName": TEXT_TYPE,
    "reportingOwnerRelationship": {
        "isDirector": TEXT_TYPE,
        "isOfficer": TEXT_TYPE,
        "isTenPercentOwner": TEXT_TYPE,
        "officerTitle": TEXT_TYPE,
    },
    "nonDerivativeTransaction": _TRANSACTION_LAYOUT,
    "derivativeTransaction": _TRANSACTION_LAYOUT,
    "remarks": TEXT_TYPE,
}

# The title depends on all role flags, so they are recovered only if this element is complete.
_ROLES_ELEMENT = "reportingOwnerRelationship"
_REPEATED_ELEMENTS = {"nonDerivativeTransaction", "derivativeTransaction"}
_NEXT_SECTION = (
    r"</?(?:reportingOwner|(?:nonD|d)erivative(?:Transaction|Holding|Table))[\s/>]"
)
# A regex for characters that XML forbids, and a SQL predicate for the code points ``n`` it allows.
_FORBIDDEN_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_ALLOWED_IN_XML = """n in (9, 10, 13) or n between 32 and 55295
    or n between 57344 and 65533 or n between 65536 and 1114111"""


def salvage_filings(downloads: DataFrame) -> DataFrame:
    """Recover the header and transactions of each filing whose downloads are all malformed.

    Returns one row per transaction, or one with a null ``pos`` if none is recovered. ``damage`` is
    ``no_xml``, ``cut`` or ``ill_formed``. ``is_complete`` is true if a transaction's date, shares
    and side were all recovered. Quantity and value are null without a side, which sets their sign.
    """
    attempts = parse_attempts(
        downloads.filter(succeeded()).withColumn("text", F.col("body"))
    )
    sanitized_text = _sanitize_xml(F.when(F.col("state") == "malformed", F.col("text")))
    damage_type = f"""case when state = 'parsed' then null
                      when not contains(text, '{ROOT_START}') then 'no_xml'
                      when not contains(text, '{ROOT_END}') then 'cut'
                      else 'ill_formed' end"""
    is_valid = let("n", parse_code_point("piece"), f"n is null or {_ALLOWED_IN_XML}")
    valid_text = (
        f"array_join(filter({split_on_references('text')}, piece -> {is_valid}), '')"
    )
    sanitized_attempts = attempts.withColumns(
        {"damage": F.expr(damage_type), "text": sanitized_text}
    )
    rebuilt_attempts = sanitized_attempts.withColumn("text", F.expr(valid_text)).select(
        "accession_number",
        "fetch_id",
        "damage",
        F.lit(200).alias("http_status"),
        _rebuild_document(F.col("text")).alias("body"),
    )

    ranking_key = (
        "(size(transactions), length(to_json((transactions, header))), ~fetch_id)"
    )
    recovered_struct = "(fetch_id, damage, header_time, header, transactions)"
    best_attempts = (
        parse_attempts(rebuilt_attempts)
        .groupBy("accession_number")
        .agg(
            F.expr("bool_and(damage is not null) as never_readable"),
            F.expr(f"max_by({recovered_struct}, {ranking_key}) as best"),
        )
        .filter("never_readable")
        .select("accession_number", "best.*")
    )

    header_columns = [
        "fetch_id",
        "damage",
        "ticker",
        "insider_name",
        "title",
        "filing_datetime",
    ]
    documents = with_headers(best_attempts).withColumn(
        "title", F.expr("if(is_officer or is_dir or is_10_percent_owner, title, null)")
    )
    has_signed_qty = "side_text is not null and not qty_defaulted"
    return with_typed_columns(
        extract_raw_transactions(documents, header_columns, keep_empty=True)
    ).selectExpr(
        "accession_number",
        *header_columns,
        "pos",
        "is_derivative",
        "side_text as x",
        "trade_date",
        "code_text as trade_type",
        "if(price_text is not null, price, null) as price",
        f"if({has_signed_qty}, qty, null) as qty",
        f"if({has_signed_qty} and price_text is not null, value, null) as value",
        f"{has_signed_qty} and trade_date is not null as is_complete",
    )


def _sanitize_xml(text: Column) -> Column:
    """Remove comments, invalid XML characters and unmatched CDATA terminators.

    An unclosed comment is treated as truncated and removed to the end of the text, unless the
    root's closing tag follows it.
    """
    unclosed_comment = f"<!--(?:(?!.*{ROOT_END}).*)?"
    pattern = rf"(?s)({CDATA})|{COMMENT}|{unclosed_comment}|{_FORBIDDEN_IN_XML}|\]\]>"
    return F.regexp_replace(text, pattern, "$1")


def _rebuild_document(text: Column) -> Column:
    header_time = F.regexp_extract(text, HEADER_TIME_PATTERN, 0)
    content = _recover_fields(text, _LAYOUT)
    return F.concat(header_time, F.lit(f"\n{ROOT_START}>"), content, F.lit(ROOT_END))


def _recover_fields(text: Column, layout: Layout) -> Column:
    """Build well-formed XML from the fields of ``layout`` that are intact in ``text``."""
    return F.concat(
        *(_recover_element(text, tag, field_type) for tag, field_type in layout.items())
    )


def _recover_element(text: Column, tag: str, field_type: Layout | str) -> Column:
    start_tag = rf"<{tag}(?:\s[^<>]*)?(?<!/)>"
    if field_type == TEXT_TYPE:
        content = rf'(?:[^<]++|{CDATA}|<(\w+)>[^<]*+</\1>|<\w+(?:\s+id="\w*")?\s*/>)*+'
        return F.regexp_extract(text, rf"(?s){start_tag}{content}</{tag}>", 0)

    def rebuild_element(fragment: Column) -> Column:
        return F.concat(
            F.lit(f"<{tag}>"), _recover_fields(fragment, field_type), F.lit(f"</{tag}>")
        )

    if tag == _ROLES_ELEMENT:
        return rebuild_element(
            F.regexp_extract(text, rf"(?s){start_tag}.*?</{tag}>", 0)
        )
    if tag not in _REPEATED_ELEMENTS:
        return rebuild_element(text)
    sections = F.regexp_extract_all(
        text, F.lit(rf"(?s){start_tag}.*?(?={_NEXT_SECTION}|\z)"), 0
    )
    return F.array_join(F.transform(sections, rebuild_element), "")
