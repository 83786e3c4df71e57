"""Extract a filing's transaction and holding lines with their reported post-transaction balances.

The stored trades omit holdings, securities, option terms, fractional shares and footnotes. These
functions read them from downloads that include an ``acceptance_datetime`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.extraction.headers import with_headers
from tradetrail.functions.amounts import parse_decimal
from tradetrail.functions.elements import (
    get_attribute,
    every,
    find_all_by_names,
    first_value,
    texts,
)
from tradetrail.functions.markup import evaluate_once
from tradetrail.functions.text import null_if_blank, null_if_empty, pad_cik
from tradetrail.functions.times import parse_trade_date
from tradetrail.schemas import ROLE_FLAGS
from tradetrail.sources.documents import (
    HEADER_PART,
    parsed_documents,
    transaction_elements,
)

SHARES_TYPE = "decimal(22,4)"
# Matches footnote references to Rule 10b5-1, which covers prearranged trading plans.
TRADING_PLAN_PATTERN = "10[bB]5-1"

# The XML elements for each line type, and the fields a line has in addition to the trade fields.
_LINE_ELEMENTS = (
    "nonDerivativeTransaction",
    "nonDerivativeHolding",
    "derivativeTransaction",
    "derivativeHolding",
)
_TERMS = {
    "security": "securityTitle",
    "ownership": "directOrIndirectOwnership",
    "nature": "natureOfOwnership",
    "exercise_price": "conversionOrExercisePrice",
    "expires": "expirationDate",
    "held": "sharesOwnedFollowingTransaction",
}
_FIELDS = transaction_elements("line") | {
    field: first_value("line", tag) for field, tag in _TERMS.items()
}
_HOLDING_PARTS = HEADER_PART | {
    "lines": rf"""transform({find_all_by_names("xml", _LINE_ELEMENTS)}, line -> named_struct(
        'is_derivative', startswith(line, 'derivative'),
        'is_transaction', line rlike r'\A\w+Transaction',
        'fields', {texts(_FIELDS)}))"""
}
_FOOTNOTE_PARTS = _HOLDING_PARTS | {
    "citations": f"""transform({find_all_by_names("xml", _LINE_ELEMENTS)}, line -> array_distinct(array_compact(
        transform({every("line", "footnoteId")}, mark -> {get_attribute("mark", "id")}))))""",
    "notes": f"""transform({every("xml", "footnote")}, note -> named_struct(
        'id', {get_attribute("note", "id")}, 'text', {texts({"text": "note"})}.text))""",
}


def extract_reported_lines(downloads: DataFrame) -> DataFrame:
    """Return one row per line of each parseable filing, numbered in document order.

    Text is trimmed, and missing, empty or unparseable values are null. ``qty`` is negative for
    disposals, and null unless the line has a valid acquired/disposed code.
    """
    return _lines(parsed_documents(downloads, _HOLDING_PARTS)).drop("trade_type")


def with_footnotes(downloads: DataFrame) -> DataFrame:
    """Return each transaction that has a usable header, with that header and its cited footnotes.

    An id resolves to the document's first footnote with that id; ``n_unresolved`` counts the ids
    with no match. ``cites_plan`` flags prearranged trades, which say little about what the insider
    knew on the trade date.
    """
    header_columns = ["filing_datetime", "ticker", "insider_name", "title", *ROLE_FLAGS]
    deduplicated_notes = (
        "filter(notes, (note, i) -> array_position(notes.id, note.id) = i + 1)"
    )
    cited_notes = """transform(citations, ids -> (
        size(ids) as n_ids, filter(notes, note -> array_contains(ids, note.id)).text as texts))"""
    documents = (
        with_headers(parsed_documents(downloads, _FOOTNOTE_PARTS))
        .filter("has_header")
        .withColumn(
            "filing_datetime", F.coalesce("filing_datetime", "acceptance_datetime")
        )
        .withColumn("notes", evaluate_once(F.expr(deduplicated_notes)))
        .withColumn("lines", F.zip_with("lines", F.expr(cited_notes), _with_citations))
    )
    footnotes = F.expr(
        r"if(size(cited.texts) > 0, array_join(cited.texts, '\n'), null)"
    )
    return (
        _lines(documents, [*header_columns, "written.cited"])
        .filter("is_transaction")
        .select(
            "accession_number",
            "line",
            "acceptance_datetime",
            *header_columns,
            "security",
            "trade_date",
            "trade_type",
            "qty",
            footnotes.alias("footnotes"),
            F.expr("cited.n_ids - size(cited.texts) as n_unresolved"),
            F.coalesce(footnotes.rlike(TRADING_PLAN_PATTERN), F.lit(False)).alias(
                "cites_plan"
            ),
        )
    )


def _with_citations(line: Column, cited: Column) -> Column:
    return line.withField("cited", cited)


def _lines(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    def get_field(name: str) -> Column:
        return _trim_to_null(F.col(f"written.fields.{name}"))

    def parse_number(name: str) -> Column:
        return F.when(
            get_field(name).rlike(r"\A\d++(?:\.\d++)?\z"),
            parse_decimal(get_field(name), SHARES_TYPE),
        )

    side = get_field("side_text")
    shares = parse_number("shares_text")
    return documents.selectExpr("*", "posexplode(lines) as (line, written)").select(
        "accession_number",
        "line",
        "acceptance_datetime",
        pad_cik(_trim_to_null(F.col("header.issuer_cik"))).alias("issuer_cik"),
        pad_cik(_trim_to_null(F.col("header.owner_cik"))).alias("owner_cik"),
        "written.is_derivative",
        "written.is_transaction",
        *(get_field(name).alias(name) for name in ("security", "ownership", "nature")),
        parse_number("exercise_price").alias("exercise_price"),
        parse_trade_date(get_field("expires")).alias("expires"),
        parse_trade_date(get_field("date_text")).alias("trade_date"),
        F.when(side == "A", shares).when(side == "D", -shares).alias("qty"),
        parse_number("held").alias("held"),
        null_if_blank(F.col("written.fields.code_text")).alias("trade_type"),
        *keep,
    )


def _trim_to_null(text: Column) -> Column:
    return null_if_empty(F.btrim(text, F.lit(" \t\r\n")))
