"""Parse downloaded filings, each an SGML envelope around one XML ownership document.

Response bodies account for most of the data volume. Each is parsed into a small record in the task
that reads it, so only those records are shuffled. Elements are matched at any depth, and an
element's text includes that of its children.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.functions.elements import (
    every,
    first,
    first_value,
    is_simple,
    let,
    plain,
    has_self_nested_element,
    texts,
    with_depths,
    normalize_line_endings,
)
from tradetrail.functions.markup import (
    escape_bare_ampersands,
    is_well_formed_xml,
    evaluate_once,
    without_nesting,
)
from tradetrail.schemas import DOWNLOADS
from tradetrail.sources.tables import read_for_parsing

# Rate-limit message returned by the archive, sometimes with HTTP status 200.
THROTTLE_NOTICE = "Request Rate Threshold Exceeded"

ROOT_START = "<ownershipDocument"
ROOT_END = "</ownershipDocument>"
HEADER_TIME_PATTERN = r"<ACCEPTANCE-DATETIME>\s*(\d+)"

# A document with fewer end tags than this cannot reach the XML parser's depth limit.
_ELEMENT_COUNT_THRESHOLD = 900

# Mappings from output field name to Form 4 XML tag.
_HEADER_TAGS = {
    "form": "documentType",
    "original_date": "dateOfOriginalSubmission",
    "filing_date": "filingDate",
    "issuer_cik": "issuerCik",
    "ticker": "issuerTradingSymbol",
    "remarks": "remarks",
}
_OWNER_TAGS = {"owner_cik": "rptOwnerCik", "owner_name": "rptOwnerName"}
_ROLE_TAGS = {
    "is_officer": "isOfficer",
    "is_dir": "isDirector",
    "is_10_percent_owner": "isTenPercentOwner",
    "officer_title": "officerTitle",
}
_AMOUNT_TAGS = {
    "date_text": "transactionDate",
    "shares_text": "transactionShares",
    "price_text": "transactionPricePerShare",
    "side_text": "transactionAcquiredDisposedCode",
}


def transaction_elements(xml_expr: str) -> dict[str, str]:
    amount_exprs = {
        field: first_value(xml_expr, tag) for field, tag in _AMOUNT_TAGS.items()
    }
    return amount_exprs | {"code_text": first(xml_expr, "transactionCode")}


def _extract_fields_with_roles(xml_expr: str, names: Mapping[str, str]) -> str:
    """Build SQL to extract the named elements' text and the first relationship's role fields."""
    field_exprs = {field: first(xml_expr, tag) for field, tag in names.items()}
    role_exprs = {field: first("roles", tag) for field, tag in _ROLE_TAGS.items()}
    return let(
        "roles",
        first(xml_expr, "reportingOwnerRelationship"),
        texts(field_exprs | role_exprs),
    )


# SQL expressions that extract document parts from ``xml``. Header fields use the first match.
HEADER_PART = {"header": _extract_fields_with_roles("xml", _HEADER_TAGS | _OWNER_TAGS)}
TRADE_PARTS = HEADER_PART | {
    "owners": f"transform({every('xml', 'reportingOwner')}, o -> {_extract_fields_with_roles('o', _OWNER_TAGS)})",
    "transactions": let(
        "shares",
        every("xml", "nonDerivativeTransaction"),
        f"""transform(shares || {every("xml", "derivativeTransaction")}, (line, i) -> named_struct(
            'is_derivative', i >= size(shares),
            'fields', {texts(transaction_elements("line"))}))""",
    ),
}


def succeeded() -> Column:
    """Return whether a download attempt fetched the filing, not an error or rate-limit message."""
    return F.expr(
        f"coalesce(http_status < 400 and not contains(body, '{THROTTLE_NOTICE}'), false)"
    )


def parse_attempts(
    downloads: DataFrame, parts: Mapping[str, str] = TRADE_PARTS
) -> DataFrame:
    """Replace each attempt's body with its ``state``, ``header_time`` and the requested parts.

    The state is ``failed``, ``malformed`` or ``parsed``. Parts contain the raw text and are null
    unless the attempt was parsed.
    """
    passthrough_cols = [
        column for column in downloads.columns if column not in ("body", "http_status")
    ]
    # Splitting on the root tags is several times faster than matching the span with one regex.
    split_expr = f"split(get(split(body, '{ROOT_START}', 2), 1), '{ROOT_END}', 2)"
    xml_expr = (
        f"if(size(pieces) = 2, '{ROOT_START}' || pieces[0] || '{ROOT_END}', null)"
    )
    state_expr = "if(xml is not null, 'parsed', if(succeeded, 'malformed', 'failed'))"
    preprocessed_cols, validated_xml = _checking_steps()
    return (
        downloads.withColumn("body", F.when(succeeded(), F.col("body")))
        .withColumn("pieces", F.expr(split_expr))
        .withColumn("xml", F.expr(xml_expr))
        .select(*passthrough_cols, *preprocessed_cols)
        .withColumn("is_simple", F.expr(is_simple("escaped")))
        .select(*passthrough_cols, "succeeded", "header_time", validated_xml)
        .selectExpr(
            *passthrough_cols,
            f"{state_expr} as state",
            "nullif(header_time, '') as header_time",
            *(
                f"if(xml is not null, {part_expr}, null) as {name}"
                for name, part_expr in parts.items()
            ),
        )
    )


def select_best_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate to one attempt per filing, preferring parsed, then malformed, then failed.

    Ties go to the earliest attempt. Uses an aggregation rather than a ranking window so that
    repeated attempts are combined before the shuffle.
    """
    sort_key = "(state != 'parsed', state = 'failed', fetched_at, fetch_id)"
    value_cols = [column for column in attempts.columns if column != "accession_number"]
    return attempts.groupBy("accession_number").agg(
        *(F.expr(f"min_by({column}, {sort_key}) as {column}") for column in value_cols)
    )


def parsed_documents(
    downloads: DataFrame, parts: Mapping[str, str] = TRADE_PARTS
) -> DataFrame:
    """Return the earliest successfully parsed attempt for each filing that has one."""
    return select_best_attempts(
        parse_attempts(downloads, parts).filter("state = 'parsed'")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_documents(read_for_parsing(spark, data_dir, DOWNLOADS))


def document_inventory(downloads: DataFrame) -> DataFrame:
    """Summarize each filing's attempt count, best parse state, and owner and transaction counts."""
    counts_expr = """named_struct(
        'fetch_id', fetch_id,
        'n_owners', size(owners),
        'n_nonderivative', size(filter(transactions, t -> not t.is_derivative)),
        'n_derivative', size(filter(transactions, t -> t.is_derivative)))"""
    return (
        parse_attempts(downloads)
        .withColumn(
            "found",
            F.expr(f"if(state = 'parsed', (fetched_at, {counts_expr} as sizes), null)"),
        )
        .groupBy("accession_number")
        .agg(
            F.count_distinct("fetch_id").alias("n_attempts"),
            F.expr("bool_or(state != 'failed') as any_succeeded"),
            F.expr("min(found).sizes as sizes"),
        )
        .selectExpr(
            "accession_number",
            "n_attempts",
            """case when sizes is not null then 'parsed'
                    when any_succeeded then 'malformed'
                    else 'failed' end as state""",
            "sizes.*",
        )
    )


@cache
def _checking_steps() -> tuple[list[Column], Column]:
    """Build the preprocessing and XML validation expressions for ``parse_attempts``.

    Cached because streaming queries need them in every micro-batch.

    If a document may exceed the parser's depth limit, the parser validates everything except
    nesting, which ``with_depths`` checks instead. Both validation paths give the same result.
    A simple document is shallow regardless of length, so it is validated and searched as is.
    """
    preprocessed_cols = [
        F.expr("body is not null as succeeded"),
        F.regexp_extract("body", HEADER_TIME_PATTERN, 1).alias("header_time"),
        escape_bare_ampersands(F.col("xml")).alias("escaped"),
    ]
    n_end_tags = "octet_length(escaped) - octet_length(replace(escaped, '</', '/'))"
    meets_min_length = (
        f"octet_length(escaped) >= {_ELEMENT_COUNT_THRESHOLD * len('<a></a>')}"
    )
    is_large = f"({meets_min_length} and {n_end_tags} >= {_ELEMENT_COUNT_THRESHOLD})"
    escaped_xml = F.col("escaped")
    shallow_xml = F.when(
        F.expr(f"not is_simple and {is_large}"), without_nesting(escaped_xml)
    ).otherwise(escaped_xml)
    searchable_expr = f"if({is_large} or {has_self_nested_element('bare')}, {with_depths('bare')}, bare)"
    rewritten_expr = let("bare", plain("escaped"), searchable_expr)
    normalized_xml = F.expr(
        f"if(is_simple, {normalize_line_endings('escaped')}, {rewritten_expr})"
    )
    return preprocessed_cols, evaluate_once(
        F.when(is_well_formed_xml(shallow_xml), normalized_xml)
    ).alias("xml")
