"""Entity resolution: match names that refer to the same person or fund across companies.

Documents include each owner's CIK, but stored trades have only a name. Identities are propagated
from documents to trades using the strongest available evidence, recorded in ``basis``:

``owner_id``      the document states the owner's CIK
``same_company``  a variant of the name maps to exactly one CIK in this company's documents
``same_name``     the name is distinctive, with no evidence that multiple people share it
``kept_apart``    the name is short or ambiguous, so it is not matched across companies

A name is ambiguous (``has_namesakes``) if it maps to multiple CIKs, or appears with different
officer titles at different companies at the same time. A fuzzy match is treated as a typo only if
it has the same numerals and initials and does not merge distinct CIKs. Placeholder tickers do not
identify a company, so they are not used as evidence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.analytics.codes import with_symbol
from tradetrail.analytics.names import MIN_FUZZY_MATCH_LENGTH, group_spellings
from tradetrail.extraction.headers import explode_owners
from tradetrail.functions.text import name_key
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.scratch import materialize

# Placeholder values that filers use when a company has no ticker.
_PLACEHOLDERS = ("", "N/A", "NONE")
# Numbers, Roman numerals, initials and generational suffixes, which distinguish related names.
_NAME_QUALIFIER_PATTERN = r"(?U)\d+|(?<![\w'’])(?:[IVX]+|\w|JR|SR)(?![\w'’])"
_COMPANY_NAME_KEY = ["company", "main_key"]


def resolve_identities(trades: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per source, symbol, name and owner CIK with ``identity`` and ``main_name``."""
    trade_mentions = _extract_trade_mentions(trades)
    document_mentions = _extract_document_mentions(documents)
    mentions = trade_mentions.unionByName(document_mentions, allowMissingColumns=True)
    match_key = F.coalesce(
        F.nullif(name_key("insider_name"), F.lit("")), "insider_name"
    )
    mentions = materialize(mentions.withColumn("name_key", match_key))
    mentions = materialize(
        join_group_aggregates(
            mentions, _resolve_canonical_keys(mentions), ["company", "name_key"]
        )
    )

    basis = f"""case
        when owner_cik is not null then 'owner_id'
        when company_cik is not null then 'same_company'
        when has_namesakes or length(main_key) < {MIN_FUZZY_MATCH_LENGTH} then 'kept_apart'
        else 'same_name' end"""
    identity = """if(basis = 'kept_apart',
        'name:' || main_key || '@' || if(company = '', symbol, company),
        coalesce('cik:' || coalesce(owner_cik, company_cik, name_cik), 'name:' || main_key))"""
    resolved = materialize(
        join_group_aggregates(
            mentions, _aggregate_identity_evidence(mentions), _COMPANY_NAME_KEY
        )
        .withColumn("basis", F.expr(basis))
        .withColumn("identity", F.expr(identity))
    )
    canonical_names = (
        resolved.groupBy("identity", "insider_name")
        .agg(F.sum("n_mentions").alias("n_uses"))
        .groupBy("identity")
        .agg(F.expr("min((-n_uses, insider_name)).insider_name as main_name"))
    )
    return join_group_aggregates(resolved, canonical_names, ["identity"]).select(
        "source",
        "symbol",
        "insider_name",
        "owner_cik",
        "n_mentions",
        "identity",
        "main_name",
        "basis",
        "has_namesakes",
    )


def _extract_trade_mentions(trades: DataFrame) -> DataFrame:
    officer_filter = "filter (where is_officer)"
    mentions = (
        with_symbol(trades)
        .groupBy("symbol", "insider_name")
        .agg(
            F.expr("count(*) as n_mentions"),
            F.expr(f"min(acceptance_datetime) {officer_filter} as office_from"),
            F.expr(f"max(acceptance_datetime) {officer_filter} as office_to"),
            F.expr(f"min(title) {officer_filter} as office"),
        )
    )
    return _with_source_and_company(mentions, "trades")


def _extract_document_mentions(documents: DataFrame) -> DataFrame:
    mentions = (
        with_symbol(explode_owners(documents, "coalesce(header.ticker, '') as ticker"))
        .filter("owner_name is not null")
        .groupBy("symbol", F.col("owner_name").alias("insider_name"), "owner_cik")
        .agg(F.expr("count(*) as n_mentions"))
    )
    return _with_source_and_company(mentions, "documents")


def _with_source_and_company(mentions: DataFrame, source: str) -> DataFrame:
    """Add ``source`` and ``company`` (the first listed ticker without its share class suffix)."""
    root_symbol = F.regexp_extract("symbol", r"(?U)[^\s,;.-]+", 0)
    company = F.when(root_symbol.isin(*_PLACEHOLDERS), "").otherwise(root_symbol)
    return mentions.withColumns({"source": F.lit(source), "company": company})


def _resolve_canonical_keys(mentions: DataFrame) -> DataFrame:
    """Map each name key in a company to the key of its most frequent variant overall.

    Counting across companies prevents a locally common typo from becoming the canonical key.
    """
    qualifiers = F.array_join(
        F.regexp_extract_all(
            F.upper("insider_name"), F.lit(_NAME_QUALIFIER_PATTERN), 0
        ),
        " ",
    )
    blocking_key = F.to_json(
        F.array("company", qualifiers, F.expr("if(company = '', name_key, '')"))
    )
    name_keys = (
        mentions.groupBy("company", "name_key")
        .agg(
            F.expr("sum(n_mentions) as n_uses"),
            F.expr("min((-n_mentions, insider_name)).insider_name as insider_name"),
            F.expr("min(owner_cik) as low_cik"),
            F.expr("max(owner_cik) as high_cik"),
        )
        .withColumn("symbol", blocking_key)
    )
    spellings = group_spellings(name_keys)
    global_counts = spellings.groupBy("name_key").agg(
        F.sum("n_uses").alias("n_anywhere")
    )
    canonical_keys = (
        join_group_aggregates(spellings, global_counts, ["name_key"])
        .groupBy("label")
        .agg(
            F.expr("min((-n_anywhere, name_key)).name_key as favourite"),
            F.expr("min(low_cik) != max(high_cik) as has_several_owners"),
        )
    )
    return join_group_aggregates(spellings, canonical_keys, ["label"]).selectExpr(
        "company", "name_key", "if(has_several_owners, name_key, favourite) as main_key"
    )


def _aggregate_identity_evidence(mentions: DataFrame) -> DataFrame:
    """Return the company-level CIK, global CIK and ambiguity flag for each company and name."""
    company_evidence = mentions.groupBy(_COMPANY_NAME_KEY).agg(
        F.expr("min(owner_cik) as low_cik"),
        F.expr("max(owner_cik) as high_cik"),
        F.expr("min(office_from) as office_from"),
        F.expr("max(office_to) as office_to"),
        F.expr("min(office) as office"),
    )
    known_company_filter = "filter (where company != '')"
    is_ambiguous = f"""min(low_cik) != max(high_cik)
        or max(office_from) {known_company_filter} < min(office_to) {known_company_filter}
           and min(office) {known_company_filter} != max(office) {known_company_filter}"""
    global_evidence = company_evidence.groupBy("main_key").agg(
        F.expr("min(low_cik) as name_cik"),
        F.expr(f"coalesce({is_ambiguous}, false) as has_namesakes"),
    )
    return join_group_aggregates(
        company_evidence, global_evidence, ["main_key"]
    ).selectExpr(
        *_COMPANY_NAME_KEY,
        "if(company != '' and low_cik = high_cik, low_cik, null) as company_cik",
        "name_cik",
        "has_namesakes",
    )
