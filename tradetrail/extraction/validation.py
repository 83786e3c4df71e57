"""Validate filings against the trade table's constraints. One invalid row rejects its whole filing.

Documents and payloads both produce *validated filings*: one row per filing with its ``trades`` in
their stored form and its rejection ``reasons``, sorted and comma-separated, or '' if it is valid.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.extraction.headers import HEADER_COLUMNS, with_headers
from tradetrail.extraction.transactions import (
    TRADE_KEY,
    combine_transactions,
    with_typed_columns,
    extract_raw_transactions,
)
from tradetrail.functions.markup import evaluate_once
from tradetrail.functions.times import parse_iso_date, parse_time_or_utc
from tradetrail.schemas import ROLE_FLAGS, TRADES
from tradetrail.sources.payloads import parse_payloads

MAX_TICKER_LENGTH = 16

# Predicates that mark a trade ``t`` as invalid, by rejection reason. Nulls never violate a rule.
_RULES = {
    "bad_x": "left(t.x, 1) not in ('', 'A', 'D')",
    "long_ticker": f"length(t.ticker) > {MAX_TICKER_LENGTH}",
    "price_range": f"t.price is not null and try_cast(t.price as {TRADES.types['price']}) is null",
    "qty_range": "t.qty is not null and try_cast(t.qty as int) is null",
    "value_range": f"t.value is not null and try_cast(t.value as {TRADES.types['value']}) is null",
}

# A trade ``t`` as stored: defaults applied, codes truncated to one character, amounts rounded to
# cents.
_STORED_TRADE_EXPR = f"""struct(
    left(coalesce(t.x, ''), 1) as x,
    t.filing_datetime, t.trade_date, t.ticker, t.insider_name, t.title,
    {", ".join(f"coalesce(t.{flag}, false) as {flag}" for flag in ROLE_FLAGS)},
    left(nullif(t.trade_type, ''), 1) as trade_type,
    try_cast(t.price as {TRADES.types["price"]}) as price,
    t.qty,
    try_cast(t.value as {TRADES.types["value"]}) as value)"""


def validate_documents(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a validated filing for each selected download, with its ``state``.

    Most states have no trades. A null ``filing_datetime`` means that the document has no filing
    time and the ref's time applies. ``keep`` lists additional columns to pass through.
    """
    documents_with_headers = with_headers(documents).withColumn(
        "transactions", F.expr("if(has_header, transactions, null)")
    )
    filing_columns = ["state", *keep, *HEADER_COLUMNS]
    raw_transactions = extract_raw_transactions(
        documents_with_headers, filing_columns, keep_empty=True
    )
    trade_fields = ", ".join([*TRADE_KEY, "price", "qty", "value", *HEADER_COLUMNS])
    dated_trade = f"if(trade_date is not null, struct({trade_fields}), null)"
    filings = (
        combine_transactions(with_typed_columns(raw_transactions), filing_columns)
        .groupBy("accession_number", "state", *keep)
        .agg(F.expr(f"sort_array(collect_list({dated_trade})) as trades"))
    )
    return _apply_validation_rules(
        filings, {"bad_amount": "exists(trades, t -> t.qty is null)"}
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Return a validated filing for each loader payload, deduplicated by ``payload_id``.

    Records without a ticker or insider name are dropped, but their quantity must still be in range.
    """

    def with_parsed_times(record: Column) -> Column:
        dated_record = record.withField(
            "trade_date", parse_iso_date(record["trade_text"])
        )
        return dated_record.withField(
            "filing_datetime", parse_time_or_utc(record["filing_text"])
        )

    usable_records = (
        "filter(records, r -> r.ticker is not null and r.insider_name is not null)"
    )
    trades = F.coalesce(
        F.transform(F.expr(usable_records), with_parsed_times), F.array()
    )
    payload_rules = {
        "bad_date": """exists(trades, t -> t.trade_text != '' and t.trade_date is null
                                        or t.filing_text != '' and t.filing_datetime is null)""",
        "qty_range": f"exists(records, t -> {_RULES['qty_range']})",
        "unreadable": "records is null",
    }
    parsed_payloads = parse_payloads(payloads).withColumn(
        "trades", evaluate_once(trades)
    )
    return (
        _apply_validation_rules(parsed_payloads, payload_rules)
        .drop("records")
        .dropDuplicates(["payload_id"])
    )


def _apply_validation_rules(
    filings: DataFrame, extra_rules: Mapping[str, str]
) -> DataFrame:
    rules = {reason: f"exists(trades, t -> {rule})" for reason, rule in _RULES.items()}
    rules.update(extra_rules)
    reason_exprs = (
        f"if({rules[reason]}, '{reason}', null)" for reason in sorted(rules)
    )
    return filings.withColumns(
        {
            "reasons": F.expr(f"concat_ws(',', {', '.join(reason_exprs)})"),
            "trades": F.expr(f"transform(trades, t -> {_STORED_TRADE_EXPR})"),
        }
    )
