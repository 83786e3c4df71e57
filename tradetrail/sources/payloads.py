"""Loader payloads: one filing's combined trades as a JSON array of objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.amounts import parse_decimal
from tradetrail.functions.markup import get_json_content, evaluate_once, parse_json
from tradetrail.functions.text import strip

_AMOUNT_TYPE = "decimal(38,18)"

# Payload fields as (JSON key, import column, import type, stored column).
FIELDS = (
    ("X", "x", "string", "x"),
    ("Acceptance Date", "acceptance_text", "string", "acceptance_datetime"),
    ("Filing Date", "filing_text", "string", "filing_datetime"),
    ("Trade Date", "trade_text", "string", "trade_date"),
    ("Ticker", "ticker", "string", "ticker"),
    ("Insider Name", "insider_name", "string", "insider_name"),
    ("Title", "title", "string", "title"),
    ("IsOfficer", "is_officer", "boolean", "is_officer"),
    ("IsDir", "is_dir", "boolean", "is_dir"),
    ("Is10%", "is_10_percent_owner", "boolean", "is_10_percent_owner"),
    ("Trade Type", "trade_type", "string", "trade_type"),
    ("Price", "price", _AMOUNT_TYPE, "price"),
    ("Qty", "qty", "bigint", "qty"),
    ("Value", "value", _AMOUNT_TYPE, "value"),
)

_KEYS = [key for key, *_ in FIELDS]
_JSON_SCHEMA = "array<struct<" + ", ".join(f"`{key}`: string" for key in _KEYS) + ">>"
_NUMBER_FIELD_PATTERN = (
    rf'("(?:{"|".join(_KEYS)})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)
_EXPORT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each payload's text with typed ``records``, or null if the payload is invalid.

    Every value is cast from its string form, and one failed cast invalidates the whole payload.
    Numbers are quoted first, as the JSON reader would otherwise parse them as lossy doubles.
    """
    passthrough_cols = [column for column in payloads.columns if column != "payload"]
    quoted = F.regexp_replace("payload", _NUMBER_FIELD_PATTERN, '$1"$2"')
    typed = F.transform(get_json_content(F.col("json")), _cast_record)
    return (
        payloads.select(
            *passthrough_cols,
            evaluate_once(parse_json(quoted, _JSON_SCHEMA)).alias("json"),
        )
        .select(*passthrough_cols, evaluate_once(typed).alias("typed"))
        .selectExpr(
            *passthrough_cols,
            "if(forall(typed, t -> t.converts), typed.record, null) as records",
        )
    )


def _cast_record(raw: Column) -> Column:
    values, is_valid = [], raw.isNotNull()
    for key, column, data_type, _ in FIELDS:
        value = text = raw[key]
        if data_type != "string":
            value = (
                parse_decimal(strip(text), data_type)
                if data_type == _AMOUNT_TYPE
                else text.try_cast(data_type)
            )
            is_valid &= text.isNull() | value.isNotNull()
        values.append(value.alias(column))
    return F.struct(F.struct(*values).alias("record"), is_valid.alias("converts"))


def payload_records(parsed: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per record, deduplicating redelivered payloads."""
    return (
        parsed.select(
            "payload_id", "accession_number", F.posexplode("records").alias("pos", "r")
        )
        .select("payload_id", "pos", "accession_number", "r.*")
        .distinct()
    )


def serialize_payloads(ledger: DataFrame, trades: DataFrame) -> DataFrame:
    """Serialize each committed filing's trades to JSON in id order; ``[]`` if it has none.

    Each collected list holds only the data for one output row, so it never exceeds one document.
    """
    field_exprs = ", ".join(
        f"{stored_col} as `{key}`" for key, *_, stored_col in FIELDS
    )
    records = F.expr(
        f"sort_array(collect_list(struct(id, struct({field_exprs}) as record))).record"
    )
    serialized = trades.groupBy("accession_number").agg(
        F.count("*").alias("n_rows"),
        F.to_json(records, _EXPORT_OPTIONS).alias("payload"),
    )
    return ledger.join(serialized, "accession_number", "left").selectExpr(
        "accession_number",
        "coalesce(n_rows, 0) as n_rows",
        "coalesce(payload, '[]') as payload",
    )
