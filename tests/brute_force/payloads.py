"""Reference implementation of loader calls, from JSON payloads to stored trades."""

import json

from tests.brute_force.values import (
    TIMESTAMP_PATTERN,
    UTC_OFFSET_PATTERN,
    fits_signed_int,
    is_number,
    parse_utc_timestamp,
    select_columns,
    round_decimal,
)

_TEXT_FIELDS = {
    "x": "X",
    "acceptance_text": "Acceptance Date",
    "filing_text": "Filing Date",
    "trade_text": "Trade Date",
    "ticker": "Ticker",
    "insider_name": "Insider Name",
    "title": "Title",
    "trade_type": "Trade Type",
}
_FLAGS = {"is_officer": "IsOfficer", "is_dir": "IsDir", "is_10_percent_owner": "Is10%"}


def _parse_amount(text: str):
    return round_decimal(text.strip(), 18) if is_number(text.strip()) else None


def _parse_quantity(text: str):
    return int(text) if fits_signed_int(int(text), 64) else None


def _record(item: dict) -> dict:
    def parse_field(key: str, convert):
        if item.get(key) is None:
            return None
        value = convert(
            item[key] if isinstance(item[key], str) else json.dumps(item[key])
        )
        if value is None:
            raise ValueError(key)
        return value

    bool_values = {"true": True, "1": True, "false": False, "0": False}
    return (
        {column: parse_field(key, str) for column, key in _TEXT_FIELDS.items()}
        | {column: parse_field(key, bool_values.get) for column, key in _FLAGS.items()}
        | {
            "price": parse_field("Price", _parse_amount),
            "qty": parse_field("Qty", _parse_quantity),
            "value": parse_field("Value", _parse_amount),
        }
    )


def records(call: dict) -> list[dict] | None:
    try:
        items = json.loads(call["payload"], parse_float=str, parse_int=str)
        is_record_list = isinstance(items, list) and all(
            isinstance(item, dict) for item in items
        )
        return [_record(item) for item in items] if is_record_list else None
    except ValueError:
        return None


def deduplicate_calls(payloads: list[dict]) -> list[dict]:
    calls = {call["payload_id"]: call for call in payloads}.values()
    return sorted(calls, key=lambda call: (call["received_at"], call["payload_id"]))


def extract_payload_rows(call: dict) -> list[dict]:
    ids = select_columns(call, "payload_id accession_number")
    return [ids | {"pos": pos} | row for pos, row in enumerate(records(call) or [])]


def validate_call(call: dict) -> tuple[list[dict], list[str]]:
    """Return a call's trades as they would be stored, along with any rejection reasons."""
    rows = records(call)
    if rows is None:
        return [], ["unreadable"]
    trades = []
    reasons = {"qty_range" for row in rows if not fits_signed_int(row["qty"] or 0, 32)}
    for row in rows:
        if None in (row["ticker"], row["insider_name"]):
            continue
        traded_at = parse_utc_timestamp(row["trade_text"], r"\d{4}-\d\d-\d\d")
        filed_at = parse_utc_timestamp(
            row["filing_text"], rf"{TIMESTAMP_PATTERN}(\.\d+)?{UTC_OFFSET_PATTERN}?"
        )
        normalized = {
            "x": (row["x"] or "")[:1],
            "trade_type": (row["trade_type"] or "")[:1] or None,
            "trade_date": traded_at and traded_at.date(),
            "filing_datetime": filed_at,
            "price": row["price"] and round_decimal(row["price"], 2),
            "value": row["value"] and round_decimal(row["value"], 2),
        }
        violations = {
            "bad_x": normalized["x"] not in "AD",
            "long_ticker": len(row["ticker"]) > 16,
            "price_range": abs(normalized["price"] or 0) >= 10**12,
            "value_range": abs(normalized["value"] or 0) >= 10**16,
            "bad_date": (row["trade_text"] and not traded_at)
            or (row["filing_text"] and not filed_at),
        }
        reasons |= {reason for reason, is_violated in violations.items() if is_violated}
        trades.append(
            select_columns(call, "accession_number acceptance_datetime")
            | select_columns(row, "ticker insider_name title qty")
            | {flag: bool(row[flag]) for flag in _FLAGS}
            | normalized
        )
    return trades, sorted(reasons)


def loaded(
    payloads: list[dict], ledger: list[dict], now
) -> tuple[list[dict], list[dict]]:
    """Return the outcome of each call and the stored trades, without ids."""
    processed = {row["accession_number"] for row in ledger}
    outcomes, stored_trades = [], []
    for call in deduplicate_calls(payloads):
        trades, reasons = validate_call(call)
        if call["accession_number"] in processed:
            outcome, trades = "already_processed", []
        elif reasons:
            outcome, trades = "rejected", []
        else:
            outcome = "loaded" if trades else "empty"
            processed.add(call["accession_number"])
        stored_trades += [row | {"created_at": now} for row in trades]
        ids = select_columns(call, "payload_id accession_number")
        outcomes.append(ids | {"outcome": outcome, "n_rows": len(trades)})
    return outcomes, stored_trades
