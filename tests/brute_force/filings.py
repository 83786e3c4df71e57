"""Reference implementation of filing ingestion, from download attempts to stored trades."""

import re
from collections import Counter
from datetime import date
from fractions import Fraction
from functools import cached_property
from xml.etree import ElementTree

from tests.brute_force.values import (
    fits_signed_int,
    group_by,
    is_number,
    parse_utc_timestamp,
    select_columns,
    round_decimal,
)

FLAGS = {
    "is_officer": "isOfficer",
    "is_dir": "isDirector",
    "is_10_percent_owner": "isTenPercentOwner",
}
_FIELDS = {
    "date_text": "transactionDate",
    "shares_text": "transactionShares",
    "price_text": "transactionPricePerShare",
    "side_text": "transactionAcquiredDisposedCode",
    "code_text": "transactionCode",
}


def parse_xml(body: str) -> ElementTree.Element | None:
    match = re.search(r"<ownershipDocument.*?</ownershipDocument>", body, re.DOTALL)
    pattern = (
        r"<!\[CDATA\[.*?]]>|<!--.*?-->|&(amp|lt|gt|quot|apos|#\d+|#x[\da-fA-F]+);|&"
    )
    if not match:
        return None
    escaped = re.sub(
        pattern, lambda m: "&amp;" if m[0] == "&" else m[0], match[0], flags=re.DOTALL
    )
    try:
        return ElementTree.fromstring(escaped)
    except ElementTree.ParseError:
        return None


def get_text(element: ElementTree.Element) -> str:
    return "".join(element.itertext())


def find_text(
    parent: ElementTree.Element, name: str, default: str | None = None
) -> str | None:
    element = parent.find(f".//{name}")
    return default if element is None else get_text(element)


def find_value(parent: ElementTree.Element, name: str) -> str | None:
    element = parent.find(f".//{name}")
    return None if element is None else find_text(element, "value", get_text(element))


def parse_date(text: str | None) -> date | None:
    date_text = (text or "").strip()
    timestamp = (
        parse_utc_timestamp(date_text[:10], r"\d{4}-\d\d-\d\d")
        or parse_utc_timestamp(date_text, r"\d\d/\d\d/\d{4}", "%m/%d/%Y")
        or parse_utc_timestamp(date_text, r"\d{8}")
    )
    return timestamp and timestamp.date()


def parse_role_flags(parent: ElementTree.Element) -> dict[str, bool]:
    relationship = parent.find(".//reportingOwnerRelationship")
    return {
        flag: relationship is not None
        and find_text(relationship, tag, "").lower() in ("1", "true")
        for flag, tag in FLAGS.items()
    }


class Filing:
    def __init__(self, accession: str, attempts: list[dict]):
        self.key = {"accession_number": accession}
        self.n_attempts = len({attempt["fetch_id"] for attempt in attempts})
        fetched = [
            (attempt, parse_xml(attempt["body"]))
            for attempt in sorted(
                attempts, key=lambda a: (a["fetched_at"], a["fetch_id"])
            )
            if None not in (attempt["http_status"], attempt["body"])
            and attempt["http_status"] < 400
            and "Request Rate Threshold Exceeded" not in attempt["body"]
        ]
        self.attempt, self.root = next(
            (pair for pair in fetched if pair[1] is not None), (None, None)
        )
        self.state = "parsed" if self.attempt else "malformed" if fetched else "failed"

    def all(self, name: str) -> list[ElementTree.Element]:
        return list(self.root.iter(name)) if self.attempt else []

    def text(self, name: str) -> str | None:
        return find_text(self.root, name) if self.attempt else None

    def inventory(self) -> list[dict]:
        stats = {
            "fetch_id": self.attempt and self.attempt["fetch_id"],
            "n_owners": self.attempt and len(self.all("reportingOwner")),
            "n_nonderivative": self.attempt
            and len(self.all("nonDerivativeTransaction")),
            "n_derivative": self.attempt and len(self.all("derivativeTransaction")),
        }
        return [self.key | {"n_attempts": self.n_attempts, "state": self.state} | stats]

    def header(self, accepted_at=None) -> list[dict]:
        fields = {
            "ticker": self.text("issuerTradingSymbol"),
            "insider_name": self.text("rptOwnerName"),
        }
        if None in fields.values():
            return []
        timestamps = re.findall(
            r"<ACCEPTANCE-DATETIME>\s*([0-9]+)", self.attempt["body"]
        )
        filing_dates = [get_text(element) for element in self.all("filingDate")]
        source, filed_at = [
            *(
                ("header", parse_utc_timestamp(text, r"\d{14}", "%Y%m%d%H%M%S"))
                for text in timestamps
            ),
            *(
                ("filing_date", parse_utc_timestamp(text, r"\d{4}-\d\d-\d\d"))
                for text in filing_dates
            ),
            ("ref", accepted_at),
        ][0]
        is_valid = filed_at or source == "ref"
        return (
            [self.key | fields | {"filing_datetime": filed_at, "time_source": source}]
            if is_valid
            else []
        )

    def roles(self) -> list[dict]:
        if not self.attempt:
            return []
        flags, officer_title = parse_role_flags(self.root), None
        if flags["is_officer"]:
            relationship = self.all("reportingOwnerRelationship")[0]
            raw_title = find_text(relationship, "officerTitle", "See Remarks")
            officer_title = (
                find_text(self.root, "remarks", raw_title)
                if "See Remarks" in raw_title
                else raw_title
            )
        titles = [
            title
            for title, is_set in zip(
                (officer_title, "Director", "10% Owner"), flags.values()
            )
            if is_set
        ]
        return [self.key | flags | {"title": ", ".join(titles or ["No Title"])}]

    def owners(self) -> list[dict]:
        return [
            self.key
            | parse_role_flags(element)
            | {
                "pos": pos,
                "issuer_cik": self.text("issuerCik") or None,
                "owner_cik": find_text(element, "rptOwnerCik") or None,
                "owner_name": find_text(element, "rptOwnerName") or None,
            }
            for pos, element in enumerate(self.all("reportingOwner"))
        ]

    def written(self) -> list[dict]:
        def get_field(parent, name):
            text = find_value(parent, name)
            return text if text and text.strip() else None

        elements = self.all("nonDerivativeTransaction") + self.all(
            "derivativeTransaction"
        )
        return [
            self.key
            | {"pos": pos, "is_derivative": element.tag == "derivativeTransaction"}
            | {column: get_field(element, name) for column, name in _FIELDS.items()}
            for pos, element in enumerate(elements)
        ]

    def typed(self) -> list[dict]:
        row_pairs = ((raw, _cast_transaction(raw)) for raw in self.written())
        return [
            typed
            for raw, typed in row_pairs
            if typed["trade_date"] or not raw["date_text"]
        ]

    def losses(self) -> list[dict]:
        total = len(self.written())
        outcomes = Counter({"n_no_header": total})
        if self.header():
            dated_rows = [row for row in self.typed() if row["trade_date"]]
            outcomes = Counter(
                "n_qty_defaulted" if r["qty_defaulted"] else "n_intact"
                for r in dated_rows
            )
            outcomes["n_no_date"] = len(self.typed()) - len(dated_rows)
            outcomes["n_bad_date"] = total - outcomes.total()
        counts = select_columns(
            outcomes, "n_no_header n_bad_date n_no_date n_qty_defaulted n_intact"
        )
        return (
            [self.key | {"n_transactions": total} | counts]
            if outcomes["n_intact"] < total
            else []
        )

    def combined(self) -> list[dict]:
        if not self.header():
            return []
        metadata = select_columns(
            self.header()[0] | self.roles()[0], "ticker insider_name title"
        )
        dated_rows = (row for row in self.typed() if row["trade_date"])
        groups = group_by(
            dated_rows, lambda row: (row["x"], row["trade_date"], row["trade_type"])
        )
        return [
            select_columns(rows[0], "accession_number x trade_date trade_type")
            | metadata
            | _merged(rows)
            for rows in groups.values()
        ]

    @cached_property
    def outcome(self) -> str:
        def is_valid_trade(row: dict) -> bool:
            return (
                row["qty"] is not None
                and row["x"][:1] in "AD"
                and len(row["ticker"]) <= 16
                and fits_signed_int(row["qty"], 32)
                and row["price"] < 10**12
                and abs(row["value"]) < 10**16
            )

        rows = self.combined()
        if not rows:
            return "empty" if self.attempt else self.state
        return "loaded" if all(map(is_valid_trade, rows)) else "rejected"

    def stored(self, accepted_at, now) -> list[dict]:
        return [
            select_columns(
                row, "accession_number trade_date ticker insider_name price qty value"
            )
            | self.roles()[0]
            | {
                "x": row["x"][:1],
                "trade_type": row["trade_type"][:1] or None,
                "filing_datetime": self.header(accepted_at)[0]["filing_datetime"],
                "acceptance_datetime": accepted_at,
                "created_at": now,
            }
            for row in self.combined()
        ]


def _cast_transaction(row: dict) -> dict:
    shares_text, price_text = (
        (row[f"{name}_text"] or "").strip() for name in ("shares", "price")
    )
    is_integer = re.fullmatch(r"[+-]?[0-9]+", shares_text)
    qty = int(shares_text if is_integer else 0) * (-1) ** (row["side_text"] == "D")
    qty = qty if fits_signed_int(qty, 64) else None
    is_non_finite = re.fullmatch(r"[+-]?(nan|inf|infinity)", price_text.lower())
    price = (
        None
        if is_non_finite
        else round_decimal(price_text if is_number(price_text) else 0, 6, digits=18)
    )
    return select_columns(row, "accession_number pos") | {
        "x": row["side_text"] or "",
        "trade_date": parse_date(row["date_text"]),
        "trade_type": row["code_text"] or "",
        "price": price,
        "qty": qty,
        "value": (
            None if None in (qty, price) else round_decimal(qty * Fraction(price), 6)
        ),
        "qty_defaulted": not is_integer,
    }


def _merged(rows: list[dict]) -> dict:
    defaults = {"n_merged": len(rows), "price": None, "qty": None, "value": None}
    if any(row["value"] is None for row in rows):
        return defaults
    qty, value, price_sum = (
        sum(Fraction(row[c]) for row in rows) for c in ("qty", "value", "price")
    )
    aggregates = {
        "price": round_decimal(
            abs(value / qty if qty else price_sum / len(rows)), 2, digits=20
        ),
        "qty": int(qty) if fits_signed_int(qty, 64) else None,
        "value": round_decimal(value, 2, digits=32),
    }
    return defaults if None in aggregates.values() else defaults | aggregates


def build_filings(downloads: list[dict]) -> dict[str, Filing]:
    return {
        key: Filing(key, rows)
        for key, rows in group_by(downloads, "accession_number").items()
    }


def simulate_ingestion(
    filings: dict[str, Filing], backlog: list[dict], ledger: list[dict], now
) -> tuple:
    """Return the outcome of each queued filing and the stored trades, without ids."""
    processed = {row["accession_number"] for row in ledger}
    outcomes, trades = [], []
    for row in backlog:
        key = row["accession_number"]
        filing = filings.get(key)
        outcome = (
            "already_processed"
            if key in processed
            else filing.outcome if filing else "missing"
        )
        new_trades = (
            filing.stored(row["acceptance_datetime"], now)
            if outcome == "loaded"
            else []
        )
        trades += new_trades
        committed = outcome in ("loaded", "empty", "failed")
        outcomes.append(
            {
                "accession_number": key,
                "outcome": outcome,
                "n_rows": len(new_trades),
                "committed": committed,
            }
        )
    return outcomes, trades
