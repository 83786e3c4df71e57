"""Builders for small test inputs. All filings, companies and people are fictional."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

from tests.support import utc

ACCEPTED_AT = utc("2024-01-05 21:30")
NOW = utc("2025-02-01")

_ids = count(1)


def tag(name: str, *content: str | None) -> str:
    """Build an XML element, or return an empty string if its only content is None."""
    return "" if content == (None,) else f"<{name}>{''.join(content)}</{name}>"


def transaction(
    shares="100",
    price="10.00",
    side="D",
    code="S",
    day="2024-01-03",
    derivative=False,
    bare=False,
) -> str:
    def build_field(name: str, text: str | None) -> str:
        return tag(name, text if bare or text is None else tag("value", text))

    return tag(
        "derivativeTransaction" if derivative else "nonDerivativeTransaction",
        build_field("transactionDate", day),
        tag("transactionCoding", tag("transactionCode", code)),
        tag(
            "transactionAmounts",
            build_field("transactionShares", shares),
            build_field("transactionPricePerShare", price),
            build_field("transactionAcquiredDisposedCode", side),
        ),
    )


def owner(name="Doe Alex", cik="0000000007", **relationship: str) -> str:
    roles = [tag(element, text) for element, text in relationship.items()]
    return tag(
        "reportingOwner",
        tag("reportingOwnerId", tag("rptOwnerCik", cik), tag("rptOwnerName", name)),
        tag("reportingOwnerRelationship", *roles) if roles else "",
    )


def make_document(
    *transactions: str, ticker="ACME", owners=None, time="20240105163000", extra=""
) -> str:
    xml = tag(
        "ownershipDocument",
        tag(
            "issuer", tag("issuerCik", "0000000042"), tag("issuerTradingSymbol", ticker)
        ),
        *([owner(isDirector="1")] if owners is None else owners),
        tag(
            "derivativeTable", *(t for t in transactions if t.startswith("<derivative"))
        ),
        tag(
            "nonDerivativeTable",
            *(t for t in transactions if not t.startswith("<derivative")),
        ),
        extra,
    )
    header = "" if time is None else f"<ACCEPTANCE-DATETIME>{time}\n"
    return f'<SEC-DOCUMENT>\n{header}<TYPE>4\n<XML>\n<?xml version="1.0"?>\n{xml}\n</XML>\n'


def make_download(
    accession: str, body: str | None, status=200, at=ACCEPTED_AT, **overrides
) -> dict:
    return {
        "fetch_id": next(_ids),
        "accession_number": accession,
        "cik": "0000000042",
        "fetched_at": at,
        "http_status": status,
        "body": body,
    } | overrides


def downloads(**bodies: str) -> list[dict]:
    return [make_download(accession, body) for accession, body in bodies.items()]


def queued(accession: str, status="pending", at=ACCEPTED_AT, cik="0000000042") -> dict:
    return {
        "accession_number": accession,
        "cik": cik,
        "status": status,
        "acceptance_datetime": ACCEPTED_AT,
        "created_at": at,
    }


def processed(accession: str, at=ACCEPTED_AT) -> dict:
    return {"accession_number": accession, "processed_at": at}


def ref(accession: str, cik="0000000042", at=ACCEPTED_AT) -> dict:
    return {
        "accession_number": accession,
        "cik": cik,
        "acceptance_datetime": at,
        "seen_at": NOW,
    }


def payload(accession: str, content: str | list, at=ACCEPTED_AT) -> dict:
    return {
        "payload_id": next(_ids),
        "accession_number": accession,
        "acceptance_datetime": ACCEPTED_AT,
        "received_at": at,
        "payload": content if isinstance(content, str) else json.dumps(content),
    }


def record(**fields) -> dict:
    """Build a payload record, replacing underscores in field names with spaces."""
    overrides = {key.replace("_", " "): value for key, value in fields.items()}
    return {
        "X": "A",
        "Ticker": "ACME",
        "Insider Name": "Doe Alex",
        "Qty": 1,
    } | overrides


def directory(*entries: tuple, at=ACCEPTED_AT, **overrides) -> dict:
    body = {
        str(i): {"cik_str": cik, "ticker": ticker}
        for i, (cik, ticker) in enumerate(entries)
    }
    return {
        "file_id": next(_ids),
        "fetched_at": at,
        "body": json.dumps(body),
    } | overrides


def submissions(cik: str, *filings: tuple, **overrides) -> dict:
    """Build a filer's submissions file row from (accession number, form, time) tuples."""
    field_names = ("accessionNumber", "form", "acceptanceDateTime")
    recent = {
        name: [filing[i] for filing in filings] for i, name in enumerate(field_names)
    }
    body = json.dumps({"filings": {"recent": recent}})
    return {
        "file_id": next(_ids),
        "cik": cik,
        "fetched_at": ACCEPTED_AT,
        "body": body,
    } | overrides


def entry(
    path="data/42/000000004224000001/index.htm", updated="2024-01-05T16:30:00-05:00"
) -> str:
    link = (
        ""
        if path is None
        else f'<link rel="alternate" href="https://filings.example/{path}"/>'
    )
    return tag("entry", link, tag("updated", updated))


def page(*entries: str, **overrides) -> dict:
    body = (
        f'<?xml version="1.0"?>\n<feed xmlns="urn:example">{"".join(entries)}</feed>\n'
    )
    return {"page_id": next(_ids), "fetched_at": ACCEPTED_AT, "body": body} | overrides


def trade(code="P", qty=100, price="10.00", day="2024-01-03", **overrides) -> dict:
    trade_id = next(_ids)
    unit_price = None if price is None else Decimal(price)
    return {
        "id": trade_id,
        "x": "D" if (qty or 0) < 0 else "A",
        "acceptance_datetime": ACCEPTED_AT,
        "trade_date": day and date.fromisoformat(day),
        "ticker": "ACME",
        "accession_number": f"filing-{trade_id}",
        "insider_name": "Doe Alex",
        "title": "Director",
        "is_officer": False,
        "is_dir": True,
        "is_10_percent_owner": False,
        "trade_type": code,
        "price": unit_price,
        "qty": qty,
        "value": None if None in (qty, unit_price) else qty * unit_price,
        "created_at": ACCEPTED_AT,
    } | overrides


def make_low_cardinality_trades(seed: int, n: int = 1500) -> list[dict]:
    """Generate low-cardinality trades to exercise ties, nulls, duplicates and boundary values."""
    choice = random.Random(seed).choice
    trade_dates = [
        date(2021, 1, 4)
        + timedelta(choice(range(0, 1400, 91)) + choice([0, 1, 7, 13, 14, 30]))
        for _ in range(70)
    ]

    def make_random_trade() -> dict:
        trade_date = choice(trade_dates)
        accepted_at = utc(str(trade_date)) + timedelta(
            hours=choice([-30, 0, 3, 4, 5, 23, 76, 100])
        )
        return trade(
            code=choice([*"PPPSSSAMFGp", None]),
            qty=choice([-300, -100, -100, -7, 0, 7, 100, 100, 250, None]),
            price=choice(
                [
                    "0.00",
                    "0.99",
                    "1.00",
                    "9.99",
                    "10.00",
                    "10.00",
                    "10.01",
                    "100.00",
                    None,
                ]
            ),
            day=choice([str(trade_date)] * 19 + [None]),
            ticker=choice(
                ["ACME", "ACME", "ACME", "acme", "ACME ", "BOLT", "CRAG", ""]
            ),
            insider_name=choice(
                ["Doe Alex"] * 4 + ["Roe Sam", "Poe Kim", "doe alex", ""]
            ),
            accession_number=f"filing-{choice(range(n // 2))}",
            acceptance_datetime=accepted_at,
            created_at=accepted_at + timedelta(days=choice([0, 1, 400])),
            title=choice(["CEO", "CEO", "CEO", "", None]),
            is_officer=choice([True, True, True, False]),
            is_dir=choice([True, True, True, False]),
            is_10_percent_owner=choice([False] * 7 + [True]),
        )

    return [make_random_trade() for _ in range(n)]
