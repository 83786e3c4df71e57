"""Row-by-row reference implementations for holdings, footnotes and amendments."""

import re
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from operator import itemgetter
from zoneinfo import ZoneInfo

from tests.brute_force.filings import (
    Filing,
    parse_date,
    find_text,
    get_text,
    find_value,
)
from tests.brute_force.trading import name_key
from tests.brute_force.values import group_by, select_columns, round_decimal

NEW_YORK = ZoneInfo("America/New_York")


def _trim_to_none(text: str | None) -> str | None:
    return (text or "").strip(" \t\r\n") or None


def _parse_number(text: str | None):
    return (
        round_decimal(text, 4, digits=22)
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text or "")
        else None
    )


def _elements(filing: Filing) -> list:
    tag_pattern = "(nonD|d)erivative(Transaction|Holding)"
    return [
        element for element in filing.all("*") if re.fullmatch(tag_pattern, element.tag)
    ]


def lines_of(filing: Filing) -> list[dict]:
    def get_cik(name: str) -> str | None:
        text = _trim_to_none(filing.text(name))
        return text and text.rjust(10, "0")

    def parse_line(line_number: int, element) -> dict:
        def get_field(name: str) -> str | None:
            return _trim_to_none(find_value(element, name))

        shares = _parse_number(get_field("transactionShares"))
        sign = {"A": 1, "D": -1}.get(get_field("transactionAcquiredDisposedCode"))
        return filing.key | {
            "line": line_number,
            "acceptance_datetime": filing.attempt["acceptance_datetime"],
            "issuer_cik": get_cik("issuerCik"),
            "owner_cik": get_cik("rptOwnerCik"),
            "is_derivative": element.tag.startswith("derivative"),
            "is_transaction": element.tag.endswith("Transaction"),
            "security": get_field("securityTitle"),
            "ownership": get_field("directOrIndirectOwnership"),
            "nature": get_field("natureOfOwnership"),
            "exercise_price": _parse_number(get_field("conversionOrExercisePrice")),
            "expires": parse_date(get_field("expirationDate")),
            "trade_date": parse_date(get_field("transactionDate")),
            "qty": None if None in (shares, sign) else sign * shares,
            "held": _parse_number(get_field("sharesOwnedFollowingTransaction")),
        }

    return [
        parse_line(*indexed_element) for indexed_element in enumerate(_elements(filing))
    ]


def footnoted(filing: Filing) -> list[dict]:
    footnotes, rows = {}, []
    for footnote in filing.all("footnote"):
        footnotes.setdefault(footnote.get("id"), get_text(footnote))
    for line, element in zip(lines_of(filing), _elements(filing), strict=True):
        cited_ids = {ref.get("id") for ref in element.iter("footnoteId")} - {None}
        cited_texts = [text for key, text in footnotes.items() if key in cited_ids]
        code = find_text(element, "transactionCode", "")
        rows += [
            select_columns(
                line,
                "accession_number line acceptance_datetime security trade_date qty",
            )
            | select_columns(header, "filing_datetime ticker insider_name")
            | filing.roles()[0]
            | {
                "trade_type": code if code.strip() else None,
                "footnotes": "\n".join(cited_texts) if cited_texts else None,
                "n_unresolved": len(cited_ids - footnotes.keys()),
                "cites_plan": any("10b5-1" in text.lower() for text in cited_texts),
            }
            for header in filing.header(line["acceptance_datetime"])
            if line["is_transaction"]
        ]
    return rows


def group_by_account(lines: list[dict]) -> list[list[dict]]:
    def get_account_key(line: dict) -> tuple:
        exact_keys = select_columns(
            line, "issuer_cik owner_cik is_derivative exercise_price expires"
        ).values()
        return *exact_keys, *(
            (line[name] or "").upper() for name in ("security", "ownership", "nature")
        )

    dated_lines = []
    for filing_lines in group_by(lines, "accession_number").values():
        accepted_date = (
            filing_lines[0]["acceptance_datetime"].astimezone(NEW_YORK).date()
        )
        latest_date = max(
            filter(None, (line["trade_date"] for line in filing_lines)),
            default=accepted_date,
        )
        dated_lines += [
            line | {"as_of": line["trade_date"] or latest_date} for line in filing_lines
        ]
    dated_lines.sort(
        key=itemgetter("as_of", "acceptance_datetime", "accession_number", "line")
    )
    valid_lines = (
        line
        for line in dated_lines
        if all(select_columns(line, "issuer_cik owner_cik security").values())
    )
    return list(group_by(valid_lines, get_account_key).values())


def check_continuity(lines: list[dict]) -> list[dict]:
    rows = []
    for account in group_by_account(lines):
        previous, changes = None, []
        for line in account:
            changes += [line["qty"]] if line["is_transaction"] else []
            if line["held"] is None:
                continue
            expected = gap = None
            if previous is None or None in changes:
                finding = "unknown" if previous else "first"
            else:
                expected = previous["held"] + sum(changes)
                gap = line["held"] - expected
                same_filing = previous["accession_number"] == line["accession_number"]
                finding = "ok" if gap == 0 else "inconsistent" if same_filing else "gap"
            rows.append(
                select_columns(
                    line,
                    "accession_number line issuer_cik owner_cik security as_of held",
                )
                | {"expected": expected, "gap": gap, "finding": finding}
                | {"previous_accession": previous and previous["accession_number"]}
                | {"previous_as_of": previous and previous["as_of"]}
            )
            previous, changes = line, []
    return rows


def ownership(lines: list[dict]) -> list[dict]:
    histories = [
        balance_lines
        for account in group_by_account(lines)
        if (
            balance_lines := [
                x for x in account if x["held"] is not None and not x["is_derivative"]
            ]
        )
    ]
    dates = [
        line["acceptance_datetime"].date() for history in histories for line in history
    ]
    years = range(min(dates).year, max(dates).year + 2)
    quarter_starts = [date(year, month, 1) for year in years for month in (1, 4, 7, 10)]
    quarter_ends = [
        next_start - timedelta(1)
        for start, next_start in pairwise(quarter_starts)
        if start <= max(dates)
    ]
    rows = []
    for end in quarter_ends:
        histories_to_date = (
            [x for x in history if x["acceptance_datetime"].date() <= end]
            for history in histories
        )
        balances = [history[-1] for history in histories_to_date if history]
        by_security = group_by(
            balances, lambda x: (x["issuer_cik"], x["security"].upper())
        )
        for key, holdings in by_security.items():
            owner_shares = sum(
                (Counter({x["owner_cik"]: x["held"]}) for x in holdings), Counter()
            )
            top_owner = min(
                owner_shares, key=lambda cik: (-owner_shares[cik], cik), default=None
            )
            rows.append(
                dict(zip(("issuer_cik", "security"), key))
                | {"quarter_end": end, "shares": sum(x["held"] for x in holdings)}
                | {
                    "direct_shares": sum(
                        x["held"] for x in holdings if x["ownership"] in ("D", "d")
                    )
                }
                | {
                    "n_owners": len(owner_shares),
                    "top_owner_cik": top_owner,
                    "top_shares": owner_shares.get(top_owner),
                }
            )
    return rows


def amended(
    amendments: dict[str, Filing], trades: list[dict], now
) -> tuple[list, list]:
    """Return each amendment's outcome and the corrected trades. Added trades have a null id."""

    def get_match_key(trade: dict) -> tuple:
        accepted_date = trade["acceptance_datetime"].astimezone(NEW_YORK).date()
        return trade["ticker"].upper(), name_key(trade["insider_name"]), accepted_date

    form_4a_keys = {
        key
        for key, filing in amendments.items()
        if filing.text("documentType") == "4/A"
    }
    by_match_key = group_by(
        (t for t in trades if t["accession_number"] not in form_4a_keys), get_match_key
    )
    outcomes, eligible = {}, {}
    for key, filing in amendments.items():
        original_date = parse_date(filing.text("dateOfOriginalSubmission"))
        if filing.attempt and key not in form_4a_keys:
            outcomes[key] = "other_form", None
        elif filing.outcome != "loaded" or not original_date:
            outcomes[key] = filing.outcome.replace("loaded", "undated"), None
        else:
            [header], accepted_at = (
                filing.header(),
                filing.attempt["acceptance_datetime"],
            )
            match_key = (
                header["ticker"].upper(),
                name_key(header["insider_name"]),
                original_date,
            )
            prior_trades = (
                t
                for t in by_match_key[match_key]
                if t["acceptance_datetime"] < accepted_at
            )
            candidates = {trade["accession_number"] for trade in prior_trades}
            if len(candidates) > 1:
                outcomes[key] = "ambiguous", None
            else:
                eligible[accepted_at, key] = match_key, min(candidates, default=None)

    added_trades, removed_keys = [], set()
    for (accepted_at, key), (match_key, original) in eligible.items():
        later_matches = (
            match
            for sort_key, match in eligible.items()
            if sort_key > (accepted_at, key)
        )
        removed_keys |= {key, original}
        if any(
            k == match_key or (original and o == original) for k, o in later_matches
        ):
            outcomes[key] = "superseded", original
        else:
            outcomes[key] = "replacing" if original else "added", original
            metadata = {"id": None, "is_amended": True, "original_accession": original}
            added_trades += [
                trade | metadata for trade in amendments[key].stored(accepted_at, now)
            ]
    metadata = {"is_amended": False, "original_accession": None}
    unchanged_trades = [
        trade | metadata
        for trade in trades
        if trade["accession_number"] not in removed_keys
    ]
    columns = "accession_number", "outcome", "original_accession"
    return [
        dict(zip(columns, (key, *result))) for key, result in outcomes.items()
    ], unchanged_trades + added_trades
