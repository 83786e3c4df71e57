"""Reference implementation of feed page parsing."""

import re
from xml.etree import ElementTree

from tests.brute_force.values import (
    TIMESTAMP_PATTERN,
    UTC_OFFSET_PATTERN,
    parse_utc_timestamp,
)


def parse_page_refs(page: dict) -> list[dict]:
    try:
        entries = ElementTree.fromstring(page["body"] or "").findall("{*}entry")
    except ElementTree.ParseError:
        return []
    links_by_pos = {
        pos: (
            link.get("href", ""),
            parse_utc_timestamp(
                updated, rf"{TIMESTAMP_PATTERN}(\.\d{{1,6}})?{UTC_OFFSET_PATTERN}"
            ),
        )
        for pos, entry in enumerate(entries)
        if (link := entry.find("{*}link[@rel='alternate']")) is not None
        and (updated := entry.findtext("{*}updated")) is not None
    }
    if not all(timestamp for _, timestamp in links_by_pos.values()):
        return []
    return [
        {
            "page_id": page["page_id"],
            "pos": pos,
            "cik": match[1].rjust(10, "0"),
            "accession_number": "-".join(match.groups()[1:]),
            "acceptance_datetime": timestamp,
        }
        for pos, (url, timestamp) in links_by_pos.items()
        if (
            match := re.search(
                r"/data/([^/]*)/([^/]{0,10})([^/]{0,2})([^/]*)", "/" + url
            )
        )
    ]


def parse_feed_refs(pages: list[dict]) -> list[dict]:
    return [
        ref
        for page in {p["page_id"]: p for p in pages}.values()
        for ref in parse_page_refs(page)
    ]
