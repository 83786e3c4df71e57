"""Detect and redact personal data (PII) using regexes, checksum validation and context scoring.

All processing runs in the task that reads the text, so there is no shuffle.
"""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.llm.spans import mask_spans
from tradetrail.llm.tables import select_texts
from tradetrail.llm.tasks import Batches, map_batches, share_library, text_slices

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
            "score": pa.float64(),
        }
    )
)
_FINDINGS_DDL = (
    "array<struct<kind string, start int, end int, is_base boolean, score double>>"
)
_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")


def passes_luhn(number: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", number)
    if not 12 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * weight for digit, weight in zip(reversed(digits), cycle((1, 2)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_routing_number(digits: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(digits, cycle((3, 7, 1)))) % 10
        == 0
    )


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        return ipaddress.IPv6Address(address) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_phone(number: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", number)) <= 15


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """A pattern-based detector for one kind of personal data.

    Every match contains one of the ``triggers`` characters, so texts without any are skipped.
    Matches validated by ``confirms`` start at ``score``. Context words in ``supports`` raise the
    score and those in ``opposes`` lower it.
    """

    kind: str
    triggers: str
    pattern: regex.Pattern
    confirms: Callable[[str], bool]
    score: float
    supports: str
    opposes: str = ""
    is_base: bool = False

    def propose(self, text: str) -> Iterator[dict]:
        if not any(char in text for char in self.triggers):
            return
        for match in self.pattern.finditer(text, overlapped=not self.is_base):
            if self.confirms(match[0]):
                start, end = match.span()
                span = {
                    "kind": self.kind,
                    "start": start,
                    "end": end,
                    "is_base": self.is_base,
                }
                yield span | {"score": self._score(text, start, end)}

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD_PATTERN.findall(context.lower()))
        has_positive = not words.isdisjoint(self.supports.split())
        has_negative = not words.isdisjoint(self.opposes.split())
        return round(
            min(1.0, self.score + CONTEXT_WEIGHT * (has_positive - has_negative)), 2
        )


_DIGITS = "0123456789"
_CARD_WORDS = "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
_PHONE_WORDS = (
    "phone tel telephone call mobile cell fax telefon téléphone teléfono móvil"
)
_SERIAL_WORDS = "order invoice isbn sku serial tracking part"

# The possessive quantifiers, (*SKIP) and the lookbehind in the base patterns do not affect what
# matches. They keep the search linear on long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        triggers="@",
        pattern=regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        confirms=bool,
        score=0.7,
        supports="email mail contact write courriel correo",
        opposes="example sample placeholder",
        is_base=True,
    ),
    Recognizer(
        kind="ip",
        triggers=_DIGITS,
        pattern=regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        confirms=_is_ipv4,
        score=0.6,
        supports="ip address host server client adresse",
        opposes="version release build section",
        is_base=True,
    ),
    Recognizer(
        kind="card",
        triggers=_DIGITS,
        pattern=regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        confirms=passes_luhn,
        score=0.7,
        supports=_CARD_WORDS,
        opposes=_SERIAL_WORDS,
        is_base=True,
    ),
    Recognizer(
        kind="phone",
        triggers="+",
        pattern=regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        confirms=_is_phone,
        score=0.6,
        supports=_PHONE_WORDS,
        opposes=_SERIAL_WORDS,
        is_base=True,
    ),
    # Catch card or phone numbers adjacent to another number, which the base patterns would merge.
    Recognizer(
        kind="card",
        triggers=_DIGITS,
        pattern=regex.compile(
            r"(?<![0-9])(?:[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
        ),
        confirms=passes_luhn,
        score=0.6,
        supports=_CARD_WORDS,
        opposes=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="phone",
        triggers="(+",
        pattern=regex.compile(
            r"(?:(?:\+1 )?\([0-9]{3}\) ?|\+1[ .-][0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        ),
        confirms=_is_phone,
        score=0.6,
        supports=_PHONE_WORDS,
        opposes=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="phone",
        triggers=_DIGITS,
        pattern=regex.compile(
            r"(?<![\w.-])[0-9]{2,5}(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])"
        ),
        confirms=_is_phone,
        score=0.25,
        supports=_PHONE_WORDS,
        opposes=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="iban",
        triggers=_DIGITS,
        pattern=regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
        ),
        confirms=passes_mod_97,
        score=0.8,
        supports="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        kind="ssn",
        triggers="-",
        pattern=regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        confirms=_is_social_security_number,
        score=0.5,
        supports="ssn social security taxpayer",
        opposes=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="routing",
        triggers=_DIGITS,
        pattern=regex.compile(r"\b[0-9]{9}\b"),
        confirms=_is_routing_number,
        score=0.25,
        supports="routing aba rtn bank",
        opposes=_SERIAL_WORDS,
    ),
    Recognizer(
        kind="ipv6",
        triggers=":",
        pattern=regex.compile(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        confirms=_is_ipv6,
        score=0.6,
        supports="ip ipv address host server client",
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.is_base)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``(doc_id, findings)`` for every row, using the ``spans`` schema plus a ``score``.

    Base findings are reported regardless of score. Others must reach ``min_score`` and, except for
    IBANs, must not overlap an earlier finding. Findings are sorted by start offset, then by
    ``RECOGNIZERS`` order. Null or empty text has no findings, and long text is never truncated.
    Rows are processed independently, so null and duplicate ids pass through.
    """

    def scan_batches(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            findings = [
                scan_text(text, min_score) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(findings, _FINDINGS_TYPE)], columns
            )

    columns = ["doc_id", "findings"]
    return map_batches(
        select_texts(docs), scan_batches, f"doc_id long, findings {_FINDINGS_DDL}"
    )


def redact_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace findings that score at least ``min_score`` with placeholders such as ``<EMAIL>``.

    All rows and columns are preserved, and null text stays null.
    """

    def redact(text: str | None) -> str | None:
        findings = [
            span
            for span in scan_text(text or "", min_score)
            if span["score"] >= min_score
        ]
        masks = [
            (span["start"], span["end"], f"<{span['kind'].upper()}>")
            for span in findings
        ]
        return text and mask_spans(text, masks)

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array((redact(text.as_py()) for text in texts), pa.string())

    share_library(docs.sparkSession)
    return docs.withColumn("text", redact_udf("text"))


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[dict]:
    findings, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for span in recognizer.propose(text):
            start, end = span["start"], span["end"]
            # Report the full IBAN even if its digits also match as a card number.
            is_eligible = span["kind"] == "iban" or 1 not in covered[start:end]
            if span["is_base"] or (is_eligible and span["score"] >= min_score):
                findings.append(span)
                covered[start:end] = b"\x01" * (end - start)
    return sorted(findings, key=lambda span: span["start"])
