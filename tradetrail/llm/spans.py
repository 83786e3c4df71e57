"""Helpers for text findings: arrays of structs with ``kind``, ``start``, ``end`` and ``is_base``.

Offsets are zero-based code point positions, and ``end`` is exclusive. *Base* findings come from a
fixed pattern alone and are always reported; other findings must pass an additional check.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def summarize_spans(findings: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a checksum of the base findings, and all findings as text."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_kind(kind: str) -> Column:
        return F.size(F.filter(base_findings, lambda s: s["kind"] == kind)).cast(
            "bigint"
        )

    base_findings = F.filter(findings, lambda s: s["is_base"])
    return [
        *(count_kind(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
    ]


def mask_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Replace each ``(start, end, placeholder)``. Overlapping spans share the first placeholder."""
    parts, cursor = [], 0
    for start, end, placeholder in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
