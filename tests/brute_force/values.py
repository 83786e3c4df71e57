import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:?\d\d)"


def round_decimal(number, scale: int, digits: int = 38) -> Decimal | None:
    """Round half away from zero, returning None if the result's precision exceeds ``digits``."""
    if isinstance(number, str) and math.isinf(float(number)):
        return None
    scaled = Fraction(number) * 10**scale
    units = math.floor(abs(scaled) + Fraction(1, 2))
    return (
        Decimal(f"{-units if scaled < 0 else units}e-{scale}")
        if units < 10**digits
        else None
    )


def parse_utc_timestamp(
    text: str | None, pattern: str, fmt: str | None = None
) -> datetime | None:
    """Parse text to a UTC datetime, or return None if it is invalid or doesn't match ``pattern``."""
    if text is None or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        parsed = datetime.strptime(text, fmt) if fmt else datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def is_number(text: str) -> bool:
    return bool(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII))


def fits_signed_int(number: int, bits: int) -> bool:
    return -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def select_columns(row: dict, columns: str) -> dict:
    return {column: row[column] for column in columns.split()}
