"""Date and timestamp expressions. Nothing here depends on the session time zone.

Every parser returns null for text that is not a valid date or time in its format. Spark's casts are
too lenient (they accept a bare year or a missing zone), so each cast is guarded by a regex.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradetrail.functions.amounts import floor_div
from tradetrail.functions.text import strip

# The time zone of filing deadlines and of the timestamps in document headers.
FILING_TIMEZONE = "America/New_York"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d"


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected, as they depend on the host's zone."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return F.lit(timestamp)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def filing_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in ``FILING_TIMEZONE``."""
    return utc_date(F.from_utc_timestamp(timestamp, FILING_TIMEZONE))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    return F.year(utc_date(timestamp))


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count weekdays (Monday to Friday) from ``start_date`` (exclusive) to ``end_date`` (inclusive)."""

    def weekday_ordinal(date: Column) -> Column:
        weeks = floor_div(
            F.unix_date(date) + 3, 7
        )  # The Unix epoch is three days after a Monday.
        return weeks * 5 + F.least(F.weekday(date), F.lit(4))

    return (weekday_ordinal(end_date) - weekday_ordinal(start_date)).cast("int")


def parse_zoned_time(text: Column) -> Column:
    """Parse ISO 8601 with up to six fractional digits and a required ``Z`` or offset."""
    pattern = rf"\A{_DATETIME_PATTERN}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:?\d\d)\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def parse_time_or_utc(text: Column) -> Column:
    """Parse ISO 8601 with optional fractional seconds and an optional zone, defaulting to UTC."""
    naive_pattern = rf"\A{_DATETIME_PATTERN}(?:\.\d+)?"
    return (
        F.when(text.rlike(naive_pattern + r"\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(naive_pattern + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"), text)
        .try_cast("timestamp")
    )


def parse_compact_time(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` as a UTC timestamp."""
    pattern = r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
    iso = F.regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6Z")
    return F.when(text.rlike(pattern), iso.try_cast("timestamp"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date_as_utc_midnight(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date as a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(parse_iso_date(text)) * MICROS_PER_DAY)


def parse_trade_date(text: Column) -> Column:
    """Strip whitespace and parse ``yyyy-MM-dd`` (with any suffix), ``MM/dd/yyyy`` or ``yyyyMMdd``."""
    iso = F.regexp_replace(strip(text), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    iso = F.regexp_replace(iso, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    return F.regexp_extract(iso, rf"\A{_DATE_PATTERN}", 0).try_cast("date")
