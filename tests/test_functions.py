"""Property-based tests for the column functions."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force.values import round_decimal
from tests.support import collect_rows
from tradetrail.functions.amounts import divide_to_cents
from tradetrail.functions.markup import (
    TEXT_TYPE,
    escape_bare_ampersands,
    get_first_child,
    parse_xml,
)
from tradetrail.functions.times import timestamp_literal, utc_date, weekdays_between

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def batches(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=40, max_size=80)


def evaluate(spark, rows: list[tuple], schema: str, expression) -> list:
    result_df = spark.createDataFrame(rows, schema).select(expression.alias("result"))
    return [row["result"] for row in collect_rows(result_df)]


@batch_settings
@given(
    batches(
        st.integers(-(10**37), 10**37), st.integers(-(2**63), 2**63 - 1).filter(bool)
    )
)
@example([(5_000, 1), (4_999, 1), (10**19 * 5 - 1, 10**16), (-15_000, -1)])
def test_divide_to_cents_avoids_double_rounding(spark, pairs):
    rows = [(Decimal(f"{micros}e-6"), count) for micros, count in pairs]
    quotient = divide_to_cents(F.col("amount"), F.col("count"))
    assert evaluate(spark, rows, "amount decimal(38,6), count long", quotient) == [
        round_decimal(abs(Fraction(amount) / count), 2) for amount, count in rows
    ]


@batch_settings
@given(batches(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(0, 40)))
def test_weekdays_between_matches_brute_force(spark, spans):
    weekday_count = weekdays_between(F.col("start"), F.date_add("start", "length"))
    assert evaluate(spark, spans, "start date, length int", weekday_count) == [
        sum((start + timedelta(n + 1)).weekday() < 5 for n in range(length))
        for start, length in spans
    ]


@batch_settings
@given(
    batches(
        st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1), timezones=st.just(UTC))
    )
)
@example([(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),)])
def test_utc_date_ignores_session_timezone(spark, timestamps):
    assert evaluate(spark, timestamps, "at timestamp", utc_date("at")) == [
        ts.date() for (ts,) in timestamps
    ]


# XML fragments mapped to their expected decoded text.
DECODED_FRAGMENTS = {
    "a": "a",
    " ": " ",
    "& ": "& ",
    "&x;": "&x;",
    "&amp;": "&",
    "&#233;": "é",
    "<![CDATA[&amp; <!-- <NOTE>]]>": "&amp; <!-- <NOTE>",
    "<!-- & <![CDATA[ -->": "",
}


@batch_settings
@given(batches(st.lists(st.sampled_from(list(DECODED_FRAGMENTS)), max_size=8)))
@example([(list(DECODED_FRAGMENTS) * 20_000,)])
def test_xml_parsing_preserves_text_with_ampersands_cdata_and_comments(
    spark, fragment_rows
):
    rows = [
        (f"<root><note>{''.join(fragments)}</note></root>",)
        for (fragments,) in fragment_rows
    ]
    note = get_first_child(
        parse_xml(escape_bare_ampersands(F.col("xml")), {"note": TEXT_TYPE}), "note"
    )
    assert evaluate(spark, rows, "xml string", note) == [
        "".join(map(DECODED_FRAGMENTS.get, fragments)) for (fragments,) in fragment_rows
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError):
        timestamp_literal(datetime(2025, 2, 1))
