"""Convert a document's raw transactions into signed, combined trades."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.extraction.headers import (
    HEADER_COLUMNS,
    with_headers,
    with_usable_headers,
)
from tradetrail.functions.amounts import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    divide_to_cents,
    parse_decimal,
)
from tradetrail.functions.text import null_if_blank, strip
from tradetrail.functions.times import parse_trade_date

TEXT_COLUMNS = ["date_text", "shares_text", "price_text", "side_text", "code_text"]
TYPED_COLUMNS = [
    "x",
    "trade_date",
    "trade_type",
    "price",
    "qty",
    "value",
    "qty_defaulted",
]
TRADE_KEY = ["x", "trade_date", "trade_type"]

_NON_FINITE_PATTERN = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"


def extract_raw_transactions(
    documents: DataFrame, keep: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Return one row per transaction, non-derivative ones first, with blank fields as null.

    With ``keep_empty``, a document without transactions produces one row of nulls.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    filing_columns = ["accession_number", *keep]
    return documents.select(
        *filing_columns, explode("transactions").alias("pos", "written")
    ).select(
        *filing_columns,
        "pos",
        "written.is_derivative",
        *(
            null_if_blank(F.col(f"written.fields.{name}")).alias(name)
            for name in TEXT_COLUMNS
        ),
    )


def extract_table_rows(
    documents: DataFrame, refs: DataFrame, derivative: bool
) -> DataFrame:
    """Return the raw derivative or non-derivative transactions, each with all header columns."""
    usable_documents = with_usable_headers(documents, refs)
    raw_transactions = extract_raw_transactions(
        usable_documents, ["acceptance_datetime", *HEADER_COLUMNS]
    )
    return raw_transactions.filter(F.col("is_derivative") == derivative).drop(
        "is_derivative"
    )


def with_typed_columns(raw_transactions: DataFrame) -> DataFrame:
    """Add ``TYPED_COLUMNS`` and ``bad_date``, which flags a date that is present but unparseable.

    Non-numeric prices and non-integer share counts default to 0. Numbers that are non-finite or
    overflow their type are null. Disposals have a negative quantity and value.
    """
    stripped_columns, typed_columns = _build_cast_steps()
    return (
        raw_transactions.withColumns(stripped_columns)
        .withColumns(typed_columns)
        .selectExpr(
            f"* except ({', '.join(stripped_columns)})",
            "cast(qty * price as decimal(38,6)) as value",
            "date_text is not null and trade_date is null as bad_date",
        )
    )


@cache
def _build_cast_steps() -> tuple[dict[str, Column], dict[str, Column]]:
    stripped_columns = {
        "_price": strip(F.col("price_text")),
        "_shares": strip(F.col("shares_text")),
    }
    price, shares = F.col("_price"), F.col("_shares")
    is_numeric = price.rlike(DECIMAL_PATTERN) | price.rlike(_NON_FINITE_PATTERN)
    is_integer = F.coalesce(shares.rlike(INTEGER_PATTERN), F.lit(False))
    signed_qty = "try_cast(try_cast(_shares as decimal(20,0)) * if(side_text = 'D', -1, 1) as bigint)"
    return stripped_columns, {
        "x": F.expr("coalesce(side_text, '')"),
        "trade_date": parse_trade_date(F.col("date_text")),
        "trade_type": F.expr("coalesce(code_text, '')"),
        "price": F.when(is_numeric, parse_decimal(price, "decimal(18,6)")).otherwise(0),
        "qty": F.when(is_integer, F.expr(signed_qty)).otherwise(0),
        "qty_defaulted": ~is_integer,
    }


def extract_typed_transactions(documents: DataFrame) -> DataFrame:
    """Return typed, signed transactions, excluding those with an unparseable date."""
    typed_transactions = with_typed_columns(extract_raw_transactions(documents))
    return typed_transactions.filter("not bad_date").select(
        "accession_number", "pos", *TYPED_COLUMNS
    )


def combine_transactions(
    typed_transactions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each filing's transactions into one trade per side, date and type.

    The price is the quantity-weighted average, or the simple mean if quantities sum to 0. If any
    amount is null or overflows, all three are null. ``keep`` lists per-filing columns to pass
    through. Documents are already partitioned by filing, so this needs no further shuffle.
    """
    group_key = ["accession_number", *TRADE_KEY, *keep]
    totals = typed_transactions.groupBy(group_key).agg(
        F.expr("count(*) as n_merged"),
        F.expr("count(value) as n_known"),
        F.expr("sum(cast(qty as decimal(20,0))) as qty_sum"),
        F.expr("try_sum(value) as value_sum"),
        F.expr("sum(price) as price_sum"),
    )
    avg_price = divide_to_cents(
        F.expr("if(qty = 0, price_sum, value_sum)"),
        F.expr("if(qty = 0, n_merged, qty)"),
    )
    is_valid = "n_known = n_merged and price is not null and qty is not null and value is not null"
    return (
        totals.selectExpr(
            "*",
            "try_cast(qty_sum as bigint) as qty",
            "try_cast(value_sum as decimal(32,2)) as value",
        )
        .withColumn("price", avg_price.try_cast("decimal(20,2)"))
        .selectExpr(
            *group_key,
            "n_merged",
            *(
                f"if({is_valid}, {amount}, null) as {amount}"
                for amount in ("price", "qty", "value")
            ),
        )
    )


def extract_combined_trades(
    documents: DataFrame, keep: Sequence[str] = ("ticker", "insider_name", "title")
) -> DataFrame:
    """Return the combined trades of documents with a usable header, excluding undated trades."""
    raw_transactions = extract_raw_transactions(
        with_headers(documents).filter("has_header"), keep
    )
    return combine_transactions(
        with_typed_columns(raw_transactions).filter("trade_date is not null"), keep
    )


def count_extraction_losses(documents: DataFrame) -> DataFrame:
    """Count dropped or zeroed transactions by reason, for each filing that has any."""
    raw_transactions = extract_raw_transactions(with_headers(documents), ["has_header"])
    outcome_expr = """case when not has_header then 'no_header'
                   when bad_date then 'bad_date'
                   when trade_date is null then 'no_date'
                   when qty_defaulted then 'qty_defaulted'
                   else 'intact' end as fate"""
    outcomes = ["no_header", "bad_date", "no_date", "qty_defaulted", "intact"]
    return (
        with_typed_columns(raw_transactions)
        .selectExpr("accession_number", outcome_expr)
        .groupBy("accession_number")
        .agg(
            F.count("*").alias("n_transactions"),
            *(
                F.expr(f"count_if(fate = '{outcome}') as n_{outcome}")
                for outcome in outcomes
            ),
        )
        .filter("n_intact < n_transactions")
    )
