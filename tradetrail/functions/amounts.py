"""Exact arithmetic on quantities and money."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse text as ``decimal_type``, allowing a sign and exponent and rounding half away from zero.

    Invalid text and overflow return null. The magnitude is first checked as a double, because the
    decimal cast would spend minutes on ``1e-999999999`` and fail the job on ``1e2147483647``.
    """
    magnitude = F.abs(text.try_cast("double"))
    safe_text = F.when(magnitude == 0, "0").when(magnitude < 1e38, text)
    return F.when(text.rlike(DECIMAL_PATTERN), safe_text.try_cast(decimal_type))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to floating point."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    return total(amount).cast(MONEY_TOTAL_TYPE)


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Return the absolute quotient of a decimal and an integer, rounded half up to cents.

    Decimal division itself rounds to six places, which can push a quotient just under half a cent
    up to the next cent. To avoid this double rounding, only the evenly divisible part is divided,
    and the remainder determines the last cent.
    """
    cent = F.expr("0.01")
    amount = F.abs(amount)
    count = F.abs(count.cast("decimal(20,0)"))
    modulus = count * cent
    remainder = amount % modulus
    return (amount - remainder) / count + F.when(
        remainder + remainder >= modulus, cent
    ).otherwise(0)
