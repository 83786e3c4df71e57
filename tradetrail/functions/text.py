"""String normalization for identifiers, flags and names."""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CIK_WIDTH = 10


def pad_cik(cik: Column) -> Column:
    """Left-pad a CIK with zeros, preserving longer values that ``lpad`` alone would truncate."""
    return F.when(F.length(cik) < CIK_WIDTH, F.lpad(cik, CIK_WIDTH, "0")).otherwise(cik)


def normalized_ticker() -> Column:
    """Return the ``ticker`` column normalized for comparison: upper-cased but not trimmed."""
    return F.upper("ticker").alias("symbol")


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only spaces."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def null_if_blank(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null."""
    return F.when(text.rlike(r"(?U)\S"), text)


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def is_checked(text: Column) -> Column:
    """Return whether a form checkbox is set: ``true`` (case-insensitive) or ``1``, with no padding."""
    return F.coalesce(text.rlike(r"(?i)\A(?:true|1)\z"), F.lit(False))


def _normalize_alphanumeric(name: str) -> str:
    normalized = unicodedata.normalize("NFKD", name).upper()
    return "".join(char for char in normalized if char.isalpha() or char.isdecimal())


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Build a match key by upper-casing a name and removing accents, punctuation and whitespace.

    Spark has no Unicode normalization, so this runs in Python; apply it to distinct names.
    """
    return names.map(_normalize_alphanumeric, na_action="ignore")
