"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "row_id",
    "identity",
    "owner",
    "lines",
    "words",
    "kept",
    "count",
    "ids",
    "key",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a\x00b c d\x1ce\x85f",
    "Ünïcödé 文字 😀😀 é İß ΟΔΟΣ",
    "it's  we'll\n\n  <|endoftext|> 12345  ",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate alphabetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    digit_to_letter = str.maketrans("0123456789", "ostinrulmk")
    return " ".join(str(rank * 37).translate(digit_to_letter) for rank in ranks)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` and add conflicting columns."""
    schema = pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    docs = spark.createDataFrame(table).coalesce(3)
    return docs.withColumns(
        {"n_chars": F.length("text").cast("bigint"), **extra_columns}
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign ids to the texts and add edge cases, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, generate_text(901, 30)), (None, generate_text(902, 30))]
