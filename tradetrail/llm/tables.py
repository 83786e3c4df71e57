"""Corpus table schemas and shared helpers for document DataFrames.

Operators require ``doc_id`` and ``text`` and select them up front, so other columns are ignored or
passed through unchanged, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.schemas import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})

IDENTITY_TYPE = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls as empty strings, and ``extra_cols``."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text, *extra_cols
    )


def identity(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Build a composite key from the id and text hash, allowing for duplicate or null ids.

    The key sorts by id, nulls last.
    """
    return F.struct(
        F.isnull(doc_id).alias("lacks_id"),
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"),
    ).alias("identity")


def wrap_in_struct(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions. Select ``row.*`` to unnest."""
    return df.select(F.struct("*").alias("row"))
