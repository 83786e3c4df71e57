"""Synthetic embeddings for tests."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the vector operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "x",
    "products",
    "cluster",
    "distance",
    "lane",
    "digest",
    "weight",
    "whitened",
    "norm",
]
INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0]]


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(3).withColumn("vector", F.lit(0))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def quantize_rows(rows: list[tuple], scale: int, offset: int = 0) -> list[tuple]:
    return [
        (vec_id, [math.floor(scale * x) + offset for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
