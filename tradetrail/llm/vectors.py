"""Embedding quantization and matrix helpers for Spark tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.markup import evaluate_once
from tradetrail.llm.arrays import to_list_array, concat_ranges
from tradetrail.llm.tasks import Batches, map_batches

IS_FINITE = "forall(embedding, x -> abs(double(x)) < double('inf'))"


def quantize(embeddings: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing ``embedding`` to longs ``floor(scale * x) + offset``.

    Null vectors and vectors with a null or non-finite component are dropped. A component with a
    scaled magnitude of 2**62 or more fails the job, since ``floor`` silently clamps on overflow.
    """
    scaled_sql = f"{scale} * double(x)"
    error_sql = "raise_error('Too large to quantize: ' || x)"
    quantize_sql = (
        f"if(abs({scaled_sql}) < {2**62}, floor({scaled_sql}) + {offset}, {error_sql})"
    )
    vector = evaluate_once(F.expr(f"transform(embedding, x -> {quantize_sql})")).alias(
        "vector"
    )
    return embeddings.filter(IS_FINITE).select(
        F.expr("bigint(vec_id) as vec_id"), vector
    )


def as_matrix(vectors: pa.Array, width: int, padding: int = 0) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per vector, padding shorter vectors."""
    values = vectors.flatten().to_numpy()
    if len(values) < len(vectors) * width:
        padded = np.full(len(vectors) * width, padding, values.dtype)
        padded[
            concat_ranges(
                np.arange(len(vectors)) * width, vectors.value_lengths().to_numpy()
            )
        ] = values
        values = padded
    return values.reshape(len(vectors), width)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sum_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch and sum the resulting long or double arrays element-wise.

    Each task computes a partial sum and Spark aggregates them, so the driver collects one array.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(batch_fn, batches), np.zeros(shape, dtype)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    sql_type = "double" if dtype is np.float64 else "long"
    partial_sums = map_batches(df, sum_partition, f"cell long, value {sql_type}")
    indices, values = partial_sums.groupBy("cell").agg(F.sum("value")).toArrow().columns
    total = np.zeros(shape, dtype)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total
