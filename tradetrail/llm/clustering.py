"""K-means clustering of integer vectors with incremental distance updates.

Since ``|x - c|^2 = |x|^2 - 2 x.c + |c|^2``, only the dot products ``x.c`` depend on both vector and
centroid. They are stored with each vector. When a centroid moves, its dot products change by
``x.(c' - c)``, which involves only the changed components, and fewer change each round. Integer
arithmetic keeps the updates exact, so no rounding error accumulates.

Vectors are never shuffled. Each round's state is staged in shared storage to survive executor loss
and is deleted once the next round is written. Only per-cluster sums are collected to the driver.
"""

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.llm.tasks import Batches, map_batches
from tradetrail.llm.vectors import as_matrix, as_vectors, sum_arrays
from tradetrail.scratch import materialize, staged

_STATE_SCHEMA = """vec_id long, vector array<long>, products array<long>,
    former_cluster int, cluster int, distance long"""
_UNASSIGNED = -1
# Squared norms below this keep the squared distance between any two points under 2**63.
_MAX_SQUARED_LENGTH = 2.3e18


@dataclass(frozen=True)
class KMeansResult:
    """Centroids and per-vector ``assignments`` (``vec_id``, ``cluster``, squared ``distance``)."""

    centroids: np.ndarray
    assignments: DataFrame

    def inertias(self) -> list[int]:
        """Return the sum of squared distances for each cluster."""
        exact_sum = F.sum(F.col("distance").cast("decimal(38,0)"))
        sums = dict(self.assignments.groupBy("cluster").agg(exact_sum).collect())
        return [int(sums.get(cluster, 0)) for cluster in range(len(self.centroids))]


def k_means(
    vectors: DataFrame, width: int, k: int, n_rounds: int, seed: int = 1
) -> KMeansResult:
    """Cluster the vectors (see ``vectors.quantize``) that have exactly ``width`` components.

    The initial centroids are the k vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in
    that order. Each round assigns every vector to its nearest centroid, breaking ties by lowest
    index, and moves the centroid of each non-empty cluster to the floor of its mean. A final
    assignment step follows the last round.

    With fewer than k vectors there is one centroid per vector, and empty input returns no rows.
    Duplicate rows are all counted and returned. So are rows with a null id, but they are chosen
    last as initial centroids. Other columns are ignored. The job fails if a vector's norm is large
    enough that a distance could overflow a long.
    """
    state_df = vectors.select("vec_id", "vector").filter(F.size("vector") == width)
    centroids = _init_centroids(state_df, width, k, seed)
    prev_centroids = np.zeros_like(centroids)
    totals = np.zeros((len(centroids), 1 + width), np.int64)
    with ExitStack() as stack:
        for _ in range(n_rounds):
            with stack.pop_all():
                state_df = stack.enter_context(
                    staged(_assign_clusters(state_df, prev_centroids, centroids))
                )
            totals += _compute_cluster_deltas(state_df, totals.shape)
            counts, sums = totals[:, :1], totals[:, 1:]
            prev_centroids, centroids = centroids, np.where(
                counts, sums // counts.clip(1), centroids
            )
            if np.array_equal(prev_centroids, centroids):
                break
        assignments_df = _assign_clusters(state_df, prev_centroids, centroids).select(
            "vec_id", "cluster", "distance"
        )
        return KMeansResult(centroids, materialize(assignments_df))


def update_products(
    products: np.ndarray, points: np.ndarray, deltas: np.ndarray
) -> None:
    """Update dot products in place from centroid ``deltas``, using only changed components."""
    for centroid in np.flatnonzero(deltas.any(axis=1)):
        changed = np.flatnonzero(deltas[centroid])
        products[:, centroid] += points[:, changed] @ deltas[centroid, changed]


def _init_centroids(df: DataFrame, width: int, k: int, seed: int) -> np.ndarray:
    if k < 1:
        raise ValueError(f"Cannot form {k} clusters; the least is 1")
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled = df.orderBy(sort_key.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([row.vector for row in sampled], np.int64).reshape(
        len(sampled), width
    )


def _assign_clusters(
    state_df: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    """Update the dot products, starting from zero for new rows, and assign the nearest centroid."""
    centroids_broadcast = state_df.sparkSession.sparkContext.broadcast(
        (centroids, centroids - prev_centroids)
    )
    is_first_round = "products" not in state_df.columns

    def assign_batches(batches: Batches) -> Batches:
        current_centroids, deltas = centroids_broadcast.value
        k, width = current_centroids.shape
        for batch in batches:
            points = as_matrix(batch["vector"], width)
            if is_first_round:
                _check_lengths(points)
                products = np.zeros((len(batch), k), np.int64)
                former_cluster = np.full(len(batch), _UNASSIGNED, np.int32)
            else:
                products = as_matrix(batch["products"], k).copy()
                former_cluster = batch["cluster"]
            update_products(products, points, deltas)
            partial_distances = _squared_lengths(current_centroids) - 2 * products
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": as_vectors(points),
                    "products": as_vectors(products),
                    "former_cluster": former_cluster,
                    "cluster": partial_distances.argmin(axis=1).astype(np.int32),
                    "distance": partial_distances.min(axis=1)
                    + _squared_lengths(points),
                }
            )

    return map_batches(state_df, assign_batches, _STATE_SCHEMA)


def _compute_cluster_deltas(state_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return the change in each cluster's count and component sums due to reassigned vectors."""

    def compute_batch_deltas(batch: pa.RecordBatch) -> np.ndarray:
        contributions = np.insert(
            as_matrix(batch["vector"], shape[1] - 1), 0, 1, axis=1
        )
        deltas = np.zeros(shape, np.int64)
        former_cluster = batch["former_cluster"].to_numpy()
        np.add.at(deltas, batch["cluster"].to_numpy(), contributions)
        np.subtract.at(
            deltas,
            former_cluster[former_cluster != _UNASSIGNED],
            contributions[former_cluster != _UNASSIGNED],
        )
        return deltas

    reassigned_df = state_df.filter("cluster != former_cluster").select(
        "vector", "former_cluster", "cluster"
    )
    return sum_arrays(reassigned_df, compute_batch_deltas, shape, np.int64)


def _squared_lengths(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _check_lengths(points: np.ndarray) -> None:
    if (_squared_lengths(points.astype(float)) >= _MAX_SQUARED_LENGTH).any():
        raise OverflowError(
            "A vector is too long for exact distances; quantize more coarsely"
        )
