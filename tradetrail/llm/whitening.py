"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Vectors are deduplicated first. Each distinct vector contributes to the covariance once, optionally
weighted by its occurrence count. It is whitened once, and the result is joined back to the input
rows, so duplicates add no matrix multiplication cost.

Vectors are centered on the exact mean before any multiplication, which keeps the covariance
numerically stable far from the origin. The driver collects only sums and d x d matrices.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.llm.tasks import Batches, map_batches
from tradetrail.llm.vectors import as_matrix, as_vectors, sum_arrays
from tradetrail.scratch import materialize, staged

# A covariance matrix of this many dimensions takes 128 MB.
MAX_DIMENSIONS = 4096

_DIGEST = "unhex(sha2(string(vector), 256)) as digest"
# Salt the join key to limit skew. With 64 salts, those used by a vector fit in a long bitmask.
_SALT = "int(xxhash64(vec_id) & 63)"
_USED_SALTS = """if(bit_count(lanes) = 1 and lanes > 0, array(bit_count(lanes - 1)),
    filter(sequence(0, 63), lane -> getbit(lanes, lane) = 1))"""


@dataclass(frozen=True)
class ExactMean:
    """The exact mean ``whole + remainder / n`` of vectors of total weight ``n``."""

    n: int
    whole: np.ndarray
    remainder: np.ndarray
    padding: int

    def centre(self, vectors: pa.Array) -> np.ndarray:
        return self._from_whole(vectors) - self.remainder / self.n

    def deviations(self, vectors: pa.Array) -> pa.Array:
        """Return each squared distance from the mean times ``n**2``, or null on long overflow."""
        scaled = self._from_whole(vectors) * self.n - self.remainder
        exact = np.square(scaled).sum(axis=1)
        approx = np.square(self.centre(vectors) * self.n).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (approx > 1e19))

    def _from_whole(self, vectors: pa.Array) -> np.ndarray:
        return as_matrix(vectors, len(self.whole), self.padding) - self.whole


@dataclass(frozen=True)
class Whitener:
    """A fitted PCA whitening transform.

    Each column of ``projection`` is a principal component divided by the square root of its
    eigenvalue. ``explained`` holds each component's explained variance ratio.
    """

    mean: ExactMean
    projection: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: pa.Array) -> np.ndarray:
        return self.mean.centre(vectors) @ self.projection


@dataclass(frozen=True)
class WhiteningResult:
    """The whitened rows and the fitted transform.

    ``rows`` has columns ``(vec_id, whitened, deviation, n_copies)``; see ``ExactMean.deviations``.
    ``identity_error`` is the maximum absolute difference between the identity matrix and the
    empirical covariance of the whitened vectors, computed with the same weights as the fit.
    """

    rows: DataFrame
    whitener: Whitener
    identity_error: float


def whiten(
    vectors: DataFrame, n_components: int, count_copies: bool = True, padding: int = 0
) -> WhiteningResult:
    """Fit a whitener to all vectors (see ``vectors.quantize``) and apply it to them.

    If ``count_copies`` is false, distinct vectors are weighted equally so that boilerplate cannot
    dominate the leading components. Components are sorted by descending eigenvalue, with ties in
    arbitrary order, and signed so that their largest-magnitude entry is positive. Their number is
    capped at the input dimension. A zero-variance component, e.g. from too few vectors, produces
    zeros and an identity error of 1.

    All rows are preserved, including duplicates and null ids, and empty input gives empty output.
    Shorter vectors, including empty ones, are padded with ``padding``. Other columns are ignored.
    A vector longer than ``MAX_DIMENSIONS`` raises ValueError before any matrix is allocated.
    """
    salted = vectors.selectExpr("vec_id", "vector", f"{_SALT} as lane")
    counts = salted.groupBy("vector").agg(
        F.expr("count(*) as n_copies"), F.expr("bit_or(shiftleft(1L, lane)) as lanes")
    )
    with staged(
        counts.withColumn("weight", F.expr("n_copies" if count_copies else "1L"))
    ) as distinct:
        whitener = _fit(distinct, n_components, padding)
        whitened = materialize(_transform(distinct, whitener))
    joined = (
        salted.selectExpr("vec_id", "lane", _DIGEST)
        .join(
            whitened.withColumn("lane", F.explode(F.expr(_USED_SALTS))),
            ["digest", "lane"],
        )
        .select("vec_id", "whitened", "deviation", "n_copies")
    )
    return WhiteningResult(joined, whitener, _identity_error(whitened, whitener))


def _fit(distinct: DataFrame, n_components: int, padding: int) -> Whitener:
    mean = _exact_mean(distinct, padding)
    n_dims = len(mean.whole)

    def compute_scatter(batch: pa.RecordBatch) -> np.ndarray:
        return _weighted_gram(mean.centre(batch["vector"]), batch["weight"])

    scatter = sum_arrays(
        distinct.select("vector", "weight"),
        compute_scatter,
        (n_dims, n_dims),
        np.float64,
    )
    covariance = scatter / max(1, mean.n)
    variances, axes = (
        part[..., ::-1][..., :n_components] for part in np.linalg.eigh(covariance)
    )
    projection = np.zeros_like(axes)
    explained = np.zeros_like(variances)
    tolerance = variances.max(initial=0) * n_dims * np.finfo(float).eps
    for component in np.flatnonzero(variances > tolerance):
        axis = axes[:, component]
        variance = variances[component]
        projection[:, component] = (
            axis * np.sign(axis[np.abs(axis).argmax()]) / np.sqrt(variance)
        )
        explained[component] = variance / covariance.trace()
    return Whitener(mean, projection, explained)


def _exact_mean(distinct: DataFrame, padding: int) -> ExactMean:
    n, n_dims = distinct.agg(F.sum("weight"), F.max(F.size("vector"))).fillna(0).first()
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"A vector has {n_dims} components; at most {MAX_DIMENSIONS} can be whitened"
        )
    weighted_sum = F.expr(f"sum(cast(x - {padding} as decimal(19,0)) * weight)")
    exploded = distinct.selectExpr("weight", "posexplode(vector) as (place, x)")
    sums = sorted(exploded.groupBy("place").agg(weighted_sum).collect())
    mean_parts = np.array(
        [divmod(int(total), n) for _, total in sums], np.int64
    ).reshape(n_dims, 2)
    return ExactMean(n, mean_parts[:, 0] + padding, mean_parts[:, 1], padding)


def _transform(distinct: DataFrame, whitener: Whitener) -> DataFrame:
    """Add ``whitened`` and ``deviation``, replacing each vector with its digest as the join key."""
    whitener_bc = distinct.sparkSession.sparkContext.broadcast(whitener)

    def project(batches: Batches) -> Batches:
        for batch in batches:
            yield (
                batch.drop_columns("vector")
                .append_column(
                    "whitened", as_vectors(whitener_bc.value.apply(batch["vector"]))
                )
                .append_column(
                    "deviation", whitener_bc.value.mean.deviations(batch["vector"])
                )
            )

    keyed = distinct.selectExpr("vector", _DIGEST, "lanes", "n_copies", "weight")
    base_schema = "digest binary, lanes long, n_copies long, weight long"
    return map_batches(
        keyed, project, f"{base_schema}, whitened array<double>, deviation long"
    )


def _identity_error(whitened: DataFrame, whitener: Whitener) -> float:
    n_components = len(whitener.explained)

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.insert(as_matrix(batch["whitened"], n_components), 0, 1, axis=1)
        return _weighted_gram(augmented, batch["weight"])

    sums = sum_arrays(
        whitened.select("whitened", "weight"),
        compute_moments,
        (n_components + 1,) * 2,
        np.float64,
    )
    means = sums / max(1, whitener.mean.n)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def _weighted_gram(matrix: np.ndarray, weights: pa.Array) -> np.ndarray:
    return (matrix.T * weights.to_numpy()) @ matrix
