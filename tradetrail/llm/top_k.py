"""Exact top-k maximum inner product search with norm-based and SVD-based pruning.

Candidates are scanned by descending norm, and a query terminates early once the product of the
norms falls below its k-th best score. In the candidates' SVD basis, the leading dimensions account
for most of an inner product; by Cauchy-Schwarz the residuals add at most the product of their
norms. Exact inner products are computed only for pairs that this bound cannot prune (Li, Chan, Yiu
and Mamoulis, "FEXIPRO: fast and exact inner product retrieval", 2017).

Candidates are materialized once, range-partitioned into bands of descending norm. The highest-norm
candidates give each query an initial score threshold, and hence a minimum candidate norm. Queries
with similar minimum norms are grouped into size-limited blocks. Blocks are broadcast one at a time,
and each scans only the bands it needs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.llm.arrays import run_bounds
from tradetrail.llm.tasks import Batches, map_batches
from tradetrail.llm.vectors import IS_FINITE, as_matrix, sum_arrays
from tradetrail.scratch import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metrics,
    staged,
)

VALUES_PER_BLOCK = 2**21
# Fraction of the candidates' total squared norm that the leading (head) dimensions must cover.
HEAD_ENERGY_RATIO = 0.85
# Maximum number of dimensions to rotate. The rest contribute to the bound through their norm.
MAX_ROTATION_DIM = 1024

_QUERIES_PER_STEP = _CANDIDATES_PER_STEP = 1024
_NO_SCORE = -(2**63)
_TOO_LOW = 1 - 2**63
_TOO_HIGH = 2**63 - 1
# Relative tolerance for pruning bounds, well above any floating-point rounding error.
_EPSILON = 1e-9


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each ``embedding`` value to ``floor(scale * x)``.

    The integers are stored as doubles, which is exact at any magnitude. Null vectors and vectors
    with a null or non-finite component are dropped.
    """
    quantize_sql = f"if(abs({scale} * double(x)) < {2**53}, floor({scale} * double(x)), {scale}d * x)"
    return embeddings.filter(IS_FINITE).selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_sql}) as vector"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top k, excluding self-matches.

    Both inputs must be in the format returned by ``quantize``. Ties go to the smaller id. Shorter
    vectors, including empty ones, are treated as zero-padded, and one very high-dimensional vector
    does not increase the cost of the others. Rows with null ids are dropped, and duplicate ids keep
    the lexicographically smallest vector. The job fails if and only if a top-k score overflows a
    long.
    """

    def search_all() -> DataFrame:
        staged_candidates, n_candidates, n_values = _stage_vectors(candidates)
        width = min(max(1, n_values // max(1, n_candidates)), MAX_ROTATION_DIM)
        sc = staged_candidates.sparkSession.sparkContext
        n_bands = max(sc.defaultParallelism, math.ceil(n_values / values_per_block))
        by_norm = staged_candidates.repartitionByRange(n_bands, F.desc("norm"))
        bands = materialize(by_norm.sortWithinPartitions(F.desc("norm")))
        basis_bc = sc.broadcast(_compute_svd_basis(bands, width))

        staged_queries, n_queries, n_values = _stage_vectors(queries)
        n_blocks = max(
            1, math.ceil((n_values + n_queries * (width + k)) / 2 / values_per_block)
        )
        partitioned = _with_score_thresholds(
            staged_queries, bands, basis_bc, k
        ).repartitionByRange(n_blocks, "reach", "vec_id")
        with staged(
            partitioned.withColumn("block", F.spark_partition_id()), "block"
        ) as blocks:
            results = [
                materialize(
                    _search_block(
                        blocks.filter(F.col("block") == block_id), bands, basis_bc, k
                    )
                )
                for block_id in range(n_blocks)
            ]
        files = [path for result in results for path in result.inputFiles()]
        return staged_candidates.sparkSession.read.schema(results[0].schema).parquet(
            *files
        )

    return materialize_and_clean_up(search_all)


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors with precomputed values for pruning.

    ``whole`` holds the full vectors, and ``dense`` the dimensions that the rotation applies to.
    Each row of ``summaries`` holds the leading rotated dimensions followed by the residual norm, so
    the inner product of two summaries is an upper bound on that of their vectors.
    """

    ids: np.ndarray
    whole: np.ndarray
    dense: np.ndarray
    is_wide: np.ndarray
    norms: np.ndarray
    summaries: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.RecordBatch | pa.Table, rotation: np.ndarray, head: int
    ) -> "Vectors":
        vectors = pa.chunked_array(rows["vector"]).combine_chunks()
        width = len(rotation)
        full_vectors = vectors.to_numpy(zero_copy_only=False)
        dense = _to_dense_matrix(vectors, width)
        is_wide = vectors.value_lengths().to_numpy() > width
        rotated = dense @ rotation
        residual_sq = np.square(rotated[:, head:]).sum(axis=1)
        residual_sq[is_wide] += [
            np.square(vector[width:]).sum() for vector in full_vectors[is_wide]
        ]
        summaries = np.column_stack([rotated[:, :head], np.sqrt(residual_sq)])
        norms = np.linalg.norm(summaries, axis=1)
        return cls(
            rows["vec_id"].to_numpy(), full_vectors, dense, is_wide, norms, summaries
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(*(column[rows] for column in vars(self).values()))


class TopKSearch:
    """Tracks the running top k for each query, excluding scores below the query's threshold."""

    def __init__(
        self, queries: Vectors, k: int, min_scores: np.ndarray | int = _NO_SCORE
    ):
        self.queries = queries
        self._floors = np.broadcast_to(min_scores, queries.ids.shape)
        self.scores = np.full((len(queries.ids), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def visit(self, candidates: Vectors) -> None:
        sorted_candidates = candidates[np.argsort(-candidates.norms)]
        rows = np.arange(len(self.scores))
        for start in range(0, len(rows), _QUERIES_PER_STEP):
            self._visit(rows[start : start + _QUERIES_PER_STEP], sorted_candidates)

    def best(self) -> pa.RecordBatch:
        valid = (self.scores != _NO_SCORE) & (self.scores >= self._floors[:, None])
        query_ids = np.repeat(self.queries.ids, valid.sum(axis=1))
        columns = {
            "query_id": query_ids,
            "vec_id": self.ids[valid],
            "score": self.scores[valid],
        }
        return pa.record_batch(columns)

    def _visit(self, active: np.ndarray, candidates: Vectors) -> None:
        queries, start = self.queries, 0
        while len(active) and start < len(candidates.ids):
            # Start with small steps, since little can be pruned until the top k is populated.
            stop = start + min(start + self.scores.shape[1] + 1, _CANDIDATES_PER_STEP)
            kth_score = np.maximum(self.scores[active, -1], self._floors[active])
            kth_score = np.where(kth_score == _NO_SCORE, -np.inf, kth_score)
            norm_bound = queries.norms[active] * candidates.norms[start]
            threshold = kth_score - _EPSILON * (norm_bound + np.abs(kth_score))
            active = active[norm_bound >= threshold]
            threshold = threshold[norm_bound >= threshold]

            upper_bounds = (
                queries.summaries[active] @ candidates.summaries[start:stop].T
            )
            rows, columns = np.nonzero(upper_bounds >= threshold[:, None])
            rows, columns = active[rows], columns + start
            not_self = queries.ids[rows] != candidates.ids[columns]
            rows, columns = rows[not_self], columns[not_self]
            products = _exact_products(queries, rows, candidates, columns)
            self._keep_best(rows, products, candidates.ids[columns])
            start = stop

    def _keep_best(
        self, rows: np.ndarray, new: np.ndarray, new_ids: np.ndarray
    ) -> None:
        """Merge new scores into the sorted rows of ``scores`` and ``ids``."""
        is_eligible = new >= self.scores[rows, -1]
        k = self.scores.shape[1]
        changed = np.unique(rows[is_eligible])
        rows = np.append(np.repeat(changed, k), rows[is_eligible])
        new = np.append(self.scores[changed], new[is_eligible])
        new_ids = np.append(self.ids[changed], new_ids[is_eligible])
        order = np.lexsort((new_ids, ~new, rows))
        top_indices = order[run_bounds(rows[order])[:-1, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = new[top_indices], new_ids[top_indices]


def _with_score_thresholds(
    queries: DataFrame, bands: DataFrame, basis_bc: Broadcast, k: int
) -> DataFrame:
    """Add each query's pruning thresholds.

    ``floor`` is the k-th best score among the highest-norm candidates, and ``reach`` is the minimum
    candidate norm needed to match that score.
    """
    seed_candidates = (
        bands.orderBy(F.desc("norm")).limit(_CANDIDATES_PER_STEP).toArrow()
    )
    candidates_bc = bands.sparkSession.sparkContext.broadcast(seed_candidates)

    def add_thresholds(batches: Batches) -> Batches:
        candidates = Vectors.of(candidates_bc.value, *basis_bc.value)
        for batch in batches:
            search = TopKSearch(Vectors.of(batch, *basis_bc.value), k)
            search.visit(candidates)
            yield batch.append_column("floor", search.scores[:, -1])

    schema = "vec_id long, vector array<double>, norm double, floor long"
    min_norm = F.expr(f"if(floor > 0, floor / norm * {1 - _EPSILON}d, 0)")
    return map_batches(queries, add_thresholds, schema).withColumn("reach", min_norm)


def _search_block(
    block: DataFrame, bands: DataFrame, basis_bc: Broadcast, k: int
) -> DataFrame:
    queries = block.toArrow()
    queries_bc = bands.sparkSession.sparkContext.broadcast(queries)

    def search_bands(batches: Batches) -> Batches:
        search = TopKSearch(
            Vectors.of(queries_bc.value, *basis_bc.value),
            k,
            queries_bc.value["floor"].to_numpy(),
        )
        for batch in batches:
            search.visit(Vectors.of(batch, *basis_bc.value))
        yield search.best()

    candidates = bands.filter(F.col("norm") >= pc.min(queries["reach"]).as_py())
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    error_sql = "raise_error(printf('The score of %d for %d does not fit a long', vec_id, query_id))"
    return (
        map_batches(candidates, search_bands, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .withColumn(
            "score", F.expr(f"if(abs(score) < {_TOO_HIGH}, score, {error_sql})")
        )
    )


def _exact_products(
    left: Vectors, rows: np.ndarray, right: Vectors, columns: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for the given pairs.

    Doubles are exact while the product of the norms is below 2**53. Pairs that risk exceeding this,
    or where both vectors are wider than ``dense``, fall back to Python integers.
    """
    products = np.empty(len(rows), np.int64)
    needs_fallback = left.norms[rows] * right.norms[columns] > 2**52
    needs_fallback |= left.is_wide[rows] & right.is_wide[columns]
    n_chunks = 1 + len(rows) * left.dense.shape[1] // 2**18
    for chunk in np.array_split(np.flatnonzero(~needs_fallback), n_chunks):
        products[chunk] = np.einsum(
            "ij,ij->i", left.dense[rows[chunk]], right.dense[columns[chunk]]
        )
    for pair in np.flatnonzero(needs_fallback):
        terms = zip(left.whole[rows[pair]], right.whole[columns[pair]], strict=False)
        products[pair] = min(
            max(sum(int(a) * int(b) for a, b in terms), _TOO_LOW), _TOO_HIGH
        )
    return products


def _stage_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate by id, add ``norm`` and materialize. Also return the row and component counts."""
    deduplicated = (
        vectors.filter("vec_id is not null")
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("vector").cast("array<double>").alias("vector"))
        .withColumn(
            "norm", F.expr("sqrt(aggregate(vector, 0d, (sum, x) -> sum + x * x))")
        )
    )
    df, metrics = materialize_with_metrics(
        deduplicated, n=F.count("*"), size=F.sum(F.size("vector"))
    )
    return df, metrics["n"], metrics["size"] or 0


def _compute_svd_basis(candidates: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors by descending singular value, and the head size."""

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _to_dense_matrix(batch["vector"], width)
        return matrix.T @ matrix

    gram = sum_arrays(
        candidates.select("vector"), compute_gram, (width, width), np.float64
    )
    rotation, energies, _ = np.linalg.svd(gram)
    return rotation, 1 + int(
        np.searchsorted(np.cumsum(energies), HEAD_ENERGY_RATIO * energies.sum())
    )


def _to_dense_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return as_matrix(pc.list_slice(vectors, 0, width), width)
