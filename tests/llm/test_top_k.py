import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.embeddings import embeddings, with_conflicting_columns
from tests.support import assert_rows_equal
from tradetrail.llm import top_k


def brute_force_top_k(rows: list[tuple], every: int, k: int) -> list[dict]:
    vectors = {}
    for vec_id, values in rows:
        if vec_id is not None and values is not None:
            if all(x is not None and math.isfinite(x) for x in values):
                vector = [math.floor(256 * x) for x in values]
                vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": scores[vec_id],
            }
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def generate_skewed_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    anisotropic_vectors = (
        rng.normal(size=(n, 16)) * 0.6 ** np.arange(16) @ rng.normal(size=(16, 16))
    )
    return anisotropic_vectors * rng.lognormal(size=(n, 1))


EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan],
    [-math.inf],
    [2e7],
    [0.0] * 16,
    [-3.0],
    [1e6, -1e6],
]
CASES = {
    "skewed": list(enumerate(generate_skewed_vectors(600).tolist())),
    "ties": list(
        enumerate(np.random.default_rng(4).integers(-1, 2, (400, 3)).tolist())
    ),
    "odd": [
        *((5 * n, v) for n, v in enumerate(EDGE_CASE_VECTORS)),
        (None, [1.0]),
        *[(7, [2.0])] * 9,
        (7, [1.0]),
    ],
    "long": [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.0]),
        (2, [2e7, 0.0]),
        (3, [3e13 + 0.25, 3e38]),
    ],
    "far below": [
        (0, [1.0]),
        (1, [-1e30]),
        *((n, [float(n)]) for n in (2, 3, 4, 6, 7)),
    ],
    "wide": [
        *enumerate(
            [
                [1.0] * 50_000,
                *generate_skewed_vectors(99).tolist(),
                [0.0] * 49_999 + [1e4],
            ]
        )
    ],
}


def search(spark, rows: list[tuple]) -> DataFrame:
    vectors = with_conflicting_columns(
        top_k.quantize(embeddings(spark, rows))
    ).selectExpr("*", "0 as score")
    values_per_block = max(1000, len(rows[0][1] or []))
    return top_k.top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, 5, values_per_block
    )


@pytest.mark.parametrize("case", CASES)
def test_search_matches_brute_force_across_blocks_and_bands(spark, case):
    assert_rows_equal(
        search(spark, CASES[case]), brute_force_top_k(CASES[case], every=5, k=5)
    )


@pytest.mark.parametrize("size", [1e30, -1e30])
def test_raises_when_top_k_score_overflows_long(spark, size):
    with pytest.raises(Exception, match="The score of 1 for 0 does not fit a long"):
        search(spark, [(0, [1.0]), (1, [size]), (2, [2.0])])


def test_search_prunes_low_norm_bands(spark, monkeypatch):
    rows = [(n, [1.001**n, 0.5]) for n in range(3000) if n % 5 or n < 50]
    map_batches, row_counts = top_k.map_batches, []
    monkeypatch.setattr(
        top_k,
        "map_batches",
        lambda source, *args: row_counts.append(source.count())
        or map_batches(source, *args),
    )
    assert_rows_equal(search(spark, rows), brute_force_top_k(rows, every=5, k=5))
    assert row_counts[-1] < 0.05 * len(rows)


def test_score_bounds_prune_most_exact_inner_products(monkeypatch):
    matrix = np.floor(256 * generate_skewed_vectors(5000))
    batch = pa.record_batch({"vec_id": np.arange(len(matrix)), "vector": list(matrix)})
    vectors = top_k.Vectors.of(
        batch, np.linalg.svd(matrix, full_matrices=False)[2].T, head=4
    )
    exact_products = top_k._exact_products
    product_counts = []

    def spy_exact_products(*args):
        product_counts.append(len(args[1]))
        return exact_products(*args)

    monkeypatch.setattr(top_k, "_exact_products", spy_exact_products)
    top_k.TopKSearch(vectors[:100], k=5).visit(vectors)
    assert sum(product_counts) < 0.01 * 100 * 5000
