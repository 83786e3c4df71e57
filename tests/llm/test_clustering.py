from hashlib import sha256

import numpy as np
import pytest

from tests.llm.embeddings import (
    INVALID_VECTORS,
    embeddings,
    quantize_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, load
from tradetrail.filesystem import Folder
from tradetrail.llm import clustering, queries
from tradetrail.llm.tables import EMBEDDINGS
from tradetrail.llm.vectors import quantize
from tradetrail.scratch import get_scratch_dir


def brute_force_kmeans(
    rows: list[tuple], width: int, k: int, n_rounds: int
) -> tuple[list, list[dict]]:
    """Return centroids and assignments, recomputing every distance with exact Python integers."""
    valid_rows = [
        (key, vector) for key, vector in quantize_rows(rows, 64) if len(vector) == width
    ]
    init_order = sorted(
        (key is None, sha256(f"1:{key}".encode()).hexdigest(), v)
        for key, v in valid_rows
    )
    centroids = [vector for _, _, vector in init_order[:k]]

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        distances = (
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        )
        return min((distance, cluster) for cluster, distance in enumerate(distances))

    for _ in range(n_rounds):
        labels = [find_nearest(vector)[1] for _, vector in valid_rows]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    fields = ("vec_id", "distance", "cluster")
    return centroids, [
        dict(zip(fields, (key, *find_nearest(vector)))) for key, vector in valid_rows
    ]


RNG = np.random.default_rng(11)
BLOBS = RNG.normal(size=(400, 3)) + RNG.integers(-4, 4, (400, 1))
CASES = {
    "blobs": list(enumerate(BLOBS.tolist())),
    "ties and copies": list(
        enumerate(RNG.integers(-1, 1, (60, 3)).tolist() + [[0, 0, 0]] * 90)
    ),
    "odd": [
        *enumerate(
            [
                *INVALID_VECTORS,
                [],
                [1.0],
                [0.5] * 4,
                [1e7, -1e7, 1e7],
                [-1e7, 1e7, -0.001],
            ]
        ),
        *[(None, [3.0, 2.0, 1.0]), (8, [0.0, 0.0, 1.0]), (9, [-0.3, 0.0, 0.0])] * 2,
    ],
    "fewer than k": [(1, [1.0, 2.0, 3.0]), (2, [0.0, 0.0, 0.0])],
    "none": list(enumerate(INVALID_VECTORS)),
}


@pytest.mark.parametrize("case", CASES)
def test_kmeans_matches_brute_force(spark, case):
    vectors = with_conflicting_columns(quantize(embeddings(spark, CASES[case]), 64))
    result = clustering.k_means(vectors, width=3, k=6, n_rounds=4)
    centroids, assignments = brute_force_kmeans(CASES[case], width=3, k=6, n_rounds=4)
    assert result.centroids.tolist() == centroids
    assert_rows_equal(result.assignments, assignments)


def test_query_matches_brute_force_and_cleans_up_intermediate_tables(spark, data_dir):
    rows = [(row["vec_id"], row["embedding"]) for row in load(data_dir, EMBEDDINGS)]
    centroids, expected = brute_force_kmeans(rows, width=64, k=16, n_rounds=3)
    for row in expected:
        centroid_csv = ",".join(map(str, centroids[row["cluster"]]))
        members = (other for other in expected if other["cluster"] == row["cluster"])
        row["cluster_inertia"] = sum(member["distance"] for member in members)
        row["inertia"] = sum(r["distance"] for r in expected)
        row["centroid_sha256"] = sha256(centroid_csv.encode()).hexdigest()

    scratch_dir = Folder(spark, get_scratch_dir(spark))
    n_tables = scratch_dir.count("temporary-*/rows")
    result = queries.vector_clusters(spark, data_dir)
    assert scratch_dir.count("temporary-*/rows") == n_tables + 1
    assert [
        dtype for _, dtype in result.dtypes
    ] == "bigint int bigint bigint bigint string".split()
    assert_rows_equal(result, expected)


def test_update_products_skips_unchanged_dimensions():
    points = np.array([[2, np.nan, 3], [-1, np.nan, 5]])
    deltas = np.array([[1, 0, -2], [0, 0, 0]])
    products = np.ones((2, 2))
    clustering.update_products(products, points, deltas)
    assert products.tolist() == [[-3, 1], [-10, 1]]


@pytest.mark.parametrize(
    "size, message", [(1e8, "too long"), (1e30, "Too large to quantize")]
)
def test_raises_on_values_too_large_for_exact_arithmetic(spark, size, message):
    vectors = quantize(embeddings(spark, [(1, [1.0]), (2, [size])]), 64)
    with pytest.raises(Exception, match=message):
        clustering.k_means(vectors, width=1, k=1, n_rounds=1)
