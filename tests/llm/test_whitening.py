import numpy as np
import pytest

from tests.llm.embeddings import (
    INVALID_VECTORS,
    embeddings,
    quantize_rows,
    with_conflicting_columns,
)
from tests.support import by, load, collect_rows
from tradetrail.llm import queries, whitening
from tradetrail.llm.tables import EMBEDDINGS
from tradetrail.llm.vectors import quantize
from tradetrail.session import settings

ANISOTROPIC_VECTORS = (
    np.random.default_rng(13).normal(size=(200, 5)) * [5, 3, 2, 1, 0.5]
).tolist()


def brute_force_whitening(
    fit_vectors: list[list[int]], vectors: list[list[int]], size: int
) -> tuple:
    """Compute whitened vectors, explained variance ratios and deviations using a centred SVD."""
    n = len(fit_vectors)
    sums = [sum(column) for column in zip(*fit_vectors)]

    def center_and_scale(rows: list[list[int]]) -> list[list[int]]:
        return [[n * x - total for x, total in zip(row, sums)] for row in rows]

    _, singular_values, components = np.linalg.svd(
        np.array(center_and_scale(fit_vectors), float) / n, full_matrices=False
    )
    whitened = (
        np.array(center_and_scale(vectors), float)
        / n
        @ components[:size].T
        / singular_values[:size]
        * n**0.5
    )
    deviations = [sum(x * x for x in row) for row in center_and_scale(vectors)]
    return (
        whitened,
        (singular_values**2 / (singular_values**2).sum())[:size],
        deviations,
    )


def assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-8)


def whiten(
    spark, rows: list[tuple], size: int, offset: int = 0, **options
) -> whitening.WhiteningResult:
    vectors_df = with_conflicting_columns(quantize(embeddings(spark, rows), 64, offset))
    return whitening.whiten(vectors_df, size, padding=offset, **options)


@pytest.mark.parametrize("count_copies", [True, False])
def test_edge_case_rows_with_large_offset_match_brute_force(spark, count_copies):
    offset = 10**15
    duplicates = [[9.0, 9.0, 0.0, 0.0, 0.0]] * 100
    rows = [
        *enumerate([*ANISOTROPIC_VECTORS, *duplicates, *INVALID_VECTORS, [], [1.0]]),
        (0, ANISOTROPIC_VECTORS[0]),
        (None, ANISOTROPIC_VECTORS[1]),
    ]
    result = whiten(spark, rows, 3, offset, count_copies=count_copies)

    valid_rows = sorted(
        quantize_rows(rows, 64, offset),
        key=lambda row: -1 if row[0] is None else row[0],
    )
    vectors = [tuple(vector + [offset] * (5 - len(vector))) for _, vector in valid_rows]
    fit_vectors = vectors if count_copies else list(set(vectors))
    whitened, explained, deviations = brute_force_whitening(fit_vectors, vectors, 3)
    actual = result.rows.orderBy("vec_id").toArrow().to_pydict()
    assert (actual["vec_id"], actual["deviation"]) == (
        [vec_id for vec_id, _ in valid_rows],
        deviations,
    )
    assert actual["n_copies"] == list(map(vectors.count, vectors))
    assert_close_up_to_sign(np.array(actual["whitened"]), whitened)
    np.testing.assert_allclose(result.whitener.explained, explained)
    assert result.identity_error < 1e-12


def test_whitened_vectors_query_matches_brute_force(spark, data_dir):
    rows = sorted(
        (row["vec_id"], row["embedding"]) for row in load(data_dir, EMBEDDINGS)
    )
    vec_ids, vectors = zip(*quantize_rows(rows, 64, 1_000_000))
    whitened, explained, deviations = brute_force_whitening(vectors, vectors, 32)

    result_df = queries.whitened_vectors(spark, data_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,"
        "whitened:double,explained:double,identity_error:double>"
    )
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(len(vec_ids), 32)
        for name in table.column_names
    }
    assert (actual["vec_id"].T == vec_ids).all() and (
        actual["deviation"].T == deviations
    ).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(vec_ids)
    ).all()
    assert_close_up_to_sign(actual["whitened"], whitened)
    assert np.allclose(actual["explained"], explained, rtol=1e-10, atol=0)
    [error] = np.unique(actual["identity_error"])
    assert 0 < error < 1e-12


def test_zero_variance_components_are_zeroed_and_reflected_in_identity_error(spark):
    result = whiten(spark, [(1, [0.0, 3.0, 7.0]), (2, [4.0, 0.0, 7.0])], size=32)
    assert by("vec_id", result.rows, "whitened") == {
        1: pytest.approx([-1, 0, 0]),
        2: pytest.approx([1, 0, 0]),
    }
    assert result.whitener.explained == pytest.approx([1, 0, 0])
    assert result.identity_error == 1


def test_deviation_is_exact_within_long_range_and_null_on_overflow(spark):
    max_safe_value = 3_037_000_499 // 3
    rows = [
        (1, [-max_safe_value / 64]),
        (2, [-1 / 64]),
        (3, [(max_safe_value + 1) / 64]),
    ]
    deviations = by("vec_id", whiten(spark, rows, size=1).rows, "deviation")
    assert deviations == {1: (3 * max_safe_value) ** 2, 2: 9, 3: None}


def test_duplicate_vectors_do_not_skew_join(spark):
    whitened_df = whiten(
        spark,
        list(enumerate(ANISOTROPIC_VECTORS[:5] + ANISOTROPIC_VECTORS[5:6] * 995)),
        size=2,
    ).rows
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        partition_ids = [
            row["task"]
            for row in collect_rows(
                whitened_df.selectExpr("spark_partition_id() as task")
            )
        ]
    assert len(partition_ids) == 1000 and np.bincount(partition_ids).max() < 300


def test_rejects_dimension_too_large_for_covariance_matrix(spark):
    with pytest.raises(ValueError, match="50000 components"):
        whiten(spark, [(1, [1.0]), (2, [0.5] * 50_000)], size=2)
