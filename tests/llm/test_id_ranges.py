import numpy as np
import pytest

from tradetrail.llm.id_ranges import compute_id_ranges
from tradetrail.llm.tables import identity, select_texts


@pytest.mark.parametrize(
    "doc_id",
    [
        "id * id - 50",
        "xxhash64(id)",
        "if(id % 3 = 0, 77, id)",
        "if(id % 3 = 0, null, id)",
        "null",
    ],
)
def test_id_ranges_are_ordered_and_balanced(spark, doc_id):
    docs = spark.range(6000).selectExpr(f"{doc_id} as doc_id", "string(id) as text")
    texts = select_texts(docs, identity())
    ranges = compute_id_ranges(texts, 12)
    range_indices = ranges.numbers(
        texts.orderBy("identity").toArrow()["identity"].combine_chunks()
    )
    assert (np.diff(range_indices) >= 0).all() and range_indices[-1] < len(ranges) <= 13
    assert np.bincount(range_indices).max() < 2 * 6000 / 12


def test_compute_id_ranges_does_not_read_text_column(spark):
    docs = spark.range(100).selectExpr(
        "id as doc_id", "string(raise_error(string(id))) as text"
    )
    assert compute_id_ranges(select_texts(docs, identity()), 4).cuts.tolist() == [
        24,
        49,
        74,
    ]
