"""End-to-end tests for the named queries and the corpus pipeline."""

import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows_equal, by, load, collect_rows
from tradetrail.catalog import get_named_queries
from tradetrail.definitions import load_sql_definition
from tradetrail.llm import queries
from tradetrail.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from tradetrail.scratch import materialize

QUERIES = get_named_queries("llm") | {"pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for table in (DOCUMENTS, EMBEDDINGS, LABELS):
        filename = f"{table.name}.parquet"
        pq.write_table(
            pq.read_schema(f"{small_dir}/{filename}").empty_table(),
            output_dir / filename,
        )
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_queries_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert collect_rows(QUERIES[name](spark, empty_dir)) == []


@pytest.mark.parametrize("name", ["nearest_vectors", "vector_clusters"])
def test_vector_queries_match_sql_definitions(spark, data_dir, name):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        expected = conn.sql(load_sql_definition(name)).df().to_dict("records")
    assert_rows_equal(QUERIES[name](spark, data_dir), expected)


def test_rule_predictions_match_labels(spark, data_dir):
    predictions = by(
        "doc_id",
        queries.rule_verdicts(spark, data_dir).filter("not base_failed"),
        "kept",
    )
    labels = {row["doc_id"]: row["quality"] for row in load(data_dir, LABELS)}
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, predicted in predictions.items()
        if labels.get(doc_id) is not None
    ]
    assert np.mean(is_correct) > 0.99


def test_each_stage_applies_its_transformation(spark, small_dir):
    # This is a fake token, not a real credential.
    secret = "token = 3f9a7c1e5b8d2046afce"
    lines = [generate_text(seed, 40) for seed in range(10, 30)]
    edited_lines = [
        f"so {line}" if i % 3 == 0 else line for i, line in enumerate(lines)
    ]
    injected_texts = {
        1001: "\n".join(lines),
        1002: " ".join(lines),
        1003: f"{generate_text(2, 200)}\n{lines[0]}.",
        1004: f"{generate_text(3, 200)} {secret}",
        1005: generate_text(4, 200).replace(" ", "### "),
        1006: None,
        1007: "\n".join([*edited_lines, generate_text(5, 60)]),
    }
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.unionByName(
        documents(spark, injected_texts.items()), allowMissingColumns=True
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.dtypes == list(DOCUMENTS.types.items())
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(by("doc_id", docs.filter("doc_id > 1000"), "text"))

    assert stage_outputs[0].keys() == {1001, 1002, 1003, 1004, 1007}
    assert stage_outputs[1].keys() == {1001, 1002, 1003, 1004}
    assert stage_outputs[1][1003] == generate_text(2, 200)
    assert stage_outputs[2].keys() == stage_outputs[3].keys() == {1001, 1003, 1004}
    assert stage_outputs[3][1004].endswith("token = <SECRET>")

    pieces = collect_rows(corpus_pipeline.pack_sequences(spark, docs, small_dir))
    assert {piece["doc_id"] for piece in pieces} == by("doc_id", docs).keys()
    assert all(zlib.crc32(piece["ids"]) == piece["ids_crc32"] for piece in pieces)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_keeps_valid_rows(
    spark, small_dir, name, stage
):
    docs = documents(
        spark,
        with_edge_case_rows(
            [generate_text(1, 50), generate_text(2, 50), generate_text(3, 20_000)]
        ),
    )
    result = docs.transform(partial(stage, spark), small_dir)
    row_counts = Counter(row["doc_id"] for row in collect_rows(result))
    assert row_counts[0] == (1 if name == "near_duplicates" else 2)
    assert row_counts[1] == 2 and row_counts[2] >= 1 and row_counts[None] == 1
