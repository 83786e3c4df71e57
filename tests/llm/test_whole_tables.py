"""Check every column of the named queries on full tables against brute force or another library."""

import os
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import DataFrame

from tests.llm.test_duplicates import brute_force_components
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_quality import base_statistics, cross_fit_perplexities
from tests.llm.test_tokens import (
    BYTES,
    PATTERN,
    RANKS,
    WORDS,
    encode_token_ids,
    build_reference_tokenizer,
    pack_token_ids,
)
from tests.support import assert_rows_equal, by, load, collect_rows
from tradetrail.llm import bpe, queries
from tradetrail.llm.tables import DOCUMENTS, LABELS
from tradetrail.sources.tables import read_table

TYPES = {int: "bigint", str: "string", bool: "boolean"}


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    """Return the path of the dataset with nulls if available, as it covers all other cases too."""
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01"))


@pytest.fixture(scope="module")
def texts(folder) -> list[tuple]:
    return sorted((row["doc_id"], row["text"]) for row in load(folder, DOCUMENTS))


def check_schema_and_collect(
    result_df: DataFrame, expected: list[dict], **column_types: str
) -> list[dict]:
    """Check the leading columns' schema and the expected values, then return all rows."""
    expected_schema = {
        name: TYPES[type(value)] for name, value in expected[0].items()
    } | column_types
    assert result_df.dtypes[: len(expected_schema)] == list(expected_schema.items())
    rows = collect_rows(result_df)
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    return rows


def test_bpe_round_trip_matches_tiktoken(spark, folder, texts):
    ranks = bpe.parse_ranks(Path(os.environ["TOKENIZER_DIR"], RANKS).read_bytes())
    tokenizer = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := tokenizer.encode_ordinary(text or "")),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256((text or "").encode()).hexdigest(),
        }
        for doc_id, text in texts
    ]
    check_schema_and_collect(queries.bpe_round_trip(spark, folder), expected)


def test_packed_sequences_match_reference_and_are_densely_packed(spark, folder, texts):
    tokenizer = build_reference_tokenizer(WORDS)
    expected = []
    for doc_id, text in texts:
        ids = encode_token_ids(tokenizer, text) + [0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            chunk_metadata = {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": len(chunk),
            }
            expected.append(
                chunk_metadata | {"ids_crc32": zlib.crc32(pack_token_ids(chunk))}
            )
    result_df = queries.packed_sequences(spark, folder)
    rows = check_schema_and_collect(
        result_df, expected, piece="int", sequence_id="bigint", offset="bigint"
    )

    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert (
        max(seq_lengths.values()) <= 2048
        and len(seq_lengths) <= sum(seq_lengths.values()) / 2048 + 2
    )


def test_token_file_index_matches_reference(spark, folder, texts):
    tokenizer = build_reference_tokenizer(BYTES)
    encoded = [encode_token_ids(tokenizer, text) + [2] for _, text in texts]
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(pack_token_ids(ids)),
        }
        for (doc_id, _), ids, start in zip(
            texts, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    check_schema_and_collect(queries.token_file_index(spark, folder), expected)


def test_line_deduplication_matches_brute_force(spark, folder, texts):
    check_schema_and_collect(
        queries.deduplicated_lines(spark, folder), brute_force_line_dedup(texts)
    )


def test_near_duplicates_match_brute_force(spark, folder, texts):
    check_schema_and_collect(
        queries.near_duplicates(spark, folder), brute_force_components(texts)
    )


def test_perplexity_filter_matches_reference(spark, folder):
    docs_df = read_table(spark, folder, DOCUMENTS)
    trusted_ids = {
        r["doc_id"]
        for r in load(folder, LABELS)
        if (r["quality"], r["toxic"]) == (1, 0)
    }
    expected = cross_fit_perplexities(docs_df, trusted_ids)
    languages = by("doc_id", docs_df, "lang")
    actual = by("doc_id", queries.perplexity_verdicts(spark, folder))
    assert actual.keys() == expected.keys()
    for doc_id, row in actual.items():
        reference_ids = [
            other_id
            for other_id in trusted_ids
            if languages[other_id] == languages[doc_id]
        ] or trusted_ids
        threshold = np.quantile(
            [*map(expected.get, reference_ids)], 0.99, method="inverted_cdf"
        )
        assert row["perplexity"] == pytest.approx(expected[doc_id], rel=1e-4)
        assert row["threshold"] == pytest.approx(threshold, rel=1e-4)
        assert (row["is_trusted"], row["kept"]) == (
            doc_id in trusted_ids,
            expected[doc_id] <= threshold,
        )


def test_quality_rules_match_reference(spark, folder, texts):
    expected = [base_statistics(*row) for row in texts]
    rows = check_schema_and_collect(
        queries.rule_verdicts(spark, folder), expected, kept="boolean"
    )
    assert {(row["base_failed"], row["kept"]) for row in rows} == {
        (True, False),
        (False, False),
        (False, True),
    }
