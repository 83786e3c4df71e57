import random
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows_equal, by
from tradetrail.llm import edit_distance, edit_join, line_dedup, segment_index
from tradetrail.llm.arrays import lengths_to_bounds


def levenshtein(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def apply_random_edits(
    words: list, n_edits: int, rng: random.Random, vocabulary: Sequence = (1, 2, 3)
) -> list:
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        inserted = rng.choices(vocabulary, k=rng.randrange(2))
        words = (
            words[:position]
            + inserted
            + words[position + rng.randrange(not inserted, 2) :]
        )
    return words


def to_ragged_array(*lines: list[int]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(lines, []), edit_distance.WORD_DTYPE), lengths_to_bounds(
        list(map(len, lines))
    )


def brute_force_line_dedup(rows: list[tuple], per_edit: int = 10) -> list[dict]:
    """Deduplicate each line against all earlier lines that pass the length and word overlap filters."""
    seen = set()
    lines_by_length = defaultdict(list)
    results = {}

    def is_near_duplicate(words: list[bytes]) -> bool:
        max_edits = len(words) // per_edit
        word_set = set(words)
        return any(
            len(word_set - candidate_set) <= max_edits
            and levenshtein(words, candidate) <= max_edits
            for length in range(len(words) - max_edits, len(words) + max_edits + 1)
            for candidate, candidate_set in lines_by_length[length]
        )

    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, retained_lines, counts = (
            [] if text is None else text.split("\n"),
            [],
            Counter(),
        )
        for line in lines:
            words = line.encode().split()
            if line in seen:
                counts["n_exact"] += 1
            elif is_near_duplicate(words):
                counts["n_near"] += 1
            else:
                retained_lines.append(line)
            if words and line not in seen:
                seen.add(line)
                lines_by_length[len(words)].append((words, set(words)))
        result = {
            "doc_id": doc_id,
            "text": text and "\n".join(retained_lines),
            "n_lines": len(lines),
        }
        results[doc_id, text] = result | {
            name: counts[name] for name in ("n_exact", "n_near")
        }
    return [results[row] for row in rows]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=14),
    st.integers(0, 6),
    st.integers(0, 4),
    st.randoms(),
)
def test_banded_edit_distance_matches_full_levenshtein(a, n_edits, max_edits, rng):
    b = apply_random_edits(a, n_edits, rng)
    assert edit_distance.within_distance(a, b, max_edits) == (
        levenshtein(a, b) <= max_edits
    )


@pytest.mark.parametrize("n_edits", [5, 60, 150])
def test_banded_edit_distance_is_exact_for_wide_bands(n_edits):
    rng = random.Random(n_edits)
    a = rng.choices(range(20), k=500)
    b = apply_random_edits(a, n_edits, rng)
    limits = [levenshtein(a, b) + delta for delta in (-1, 0, 200)]
    assert [edit_distance.within_distance(a, b, limit) for limit in limits] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("per_edit", [2, 3, 10])
def test_candidate_filters_have_no_false_negatives(per_edit):
    rng = random.Random(per_edit)
    for length in [*range(1, 200), *rng.choices(range(1, 50), k=600)]:
        line = [rng.getrandbits(32) for _ in range(length)]
        max_edits = length // per_edit
        _, line_keys, is_segment = edit_distance.segment_keys(
            *to_ragged_array(line), per_edit
        )
        assert is_segment.sum() == max_edits + 1
        for variant in (
            apply_random_edits(line, max_edits, rng),
            line[max_edits:],
            [1] * max_edits + line,
        ):
            rows, candidate_keys, _ = edit_distance.segment_keys(
                *to_ragged_array([7, 8], variant), per_edit
            )
            assert set(line_keys[is_segment]) & set(candidate_keys[rows == 1])
            bags = edit_distance.WordBags(*to_ragged_array([7, 8], variant))
            assert 1 in bags.close_lines(to_ragged_array(line)[0], max_edits, n_lines=2)


def test_batched_matching_finds_all_segment_matches_and_buffers_one_hot_key_entry():
    rng = np.random.default_rng(4)
    keys = rng.permutation(np.append(rng.integers(1, 30_000, 20_000), [0] * 10_000))
    tagged_ids = 2 * np.arange(len(keys)) + ((rng.random(len(keys)) < 0.1) & (keys > 0))
    matched, pending = [], np.empty((2, 0), np.int64)
    for batch in np.array_split(np.array([keys, tagged_ids]), 7, axis=1):
        (_, batch_matches), pending = segment_index._split_matched_and_pending(
            *map(np.append, pending, batch)
        )
        matched += batch_matches.tolist()
    has_segment_match = np.isin(keys, keys[tagged_ids % 2 == 1]) & (
        np.bincount(keys)[keys] > 1
    )
    assert sorted(matched) == tagged_ids[has_segment_match | (keys == 0)].tolist()
    assert (pending[0] == 0).sum() == 1


@pytest.mark.parametrize("per_edit, words_per_tile", [(10, 2**15), (4, 30)])
def test_line_dedup_matches_brute_force(spark, per_edit, words_per_tile):
    rng = random.Random(2)
    vocabulary = [f"é{number}" for number in range(300)]
    line_pool = [
        [],
        ["}"],
        ["x"] * 20,
        *(generate_text(n, n).split() for n in (3, 9, 10, 19, 20, 41, 90)),
    ]

    def random_line() -> str:
        if rng.random() < 0.3:
            return f"{generate_text(7, 18)} {' '.join(rng.choices(vocabulary, k=rng.randrange(2, 9)))}"
        line_pool.append(
            apply_random_edits(rng.choice(line_pool), rng.randrange(5), rng, vocabulary)
        )
        return rng.choice([" ", " ", "\t "]).join(line_pool[-1])

    texts = [
        "\n".join(
            [
                random_line(),
                generate_text(100 + n, 8),
                random_line(),
                random_line(),
                random_line(),
            ]
        )
        for n in range(120)
    ]
    rows = with_edge_case_rows(texts)
    expected = brute_force_line_dedup(rows, per_edit)
    assert 50 < sum(row["n_near"] for row in expected) < 350
    docs = documents(spark, rows)
    assert_rows_equal(
        line_dedup.deduplicate_lines(docs, per_edit, words_per_tile), expected
    )


def test_near_duplicate_and_templated_lines_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    near_duplicates = [f"{generate_text(1, 30)} {n}" for n in range(3000)]
    templated_lines = [
        f"{generate_text(2, 20)} a{n} b{n} c{n} d{n}" for n in range(3000)
    ]
    map_groups, row_counts = edit_join.map_groups, []
    monkeypatch.setattr(
        edit_join,
        "map_groups",
        lambda cells, *args: row_counts.append(cells.count())
        or map_groups(cells, *args),
    )
    docs = documents(
        spark,
        enumerate(
            [*near_duplicates, *templated_lines, f"{templated_lines[1234]} more"]
        ),
    )
    flagged_docs = line_dedup.deduplicate_lines(docs, words_per_tile=240).filter(
        "n_near = 1"
    )
    assert set(by("doc_id", flagged_docs)) == {*range(1, 3000), 6000}
    assert row_counts[0] < 7 * len(templated_lines)


def test_deduplicates_long_lines_and_drops_mostly_duplicate_documents(spark):
    words = generate_text(1, 30_000).split()
    long_line = " ".join(words)
    similar_line = " ".join(["!", *words[:20_000], *words[22_000:], "!"])
    dissimilar_line = " ".join([*words[:20_000], *"?" * 3_400, *words[20_000:]])
    unique_line = generate_text(2, 10_000)
    texts = [
        long_line,
        f"{similar_line}\nown",
        dissimilar_line,
        f"\n{long_line}\n",
        None,
        " ",
        f"{similar_line} !\n{unique_line}",
    ]
    docs = documents(spark, enumerate(texts))
    deduplicated = line_dedup.drop_duplicate_lines(docs)
    assert deduplicated.columns == docs.columns
    assert by("doc_id", deduplicated, "text") == {
        0: long_line,
        2: dissimilar_line,
        4: None,
        5: " ",
        6: unique_line,
    }


def test_text_is_split_once_regardless_of_retained_line_count(spark):
    unique_text = "\n".join(map(str, range(100_000)))
    deduplicated = line_dedup.drop_duplicate_lines(
        documents(spark, enumerate(["seen", f"seen\n{unique_text}"]))
    )
    assert (
        deduplicated._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 1
    )
    assert by("doc_id", deduplicated, "text") == {0: "seen", 1: unique_text}
