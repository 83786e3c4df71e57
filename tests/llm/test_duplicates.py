import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows_equal, by, collect_rows
from tradetrail.llm import exchange, jaccard
from tradetrail.llm.arrays import to_byte_array, hash_words, mix64, stable_argsort
from tradetrail.llm.count_tree import CountTree
from tradetrail.llm.tasks import map_batches


def test_word_hashes_are_consistent_and_collision_free():
    words = [
        "".join(letters) for n in range(1, 18) for letters in product("a\0", repeat=n)
    ]
    words += ["abcdefgh12345678", "12345678abcdefgh"]
    texts = pa.array([" ".join(words), *words])
    is_word_byte = np.uint8(np.arange(256) != ord(" "))
    joined_hashes, separate_hashes = np.split(
        hash_words(*to_byte_array(texts), is_word_byte)[0], 2
    )
    assert (joined_hashes == separate_hashes).all() and len(
        np.unique(joined_hashes)
    ) == len(words)


@pytest.mark.parametrize("kind", [np.int64, np.uint64, np.uint32])
def test_stable_argsort_matches_numpy(kind):
    rng, (low, high) = np.random.default_rng(6), (
        np.iinfo(kind).min,
        np.iinfo(kind).max,
    )
    key_ranges = [(low, high), (0, 9), (high - 9, high), (low, low + 9)]
    samples = [
        rng.integers(*key_range, 500, kind, endpoint=True) for key_range in key_ranges
    ]
    for keys in (*samples, np.concatenate(samples), samples[0][:0]):
        assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_components(rows: list[tuple]) -> list[dict]:
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b)):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labeled_ids, reverse=True))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "component_id": min_id_by_label.get(label),
        }
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def generate_near_duplicates() -> list[str]:
    """Generate star- and chain-shaped clusters of edited texts that share a common passage.

    Pairwise similarities fall both above and below the Jaccard threshold.
    """
    rng, texts = random.Random(7), []
    for seed, size in enumerate([2, 3, 5, 10, 40, 90]):
        cluster = [f"{generate_text(seed, 60)} {generate_text(99, 30)}".split()]
        while len(cluster) < size:
            words = rng.choice(cluster[-3:] if seed % 2 else cluster).copy()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
            cluster.append(words[rng.randrange(3) :])
        texts += map(" ".join, cluster)
    numbered_words = [f"n{i}" for i in range(200)]
    texts += [" ".join(numbered_words[:size]) for size in (66, 84, 104)]
    texts += ["Two Words", "two\twords ", "two words more", "É", "é"]
    texts += ["la " * n for n in (9, 5, 4)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("shingles_per_tile", [700, 2**19])
def test_near_duplicate_classes_match_brute_force(spark, shingles_per_tile):
    long_text = generate_text(5, 30_000)
    rows = with_edge_case_rows(
        [*generate_near_duplicates(), long_text, f"{long_text} and more", "", None]
    )
    expected = brute_force_components(rows)
    assert 30 < len({row["component_id"] for row in expected}) < 120
    docs = documents(spark, rows)
    assert_rows_equal(
        jaccard.near_duplicate_classes(docs, shingles_per_tile=shingles_per_tile),
        expected,
    )


def test_similar_pairs_match_brute_force(spark):
    rows = with_edge_case_rows(generate_near_duplicates())
    doc_shingles = [(doc_id, frozenset(shingles(text))) for doc_id, text in rows]
    representatives = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(doc_shingles)
        if shingle_set
    }
    expected_pairs = [
        dict(
            zip(
                ("left_id", "right_id"),
                sorted((representatives[a], representatives[b])),
            )
        )
        | {"n_shared": len(a & b), "n_union": len(a | b)}
        for a, b in combinations(representatives, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    membership, pairs = jaccard.find_similar_pairs(
        documents(spark, rows), shingles_per_tile=2000
    )
    assert_rows_equal(pairs, expected_pairs)
    assert_rows_equal(
        membership,
        [
            {"doc_id": k, "representative": representatives.get(shingle_set, k)}
            for k, shingle_set in doc_shingles
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text),
        (5, f"{text} end"),
        (3, text),
        (3, text),
        (5, other_text),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    assert_rows_equal(jaccard.drop_near_duplicates(docs), collect_rows(docs)[3:])


def test_count_tree_prunes_candidate_pairs(monkeypatch):
    texts = [generate_text(seed, 150) for seed in range(300)]
    texts += [f"{texts[0]} copy{i}" for i in range(300)]
    tree = CountTree(*jaccard.shingle_sets(pa.array(texts), 5), percent=80)
    verified_pairs = []
    original_linked = tree._linked
    monkeypatch.setattr(
        tree,
        "_linked",
        lambda *pair: verified_pairs.append(pair) or original_linked(*pair),
    )
    assert tree.components(np.ones(600, bool)).tolist() == [*range(300), *[0] * 300]
    assert len(verified_pairs) == 300


def test_skewed_block_is_split_into_tiles(spark):
    members = spark.range(3000).selectExpr(
        "if(id < 1000, 0, id) block", "id node", "1 n_shingles"
    )
    tiled = jaccard._with_tiles(members, jaccard.SHINGLES_PER_TILE).filter(
        "n_tiles > 1"
    )
    assert_rows_equal(
        tiled.select("block", "n_tiles").distinct(), [{"block": 0, "n_tiles": 3}]
    )


def test_key_counts_are_exact_with_hot_key(spark):
    def generate_keys(batches):
        for batch in batches:
            owners = batch["id"].to_numpy()
            keys = np.stack([owners * 0 + 1000, owners // 2 + 2000, owners], axis=1)
            yield mix64(keys.ravel().view(np.uint64)), np.repeat(owners, 3)

    expected = [
        {"owner": owner, "n_keys": 3, "n_private": 1} for owner in range(-100, 100)
    ]
    assert_rows_equal(
        exchange.count_keys(spark.range(-100, 100), generate_keys, 600), expected
    )


def test_multi_hop_exchange_routes_records_to_correct_shard(spark):
    totals_exchange = exchange.Exchange(
        exchange.KEY_TOTAL_DTYPE, n_shards=50, fan_out=4
    )

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from totals_exchange.pack(ids % 300 - 150, ids)

    blocks = map_batches(spark.range(3000), pack_batches, exchange.BLOCK_SCHEMA)
    assert blocks.select("shard").distinct().count() == 4
    expected = {key - 150: sum(range(key, 3000, 300)) for key in range(300)}
    assert by("key", exchange.add_up(blocks, totals_exchange), "total") == expected
