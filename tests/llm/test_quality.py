"""Quality filter tests. Low-quality samples are synthetic text that is deliberately corrupted."""

import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Container

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, by, collect_rows
from tradetrail.llm import kneser_ney, quality_rules
from tradetrail.llm.decision_list import Condition, Rule, first_match, learn_rules
from tradetrail.llm.perplexity import classify_by_perplexity

CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(f"{word} {word} {word}" for word in text.split()),
]


def trigrams(text: str | None) -> list[tuple]:
    tokens = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-\x7f]+", (text or "").encode()
    )
    words = ["start", "start", *tokens, "end"]
    return list(zip(words, words[1:], words[2:]))


class ReferenceLanguageModel:
    """Recursive reference implementation of modified Kneser-Ney, using dicts keyed by raw words."""

    def __init__(self, counts: Counter, order: int = 3):
        self.lower = order > 1 and ReferenceLanguageModel(
            Counter(ngram[1:] for ngram in counts), order - 1
        )
        self.followers = defaultdict(Counter)
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        n = Counter(counts.values())
        ratio = n[1] / (n[1] + 2 * n[2])
        self.discounts = [0] + [
            k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        self.n_grams = len(counts)
        self.sums = {
            context: (
                sum(self.discounts[min(count, 3)] for count in word_counts.values()),
                word_counts.total(),
            )
            for context, word_counts in self.followers.items()
        }

    def chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.lower.chance(ngram[1:]) if self.lower else 1 / (self.n_grams + 1)
        )
        word_counts = self.followers[ngram[:-1]]
        if not word_counts:
            return lower_order_prob
        discount_mass, total = self.sums[ngram[:-1]]
        discounted_count = (
            word_counts[ngram[-1]] - self.discounts[min(word_counts[ngram[-1]], 3)]
        )
        return (discounted_count + discount_mass * lower_order_prob) / total


def cross_fit_perplexities(
    docs: DataFrame, trusted_ids: Container[int]
) -> dict[int, float]:
    """Return each document's perplexity under a reference model fit on the other fold's trusted texts."""
    rows = docs.selectExpr("doc_id", "text", "xxhash64(text) & 1").collect()
    perplexities = {}
    for fold in (0, 1):
        train_texts = [
            text
            for doc_id, text, doc_fold in rows
            if doc_fold != fold and doc_id in trusted_ids
        ]
        reference = ReferenceLanguageModel(
            Counter(ngram for text in train_texts for ngram in trigrams(text))
        )
        for doc_id, text, _ in (row for row in rows if row[2] == fold):
            perplexities[doc_id] = np.exp(
                -np.log([*map(reference.chance, trigrams(text))]).mean()
            )
    return perplexities


def test_perplexity_matches_reference_with_split_bigrams(spark):
    train_texts = [
        generate_text(seed, 100, 2000) + ", said they." for seed in range(120)
    ] + EDGE_CASE_TEXTS
    model = kneser_ney.train(documents(spark, enumerate(train_texts)))
    reference = ReferenceLanguageModel(
        Counter(ngram for text in train_texts for ngram in trigrams(text))
    )
    unigrams = by(
        "word", model.words.filter(F.col("word") != kneser_ney.START), "unigram"
    )
    assert sum(unigrams.values()) + model.fixed.unknown[0] == pytest.approx(1)

    rows = with_edge_case_rows(
        [
            train_texts[0],
            *(generate_text(n, 40) for n in range(200, 220)),
            "a b " * 600_000,
        ]
    )
    probs_by_doc = defaultdict(list)
    for doc_id, text in rows:
        ngram_counts = Counter(trigrams(text))
        probs_by_doc[doc_id] += [
            p
            for ngram, n in ngram_counts.items()
            for p in [reference.chance(ngram)] * n
        ]
    scored = by(
        "doc_id", kneser_ney.score(model, documents(spark, rows), 2, uses_per_split=3)
    )
    assert scored.keys() == probs_by_doc.keys()
    for doc_id, probs in probs_by_doc.items():
        assert scored[doc_id]["n_tokens"] == len(probs)
        assert scored[doc_id]["perplexity"] == pytest.approx(
            np.exp(-np.log(probs).mean()), rel=1e-4
        )


def test_large_vocabulary_has_no_word_collisions(spark):
    words = [f"w{n}" for n in range(2**18 + 10_000)]
    vocabulary_texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ]
    train_texts = [
        generate_text(seed, 100, 2000) for seed in range(120)
    ] + vocabulary_texts
    model = kneser_ney.train(documents(spark, enumerate(train_texts)))
    reference = ReferenceLanguageModel(
        Counter(ngram for text in train_texts for ngram in trigrams(text))
    )

    oov_text = " ".join(f"x{n}" for n in range(300))
    texts = [
        oov_text,
        " ".join(words[::-900]),
        generate_text(200, 80),
        *train_texts[::60],
        f"{vocabulary_texts[1]} " * 20,
    ]
    docs = documents(spark, enumerate(texts))
    scored = by(
        "doc_id", kneser_ney.score(model, docs, 2, uses_per_split=3), "perplexity"
    )
    for doc_id, text in enumerate(texts):
        probs = [reference.chance(ngram) for ngram in trigrams(text)]
        assert scored[doc_id] == pytest.approx(np.exp(-np.log(probs).mean()), rel=1e-4)


def test_perplexity_threshold_is_computed_per_language(spark):
    vocabulary_sizes = {"easy": 300, "hard": 3000, None: 1000}
    langs = ["easy", "hard"] * 300 + [None] * 6
    rows = [
        (n, generate_text(n, 120, vocabulary_sizes[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        (1000 + n, CORRUPTIONS[n // 2 % 2](text), lang)
        for n, text, lang in rows[500:540]
    ]
    trusted_ids = spark.range(500).selectExpr(
        "explode(array(id, id, null)) as doc_id", "1 as half"
    )
    classified = collect_rows(
        classify_by_perplexity(documents(spark, rows), trusted_ids, 98)
    )

    for lang in ("easy", "hard"):
        lang_rows = [row for row in classified if row["lang"] == lang]
        trusted_perplexities = sorted(
            row["perplexity"] for row in lang_rows if row["is_trusted"]
        )
        [threshold] = {row["threshold"] for row in lang_rows}
        assert threshold == pytest.approx(
            trusted_perplexities[math.ceil(0.98 * 250) - 1], rel=1e-5
        )
        assert sum(row["kept"] for row in lang_rows if row["is_trusted"]) == math.ceil(
            0.98 * 250
        )
    assert len(classified) == len(rows)
    assert (
        np.mean([row["kept"] for row in classified if 500 <= row["doc_id"] < 1000])
        > 0.9
    )
    assert not any(row["kept"] for row in classified if row["doc_id"] >= 1000)


def test_scoring_is_out_of_sample_and_rare_language_gets_own_threshold(spark):
    rows = [(n, generate_text(n, 120, 3000), "common") for n in range(200)]
    rows += [(n, generate_text(n, 120, 100), "rare") for n in range(200, 212)]
    untrusted_rows = [
        (998, rows[0][1], "unseen"),
        (999, generate_text(999, 120, 1000), "rare"),
    ]
    docs = documents(spark, rows + untrusted_rows)
    classified = by(
        "doc_id", classify_by_perplexity(docs, spark.range(len(rows)).toDF("doc_id"))
    )

    expected = cross_fit_perplexities(docs, range(len(rows)))
    assert {n: row["perplexity"] for n, row in classified.items()} == pytest.approx(
        expected, rel=1e-4
    )
    for n, calibration_ids in {
        0: range(200),
        999: range(200, 212),
        998: range(212),
    }.items():
        quantile = sorted(map(expected.get, calibration_ids))[
            math.ceil(0.99 * len(calibration_ids)) - 1
        ]
        assert classified[n]["threshold"] == pytest.approx(quantile, rel=1e-4)
    assert (
        classified[999]["perplexity"] < classified[0]["threshold"]
        and not classified[999]["kept"]
    )


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    docs = documents(spark, with_edge_case_rows(["some text"]))
    classified = collect_rows(classify_by_perplexity(docs, docs.limit(0)))
    assert [(row["kept"], row["threshold"]) for row in classified] == [
        (True, None)
    ] * docs.count()
    assert classified[0]["perplexity"] == pytest.approx(1, rel=1e-4)


def base_statistics(doc_id: int, text: str | None) -> dict:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_statistics_match_brute_force_without_python_udf_or_shuffle(spark):
    rng = random.Random(3)
    filler = [f"w{n}" for n in range(40)]
    fragments = ["a ", "b ", "a ", "A\n", "#😀 ", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [" ".join([*"abcde", *filler[:n], *"abcde"]) for n in (39, 40)]
    texts += [" ".join(filler[:n]) for n in (9, 10)] + [
        "a " * 5,
        "a " * 6,
        generate_text(1, 200_000, 50),
    ]
    rows = with_edge_case_rows(texts)
    expected = [base_statistics(*row) for row in rows]
    classified = quality_rules.classify_documents(documents(spark, rows), [])
    assert_rows_equal(classified.select(*expected[0]), expected)
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)


def test_filter_computes_only_required_counts_once(spark):
    rules = [Rule((Condition("digits_per_char", True, 0.5),))]
    numeric_text = " ".join(map(str, range(20)))
    docs = documents(spark, enumerate([generate_text(1, 20), numeric_text]))
    filtered = quality_rules.keep_good_documents(docs, rules)
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"{name}(") for name in ("xxhash64", "split", "sort_array")] == [
        1,
        1,
        3,
    ]
    assert "{Nd}" in plan and "{Lu}" not in plan
    assert by("doc_id", filtered, "text") == {0: generate_text(1, 20)}
    classified = quality_rules.classify_documents(docs, [], counts=["n_digits"])
    assert by("doc_id", classified, "n_digits") == {0: 0, 1: 30}


def test_learn_rules_finds_conjunctions_despite_noisy_labels():
    rng = np.random.default_rng(5)
    examples = np.rec.fromarrays(rng.random((4, 6000)), names="a,b,c,d")
    true_labels = ((examples.a > 0.6) & (examples.b <= 0.3)) | (examples.c > 0.9)
    rules = learn_rules(examples[:3000], true_labels[:3000] ^ (rng.random(3000) < 0.02))
    assert {frozenset(c.feature for c in rule.conditions) for rule in rules[:2]} == {
        frozenset("ab"),
        frozenset("c"),
    }
    predictions = np.any([rule.test(examples[3000:]) for rule in rules], axis=0)
    assert (predictions == true_labels[3000:]).mean() > 0.99


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_features(labels):
    assert (
        learn_rules(np.zeros(len(labels), [("a", float)]), np.array(labels, bool)) == []
    )


def test_first_match_returns_first_matching_rule_name(spark):
    rules = [Rule((Condition("id", True, 1.5),)), Rule((Condition("id", True, 0.5),))]
    matches = spark.range(3).select(
        "id", first_match(rules, F.struct("id")).alias("rule")
    )
    assert by("id", matches, "rule") == {0: None, 1: "id > 0.5", 2: "id > 1.5"}


def test_learned_rules_classify_unlabeled_documents(spark):
    texts = [
        CORRUPTIONS[n % 3](generate_text(n, 80)) if n % 4 == 0 else generate_text(n, 80)
        for n in range(400)
    ]
    docs = documents(spark, [*enumerate(texts), (400, None), (None, texts[1])])
    labels = spark.range(-50, 200).selectExpr(
        "id as doc_id", "explode(array(sign(id % 4), null, 1)) as quality", "0 as text"
    )
    rules = quality_rules.learn_quality_rules(docs, labels, max_examples=150)
    expected = [
        row for row in collect_rows(docs) if row["doc_id"] is None or row["doc_id"] % 4
    ]
    assert_rows_equal(quality_rules.keep_good_documents(docs, rules), expected)
