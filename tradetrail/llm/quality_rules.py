"""Quality filtering with fixed base rules and a decision list learned from labelled documents.

Features and rules are evaluated per row with built-in expressions, with no shuffle or Python UDFs.
Only the features of a bounded sample of labelled documents are collected to the driver.
"""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.markup import evaluate_once
from tradetrail.llm.decision_list import Rule, first_match, learn_rules
from tradetrail.llm.tables import wrap_in_struct, select_texts

MAX_EXAMPLES = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Features available to the rules, each defined as a (numerator, denominator) pair of counts.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "stutters_per_word": ("n_stutters", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "punctuation_per_char": ("n_punctuation", "word_chars"),
    "duplicates_per_line": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules to reject low-quality documents (``quality`` 0) that pass the base rules.

    Trains on at most ``max_examples`` labelled documents, sampled by id hash. Null labels are
    ignored, and the lowest label is used when an id has several. Returns no rules unless there are
    both good and bad examples.
    """
    sampled_labels = (
        labels.filter("quality is not null")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.expr("min(quality) = 0 as is_bad"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    rows = (
        _compute_features(
            select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"), FEATURES
        )
        .filter("not base_failed")
        .select(F.xxhash64("row.doc_id").alias("place"), "features", "row.is_bad")
        .orderBy("place", "features")
        .limit(max_examples)
        .collect()
    )
    examples = np.array(
        [tuple(row.features) for row in rows], [(name, float) for name in FEATURES]
    )
    return learn_rules(examples, np.array([row.is_bad for row in rows], bool))


def classify_documents(
    docs: DataFrame, rules: Sequence[Rule], counts: Sequence[str] = REPORTED_COUNTS
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and rejecting ``rule``.

    Words are split on ASCII whitespace. A text fails the base rules if it has fewer than
    ``MIN_WORDS`` words (including null and empty text), or if more than ``MAX_REPEAT_PERCENT`` of
    its words are in repeated n-grams. Rows are processed independently, so null and duplicate ids
    pass through.

    Long texts are never truncated. ``counts`` may name any count that ``FEATURES`` uses.
    """
    classified = _apply_rules(docs.select("doc_id", "text"), rules, counts)
    count_cols = (f"counts.{name}" for name in counts)
    return classified.select("row.doc_id", *count_cols, "base_failed", "kept", "rule")


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to the rows that ``classify_documents`` marks as kept, preserving all columns."""
    return _apply_rules(docs, rules).filter("kept").select("row.*")


def _apply_rules(
    docs: DataFrame, rules: Sequence[Rule], extra_counts: Collection[str] = ()
) -> DataFrame:
    features = {condition.feature for rule in rules for condition in rule.conditions}
    rule = F.when(~F.col("base_failed"), first_match(rules, F.col("features")))
    is_kept = F.expr("not base_failed and rule is null")
    return (
        _compute_features(docs, features, extra_counts)
        .withColumn("rule", rule)
        .withColumn("kept", is_kept)
    )


def _compute_features(
    docs: DataFrame, features: Collection[str], extra_counts: Collection[str] = ()
) -> DataFrame:
    """Return each ``row`` with its ``counts``, the requested ``features`` and ``base_failed``.

    ``counts`` holds the counts required by the features and base rules, plus ``extra_counts``.
    """
    counts = F.col("counts")
    ratios = {name: ratio for name, ratio in FEATURES.items() if name in features}
    feature_cols = (
        (counts[numerator] / F.greatest(counts[denominator], F.lit(1))).alias(name)
        for name, (numerator, denominator) in ratios.items()
    )
    too_short = counts["n_words"] < MIN_WORDS
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    required_counts = {"n_words", "n_repeat_words"}.union(
        extra_counts, *ratios.values()
    )
    return _compute_counts(wrap_in_struct(docs), required_counts).withColumns(
        {"features": F.struct(*feature_cols), "base_failed": too_short | too_repetitive}
    )


def _compute_counts(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Return ``row`` and a ``counts`` struct of the named counts, dropping all other columns."""
    text = "coalesce(row.text, '')"
    newly_covered = f"(at, i) -> least({WINDOW_WORDS}, at - get(repeats, i - 1))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i + 1)))",
        "n_repeat_words": f"aggregate(transform(repeats, {newly_covered}), 0, (a, b) -> a + b)",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        **{
            name: f"regexp_count({text}, r'{pattern}')"
            for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
        },
    }
    fields = (
        F.expr(f"bigint({count_exprs[name]}) as {name}") for name in sorted(names)
    )
    words = F.array_remove(F.split(F.expr(text), r"\s"), "")
    lines = F.filter(F.split(F.expr(text), "\n"), lambda line: line.rlike(r"\S"))
    return (
        _with_repeats(df.select("row", evaluate_once(words).alias("words")))
        .withColumn("lines", lines)
        .select("row", evaluate_once(F.struct(*fields)).alias("counts"))
    )


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of repeated n-grams in ``words``.

    A cheap hash check rules out most texts. For the rest, each n-gram's hash and start position
    are packed into a long, and sorting these makes equal hashes adjacent. Only those candidates
    are then compared as text, so hash collisions do not affect the result.
    """
    ngram = ", ".join(f"words[i + {offset}]" for offset in range(WINDOW_WORDS))
    starts = f"if(size(words) > {WINDOW_WORDS}, sequence(0, size(words) - {WINDOW_WORDS}), array())"
    keys = "sort_array(transform(hashes, (hash, i) -> shiftleft(hash, 32) | i))"
    same_hash = " or ".join(
        f"shiftright(key ^ get(keys, i {sign} 1), 32) = 0" for sign in "-+"
    )
    candidates = f"transform(filter(keys, (key, i) -> {same_hash}), key -> int(key & {2**31 - 1}))"
    to_ngram_struct = f"i -> (concat_ws(' ', {ngram}) as text, i as at)"
    is_repeated = (
        "(w, i) -> w.text in (get(windows, i - 1).text, get(windows, i + 1).text)"
    )
    return (
        df.selectExpr("*", f"transform({starts}, i -> xxhash64({ngram})) as hashes")
        .selectExpr(
            "*",
            f"if(size(array_distinct(hashes)) < size(hashes), {keys}, array()) keys",
        )
        .selectExpr(
            "*", f"sort_array(transform({candidates}, {to_ngram_struct})) as windows"
        )
        .selectExpr("*", f"sort_array(filter(windows, {is_repeated}).at) as repeats")
    )
