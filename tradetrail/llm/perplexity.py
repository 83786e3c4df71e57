"""Perplexity-based quality classifier using a language model trained on trusted documents."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.llm import kneser_ney
from tradetrail.llm.tables import select_texts
from tradetrail.operators.joins import join_group_aggregates, flag_members, prefilter
from tradetrail.operators.quantiles import percentile_to_rank, values_at_ranks
from tradetrail.scratch import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metrics,
    staged,
)

PERCENTILE = 99

_UNITS_PER_NAT = 10**6
_LOG_PERPLEXITY_EXPR = f"ceil(ln(perplexity) * {_UNITS_PER_NAT}) as level"


def classify_by_perplexity(
    docs: DataFrame, trusted: DataFrame, percentile: int = PERCENTILE
) -> DataFrame:
    """Return ``(doc_id, lang, is_trusted, n_tokens, perplexity, threshold, kept)`` for every row.

    ``trusted`` lists the ``doc_id`` of known good documents. Perplexity is biased low on training
    data, so the corpus is split into two folds by text hash, and each fold is scored by a model
    trained on the other fold's trusted documents. No text is counted twice or scored by a model
    trained on it. Each language's threshold is the exact ``percentile`` of its trusted documents'
    perplexities, falling back to the percentile across all languages if it has none. The threshold
    is inclusive.

    Texts are never truncated for training or scoring. Null text is treated as empty, and a null
    language forms its own group. Rows that share an id within a fold are scored together, and a
    null id is never trusted. If either fold has no trusted text, the threshold is null and every
    row is kept.
    """
    trusted_ids = materialize(
        trusted.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    )
    texts = select_texts(docs, F.col("lang")).withColumn(
        "half", F.expr("int(xxhash64(text) & 1)")
    )
    fold_0, fold_1 = (
        materialize_and_clean_up(partial(_score_fold, texts, trusted_ids, half))
        for half in (0, 1)
    )
    flagged = flag_members(texts.drop("text"), trusted_ids, "doc_id", "is_trusted")
    scored, metrics = materialize_with_metrics(
        join_group_aggregates(
            flagged, fold_0.union(fold_1), ["doc_id", "half"]
        ).selectExpr("*", _LOG_PERPLEXITY_EXPR),
        n_halves=F.expr("size(collect_set(if(is_trusted, half, null)))"),
    )
    trusted_scores = scored.filter(
        F.col("is_trusted") & F.lit(metrics["n_halves"] == 2)
    )

    def compute_thresholds(key: str) -> DataFrame:
        ranks = {"highest": percentile_to_rank(percentile)}
        return values_at_ranks(
            trusted_scores.withColumn("all", F.lit(0)), [key], F.col("level"), ranks
        )

    global_threshold = F.lit(
        compute_thresholds("all").agg(F.max("highest")).first()[0]
    ).cast("bigint")
    threshold = F.coalesce("highest", global_threshold)
    return join_group_aggregates(
        scored, materialize(compute_thresholds("lang")), ["lang"], "left"
    ).select(
        *scored.drop("half", "level").columns,
        F.exp(threshold / _UNITS_PER_NAT).alias("threshold"),
        F.coalesce(F.col("level") <= threshold, F.lit(True)).alias("kept"),
    )


def _score_fold(texts: DataFrame, trusted: DataFrame, half: int) -> DataFrame:
    other_fold = texts.filter(F.col("half") != half).transform(
        prefilter(trusted, "doc_id")
    )
    with staged(
        other_fold.select("doc_id", "text").join(trusted, "doc_id", "left_semi")
    ) as train_docs:
        model = kneser_ney.train(train_docs)
    scores = kneser_ney.score(model, texts.filter(F.col("half") == half))
    return scores.withColumn("half", F.lit(half))
