"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Document frequencies are counted over all labelled documents. The classifier is trained on a bounded
sample of them, in shards: each runs ``ftrl`` from the same state, and after every epoch Spark
averages their updates (McDonald, Hall and Mann, "Distributed training strategies for the
structured perceptron", 2010). A fifth of the sample is held out for temperature scaling.

Features are hashed, so collected and broadcast data does not grow with the corpus, and prediction
needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.llm.char_ngrams import N_FEATURES, count_ngrams, tf_idf
from tradetrail.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from tradetrail.llm.tables import select_texts
from tradetrail.llm.tasks import Batches, map_batches, map_groups
from tradetrail.llm.vectors import as_matrix, as_vectors, sum_arrays
from tradetrail.scratch import staged

UNDETERMINED = "und"
MAX_EXAMPLES = 10_000
# A shard's state takes 2 MB per language.
MAX_LANGUAGES = 256
EXAMPLES_PER_SHARD = 1_000
N_EPOCHS = 2

_LETTER_PATTERN = r"\p{L}"
_WORDS_PER_EXCERPT = 4


@dataclass(frozen=True)
class LanguageModel:
    """A classifier whose ``weights`` have a row per entry in ``features`` and a column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        dense = np.zeros((len(self.languages), N_FEATURES), np.float32)
        dense[:, self.features] = self.weights.T
        return np.vstack(
            [rows.times(dense) for rows in tf_idf(texts, self.idf)], dtype=float
        )


def train(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    n_epochs: int = N_EPOCHS,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns. No other column is read.

    Rows with a null language or no letters are ignored. At most ``max_examples`` full texts are
    sampled by hash, balanced across languages as far as the data allows. Duplicate texts within a
    language count as one example. Without usable rows, the model has no languages. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select("text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashed = labelled.withColumn("lot", F.xxhash64("text", "lang"))
    with staged(hashed.select("lang", "lot").distinct()) as distinct_hashes:
        lang_counts = dict(
            distinct_hashes.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
        model = LanguageModel(
            sorted(lang_counts),
            _compute_idf(labelled),
            np.empty(0, int),
            np.empty((0, 0)),
        )
        if not lang_counts:
            return model
        sample = F.broadcast(
            _sample_examples(distinct_hashes, lang_counts, max_examples)
        )
        with staged(hashed.drop("lang").join(sample, "lot").distinct()) as examples:
            features, weights = _fit(
                examples.filter("not is_spare"), model, optimizer, n_epochs
            )
            model = replace(model, features=features, weights=weights)
            return replace(
                model, temperature=_calibrate(examples.filter("is_spare"), model)
            )


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, based only on its untruncated text.

    The score is the calibrated probability of the most likely language; ties go to the first by
    name. A text that is null or has no letters is ``und`` with a score of 0, as is every text if
    the model has no languages. Duplicate rows and null ids are preserved.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Batches) -> Batches:
        local_model = model_bc.value
        names = pa.array([*local_model.languages, UNDETERMINED])
        for batch in batches:
            labels = np.full(len(batch), len(local_model.languages))
            scores = np.zeros(len(batch))
            rows = np.flatnonzero(
                pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
            )
            if local_model.languages and len(rows):
                probs = softmax(
                    local_model.logits(batch["text"])[rows] / local_model.temperature
                )
                labels[rows], scores[rows] = probs.argmax(axis=1), probs.max(axis=1)
            predictions = {"lang_pred": names.take(labels), "score": scores}
            yield pa.record_batch({"doc_id": batch["doc_id"]} | predictions)

    return map_batches(
        select_texts(docs), classify, "doc_id long, lang_pred string, score double"
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. Feature 0 is in every text, so it gives the document count."""

    def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
        batch_freqs = np.zeros(N_FEATURES, np.int64)
        for counts in count_ngrams(batch["text"]):
            np.add.at(batch_freqs, counts.features, 1)
        return batch_freqs

    doc_freqs = sum_arrays(
        labelled.select("text"), count_doc_freqs, (N_FEATURES,), np.int64
    )
    return (1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    distinct_hashes: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample at most ``limit`` texts as ``(lot, label, is_spare)``.

    ``lot`` is the example's hash. ``is_spare`` marks the holdout set, which never includes a
    language's first example.
    """
    languages = sorted(lang_counts)
    label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    # Estimate how many texts of the same language have a lower hash.
    approx_rank = (F.col("lot") / 2.0**64 + 0.5) * F.lit(
        [lang_counts[name] for name in languages]
    )[label]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = distinct_hashes.orderBy(approx_rank, "lot").limit(limit)
    return sample.select("lot", label.alias("label"), (rank % 5 == 0).alias("is_spare"))


def _fit(
    examples: DataFrame, model: LanguageModel, optimizer: FtrlOptimizer, n_epochs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the classifier and return the features with a nonzero weight, and their weights."""
    n_shards = max(1, math.ceil(examples.count() / EXAMPLES_PER_SHARD))
    sharded = examples.withColumn("shard", F.pmod("lot", F.lit(n_shards)))
    state = np.zeros((N_FEATURES, 2, len(model.languages)), np.float32)
    for epoch in range(n_epochs):
        indices = np.flatnonzero(state)
        state_bc = examples.sparkSession.sparkContext.broadcast(
            (model, indices, state.flat[indices])
        )
        train_fn = partial(_train_shard, optimizer, state_bc)
        order = [F.xxhash64("lot", F.lit(epoch))]
        deltas = map_groups(
            sharded, ["shard"], train_fn, "cell long, by float", order, F.col("shard")
        )
        indices, sums = deltas.groupBy("cell").agg(F.sum("by")).toArrow().columns
        state.flat[indices.to_numpy()] += sums.to_numpy() / n_shards
    weights = optimizer.weights(state[:, 0], state[:, 1])
    features = np.flatnonzero(weights.any(axis=1))
    return features, weights[features]


def _train_shard(
    optimizer: FtrlOptimizer, start: Broadcast, batches: Batches
) -> Batches:
    """Train one epoch on a shard and yield the changed state indices and their deltas."""
    model, indices, values = start.value
    state = np.zeros((N_FEATURES, 2, len(model.languages)), np.float32)
    state.flat[indices] = values
    for batch in batches:
        for example, label in _with_excerpts(batch, model.idf):
            optimizer.learn(state, *example, label)
    state.flat[indices] -= values
    changed = np.flatnonzero(state)
    yield pa.record_batch({"cell": changed, "by": state.flat[changed]})


def _with_excerpts(
    batch: pa.RecordBatch, idf: np.ndarray
) -> Iterator[tuple[tuple, int]]:
    """Yield a labelled example for each full text, followed by one for a short excerpt of it.

    The model quickly learns to separate full texts by a few n-grams, which short texts may lack.
    """
    excerpts = [
        " ".join(words[text_hash % len(words) :][:_WORDS_PER_EXCERPT])
        for words, text_hash in zip(
            map(str.split, batch["text"].to_pylist()), batch["lot"].to_pylist()
        )
    ]
    text_vecs, excerpt_vecs = (
        chain.from_iterable(tf_idf(t, idf)) for t in (batch["text"], pa.array(excerpts))
    )
    for text_vec, excerpt_vec, label in zip(
        text_vecs, excerpt_vecs, batch["label"].to_pylist(), strict=True
    ):
        yield from ((text_vec, label), (excerpt_vec, label))


def _calibrate(holdout: DataFrame, model: LanguageModel) -> float:
    """Fit the temperature. Collects one row of logits per example in the bounded holdout set."""
    model_bc = holdout.sparkSession.sparkContext.broadcast(model)

    def compute_logits(batches: Batches) -> Batches:
        for batch in batches:
            logits = as_vectors(model_bc.value.logits(batch["text"]))
            yield pa.record_batch({"logits": logits, "label": batch["label"]})

    logits, labels = (
        map_batches(holdout, compute_logits, "logits array<double>, label int")
        .toArrow()
        .columns
    )
    matrix = as_matrix(logits.combine_chunks(), len(model.languages))
    return fit_temperature(matrix, labels.to_numpy())
