"""A trigram language model with interpolated modified Kneser-Ney smoothing, as sharded tables.

    p(w | u v) = (c(uvw) - D(c(uvw))) / c(uv.) + backoff(u v) * p(w | v)

Lower orders use continuation counts (distinct predecessors), and each order has three discounts
D, for counts of 1, 2 and 3+ (Chen and Goodman, "An empirical study of smoothing techniques for
language modeling", 1998). No word or n-gram is pruned. The discounted unigram mass is distributed
uniformly over the vocabulary and one unknown word, which represents all out-of-vocabulary words.

A token is a run of letters and digits or a run of punctuation. Words and n-grams are identified by
full 64-bit hashes. Their tables grow with the corpus and are joined shard by shard, with a word
pair as the shard key.

To reduce shuffle size, the most frequent training word in each of ``N_SLOTS`` hash slots uses the
slot index as a short id, and its statistics are broadcast. Every other word uses its full hash as a
long id, and its statistics are joined. The choice of short ids affects performance, not results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.llm import arrays
from tradetrail.llm.exchange import (
    BLOCK_SCHEMA,
    RECORDS_PER_SHARD,
    KEY_TOTAL_DTYPE,
    Columns,
    Exchange,
    add_up,
    map_shards,
    choose_shard_count,
    count_text_bytes,
)
from tradetrail.llm.tables import select_texts
from tradetrail.llm.tasks import Batches, groups, map_batches, text_slices
from tradetrail.scratch import materialize, materialize_with_metrics, staged

SLOT_BITS = 18
N_SLOTS = 2**SLOT_BITS
START, END = 0, 1
MAX_WAVES = 4
# About 100 MB of shuffle files; anything smaller is not worth splitting into waves.
RECORDS_PER_WAVE = 10_000_000
OCCURRENCES_PER_SPLIT = RECORDS_PER_SHARD // 4

# These records are exchanged with mask=0, so the salt alone determines the shard.
_PAIR_FIELDS = [("first", "<i8"), ("second", "<i8")]
_SHARD_FIELD = ("salt", "<i4")
_WORD_STAT_NAMES = ["unigram", "backoff", "total"]
_PAIR_COUNT_DTYPE = np.dtype([*_PAIR_FIELDS, ("count", "<i8"), _SHARD_FIELD])
_TRIGRAM_COUNT_DTYPE = np.dtype(
    [*_PAIR_FIELDS, ("third", "<i8"), ("count", "<i8"), _SHARD_FIELD]
)
_WEIGHT_DTYPE = np.dtype(
    [*_PAIR_FIELDS, ("before", "<i8"), ("weight", "<f4"), _SHARD_FIELD]
)
_OCCURRENCE_DTYPE = np.dtype(
    [*_PAIR_FIELDS, ("before", "<i8"), ("doc_id", "<i8"), _SHARD_FIELD]
)
_WORD_STATS_DTYPE = np.dtype(
    [("word", "<i8"), *((name, "<f4") for name in _WORD_STAT_NAMES), _SHARD_FIELD]
)

_STORED_TRIGRAM_EXCHANGE = Exchange(np.dtype(_TRIGRAM_COUNT_DTYPE.descr[:-1]), 1)
_SHORT_ID_EXCHANGE = Exchange(np.dtype([("id", "<u4")]), 1)
_SCORE_DTYPE = np.dtype([("key", "<i8"), ("surprise", "<i8"), ("n_tokens", "<i8")])
_WORDS, _WEIGHTS, _USES = range(3)

# Surprisal is summed in fixed point so that totals do not depend on shard order.
_UNITS_PER_NAT = 2**16
_NO_ID = -(2**63)
_BYTES_PER_TOKEN = 5
_TRIGRAMS_PER_ROW = 2**15
_BYTE_CLASSES = np.array(
    [
        0 if byte <= 0x20 else 1 if byte > 0x7F or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class FixedTables:
    """The fixed-size part of a model: the words with short ids, and the discounts.

    ``owners`` holds the hash of each slot's word, and ``common`` a row of ``N_SLOTS`` values per
    statistic. ``unknown`` holds the statistics for out-of-vocabulary words.
    """

    owners: np.ndarray
    common: np.ndarray
    unknown: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray

    def bigram(
        self,
        v: np.ndarray,
        w: np.ndarray,
        n_predecessors: np.ndarray,
        word_stats: Columns,
    ) -> np.ndarray:
        """Return ``p(w | v)``. ``word_stats`` holds the known long ids, sorted, and their stats."""

        def lookup_stat(name: str, ids: np.ndarray) -> np.ndarray:
            row = _WORD_STAT_NAMES.index(name)
            long_idx = np.flatnonzero(_is_long(ids))
            values = self.common[row][_slot(ids)]
            values[long_idx] = arrays.lookup_sorted(
                word_stats[0], word_stats[1 + row], ids[long_idx], self.unknown[row]
            )
            return values

        discounted = n_predecessors - _lookup_discounts(
            self.bigram_discounts, n_predecessors
        )
        return discounted / lookup_stat("total", v) + lookup_stat(
            "backoff", v
        ) * lookup_stat("unigram", w)


@dataclass(frozen=True)
class Model:
    """A trained Kneser-Ney model.

    ``trigrams`` holds packed counts of ``u v w``, with each context contiguous within one row.
    ``words`` holds ``(word, unigram, backoff, total)`` for every word in the vocabulary.
    """

    trigrams: DataFrame
    n_trigrams: int
    words: DataFrame
    fixed: FixedTables


def train(docs: DataFrame) -> Model:
    """Train a model on all trigrams. Null texts count as empty; no text gives an empty vocabulary."""
    texts = select_texts(docs).select("text")
    n_shards = choose_shard_count(texts, count_text_bytes(texts) / _BYTES_PER_TOKEN)
    exchange = Exchange(_TRIGRAM_COUNT_DTYPE, n_shards, mask=0)
    owners_bc = texts.sparkSession.sparkContext.broadcast(_slot_owners(texts))

    def count_locally(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            ids, _ = trigram_ids(*word_ids(batch["text"], owners_bc.value))
            *ids, n = _sum_by_ngram(*_take(ids, np.flatnonzero(ids[2] != START)), 1)
            u, v, w, n = _take([*ids, n], _packing_order(*ids))
            yield from exchange.pack(u, v, w, n, _hash(u, v) % n_shards)

    def count_shard(batches: Batches) -> Batches:
        u, v, w, n = _merge_counts(exchange, batches)
        by_context = arrays.stable_argsort(_hash(u, v))
        order = by_context[_packing_order(u[by_context], v[by_context])]
        context_bounds = arrays.run_bounds(u[order], v[order])
        for start, stop in arrays.split_by_size(
            np.diff(context_bounds), _TRIGRAMS_PER_ROW
        ):
            rows = _take(
                [u, v, w, n], order[context_bounds[start] : context_bounds[stop]]
            )
            block = _STORED_TRIGRAM_EXCHANGE.encode(*rows)
            yield pa.record_batch(
                {"block": [block], "spectrum": [_counts_of_counts(rows[3])]}
            )

    blocks = exchange.route(map_batches(texts, count_locally, BLOCK_SCHEMA))
    trigrams = map_shards(blocks, count_shard, "block binary, spectrum array<long>")
    sums = {f"n{i}": _sum_or_zero(F.col("spectrum")[i]) for i in range(6)}
    trigrams, metrics = materialize_with_metrics(trigrams, **sums)
    counts_of_counts = np.array([metrics[name] for name in sums])
    trigrams = trigrams.select("block")

    words, unknown_stats, bigram_discounts = _build_word_table(trigrams, n_shards)
    slot_stats = np.repeat(unknown_stats[:, None], N_SLOTS, axis=1)
    slots, *stats = _collect_columns(
        words.filter(F.col("word").between(0, N_SLOTS - 1))
    )
    slot_stats[:, slots] = stats
    fixed = FixedTables(
        owners_bc.value,
        slot_stats,
        unknown_stats,
        bigram_discounts,
        discounts(counts_of_counts),
    )
    return Model(trigrams, int(counts_of_counts.sum()), words, fixed)


def score(
    model: Model,
    docs: DataFrame,
    waves: int | None = None,
    uses_per_split: int = OCCURRENCES_PER_SPLIT,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, perplexity)`` per distinct id, counting end of text as a token.

    Null texts count as empty. Rows with the same id, including a null id, are scored together.

    Texts are tokenized once, and their word pairs are joined in ``waves`` passes to limit shuffle
    space (by default up to ``MAX_WAVES``). The number of passes never affects a score. To handle
    skew, occurrences of a hot pair are salted across several shards, and the pair's weights are
    replicated to each.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    fixed_bc = broadcast(model.fixed)
    tokens = materialize(_tokenize(select_texts(docs), fixed_bc))
    bucket_counts = _count_pairs_by_bucket(tokens)
    n_records = int(bucket_counts.sum()) + model.n_trigrams
    waves = waves or min(1 + n_records // RECORDS_PER_WAVE, MAX_WAVES)
    n_shards = choose_shard_count(tokens, n_records / waves)
    splits = np.ceil(bucket_counts / max(uses_per_split, 4 * bucket_counts.mean()))
    join = _CountJoin(
        fixed_bc,
        broadcast(np.minimum(splits, n_shards).astype(np.int32)),
        n_shards,
        waves,
    )

    def score_wave(words: DataFrame, wave: int) -> DataFrame:
        words = map_batches(
            words.filter(F.col("wave") == wave), join.send_words, BLOCK_SCHEMA
        )
        weights = map_batches(
            model.trigrams, partial(join.send_weights, wave), BLOCK_SCHEMA
        )
        occurrences = map_batches(tokens, partial(join.send_uses, wave), BLOCK_SCHEMA)
        blocks = (
            join.words.route(words)
            .withColumn("kind", F.lit(_WORDS))
            .union(join.weights.route(weights).withColumn("kind", F.lit(_WEIGHTS)))
            .union(join.uses.route(occurrences).withColumn("kind", F.lit(_USES)))
        )
        shard_scores = map_shards(blocks, join.score_shard, BLOCK_SCHEMA, "kind")
        return materialize(add_up(shard_scores, join.scores))

    required_words = map_batches(tokens, join.wanted_words, "word long, place int")
    required_words = required_words.join(model.words, "word").selectExpr(
        "word",
        *_WORD_STAT_NAMES,
        f"int(place div {waves}) as salt",
        f"place % {waves} as wave",
    )
    with staged(required_words) as words:
        wave_scores = [score_wave(words, wave) for wave in range(waves)]
    return (
        reduce(lambda acc, df: acc.union(df), wave_scores)
        .groupBy(F.nullif("key", F.lit(_NO_ID)).alias("doc_id"))
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.exp(F.sum("surprise") / _UNITS_PER_NAT / F.sum("n_tokens")).alias(
                "perplexity"
            ),
        )
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of each text as a ragged array."""
    hashes, bounds = arrays.hash_words(*arrays.to_byte_array(texts), _BYTE_CLASSES)
    return hashes.view(np.int64), bounds


def word_ids(texts: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the short or long id of every token, and the token count of each text."""
    hashes, bounds = word_hashes(texts)
    slots = _slot(hashes)
    return np.where(owners[slots] == hashes, slots, hashes), np.diff(bounds)


def trigram_ids(words: np.ndarray, n_words: np.ndarray) -> tuple[Columns, np.ndarray]:
    """Return the ``u v w`` id columns and the bounds of each text.

    The first trigram of a text is all START and represents the initial context.
    """
    bounds = arrays.lengths_to_bounds(n_words + 2)
    w = np.full(bounds[-1], START)
    w[arrays.concat_ranges(bounds[:-1] + 1, n_words)] = words
    w[bounds[1:] - 1] = END
    ids = [w]
    for _ in range(2):
        ids.insert(0, np.roll(ids[0], 1))
        ids[0][bounds[:-1]] = START
    return ids, bounds


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the n-gram counts of counts.

    Falls back to half the count when there is too little data for a valid estimate.
    """
    counts = np.arange(1, 4)
    with np.errstate(all="ignore"):
        ratio = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
        estimates = (
            counts
            - (counts + 1)
            * ratio
            * counts_of_counts[counts + 1]
            / counts_of_counts[counts]
        )
    return np.append(
        0, np.where((estimates > 0) & (estimates < counts), estimates, counts / 2)
    )


class _CountJoin:
    """Joins each occurrence of ``u v w`` to the model, with the pair ``v w`` as the join key.

    With ``ratio`` as the discounted count of a trigram over the sum of its context's discounts,

        log p(w | u v) = log backoff(u v) + log(ratio(u v w) + p(w | v))

    The second term needs only the trigrams that end in ``v w``. The first is added one token
    earlier, when ``u v`` is the join key. So one record per token and one shuffle suffice.
    """

    def __init__(
        self, fixed_bc: Broadcast, splits_bc: Broadcast, n_shards: int, waves: int
    ):
        self._fixed = fixed_bc
        self._splits = splits_bc
        self._n_shards = n_shards
        self._waves = waves
        self.words = Exchange(_WORD_STATS_DTYPE, n_shards, mask=0)
        self.weights = Exchange(_WEIGHT_DTYPE, n_shards, mask=0)
        self.uses = Exchange(_OCCURRENCE_DTYPE, n_shards, mask=0)
        self.scores = Exchange(_SCORE_DTYPE, n_shards)

    def wanted_words(self, batches: Batches) -> Batches:
        """Yield each long id in the batches with the shards and waves that need its statistics."""
        for ids, _ in _iter_stored_trigrams(batches):
            v, w = _take(ids[1:], np.flatnonzero(_is_long(ids[1] | ids[2])))
            v, w, _ = _sum_by_ngram(v, w, 1)
            pair_hashes = _hash(v, w)
            rows, shards = self._spread(
                pair_hashes, self._splits.value[_bucket(pair_hashes)]
            )
            targets = shards * self._waves + self._wave(pair_hashes[rows])
            words = np.append(v[rows], w[rows])
            targets = np.tile(targets, 2)
            words, targets, _ = _sum_by_ngram(
                *_take([words, targets], _is_long(words)), 1
            )
            order = arrays.stable_argsort(words)
            yield pa.record_batch(
                {"word": words[order], "place": targets[order].astype(np.int32)}
            )

    def send_words(self, batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= RECORDS_PER_SHARD // 2:
                yield from self._pack_words(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield from self._pack_words(buffer)

    def send_weights(self, wave: int, batches: Batches) -> Batches:
        """Pack the trigram ratios and context backoff weights needed in a wave.

        No trigram starts with END, so it serves as a sentinel for backoff records.
        """
        for u, v, w, counts in _STORED_TRIGRAM_EXCHANGE.unpack(
            batches, RECORDS_PER_SHARD // 4
        ):
            discount = _lookup_discounts(self._fixed.value.trigram_discounts, counts)
            context_bounds = arrays.run_bounds(u, v)
            starts = context_bounds[:-1]
            discount_sums, totals = (
                np.add.reduceat(column, starts) for column in (discount, counts)
            )
            ratios = [
                v,
                w,
                u,
                (counts - discount) / np.repeat(discount_sums, np.diff(context_bounds)),
            ]
            backoffs = [
                u[starts],
                v[starts],
                np.full(len(discount_sums), END),
                np.log(discount_sums / totals),
            ]
            records = list(map(np.append, ratios, backoffs))

            wave_rows, pair_hashes, n_replicas = self._in_wave(wave, *records[:3])
            rows, shards = self._spread(pair_hashes, n_replicas)
            yield from self.weights.pack(*_take(records, wave_rows[rows]), shards)

    def send_uses(self, wave: int, batches: Batches) -> Batches:
        for (u, v, w), doc_ids in _iter_stored_trigrams(batches):
            wave_rows, pair_hashes, n_replicas = self._in_wave(wave, v, w, u)
            shards = self._shard(pair_hashes, _hash(doc_ids[wave_rows]) % n_replicas)
            yield from self.uses.pack(*_take([v, w, u, doc_ids], wave_rows), shards)

    def score_shard(self, batches: Batches) -> Batches:
        """Load a shard's words and weights, which arrive first, then stream and score occurrences."""
        words = self.words.fold([], _deduplicate_by_key)
        weights = self.weights.fold([], _identity)
        for group in groups(batches, ["kind"]):
            first = next(group)
            kind = first["kind"][0].as_py()
            group = chain([first], group)
            if kind == _WORDS:
                words = self.words.fold(group, _deduplicate_by_key)
            elif kind == _WEIGHTS:
                weights = self.weights.fold(group, _identity)
            else:
                yield from self._score_uses(words, weights, group)

    def _score_uses(
        self, words: Columns, weights: Columns, batches: Batches
    ) -> Batches:
        v, w, u, weight, _ = weights
        pair_hashes, is_backoff = _hash(v, w), u == END
        backoffs = arrays.sum_by_key(pair_hashes[is_backoff], weight[is_backoff])
        ratios = arrays.sum_by_key(
            _hash(pair_hashes, u)[~is_backoff], weight[~is_backoff]
        )
        n_predecessors = np.unique(pair_hashes[~is_backoff], return_counts=True)
        for v, w, u, doc_ids, _ in self.uses.unpack(batches, RECORDS_PER_SHARD // 4):
            pair_hashes = _hash(v, w)
            [ratio] = _lookup_in_key_order(_hash(pair_hashes, u), ratios)
            counts, backoff = _lookup_in_key_order(
                pair_hashes, n_predecessors, backoffs
            )
            unscaled_prob = ratio + self._fixed.value.bigram(v, w, counts, words)
            is_token = (w != START).astype(np.int64)
            surprisal = np.rint(
                (np.log(unscaled_prob) * is_token + backoff) * -_UNITS_PER_NAT
            )
            totals = arrays.sum_by_key(doc_ids, surprisal.astype(np.int64), is_token)
            yield from self.scores.pack(*totals)

    def _pack_words(self, batches: list[pa.RecordBatch]) -> Batches:
        rows = pa.concat_batches(batches).sort_by(
            [(name, "ascending") for name in _WORD_STAT_NAMES]
        )
        return self.words.pack(
            *(rows[name].to_numpy() for name in _WORD_STATS_DTYPE.names)
        )

    def _in_wave(self, wave: int, *ids: np.ndarray) -> Columns:
        """Return the index, pair hash and replica count of each ``v w u`` row used in a wave."""
        pair_hashes = _hash(*ids[:2])
        rows = np.flatnonzero(self._wave(pair_hashes) == wave)
        rows = rows[_packing_order(*_take(ids, rows))]
        n_replicas = self._splits.value[_bucket(pair_hashes[rows])]
        return _take([rows, pair_hashes[rows], n_replicas], n_replicas > 0)

    def _spread(self, pair_hashes: np.ndarray, n_replicas: np.ndarray) -> Columns:
        """Return the row index and target shard for every replica of each pair."""
        rows = np.repeat(np.arange(len(pair_hashes)), n_replicas)
        return rows, self._shard(
            pair_hashes[rows],
            arrays.concat_ranges(np.zeros_like(n_replicas), n_replicas),
        )

    def _shard(self, pair_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (pair_hashes % self._n_shards + salts) % self._n_shards

    def _wave(self, pair_hashes: np.ndarray) -> np.ndarray:
        return _bucket(pair_hashes) * self._waves >> SLOT_BITS


def _slot_owners(texts: DataFrame) -> np.ndarray:
    """Return the hash of the most frequent word in each slot, except the START and END slots."""

    def count_words(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            hashes, _ = word_hashes(batch["text"])
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "n"]
            )

    word_counts = (
        map_batches(texts, count_words, "word long, n long")
        .groupBy("word")
        .agg(F.expr("sum(n) n"))
    )
    slot = F.pmod("word", F.lit(N_SLOTS)).alias("slot")
    owners = word_counts.groupBy(slot).agg(F.expr("max_by(word, n) as word"))
    return _collect_dense_array(owners.filter(~F.col("slot").isin(START, END)), N_SLOTS)


def _build_word_table(
    trigrams: DataFrame, n_shards: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the per-word statistics, the unknown word's statistics and the bigram discounts.

    A bigram's count is its number of distinct predecessors. Aggregates, per word, the counts of
    counts and total count of the bigrams that start with it, and the number that end in it.
    """
    exchange = Exchange(_PAIR_COUNT_DTYPE, n_shards, mask=0)
    count_cols = [f"n{count}" for count in range(1, 6)]
    names = ["word", *count_cols, "total", "endings"]

    def send_pairs(batches: Batches) -> Batches:
        for _, v, w, _ in _STORED_TRIGRAM_EXCHANGE.unpack(
            batches, RECORDS_PER_SHARD // 2
        ):
            v, w, n = _sum_by_ngram(v, w, 1)
            yield from exchange.pack(
                *_take([v, w, n, _hash(v, w) % n_shards], _packing_order(v, w))
            )

    def aggregate_shard(batches: Batches) -> Batches:
        v, w, n = _merge_counts(exchange, batches)
        words, rows = np.unique(np.append(v, w), return_inverse=True)
        (v, w), size = rows.reshape(2, -1), len(words)
        counts_of_counts = np.bincount(
            np.minimum(n, 5) * size + v, minlength=6 * size
        ).reshape(6, size)
        totals = np.bincount(v, n, size).astype(np.int64)
        n_predecessors = np.bincount(w, None, size)
        yield pa.record_batch(
            [words, *counts_of_counts[1:], totals, n_predecessors], names
        )

    blocks = exchange.route(map_batches(trigrams, send_pairs, BLOCK_SCHEMA))
    partial_counts = map_shards(
        blocks, aggregate_shard, ", ".join(f"{name} long" for name in names)
    )
    n_predecessors = F.col("endings")
    words, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in names[1:])
        ),
        n_bigrams=_sum_or_zero(n_predecessors),
        **{name: _sum_or_zero(F.col(name)) for name in count_cols},
        **{
            f"m{n}": F.count_if(F.least(n_predecessors, F.lit(5)) == n)
            for n in range(1, 6)
        },
    )
    bigram_hist, unigram_hist = (
        np.array([0, *(metrics[f"{x}{n}"] for n in range(1, 6))]) for x in "nm"
    )
    bigram_discounts = discounts(bigram_hist)
    unigram_discounts = discounts(unigram_hist)
    n_bigrams = max(1, metrics["n_bigrams"])
    discounted_total = (
        metrics["n_bigrams"]
        - _lookup_discounts(unigram_discounts, np.arange(6)) @ unigram_hist
    )
    unknown_prob = float((1 - discounted_total / n_bigrams) / (unigram_hist.sum() + 1))

    discount = F.lit(unigram_discounts.tolist())[
        F.least(n_predecessors, F.lit(3)).cast("int")
    ]
    discount_sum = sum(
        F.col(f"n{n}") * float(_lookup_discounts(bigram_discounts, n))
        for n in range(1, 6)
    )
    stats = [
        (n_predecessors - discount) / n_bigrams + unknown_prob,
        F.coalesce(F.try_divide(discount_sum, F.col("total")), F.lit(1)),
        F.greatest("total", F.lit(1)),
    ]
    words = words.select("word", *(stat.cast("float") for stat in stats))
    return (
        words.toDF("word", *_WORD_STAT_NAMES),
        np.array([unknown_prob, 1, 1], np.float32),
        bigram_discounts,
    )


def _tokenize(texts: DataFrame, fixed_bc: Broadcast) -> DataFrame:
    """Tokenize texts into one row per slice.

    Among the short ids, ``N_SLOTS`` is a placeholder for the next long id.
    """

    def tokenize(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            words, n_words = word_ids(batch["text"], fixed_bc.value.owners)
            is_long = _is_long(words)
            row = {
                "doc_ids": batch["doc_id"].fill_null(_NO_ID).to_numpy(),
                "n_words": n_words,
                "block": _SHORT_ID_EXCHANGE.encode(np.where(is_long, N_SLOTS, words)),
                "long_ids": words[is_long].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    schema = "doc_ids array<long>, n_words array<long>, block binary, long_ids binary"
    return map_batches(texts, tokenize, schema)


def _iter_stored_trigrams(batches: Batches) -> Iterator[tuple[Columns, np.ndarray]]:
    """Yield the ``u v w`` id columns and their document ids for each row from ``_tokenize``."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        [[short_ids]] = _SHORT_ID_EXCHANGE.unpack([row])
        words = short_ids.astype(np.int64)
        words[short_ids == N_SLOTS] = np.frombuffer(
            row["long_ids"][0].as_py(), np.int64
        )
        ids, bounds = trigram_ids(words, row["n_words"].flatten().to_numpy())
        yield ids, np.repeat(row["doc_ids"].flatten().to_numpy(), np.diff(bounds))


def _count_pairs_by_bucket(tokens: DataFrame) -> np.ndarray:
    """Count word pair occurrences across all texts in each of ``N_SLOTS`` hash buckets."""
    exchange = Exchange(KEY_TOTAL_DTYPE, choose_shard_count(tokens, N_SLOTS))

    def count_pairs(batches: Batches) -> Batches:
        bucket_counts = np.zeros(N_SLOTS, np.int64)
        for (_, v, w), _ in _iter_stored_trigrams(batches):
            bucket_counts += np.bincount(_bucket(_hash(v, w)), minlength=N_SLOTS)
        yield from exchange.pack(
            np.flatnonzero(bucket_counts), bucket_counts[bucket_counts > 0]
        )

    return _collect_dense_array(
        add_up(map_batches(tokens, count_pairs, BLOCK_SCHEMA), exchange), N_SLOTS
    )


def _collect_columns(bounded_df: DataFrame) -> Columns:
    with staged(bounded_df) as df:
        return [column.to_numpy() for column in df.toArrow().columns]


def _collect_dense_array(df: DataFrame, size: int) -> np.ndarray:
    """Collect ``(key, value)`` rows into a dense int64 array. Keys must be below ``size``."""
    keys, values = _collect_columns(df)
    dense = np.zeros(size, np.int64)
    dense[keys] = values
    return dense


def _merge_counts(exchange: Exchange, batches: Batches) -> Columns:
    """Return a shard's distinct n-grams and their total counts."""
    totals = [np.empty(0, np.int64) for _ in exchange.dtype.names[:-1]]
    for *columns, _ in exchange.unpack(batches, RECORDS_PER_SHARD // 2):
        totals = _sum_by_ngram(*map(np.append, totals, columns))
    return totals


def _sum_by_ngram(*columns: np.ndarray | int) -> Columns:
    """Group by the leading id columns and sum the last argument, a column or a constant."""
    *ids, counts = columns
    keys = _hash(*ids)
    order = arrays.stable_argsort(keys)
    starts = arrays.run_bounds(keys[order])[:-1]
    totals = np.add.reduceat(np.broadcast_to(counts, keys.shape)[order], starts)
    return [*_take(ids, order[starts]), totals]


def _lookup_in_key_order(keys: np.ndarray, *tables: Columns) -> Iterator[np.ndarray]:
    """Look up the keys in each table, defaulting to 0. Sorting the keys avoids most cache misses."""
    order = arrays.stable_argsort(keys)
    sorted_keys = keys.take(order)
    for table in tables:
        values = np.empty(len(keys), table[1].dtype)
        values[order] = arrays.lookup_sorted(*table, sorted_keys, 0)
        yield values


def _deduplicate_by_key(*columns: np.ndarray) -> Columns:
    return _take(columns, np.unique(columns[0], return_index=True)[1])


def _identity(*columns: np.ndarray) -> Columns:
    return columns


def _take(columns: Columns, rows: np.ndarray) -> Columns:
    return [column[rows] for column in columns]


def _packing_order(*ids: np.ndarray) -> np.ndarray:
    """Return a sort order that compresses well: long ids grouped together, short ids ascending."""
    keys = np.zeros(len(ids[0]), np.int64)
    for column in ids:
        keys = keys << 1 | _is_long(column)
    for column in ids:
        keys = keys << SLOT_BITS | _slot(column)
    return arrays.stable_argsort(keys)


def _hash(*columns: np.ndarray) -> np.ndarray:
    hashes = 0
    for column in columns:
        hashes = arrays.mix64(hashes + column.view(np.uint64))
    return hashes.view(np.int64)


def _slot(ids: np.ndarray) -> np.ndarray:
    return ids & N_SLOTS - 1


def _is_long(ids: np.ndarray) -> np.ndarray:
    return ids.view(np.uint64) >= N_SLOTS


def _bucket(pair_hashes: np.ndarray) -> np.ndarray:
    return (pair_hashes.view(np.uint64) >> 64 - SLOT_BITS).view(np.int64)


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of the counts, with bins 0, 1, 2, 3, 4 and 5+."""
    return np.bincount(np.minimum(counts, 5), minlength=6)


def _lookup_discounts(table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return table[np.minimum(counts, 3)]
