"""Find lines within an edit distance threshold of an earlier line, using a segment self-join.

Each line *probes* with its segments and is *indexed* by its substrings (see ``edit_distance``). The
earliest line indexed under a key is its leader. One match is enough, so pairs are never enumerated:

1. Verify each line against the most frequent leader of its segments. This resolves a cluster of
   near-duplicates of any size with one comparison per line.
2. Group unresolved lines with all earlier lines indexed under their segments, one block per leader.
3. Split oversized blocks by their probes' rarest words to separate lines that share a template.
4. Partition blocks into cells of bounded size and verify only pairs with enough word overlap. This
   is quadratic only for lines that have little unique content and still no match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.llm.arrays import from_binary_array, row_indices
from tradetrail.llm.edit_distance import WORD_DTYPE, WordBags, within_distance
from tradetrail.llm.tasks import Batches, map_batches, map_groups, text_slices
from tradetrail.operators.joins import join_group_aggregates, prefilter
from tradetrail.scratch import materialize, materialize_with_metrics

WORDS_PER_TILE = 2**17

# Blocks with at most this many cells are cheaper to process than to split.
_MAX_CELLS = 64


def find_near_duplicate_lines(
    lines: DataFrame, entries: DataFrame, per_edit: int, tile_size: int = WORDS_PER_TILE
) -> DataFrame:
    """Return the ``line`` of each near-duplicate, possibly more than once.

    ``lines`` has a ``line`` number that increases in corpus order, and packed ``words``.
    ``entries`` has ``(key, line, n_words, is_segment)`` for at least the shared segments' keys.
    Both inputs are scanned several times.
    """
    leaders = (
        entries.groupBy("key")
        .agg(
            F.expr("min(line) as block"),
            F.expr("count(*) as n_holders"),
            F.expr("max(line) filter (where is_segment) as last_seeker"),
        )
        .filter("last_seeker > block")
    )
    segments = join_group_aggregates(entries.filter("is_segment"), leaders, ["key"])
    probes = materialize(
        segments.filter("line > block").drop("is_segment", "last_seeker")
    )
    leader_results = materialize(_match_leaders(probes, lines, per_edit))

    unresolved = probes.join(leader_results.filter("not is_near"), "line")
    unresolved = materialize(unresolved.filter("block != leader or n_holders > 2"))
    probe_keys = unresolved.groupBy("key", "block").agg(
        F.max("line").alias("last_seeker")
    )
    indexed = join_group_aggregates(
        prefilter(unresolved, "key")(entries), probe_keys, ["key"]
    )
    members, n_oversized = _assign_tiles(
        unresolved, indexed.filter("line < last_seeker"), tile_size
    )
    if n_oversized:
        reblocked, _ = _assign_tiles(
            *_reblock_by_rare_words(members.filter("is_crowded"), lines, per_edit),
            tile_size,
        )
        members = members.filter("not is_crowded").union(reblocked)

    cells = _assign_or_replicate(
        _assign_or_replicate(members, "tile", "seeks"), "wave", "not seeks"
    ).join(lines, "line")
    verify = partial(_verify_cell, per_edit)
    matches = map_groups(
        cells, ["block", "tile", "wave"], verify, "line long", ["seeks", "line"]
    )
    return leader_results.filter("is_near").select("line").union(matches)


def _match_leaders(probes: DataFrame, lines: DataFrame, per_edit: int) -> DataFrame:
    """Compare each probe line with its most frequent leader; return ``(line, leader, is_near)``."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in batches:
            probe_words, leader_words = (
                _as_lists(batch[name]) for name in ("words", "leader_words")
            )
            is_near = [
                within_distance(a, b, len(a) // per_edit)
                for a, b in zip(probe_words, leader_words)
            ]
            yield batch.select(["line", "leader"]).append_column(
                "is_near", pa.array(is_near)
            )

    segment_counts = probes.repartition("line").groupBy("line", "block").count()
    best_leaders = segment_counts.groupBy("line").agg(
        F.expr("min_by(block, (-count, block)) as leader")
    )
    leaders = lines.selectExpr("line as leader", "words as leader_words")
    pairs = join_group_aggregates(best_leaders, leaders, ["leader"]).join(lines, "line")
    return map_batches(pairs, verify_pairs, "line long, leader long, is_near boolean")


def _assign_tiles(
    probes: DataFrame, indexed: DataFrame, tile_size: int
) -> tuple[DataFrame, int]:
    """Return both sides with their block's partition counts, and the number of oversized blocks.

    A block's indexed side is split into ``n_tiles`` partitions and its probe side into ``n_waves``.
    """
    columns = ["block", "line", "n_words"]
    probes = probes.selectExpr(*columns, "true as seeks")
    members = materialize(
        probes.union(indexed.selectExpr(*columns, "false")).distinct()
    )

    def partition_count_sql(condition: str) -> str:
        return f"least(ceil(sum(if({condition}, n_words, 0)) / {tile_size}), count_if({condition}))"

    blocks = (
        members.groupBy("block")
        .agg(
            F.expr(f"{partition_count_sql('not seeks')} as n_tiles"),
            F.expr(f"{partition_count_sql('seeks')} as n_waves"),
            F.expr("count_if(not seeks) as n_holders"),
        )
        .filter("n_tiles > 0 and n_waves > 0")
        .withColumn("is_crowded", F.expr(f"n_tiles * n_waves > {_MAX_CELLS}"))
    )
    blocks, metrics = materialize_with_metrics(
        blocks, n_crowded=F.count_if("is_crowded")
    )
    return join_group_aggregates(members, blocks, ["block"]), metrics["n_crowded"]


def _reblock_by_rare_words(
    members: DataFrame, lines: DataFrame, per_edit: int
) -> tuple[DataFrame, DataFrame]:
    """Split blocks without losing any matching pair; return the new probe and indexed sides.

    Any ``max_edits + 1`` single words are also valid segments, so each probe uses its least
    frequent words in the block. A probe that would still be compared with a large fraction of the
    block stays in the original one.
    """
    member_lines = members.select(
        "block", "line", "n_words", "seeks", "n_holders"
    ).join(lines, "line")
    words = _explode_words(member_lines).withColumn("part", F.xxhash64("block", "word"))
    indexed_words = words.filter("not seeks").select("part", "line", "n_words")
    probe_window = Window.partitionBy("block", "line")
    probes = materialize(
        join_group_aggregates(
            words.filter("seeks"),
            indexed_words.groupBy("part").count(),
            ["part"],
            "left",
        )
        .fillna({"count": 0})
        .withColumn("rank", F.row_number().over(probe_window.orderBy("count", "part")))
        .filter(f"rank <= n_words div {per_edit} + 1")
        .withColumn("moves", 4 * F.sum("count").over(probe_window) < F.col("n_holders"))
        .selectExpr("if(moves, part, block) as part", "line", "n_words")
    )
    original_indexed = members.filter("not seeks").select("block", "line", "n_words")
    indexed = join_group_aggregates(
        indexed_words.union(original_indexed),
        probes.select("part").distinct(),
        ["part"],
        "left_semi",
    )
    return probes.withColumnRenamed("part", "block"), indexed.withColumnRenamed(
        "part", "block"
    )


def _assign_or_replicate(
    members: DataFrame, name: str, replicate_when: str
) -> DataFrame:
    """Hash each row to one tile or wave of its block, or copy it to all if ``replicate_when``."""
    partition_ids_sql = f"if({replicate_when}, sequence(0, n_{name}s - 1), array(pmod(xxhash64(line), n_{name}s)))"
    return members.withColumn(name, F.explode(F.expr(partition_ids_sql)))


def _verify_cell(per_edit: int, batches: Batches) -> Batches:
    """Yield the probe lines in a cell that match an earlier indexed line.

    Indexed rows must come first, sorted by line number.
    """
    cell = pa.concat_batches(batches)
    line_numbers = cell["line"].to_numpy()
    n_indexed = cell["seeks"].false_count
    words, bounds = from_binary_array(cell["words"], WORD_DTYPE)
    bags = WordBags(words[: bounds[n_indexed]], bounds[: n_indexed + 1])

    def has_match(row: int) -> bool:
        probe_words = words[bounds[row] : bounds[row + 1]]
        max_edits = len(probe_words) // per_edit
        n_earlier = line_numbers[:n_indexed].searchsorted(line_numbers[row])
        return any(
            within_distance(
                probe_words.tolist(),
                words[bounds[candidate] : bounds[candidate + 1]].tolist(),
                max_edits,
            )
            for candidate in bags.close_lines(probe_words, max_edits, n_earlier)
        )

    if matched_rows := list(filter(has_match, range(n_indexed, len(cell)))):
        yield pa.record_batch({"line": line_numbers[matched_rows]})


def _explode_words(lines: DataFrame) -> DataFrame:
    """Explode the packed ``words`` column into one row per ``word``."""

    def explode_batches(batches: Batches) -> Batches:
        for batch in text_slices(batches, "words"):
            words, bounds = from_binary_array(batch["words"], WORD_DTYPE)
            repeated = batch.drop_columns("words").take(row_indices(bounds))
            yield repeated.append_column("word", words.view(np.int32))

    return map_batches(
        lines, explode_batches, f"{lines.drop('words').schema.toDDL()}, word int"
    )


def _as_lists(lines: pa.Array) -> Iterator[list[int]]:
    return (np.frombuffer(line, WORD_DTYPE).tolist() for line in lines.to_pylist())
