"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Matches are found and verified in R-trees over count vectors (see ``count_tree``). A corpus does not
fit in one tree, and probing every tree with every document would be quadratic, so documents are
first assigned to blocks. None of these steps loses a match:

1. Filter out documents with too many globally unique shingles to match. This removes most of them.
2. Deduplicate documents with identical shingle sets into one node.
3. Apply prefix filtering: matching sets must share one of their rarest shingles, their *prefix*.
   Each such shingle picks one of its nodes as leader, and all its nodes join that leader's block.
4. Partition each block into tiles of bounded size, each with a tree and a copy of the leader. Only
   nodes that did not connect to the leader in their own tile then probe the block's other tiles.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.llm import arrays
from tradetrail.llm.count_tree import CountTree
from tradetrail.llm.exchange import count_keys, count_text_bytes
from tradetrail.llm.tables import IDENTITY_TYPE, wrap_in_struct, identity, select_texts
from tradetrail.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    text_slices,
)
from tradetrail.operators.components import with_components
from tradetrail.operators.joins import (
    join_group_aggregates,
    prefilter,
    split_by_prefilter,
)
from tradetrail.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
SHINGLES_PER_TILE = 2**19

_BYTES_PER_WORD = 5
# Fixed per-node cost added to the shingle count when sizing tiles.
_NODE_OVERHEAD = 64
# Tiles with at most this many nodes are not worth splitting for parallelism.
_SMALL_NODE_COUNT = 64
_CELL_KEYS = ["block", "tile", "wave"]
_WORD_BYTE_MASK = np.array(
    [byte not in b" \t\n\v\f\r" for byte in range(256)], np.uint8
)


def near_duplicate_classes(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_size: int = SHINGLE_WORDS,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id)`` for every row.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's set holds the 64-bit hashes
    of its distinct shingles of ``shingle_size`` words; a shorter document is a single shingle. Two
    documents match if their Jaccard similarity is at least ``percent`` percent. ``component_id`` is
    the minimum id in the connected component. Null or blank texts have no shingles and no matches.

    Rows with null or duplicate ids are matched normally; a cluster of only null ids has a null id.
    """
    return _compute_classes(docs, percent, shingle_size, shingles_per_tile).select(
        "identity.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, with all its columns.

    Rows with the same id and text are also deduplicated. Only candidates for removal are shuffled.
    """
    duplicates = materialize(
        _compute_classes(docs, percent, shingle_size, SHINGLES_PER_TILE)
        .groupBy("identity", F.expr("identity != first as is_later"))
        .count()
        .filter("is_later or count > 1")
    )
    keyed_docs = wrap_in_struct(docs).select("row", identity("row.doc_id", "row.text"))
    candidates, unaffected = split_by_prefilter(keyed_docs, duplicates, "identity")
    representatives = candidates.join(
        duplicates.filter("is_later"), "identity", "left_anti"
    )
    return unaffected.unionByName(representatives.dropDuplicates(["identity"])).select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_size: int = SHINGLE_WORDS,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Find all matches as defined by ``near_duplicate_classes``, collapsing identical shingle sets.

    Returns ``(doc_id, representative)`` for every row, giving the minimum id with the same non-empty
    set, and ``(left_id, right_id, n_shared, n_union)`` for every matching pair of representatives.
    A cluster of n distinct near-duplicates has O(n^2) pairs, so prefer clusters when they suffice.
    """
    singletons, sets, nodes = _build_nodes(docs, percent, shingle_size)
    node_members = join_group_aggregates(
        sets, nodes.select("fingerprint", "first"), ["fingerprint"]
    )
    membership = singletons.union(node_members.select(singletons.columns))

    members = _with_tiles(_assign_blocks(nodes, percent), shingles_per_tile)
    both_sides = members.selectExpr(
        "*", "n_tiles as n_waves", "explode(array(true, false)) as probes"
    )
    cells = _assign_cells(both_sides).join(
        nodes.select("node", "first", "shingles"), "node"
    )
    schema = "a long, b long, left_id long, right_id long, n_shared long, n_union long"
    pairs = map_groups(
        cells, _CELL_KEYS, partial(_list_links, percent), schema, ["first", "probes"]
    )
    return (
        membership.selectExpr("identity.doc_id", "first.doc_id as representative"),
        pairs.distinct().drop("a", "b"),
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a ragged array."""
    words, word_bounds = arrays.hash_words(
        *arrays.to_byte_array(pc.ascii_lower(texts)), _WORD_BYTE_MASK
    )
    n_words = np.diff(word_bounds)
    # Zero-pad each text so that short texts still produce one full shingle.
    padded = np.insert(words, np.repeat(word_bounds[1:], shingle_size), 0)
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = arrays.mix64(hashes + padded[offset : offset - shingle_size])

    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    text_starts = word_bounds[:-1] + shingle_size * np.arange(len(texts))
    hashes = hashes[arrays.concat_ranges(text_starts, counts)].view(np.int64)
    bounds = arrays.lengths_to_bounds(counts)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    distinct_indices = arrays.run_bounds(hashes, arrays.row_indices(bounds))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def _compute_classes(
    docs: DataFrame, percent: int, shingle_size: int, tile_size: int
) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and the ``first`` identity in its cluster."""
    singletons, sets, nodes = _build_nodes(docs, percent, shingle_size)
    edges = _spanning_edges(nodes, _assign_blocks(nodes, percent), percent, tile_size)
    labelled = with_components(nodes.select("node", "fingerprint", "first"), edges)
    representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
    cluster_lookup = join_group_aggregates(
        labelled.drop("first"), representatives, ["label"]
    ).select("fingerprint", "first")
    return singletons.union(
        join_group_aggregates(sets, cluster_lookup, ["fingerprint"]).select(
            singletons.columns
        )
    )


def _build_nodes(
    docs: DataFrame, percent: int, shingle_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return rows that cannot match, the other rows' shingle sets, and one node per distinct set."""
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent")
    texts = select_texts(docs, identity())
    doc_stats = materialize(_prefilter_texts(texts, percent, shingle_size))
    candidates = doc_stats.filter("may_link").select("identity")
    candidate_texts = prefilter(candidates, "identity")(texts).join(
        candidates, "identity", "left_semi"
    )
    sets = materialize(
        _build_shingle_sets(candidate_texts, shingle_size).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    empty_sets = sets.filter("n_shingles = 0")
    sets = sets.filter("n_shingles > 0")
    representatives = sets.groupBy("fingerprint").agg(
        F.expr("min((identity, node)) as least")
    )
    representatives = materialize(
        representatives.selectExpr("least.node", "least.identity as first")
    )
    nodes = materialize(
        prefilter(representatives, "node")(sets)
        .drop("identity")
        .join(representatives, "node")
    )
    singleton_exprs = ["identity", "n_shingles", "identity as first"]
    singletons = (
        doc_stats.filter("not may_link")
        .selectExpr(*singleton_exprs)
        .union(empty_sets.selectExpr(*singleton_exprs))
    )
    return singletons, sets, nodes


def _prefilter_texts(texts: DataFrame, percent: int, shingle_size: int) -> DataFrame:
    """Flag match candidates, returning ``(identity, n_shingles, may_link)`` for every row.

    ``n_shingles`` is only reliable when ``may_link`` is false.
    """

    def extract_keys(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in text_slices(batches):
            hashes, bounds = shingle_sets(batch["text"], shingle_size)
            yield hashes.view(np.uint64), np.repeat(
                batch["owner"].to_numpy(), np.diff(bounds)
            )

    texts = texts.select(
        "identity", F.coalesce("doc_id", F.lit(-(2**63))).alias("owner"), "text"
    )
    n_keys = count_text_bytes(texts) / _BYTES_PER_WORD
    counts = count_keys(texts.drop("identity"), extract_keys, n_keys)
    duplicate_ids = texts.groupBy("owner").count().filter("count > 1")
    # Counts for a duplicate id combine several rows, so they cannot rule out any single row.
    may_link = f"count is not null or 100 * (n_keys - n_private) >= {percent} * n_keys as may_link"
    counts = counts.join(duplicate_ids, "owner", "left").selectExpr(
        "owner", "n_keys", may_link
    )
    return join_group_aggregates(
        texts.drop("text"), counts, ["owner"], "left"
    ).selectExpr(
        "identity",
        "coalesce(n_keys, 0) as n_shingles",
        "coalesce(may_link, false) as may_link",
    )


def _build_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles``, ``shingles`` and set ``fingerprint``."""

    def compute_shingles(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            hashes, bounds = shingle_sets(batch["text"], shingle_size)
            digests = [xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(bounds)]
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "n_shingles": np.diff(bounds),
                    "shingles": arrays.to_list_array(hashes, bounds),
                    "fingerprint": digests,
                }
            )

    schema = f"identity {IDENTITY_TYPE}, n_shingles long, shingles array<long>, fingerprint binary"
    return map_batches(texts.select("identity", "text"), compute_shingles, schema)


def _assign_blocks(nodes: DataFrame, percent: int) -> DataFrame:
    """Assign nodes to blocks; return ``(block, node, n_shingles)`` with the leader as block id."""
    entries = nodes.select("node", "n_shingles", F.explode("shingles").alias("shingle"))
    frequencies = entries.groupBy("shingle").count().filter("count > 1")
    # A match needs this many shared shingles, so one must be outside the min_overlap - 1 most common.
    min_overlap = F.expr(f"(n_shingles * {percent} + 99) div 100")
    node_window = Window.partitionBy("node")
    prefixes = materialize(
        join_group_aggregates(entries, frequencies, ["shingle"])
        .withColumn(
            "rank", F.row_number().over(node_window.orderBy(F.desc("count"), "shingle"))
        )
        .filter(F.col("rank") >= min_overlap)
        .withColumn("n_private", F.col("n_shingles") - F.max("rank").over(node_window))
        .drop("rank", "count")
    )
    # The node with the fewest unique shingles is the most likely to match all the others.
    leaders = (
        prefixes.groupBy("shingle")
        .agg(
            F.expr("min((n_private, node)) as leader"), F.count("*").alias("n_holders")
        )
        .filter("n_holders > 1")
    )
    # Any candidate adds at least as many unique shingles to the union as the leader. This prunes
    # large groups of templated documents whose pairs all fall just below the threshold.
    may_link = (
        f"100 * (n_shingles - n_private) >= {percent} * (n_shingles + leader.n_private)"
    )
    members = join_group_aggregates(prefixes, leaders, ["shingle"]).filter(
        f"{may_link} or node = leader.node"
    )
    return members.selectExpr("leader.node as block", "node", "n_shingles").distinct()


def _spanning_edges(
    nodes: DataFrame, members: DataFrame, percent: int, tile_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph."""

    def find_local_components(cells: DataFrame, keys: list[str]) -> DataFrame:
        with_shingles = cells.join(nodes.select("node", "shingles"), "node")
        schema = "block long, n_tiles long, node long, n_shingles long, root long"
        leader_first = [F.expr("node != block"), "node"]
        return map_groups(
            with_shingles, keys, partial(_connect_cell, percent), schema, leader_first
        )

    members = _with_tiles(members, tile_size)
    tiles = _assign_or_replicate(members, "tile", "n_tiles", "node = block").withColumn(
        "probes", F.lit(True)
    )
    is_disconnected = F.expr("n_tiles > 1 and root != block")
    roots = find_local_components(tiles, ["block", "tile"])
    roots, metrics = materialize_with_metrics(
        roots, n_strays=F.count_if(is_disconnected)
    )

    if metrics["n_strays"]:
        probes = roots.filter(is_disconnected).withColumn("probes", F.lit(True))
        indexed = roots.filter("node != block").withColumn("probes", F.lit(False))
        wave_counts = probes.groupBy("block").agg(
            _required_partitions(tile_size).alias("n_waves")
        )
        both_sides = join_group_aggregates(
            probes.union(indexed), wave_counts, ["block"]
        )
        roots = roots.union(
            find_local_components(_assign_cells(both_sides), _CELL_KEYS)
        )
    return roots.selectExpr("node as a", "root as b")


def _with_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Add each block's ``n_tiles``, sized so a tile fits in memory and one task's share of rows."""
    members, metrics = materialize_with_metrics(members, n_rows=F.count("*"))
    rows_per_task = max(
        _SMALL_NODE_COUNT, metrics["n_rows"] / get_shuffle_partitions(members)
    )
    n_tiles = F.greatest(
        _required_partitions(tile_size), F.ceil(F.count("*") / rows_per_task)
    )
    return join_group_aggregates(
        members, members.groupBy("block").agg(n_tiles.alias("n_tiles")), ["block"]
    )


def _required_partitions(tile_size: int) -> Column:
    return F.ceil(F.sum(F.col("n_shingles") + _NODE_OVERHEAD) / tile_size)


def _assign_or_replicate(
    members: DataFrame, output_col: str, count_col: str, replicate_when: str
) -> DataFrame:
    """Hash each row by node to one of ``count_col`` partitions, or to all if ``replicate_when``."""
    partition_ids_sql = f"if({replicate_when}, sequence(0, {count_col} - 1), array(pmod(xxhash64(node), {count_col})))"
    return members.withColumn(output_col, F.explode(F.expr(partition_ids_sql)))


def _assign_cells(members: DataFrame) -> DataFrame:
    """Replicate rows to pair each probe partition (wave) with each indexed partition (tile)."""
    return _assign_or_replicate(
        _assign_or_replicate(members, "tile", "n_tiles", "probes"),
        "wave",
        "n_waves",
        "not probes",
    )


def _build_count_tree(cell: pa.RecordBatch, percent: int) -> CountTree:
    bounds = arrays.lengths_to_bounds(cell["n_shingles"].to_numpy())
    return CountTree(cell["shingles"].flatten().to_numpy(), bounds, percent)


def _connect_cell(percent: int, batches: Batches) -> Batches:
    cell = pa.concat_batches(batches)
    roots = cell["node"].take(
        _build_count_tree(cell, percent).components(np.asarray(cell["probes"]))
    )
    yield cell.select(["block", "n_tiles", "node", "n_shingles"]).append_column(
        "root", roots
    )


def _list_links(percent: int, batches: Batches) -> Batches:
    """Yield the matches between each probe and later nodes.

    Rows must be sorted by node identity, with a node's probe row after its indexed row.
    """
    cell = pa.concat_batches(batches)
    ids = cell["first"].field("doc_id")
    sizes = cell["n_shingles"].to_numpy()
    links = _build_count_tree(cell, percent).links(np.asarray(cell["probes"]))
    for chunk in batched((link for link in links if link[0] < link[1]), 2**16):
        a, b, n_shared = np.array(chunk).T
        endpoints = {"a": cell["node"].take(a), "b": cell["node"].take(b)}
        pairs = {"left_id": ids.take(a), "right_id": ids.take(b), "n_shared": n_shared}
        yield pa.record_batch(
            endpoints | pairs | {"n_union": sizes[a] + sizes[b] - n_shared}
        )
