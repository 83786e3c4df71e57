"""Fuzzy matching of insider names within a company."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradetrail.analytics.codes import with_symbol
from tradetrail.functions.text import name_key
from tradetrail.operators.components import with_components
from tradetrail.operators.joins import join_group_aggregates
from tradetrail.scratch import materialize

# In shorter keys, a one-character difference is more likely a different name than a typo.
MIN_FUZZY_MATCH_LENGTH = 8


def group_similar_names(trades: DataFrame) -> DataFrame:
    """Cluster similar names per symbol, adding each cluster's most frequent spelling and size."""
    counts = (
        with_symbol(trades)
        .groupBy("symbol", "insider_name")
        .agg(F.count("*").alias("n_uses"))
    )
    labelled = group_spellings(counts.withColumn("name_key", name_key("insider_name")))
    clusters = labelled.groupBy("label").agg(
        F.expr("min((-n_uses, insider_name)).insider_name as main_name"),
        F.expr("count(*) as n_names"),
    )
    return join_group_aggregates(labelled, clusters, ["label"]).select(
        "symbol", "insider_name", "name_key", "main_name", "n_names"
    )


def group_spellings(spellings: DataFrame) -> DataFrame:
    """Add ``node`` and ``label`` to rows with ``symbol``, ``insider_name`` and ``name_key``.

    Each label identifies a connected component of exact or fuzzy key matches within a symbol.
    """
    # Fall back to the raw name if it has no letters or digits; it cannot collide with a key.
    node_id = (
        "unhex(md5(to_json(array(symbol, if(name_key = '', insider_name, name_key)))))"
    )
    nodes = materialize(spellings.withColumn("node", F.expr(node_id)))
    return with_components(nodes, build_one_edit_edges(nodes))


def build_one_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build edges connecting a symbol's keys at edit distance 1, without pairwise comparison.

    Each key generates one wildcard pattern per character and per insertion point. Two keys share a
    pattern if and only if they are one edit apart, so each is linked to the pattern's minimum node.
    A pattern matches at most one key per character of the alphabet.

    Patterns are encoded as cumulative hashes of the prefix and suffix around the wildcard, indexed
    from the start and the end of the key respectively. This keeps the cost linear in name length.
    """
    prefix_window = (
        Window.partitionBy("node")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def xor_over(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.bit_xor(column).over(window), F.lit(0))

    suffix_hashes = "if(character = '', array(rest), array(rest, rest ^ from_end))"
    min_node = F.min("node").over(Window.partitionBy("head", "tail"))
    return (
        nodes.filter(F.length("name_key") >= MIN_FUZZY_MATCH_LENGTH)
        .select("node", "symbol", "name_key")
        .transform(_filter_by_shared_affix)
        .repartition("node")
        .distinct()
        .selectExpr(
            "node", "name_key", "xxhash64(symbol) as seed", "length(name_key) as length"
        )
        .selectExpr(
            "*",
            "posexplode(regexp_extract_all(name_key, '.?', 0)) as (place, character)",
        )
        .withColumn("from_start", F.xxhash64("seed", "place", "character"))
        .withColumn("from_end", F.expr("xxhash64(seed, place - length - 1, character)"))
        .withColumns(
            {
                "head": xor_over("from_start", prefix_window),
                "rest": xor_over("from_end", full_window).bitwiseXOR(
                    xor_over("from_end", prefix_window)
                ),
            }
        )
        .selectExpr("node", "head", f"explode({suffix_hashes}) as tail")
        .select(min_node.alias("a"), F.col("node").alias("b"))
    )


def _filter_by_shared_affix(keys: DataFrame) -> DataFrame:
    """Keep keys that share a prefix or suffix within their symbol. May return duplicates.

    For keys of at least ``MIN_FUZZY_MATCH_LENGTH`` characters, one edit cannot change both
    affixes, so the dropped keys cannot have a match.
    """
    affix_length = MIN_FUZZY_MATCH_LENGTH // 2
    affix_hashes = (
        f"xxhash64(symbol, {side}(name_key, {affix_length}))"
        for side in ("left", "right")
    )
    key_affixes = keys.selectExpr(
        "*", f"explode(array({', '.join(affix_hashes)})) as key_end"
    )
    shared_affixes = key_affixes.groupBy("key_end").count().filter("count > 1")
    return join_group_aggregates(
        key_affixes, shared_affixes, ["key_end"], "left_semi"
    ).drop("key_end")
