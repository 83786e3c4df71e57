"""Graph analysis of companies linked by shared directors and owners linked by joint filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.operators.cliques import (
    clique_pagerank,
    build_memberships,
    count_neighbours,
)
from tradetrail.operators.components import connected_groups
from tradetrail.scratch import materialize
from tradetrail.sources.directory import with_cik

_COMPANIES_PER_TASK = 64


def build_board_sets(trades: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the distinct company sets (``members``) of directors who sit on multiple boards.

    ``weight`` is the number of directors with exactly that set. Set size is bounded by the number
    of companies in a single directory document.
    """
    return (
        with_cik(trades.filter("is_dir").select("insider_name", "ticker"), directory)
        .filter("cik is not null")
        .groupBy("insider_name")
        .agg(F.expr("sort_array(collect_set(cik)) as members"))
        .filter("size(members) > 1")
        .groupBy("members")
        .agg(F.count("*").alias("weight"))
    )


def find_interlocks(board_sets: DataFrame) -> DataFrame:
    """Return company pairs that share directors, with the number of shared directors.

    Enumerating pairs is unavoidable because they are the output. They are generated once per board
    set rather than per director, and large sets are first split across multiple tasks.
    """
    chunk_size = _COMPANIES_PER_TASK
    return (
        board_sets.selectExpr(
            "*", f"explode(sequence(1, size(members), {chunk_size})) as start"
        )
        .selectExpr("weight", "slice(members, start, size(members)) as rest")
        .hint("rebalance")
        .selectExpr("*", f"posexplode(slice(rest, 1, {chunk_size})) as (pos, cik_a)")
        .selectExpr(
            "weight", "cik_a", "explode(slice(rest, pos + 2, size(rest))) as cik_b"
        )
        .groupBy("cik_a", "cik_b")
        .agg(F.sum("weight").alias("n_shared"))
    )


def find_interlock_groups(board_sets: DataFrame) -> DataFrame:
    """Find connected components of interlocked companies, using a star graph per board set."""
    edges = materialize(
        board_sets.selectExpr("members[0] as a", "explode(members) as b")
    )
    companies = edges.selectExpr("b as node").distinct()
    return connected_groups(companies, edges).toDF("cik", "group_cik", "group_size")


def compute_centrality(board_sets: DataFrame) -> DataFrame:
    """Compute the degree and PageRank of each interlocked company."""
    companies, memberships = build_memberships(board_sets)
    scores = clique_pagerank(memberships).join(count_neighbours(memberships), "id")
    company_scores = companies.join(scores, "id")
    return company_scores.selectExpr("node as cik", "n_neighbours as n_links", "score")


def group_joint_filers(documents: DataFrame) -> DataFrame:
    """Find connected components of owners linked by joint filings, with per-owner filing counts."""
    ciks = "sort_array(array_distinct(filter(owners.owner_cik, cik -> cik != '')))"
    edges = materialize(
        documents.selectExpr(f"{ciks} as ciks")
        .selectExpr("get(ciks, 0) as a", "explode(ciks) as b")
        .groupBy("a", "b")
        .count()
    )
    owners = edges.groupBy(F.col("b").alias("node")).agg(
        F.sum("count").alias("n_filings")
    )
    return connected_groups(owners, edges).selectExpr(
        "node as owner_cik", "group_node as group_cik", "group_size", "n_filings"
    )
