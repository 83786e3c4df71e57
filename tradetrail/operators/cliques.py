"""Compute degrees and PageRank for a graph of overlapping cliques without building an edge list.

Every pair of a clique's ``members`` has an edge with the clique's ``weight``. Weights of parallel
edges are summed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.operators.joins import join_group_aggregates
from tradetrail.operators.numbering import with_ids
from tradetrail.scratch import materialize, materialize_with_metrics

_ID_BUCKETS = 64
_ITERATIONS_PER_CHECK = 5
_MAX_ITERATIONS = 300


def build_memberships(cliques: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign node ids and explode distinct cliques of two or more nodes into membership rows.

    Returns the nodes ``(node, id)`` and the memberships ``(id, clique, weight, link_weight)``,
    where ``link_weight`` is the total weight of the node's edges within that clique.
    """
    memberships = materialize(
        cliques.selectExpr(
            "unhex(sha2(to_json(members), 256)) as clique",
            "weight",
            "weight * (size(members) - 1) as link_weight",
            "members",
        ).selectExpr("clique", "weight", "link_weight", "explode(members) as node")
    )
    nodes = with_ids(
        memberships.select("node").distinct(), ["node"], after=0, lanes=_ID_BUCKETS
    )
    return nodes, materialize(
        join_group_aggregates(memberships, nodes, ["node"]).drop("node")
    )


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return ``(id, n_neighbours)`` by unioning cliques as bitmaps with 64 members per word."""
    bitmaps = memberships.groupBy("clique", F.expr("id div 64 as word")).agg(
        F.expr("bit_or(shiftleft(1L, int(id % 64))) as bits")
    )
    return (
        join_group_aggregates(memberships, bitmaps, ["clique"])
        .groupBy("id", "word")
        .agg(F.expr("bit_count(bit_or(bits)) as n"))
        .groupBy("id")
        .agg(F.expr("sum(n) - 1 as n_neighbours"))
    )


def clique_pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``(id, score)``, with each score's relative error bounded by ``tolerance``.

    A node receives the sum of a clique's contributions minus its own, so an iteration scales with
    the number of memberships rather than edges. The graph is undirected, which allows Chebyshev
    acceleration and cuts the iteration count to about a third.
    """
    # Both error bounds derive from the last residual: one is relative to the teleport term, the
    # other to the node's share of the edge weight. Scores average 1 until the final normalization.
    error_bound = F.expr(
        "least(max(residual), max(residual / strength) * max(strength / abs(previous)))"
    ) / (1 - damping)
    state = memberships.groupBy("id").agg(
        F.expr("sum(link_weight) as strength"),
        F.expr("1d as score"),
        F.expr("1d as previous"),
    )
    acceleration = 1.0
    for iteration in range(1, _MAX_ITERATIONS + 1):
        state = _pagerank_iteration(state, memberships, damping, acceleration)
        acceleration = 1 / (
            1 - damping**2 * (0.5 if iteration == 1 else acceleration / 4)
        )
        if iteration % _ITERATIONS_PER_CHECK == 0:
            state, metrics = materialize_with_metrics(
                state, error=error_bound, n_nodes=F.count("*")
            )
            if (metrics["error"] or 0) <= tolerance / (1 + tolerance):
                return state.select(
                    "id", (F.col("previous") / metrics["n_nodes"]).alias("score")
                )
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")


def _pagerank_iteration(
    state: DataFrame, memberships: DataFrame, damping: float, acceleration: float
) -> DataFrame:
    rank_update = (
        f"({1 - damping}d + {damping}d * sum(weight * (pooled - score / strength)))"
    )
    return (
        join_group_aggregates(memberships, state, ["id"])
        .groupBy("clique", "weight")
        .agg(
            F.expr("sum(score / strength) as pooled"),
            F.expr("collect_list((id, strength, score, previous)) as members"),
        )
        .selectExpr("weight", "pooled", "inline(members)")
        .groupBy("id")
        .agg(
            F.expr("max(strength) as strength"),
            F.expr(
                f"max(previous) + {acceleration}d * ({rank_update} - max(previous)) as next_score"
            ),
            F.expr("max(score) as last_score"),
            F.expr(f"abs({rank_update} - max(score)) as residual"),
        )
        .toDF("id", "strength", "score", "previous", "residual")
    )
