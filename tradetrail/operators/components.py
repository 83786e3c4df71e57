"""Find connected components by iterative graph contraction.

Each iteration draws a new pseudo-random ordering, labels every node with the minimum of itself and
its neighbours, and rewrites the edges between labels. The graph shrinks by a constant factor per
iteration regardless of its shape, so even long chains need only a logarithmic number of
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.operators.joins import join_group_aggregates
from tradetrail.scratch import materialize, materialize_with_metrics


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for each node with an edge ``(a, b)`` to another node.

    Nodes share a label if and only if they are connected. The label is a node in the component.
    """
    edges, n_edges = _materialize_edges(edges)
    label_stack = [_label_by_min_neighbour(edges, seed=0)]
    while n_edges:
        edges, n_edges = _materialize_edges(_contract_edges(edges, label_stack[-1]))
        if n_edges:
            label_stack.append(_label_by_min_neighbour(edges, seed=len(label_stack)))

    labels = label_stack.pop()
    for previous_labels in reversed(label_stack):
        final_labels = labels.toDF("label", "final")
        labels = join_group_aggregates(
            previous_labels, final_labels, ["label"], "left"
        ).selectExpr("node", "coalesce(final, label) as label")
    return labels


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a component ``label`` for each row's ``node``. An isolated node is its own label."""
    labelled = join_group_aggregates(nodes, component_labels(edges), ["node"], "left")
    return materialize(labelled.withColumn("label", F.coalesce("label", "node")))


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component's minimum node (``group_node``) and ``group_size`` to distinct nodes."""
    labelled = with_components(nodes, edges)
    component_stats = labelled.groupBy("label").agg(
        F.min("node").alias("group_node"), F.count("*").alias("group_size")
    )
    return join_group_aggregates(labelled, component_stats, ["label"]).drop("label")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    deduped = (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(deduped, n_edges=F.count("*"))
    return materialized, metrics["n_edges"]


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in "ab"
    ]
    candidates = edges.selectExpr(
        "explode(array(a, b)) as node", f"least({', '.join(ranked)}) as best"
    )
    return candidates.groupBy("node").agg(F.expr("min(best).node as label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = join_group_aggregates(
            edges, labels.toDF(endpoint, f"label_{endpoint}"), [endpoint]
        )
    return edges.selectExpr("label_a as a", "label_b as b")
