"""Distributed connected components for graphs with high-degree nodes, long paths and too many edges for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltide.functions.expressions import named
from calltide.operators.joins import prepare_lookup
from calltide.session import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``a``-``b`` edges with a representative node as its ``component``.

    Nodes that only have self-loops are omitted. Each iteration relabels every node with its
    lowest-ranked neighbour, itself included, and drops the resulting self-loops (Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). Each ranking is used
    for two iterations, which contracts any star; a new ranking then shortens paths by a constant
    factor. Partial aggregation limits the skew from high-degree nodes.
    """
    label_history = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges:
        rank_template = (
            "{0}"
            if len(label_history) < 2
            else f"xxhash64({{0}}, {len(label_history) // 2})"
        )
        candidates = (
            f"named_struct('rank', {rank_template.format(column)}, 'name', {column})"
            for column in ("node", "other")
        )
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        labels = prepare_lookup(
            adjacency.groupBy("node").agg(
                *named(component=f"min(least({', '.join(candidates)})).name")
            )
        )
        label_history.append(labels)
        relabelled = edges.join(labels.toDF("a", "new_a"), "a").join(
            labels.toDF("b", "new_b"), "b"
        )
        edges, n_edges = _deduplicate_edges(
            relabelled.selectExpr("new_a AS a", "new_b AS b")
        )

    components = (
        label_history.pop() if label_history else edges.toDF("node", "component")
    )
    for labels in reversed(label_history):
        resolved = labels.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = prepare_lookup(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list, self-loops included, with the minimum node of its ``component``."""
    distinct_edges = materialize(edges.toDF("a", "b").distinct())
    nodes = distinct_edges.selectExpr("explode(array(a, b)) AS node").distinct()
    labelled = nodes.join(connected_components(distinct_edges), "node", "left")
    labelled = labelled.selectExpr("node", "coalesce(component, node) AS label")
    min_nodes = prepare_lookup(
        labelled.groupBy("label").agg(*named(component="min(node)"))
    )
    return labelled.join(min_nodes, "label").select("node", "component")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
