"""Strongly connected components of a directed graph of any size and depth.

Each node gets a pseudorandom rank and is labeled with its minimum-rank ancestor and descendant. If
the two labels are equal, they identify the node's component. Other nodes can share a component only
if both their labels match, so all other edges are dropped and the search repeats on the rest.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import join_aggregate
from shoptrail.runtime import materialize, release_materialized, supersede

_LABEL_COLUMNS = ("ancestor", "descendant", "old_ancestor", "old_descendant")


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member) and component ``size``.

    ``edges`` run from ``src`` to ``dst``. Iterates until convergence; on chains and cycles, the
    number of passes is polylogarithmic in their length.
    """
    # xxhash64 is a bijection on a single 64-bit value, so every node gets a unique rank.
    src, dst, rank = (
        F.xxhash64(F.col(name).cast("long")) for name in ("src", "dst", "node")
    )
    active_edges = materialize(
        edges.select(src.alias("src"), dst.alias("dst")).filter("src <> dst")
    )
    resolved_dfs = [nodes.select(rank.alias("rank"), rank.alias("mark")).limit(0)]
    while not active_edges.isEmpty():
        labels = _propagate_min_labels(active_edges)
        is_resolved = F.col("ancestor") == F.col("descendant")
        resolved_dfs.append(
            materialize(labels.filter(is_resolved).select("rank", "ancestor"))
        )
        active_edges = supersede(
            active_edges,
            _filter_same_label_edges(active_edges, labels.filter(~is_resolved)),
        )
        release_materialized(labels)

    assignments = functools.reduce(DataFrame.union, resolved_dfs)
    labeled_nodes = nodes.withColumn("rank", rank).join(assignments, "rank", "left")
    labeled_nodes = materialize(
        labeled_nodes.select("node", F.coalesce("mark", "rank").alias("mark"))
    )
    release_materialized(active_edges, *resolved_dfs)
    components = labeled_nodes.groupBy("mark").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_aggregate(labeled_nodes, components, "mark").drop("mark")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each ``rank`` with its minimum ``ancestor`` and ``descendant``, including itself."""
    ranks = edges.select(F.explode(F.array("src", "dst")).alias("rank")).distinct()
    labels = materialize(
        ranks.withColumns(dict.fromkeys(_LABEL_COLUMNS, F.col("rank")))
    )
    while True:
        labels = supersede(labels, _passed_on(labels, edges))
        if labels.filter(
            "ancestor < old_ancestor OR descendant < old_descendant"
        ).isEmpty():
            return labels


def _passed_on(firsts: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate ancestor labels forward and descendant labels backward along edges and known paths.

    Each node adopts its ancestor's ancestor (pointer jumping). It also sends its own ancestor to
    its previous descendant, and thus to all nodes that follow that one. Descendants are symmetric.
    """
    edge_routes_expr = (
        "stack(2, src, dst, true, dst, src, false) AS (rank, receiver, forward)"
    )
    label_routes_expr = "stack(2, ancestor, rank, true, descendant, rank, false)"
    pulled_labels = (
        edges.selectExpr(edge_routes_expr)
        .union(firsts.selectExpr(label_routes_expr))
        .join(firsts, "rank")
        .selectExpr(
            "receiver", "if(forward, ancestor, NULL)", "if(forward, NULL, descendant)"
        )
    )
    pushed_labels_expr = (
        "stack(2, old_descendant, ancestor, NULL, old_ancestor, NULL, descendant)"
    )
    candidates = pulled_labels.union(firsts.selectExpr(pushed_labels_expr)).toDF(
        "rank", "ancestor", "descendant"
    )
    current_labels = firsts.withColumns(
        {f"old_{name}": F.col(name) for name in candidates.columns[1:]}
    )
    merged = current_labels.unionByName(candidates, allowMissingColumns=True).groupBy(
        "rank"
    )
    return merged.agg(*[F.min(name).alias(name) for name in _LABEL_COLUMNS])


def _filter_same_label_edges(edges: DataFrame, firsts: DataFrame) -> DataFrame:
    """Keep edges whose endpoints are both in ``firsts`` with the same ancestor and descendant."""
    labels = firsts.select("rank", "ancestor", "descendant")
    src_labels, dst_labels = (
        labels.withColumnRenamed("rank", name) for name in ("src", "dst")
    )
    return (
        edges.join(src_labels, "src")
        .join(dst_labels, dst_labels.columns)
        .select("src", "dst")
    )
