"""The graph of transitions between clicked products, and product metrics derived from it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.graph.communities import find_communities
from shoptrail.graph.distances import nearest_sources
from shoptrail.graph.pagerank import pagerank
from shoptrail.graph.strong_components import strongly_connected_components
from shoptrail.operators.actions import session_rows
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.timeline import build_timeline_window
from shoptrail.runtime import materialize


class ClickGraph(NamedTuple):
    """One ``node`` per clicked product, and edges from ``src`` to ``dst`` with a ``weight``."""

    nodes: DataFrame
    edges: DataFrame


def _select_clicks(actions: DataFrame) -> DataFrame:
    clicks = session_rows(actions.filter(F.isnotnull("click_product_id")))
    product = F.col("click_product_id").alias("node")
    return clicks.select("session_id", "action_time", "page_id", product)


def build_click_graph(actions: DataFrame) -> ClickGraph:
    """Build the graph by counting consecutive clicks on different products within a session."""
    session_window = build_timeline_window(["session_id"], "page_id", "node")
    transitions = materialize(
        session_window.lead(_select_clicks(actions).distinct(), dst="node")
        .groupBy(F.col("node").alias("src"), F.nullif("dst", "node").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    nodes = transitions.select(F.col("src").alias("node")).distinct()
    return ClickGraph(nodes, transitions.filter(F.isnotnull("dst")))


def click_rank(actions: DataFrame) -> DataFrame:
    """Return each product's in-degree, out-degree and PageRank ``score``."""
    nodes, edges = build_click_graph(actions)
    degrees = (
        edges.select(F.posexplode(F.array("dst", "src")).alias("end", "node"))
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == 0).alias("in_degree"),
            F.count_if(F.col("end") == 1).alias("out_degree"),
        )
    )
    scored = pagerank(nodes, edges).join(degrees, "node", "left").fillna(0)
    return scored.select(
        F.col("node").alias("product_id"), "in_degree", "out_degree", "score"
    )


def click_distance(actions: DataFrame, sources: int = 10) -> DataFrame:
    """Return each product's shortest distance from the top ``sources`` products by session count.

    ``source_id`` is the nearest source, the smallest on ties. Both are null if unreachable.
    """
    nodes, edges = build_click_graph(actions)
    top_products = (
        _select_clicks(actions)
        .groupBy("node")
        .agg(F.count_distinct("session_id").alias("sessions"))
        .orderBy(F.desc("sessions"), "node")
        .limit(sources)
    )
    distances = nodes.join(nearest_sources(top_products, edges), "node", "left")
    return distances.toDF("product_id", "distance", "source_id")


def click_communities(actions: DataFrame) -> DataFrame:
    """Detect product communities in the click graph, without using categories."""
    communities = find_communities(*build_click_graph(actions))
    return communities.toDF("product_id", "strength", "community_id", "community_size")


def navigation_traps(actions: DataFrame) -> DataFrame:
    """Return each product's strongly connected component with its entry and exit edge counts.

    A ``trap`` is a component with incoming edges but no outgoing edges.
    """
    nodes, edges = build_click_graph(actions)
    components = materialize(strongly_connected_components(nodes, edges))
    node_components = components.select("node", "component")
    component_degrees = (
        edges.join(node_components.toDF("src", "left"), "src")
        .join(node_components.toDF("dst", "entered"), "dst")
        .filter(F.col("left") != F.col("entered"))
        .select(F.posexplode(F.array("entered", "left")).alias("end", "component"))
        .groupBy("component")
        .agg(
            F.count_if(F.col("end") == 0).alias("entries"),
            F.count_if(F.col("end") == 1).alias("exits"),
        )
    )
    product_stats = join_aggregate(
        components, component_degrees, "component", "left"
    ).fillna(0)
    return product_stats.select(
        F.col("node").alias("product_id"),
        F.col("component").alias("component_id"),
        F.col("size").alias("component_size"),
        "entries",
        "exits",
        ((F.col("entries") > 0) & (F.col("exits") == 0)).alias("trap"),
    )
