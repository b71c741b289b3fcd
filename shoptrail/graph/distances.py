"""Multi-source shortest paths in a directed graph."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import join_aggregate
from shoptrail.runtime import materialize, release_materialized, supersede

PASSES_BEFORE_SHORTCUTS = 8

_MAX_DISTANCE = 2**31 - 1


def nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` in hops for each reachable ``node``.

    ``sources`` has a ``node`` column, and ``edges`` has ``src`` and ``dst``. Ties go to the
    smallest source. There is no depth limit. Most graphs converge in a few passes. Those that
    don't have long chains, such as crawler sessions, so each later pass also halves the chains.
    """
    edges = edges.select("src", "dst", F.lit(1).cast("long").alias("length"))
    distances = materialize(
        sources.select(
            "node",
            F.lit(0).cast("long").alias("distance"),
            F.col("node").alias("source"),
            F.lit(True).alias("improved"),
        )
    )
    for num_passes in itertools.count():
        frontier = distances.filter("improved")
        if frontier.isEmpty():
            release_materialized(edges)
            return distances.select("node", F.col("distance").cast("int"), "source")
        if num_passes >= PASSES_BEFORE_SHORTCUTS:
            edges = supersede(edges, _shortcut_edges(edges, distances))
            frontier = distances
        distances = supersede(distances, _relax(distances, frontier, edges))


def _relax(distances: DataFrame, frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the frontier's outgoing edges, keeping the shortest known path to each node."""
    candidates = edges.join(frontier, F.col("src") == F.col("node")).select(
        "dst", F.col("distance") + F.col("length"), "source", F.lit(True)
    )
    return (
        distances.withColumn("improved", F.lit(False))
        .union(candidates)
        .groupBy("node")
        .agg(F.min(F.struct("distance", "source", "improved")).alias("best"))
        .select("node", "best.*")
    )


def _shortcut_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Move the outgoing edges of each non-source node with in-degree 1 to its predecessor."""
    sources = distances.filter(F.col("distance") == 0).select(
        F.col("node").alias("src")
    )
    single_predecessors = (
        edges.groupBy("dst")
        .agg(
            F.count("*").alias("ways"),
            F.min("src").alias("via"),
            F.min("length").alias("lead"),
        )
        .filter(F.col("ways") == 1)
        .withColumnRenamed("dst", "src")
        .join(sources, "src", "left_anti")
    )
    extended = join_aggregate(edges, single_predecessors, "src", "left").select(
        F.coalesce("via", "src").alias("src"),
        "dst",
        F.coalesce(F.col("length") + F.col("lead"), "length").alias("length"),
    )
    # Edge lengths only keep doubling in a cycle that has no incoming edges.
    return extended.filter(F.col("length") <= _MAX_DISTANCE)
