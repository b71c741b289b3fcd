"""Community detection on weighted graphs by greedy modularity optimization."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_fraction, sum_if, sum_each
from shoptrail.operators.joins import join_aggregate
from shoptrail.runtime import materialize, release_materialized

# If all nodes moved at once, neighbours would oscillate between each other's communities.
_MOVE_FRACTION = 0.75


def find_communities(
    nodes: DataFrame, edges: DataFrame, min_gain: float = 0.01, seed: int = 42
) -> DataFrame:
    """Return each ``node`` with its ``strength``, ``community`` and ``community_size``.

    ``edges`` has ``src``, ``dst`` and ``weight``; direction is ignored. A community's id is its
    smallest node id. This is the local-moving phase of the Louvain method, run in parallel until
    the average modularity gain over two iterations falls below ``min_gain``.
    """
    # Zero-weight self-loops make each node's current community one of its candidates.
    adjacency = (
        edges.select("src", "dst", "weight")
        .union(edges.select("dst", "src", "weight"))
        .union(nodes.select("node", "node", F.lit(0)))
    )
    assignments = materialize(
        adjacency.groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("strength"))
        .withColumn("community", F.col("node"))
    )
    adjacency = materialize(
        adjacency.join(assignments.drop("community").toDF("src", "own_strength"), "src")
    )
    total_strength = assignments.agg(F.sum("strength")).first()[0]

    best, modularities = assignments, []
    for iteration in itertools.count() if total_strength else ():
        materialized = {best, assignments}
        updated = materialize(
            _reassign_communities(
                assignments.drop("fit_before"),
                adjacency,
                total_strength,
                seed + iteration,
            )
        )
        modularities.append(
            updated.agg(F.sum("fit_before")).first()[0] / total_strength
        )
        converged = (
            len(modularities) > 3 and modularities[-1] - modularities[-3] < 2 * min_gain
        )
        if modularities[-1] == max(modularities):
            # If modularity is still improving at convergence, keep the last iteration's moves too.
            best = updated if converged else assignments
        assignments = updated
        release_materialized(*materialized - {best})
        if converged:
            break
    release_materialized(adjacency, *{assignments} - {best})

    communities = best.groupBy("community").agg(
        F.min("node").alias("name"), F.count("*").alias("community_size")
    )
    return join_aggregate(best, communities, "community").select(
        "node", "strength", F.col("name").alias("community"), "community_size"
    )


def _reassign_communities(
    assignments: DataFrame, adjacency: DataFrame, total_strength: int, seed: int
) -> DataFrame:
    """Move a sample of the nodes to the community with the highest modularity gain.

    ``fit_before`` sums to the unnormalized modularity before the moves.
    """
    is_self_loop = F.col("src") == F.col("dst")
    candidates = (
        adjacency.join(assignments, F.col("dst") == F.col("node"))
        .groupBy(F.col("src").alias("node"), "own_strength", "community")
        .agg(*sum_each("weight"), F.bool_or(is_self_loop).alias("is_own"))
        .withColumnRenamed("own_strength", "strength")
    )
    volumes = assignments.groupBy("community").agg(F.sum("strength").alias("volume"))
    strength = F.col("strength")
    is_current = F.col("is_own")
    modularity_term = F.col("weight") - strength * (F.col("volume") / total_strength)
    gain = F.when(
        is_current, modularity_term + strength * (strength / total_strength)
    ).otherwise(modularity_term)
    may_move = hash_fraction(F.lit(seed), "node") < _MOVE_FRACTION
    return (
        join_aggregate(candidates.filter(is_current | may_move), volumes, "community")
        .groupBy("node", "strength")
        .agg(
            F.max(F.struct(gain, is_current, "community"))["community"].alias(
                "community"
            ),
            sum_if(is_current, modularity_term).alias("fit_before"),
        )
    )
