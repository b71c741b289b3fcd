"""Weighted PageRank, iterated to convergence.

Teleportation is uniform, including from dangling nodes, so the scores are proportional to the
solution of ``rank = 1 + flow(rank)``, where ``flow`` sends a damped share along every edge. This
avoids a global aggregation between steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.graph.damped_flow import solve_damped_flow
from shoptrail.graph.flow import MAX_LINKS_PER_SHARD, solve_flow
from shoptrail.operators.joins import join_aggregate


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_links_per_shard: int = MAX_LINKS_PER_SHARD,
) -> DataFrame:
    """Compute a ``score`` per ``node`` from ``edges`` with ``src``, ``dst`` and ``weight`` columns.

    The scores sum to 1. Iteration stops once no residual exceeds ``tolerance`` times its rank.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"Damping must be at least 0 and below 1, not {damping}.")
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    share = (F.col("weight") / F.col("out_weight") * damping).alias("share")
    links = join_aggregate(edges, out_weights, "src").select("src", "dst", share)
    teleport_supply = nodes.select("node", F.lit(1.0).alias("amount"))
    # Only numeric ids can be packed into arrays.
    solve = (
        solve_damped_flow
        if dict(teleport_supply.dtypes)["node"] == "bigint"
        else solve_flow
    )
    ranks = solve(links, teleport_supply, tolerance, max_links_per_shard)
    total = ranks.agg(F.sum("amount")).scalar()
    return ranks.select("node", (F.col("amount") / total).alias("score"))
