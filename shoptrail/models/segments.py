"""Audience segmentation using k-means on users' category clicks.

User vectors are stored sparsely, as one row per clicked category holding its share of the user's
clicks. Centroids use the same format, so no category has to be dropped. Sampling is hash-based, so
the segments are reproducible across runs.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import array_literal, hash_fraction, sum_each
from shoptrail.operators.categories import category_clicks
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.ranking import top
from shoptrail.runtime import materialize, release_materialized, supersede

_SEEDS_PER_SEGMENT = 4
# Sum products in fixed point so that identical users get identical sums regardless of row order.
_FIXED_POINT_SCALE = 10**15


def cluster_shoppers(
    actions: DataFrame,
    num_segments: int = 8,
    min_clicks: int = 5,
    tolerance: float = 0.005,
) -> DataFrame:
    """Cluster users with at least ``min_clicks`` clicks by their click share per category.

    Stops when an iteration's relative reduction in the sum of squared distances is at most
    ``tolerance``. ``distance`` is the Euclidean distance, over all categories, from the user's
    click shares to their segment's centroid.
    """
    shares = materialize(
        category_clicks(actions.filter(F.isnotnull("user_id")))
        .groupBy("user_id", "category_id")
        .agg(F.count("*").alias("clicks"))
        .withColumn("click_count", F.sum("clicks").over(Window.partitionBy("user_id")))
        .filter(F.col("click_count") >= min_clicks)
        .withColumn("share", F.col("clicks") / F.col("click_count"))
    )
    if shares.isEmpty():
        return _compute_centroid_distances(shares.withColumn("segment", F.lit(0)))
    assignments = _initialize_segments(shares, num_segments)
    previous_cost = math.inf
    while True:
        centroids = materialize(_compute_centroids(shares.join(assignments, "user_id")))
        assignments = supersede(
            assignments, _assign_nearest_centroid(shares, centroids)
        )
        release_materialized(centroids)
        cost = assignments.agg(F.sum("squared_distance")).first()[0]
        if cost >= previous_cost * (1 - tolerance):
            return _compute_centroid_distances(shares.join(assignments, "user_id"))
        previous_cost = cost


def _initialize_segments(shares: DataFrame, num_segments: int) -> DataFrame:
    """Assign each user an initial ``segment``, based on k-means|| (Bahmani et al., 2012).

    Samples several users per segment as seeds: first uniformly, then weighted by squared distance
    to the nearest existing seed. The resulting clusters are then merged.
    """
    batch_size = _SEEDS_PER_SEGMENT * num_segments
    assignments = (
        shares.select("user_id").distinct().withColumn("squared_distance", F.lit(1.0))
    )
    seeds = None
    for round_index in range(2):
        candidates = assignments.filter(F.col("squared_distance") > 1e-9)
        sampling_key = -F.log1p(-hash_fraction(F.lit(round_index), "user_id")) / F.col(
            "squared_distance"
        )
        sampled = shares.join(
            F.broadcast(top(candidates, [sampling_key, "user_id"], batch_size)),
            "user_id",
        ).select(
            (F.col("rank") - 1 + round_index * batch_size).alias("segment"),
            "category_id",
            F.col("share").alias("mean"),
        )
        seeds = (
            materialize(sampled)
            if seeds is None
            else supersede(seeds, seeds.union(sampled))
        )
        assignments = supersede(assignments, _assign_nearest_centroid(shares, seeds))
    release_materialized(seeds)
    segment_lookup = array_literal(
        _merge_groups(shares, assignments, 2 * batch_size, num_segments), "array<int>"
    )
    return supersede(
        assignments, assignments.withColumn("segment", segment_lookup[F.col("segment")])
    )


def _merge_groups(
    shares: DataFrame, assignments: DataFrame, num_groups: int, num_segments: int
) -> list[int]:
    """Merge groups using Ward linkage (Ward, 1963) and return the segment of each group.

    Only group sizes and centroid dot products are collected to the driver.
    """
    sizes = np.zeros(num_groups)
    dot_products = np.zeros((num_groups, num_groups))
    for group, size in assignments.groupBy("segment").count().collect():
        sizes[group] = size
    centroids = _compute_centroids(shares.join(assignments, "user_id"))
    pairs = centroids.join(
        centroids.toDF("other", "category_id", "other_mean"), "category_id"
    )
    dot_product_agg = (
        F.sum((F.col("mean") * F.col("other_mean") * _FIXED_POINT_SCALE).cast("long"))
        / _FIXED_POINT_SCALE
    )
    for group, other, dot in (
        pairs.groupBy("segment", "other").agg(dot_product_agg).collect()
    ):
        dot_products[group, other] = dot

    membership = np.diag(sizes)[sizes > 0]
    while len(membership) > num_segments:
        totals = membership.sum(axis=1, keepdims=True)
        gram = (membership / totals) @ dot_products @ (membership / totals).T
        squared_distances = gram.diagonal()[:, None] + gram.diagonal() - 2 * gram
        costs = squared_distances * totals * totals.T / (totals + totals.T)
        np.fill_diagonal(costs, np.inf)
        target, source = np.unravel_index(costs.argmin(), costs.shape)
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    return membership.argmax(axis=0).tolist()


def _compute_centroids(assigned_shares: DataFrame) -> DataFrame:
    """Compute each segment's centroid as its ``mean`` share of each clicked category."""
    user_count = F.round(F.sum("share").over(Window.partitionBy("segment")))
    totals = assigned_shares.groupBy("segment", "category_id").agg(*sum_each("share"))
    return totals.select(
        "segment", "category_id", (F.col("share") / user_count).alias("mean")
    )


def _assign_nearest_centroid(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return the ``segment`` of each user's nearest centroid and the ``squared_distance`` to it."""
    squared_norms = dict(
        centroids.groupBy("segment").agg(F.sum(F.col("mean") ** 2)).collect()
    )
    means = F.map_from_entries(F.collect_list(F.struct("segment", "mean"))).alias(
        "means"
    )
    distance_exprs = [
        F.expr(
            f"struct({squared_norm!r}D + sum(bigint({_FIXED_POINT_SCALE} * share * "
            f"(share - 2 * coalesce(means[{segment}], 0)))) / {_FIXED_POINT_SCALE} AS square, {segment} AS id)"
        )
        for segment, squared_norm in squared_norms.items()
    ]
    return (
        join_aggregate(
            shares, centroids.groupBy("category_id").agg(means), "category_id", "left"
        )
        .groupBy("user_id")
        .agg(F.array_min(F.array(*distance_exprs)).alias("nearest"))
        .selectExpr(
            "user_id",
            "nearest.id AS segment",
            "abs(nearest.square) AS squared_distance",
        )
    )


def _compute_centroid_distances(assigned_shares: DataFrame) -> DataFrame:
    """Compute each user's distance to their centroid without densifying the user's vector."""
    segment_window = Window.partitionBy("segment")
    share, mean = F.col("share"), F.col("mean")
    centroids = materialize(
        _compute_centroids(assigned_shares).withColumn(
            "mean_square", F.sum(mean**2).over(segment_window)
        )
    )
    unclicked_squared_distance = F.greatest(
        F.max("mean_square") - F.sum(mean**2), F.lit(0.0)
    )
    return (
        assigned_shares.join(centroids, ["segment", "category_id"])
        .groupBy("user_id", "click_count", "segment")
        .agg(
            F.sqrt(F.sum((share - mean) ** 2) + unclicked_squared_distance).alias(
                "distance"
            )
        )
    )
