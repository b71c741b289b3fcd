"""Recommend products that a user hasn't interacted with yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_bucket, zero_if_null, sum_each
from shoptrail.functions.times import timestamp_literal
from shoptrail.operators.actions import explode_item_events, user_rows
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.timeline import SlicedWindow, repeat_rows
from shoptrail.runtime import materialize
from shoptrail.schemas import NO_ID

# Implicit feedback weights: how strongly each interaction type signals a user's preference.
ENGAGEMENT_WEIGHTS = {"click": 1, "order": 2, "pay": 3}

_USER_PRODUCT_KEYS = ["user_id", "product_id"]
_SALTS_PER_POPULARITY = 64


def recommend_products(actions: DataFrame, holdout: date, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` products, excluding those clicked or bought before ``holdout``.

    A product's score is its category's share of the user's engagement times the product's share of
    the category's users, and the top ``k`` is exact. If a user's categories have too few unseen
    products, the list is backfilled with popular products, which get negative scores.
    """
    history = user_rows(actions).filter(
        F.col("action_time") < timestamp_literal(holdout)
    )
    kind = F.col("kind")
    engagement = F.map_from_arrays(
        F.lit(list(ENGAGEMENT_WEIGHTS)), F.lit(list(ENGAGEMENT_WEIGHTS.values()))
    )
    interactions = materialize(
        explode_item_events(history, "product", ["user_id", "click_category_id"])
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            F.max(engagement[kind]).alias("engagement"),
            F.min(F.when(kind == "click", F.col("click_category_id"))).alias(
                "clicked_as"
            ),
        )
    )
    products = materialize(_summarize_products(interactions))

    affinities = (
        interactions.join(products, "product_id")
        .groupBy("user_id", "category_id")
        .agg(*sum_each("engagement"), (F.count("*") + k).alias("depth"))
    )
    category_rankings = _rank_by_popularity(
        _with_group_share(products, "category_id", "users", "popularity"),
        ["category_id"],
    )
    # If a user has seen n products in a category, its top n + k include the top k unseen ones.
    candidates = (
        repeat_rows(
            _with_group_share(affinities, "user_id", "engagement", "taste"),
            "depth",
            "place",
        )
        .join(category_rankings, ["category_id", "place"])
        .select(
            *_USER_PRODUCT_KEYS, (F.col("taste") * F.col("popularity")).alias("score")
        )
    )
    by_score = [F.desc("score"), "product_id"]
    personalized = materialize(
        top_per_group(
            candidates.join(interactions, _USER_PRODUCT_KEYS, "left_anti"),
            ["user_id"],
            by_score,
            k,
        )
    ).drop("rank")

    recommendations = personalized.unionByName(
        _popular_fallback(interactions, personalized, products, k)
    )
    ranked = top_per_group(recommendations, ["user_id"], by_score, k)
    return ranked.select("user_id", "rank", "product_id", "score")


def _summarize_products(interactions: DataFrame) -> DataFrame:
    """Return each product's ``users`` count and the category that most users clicked it under."""
    counts = interactions.groupBy("product_id", "clicked_as").agg(
        F.count("*").alias("users")
    )
    top_category = F.max(F.struct(F.isnotnull("clicked_as"), "users", "clicked_as"))[
        "clicked_as"
    ]
    return counts.groupBy("product_id").agg(
        F.coalesce(top_category, F.lit(NO_ID)).alias("category_id"), *sum_each("users")
    )


def _with_group_share(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: each row's share of its group's ``value_col`` total."""
    totals = df.groupBy(group_col).agg(F.sum(value_col).alias(output_col))
    return join_aggregate(df, totals, group_col).withColumn(
        output_col, F.col(value_col) / F.col(output_col)
    )


def _rank_by_popularity(products: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add ``place``: the 1-based rank by descending ``users`` within ``partition_cols``."""
    salt = hash_bucket(_SALTS_PER_POPULARITY, "product_id")
    salted = products.withColumn("tier", salt - F.col("users") * _SALTS_PER_POPULARITY)
    window = SlicedWindow(partition_cols, ["tier", "product_id"], F.col("tier"))
    ranked = window.sum_before(salted, F.lit(1), "ahead")
    return ranked.select(*products.columns, (F.col("ahead") + 1).alias("place"))


def _popular_fallback(
    interactions: DataFrame, personalized: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return popular unseen products for users with fewer than ``k`` personalized recommendations.

    If a user has seen ``n`` products, the ``n + k`` most popular include at least ``k`` unseen.
    """
    fallback_users = (
        interactions.groupBy("user_id")
        .agg((F.count("*") + k).alias("depth"))
        .join(personalized.groupBy("user_id").count(), "user_id", "left")
        .filter(zero_if_null("count") < k)
        .select("user_id", "depth")
    )
    return (
        repeat_rows(fallback_users, "depth", "place")
        .join(_rank_by_popularity(products, []), "place")
        .join(
            interactions.select(*_USER_PRODUCT_KEYS).union(
                personalized.select(*_USER_PRODUCT_KEYS)
            ),
            _USER_PRODUCT_KEYS,
            "left_anti",
        )
        .select(*_USER_PRODUCT_KEYS, (-1 / F.col("users")).alias("score"))
    )
