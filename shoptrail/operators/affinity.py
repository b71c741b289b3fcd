"""Co-occurrence analysis of categories within an order and products within a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.actions import has_session
from shoptrail.operators.cooccurrence import find_cooccurring_items
from shoptrail.operators.timeline import deduplicate_with_counts
from shoptrail.runtime import materialize


def order_baskets(actions: DataFrame) -> DataFrame:
    """Return a row per action with ordered categories, deduplicated and sorted as ``items``."""
    orders = actions.filter(F.size("order_category_ids") > 0)
    return orders.select(
        F.sort_array(F.array_distinct("order_category_ids")).alias("items")
    )


def mine_category_rules(actions: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute support, confidence and lift of category pairs in ``min_baskets`` or more baskets."""
    baskets = materialize(deduplicate_with_counts(order_baskets(actions), "items"))
    basket_items = baskets.select(
        F.md5(F.col("items").cast("string")).alias("group"),
        F.explode("items").alias("item"),
        F.col("copies").alias("weight"),
    )
    total_baskets = baskets.agg(F.sum("copies")).scalar()
    confidence = F.col("shared") / F.col("total")
    return find_cooccurring_items(basket_items, min_baskets).select(
        F.col("item").alias("category_id"),
        F.col("other_item").alias("other_category_id"),
        F.col("shared").alias("baskets"),
        (F.col("shared") / total_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_total") / total_baskets)).alias("lift"),
    )


def top_co_clicked_products(
    actions: DataFrame, k: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return each product's ``k`` most co-clicked products by session, with cosine similarity."""
    session_items = (
        actions.filter(has_session() & F.isnotnull("click_product_id"))
        .select(
            F.col("session_id").alias("group"), F.col("click_product_id").alias("item")
        )
        .distinct()
        .withColumn("weight", F.lit(1))
    )
    norm = F.sqrt(F.col("total").cast("double") * F.col("other_total"))
    return find_cooccurring_items(session_items, min_sessions, k).select(
        F.col("item").alias("product_id"),
        "rank",
        F.col("other_item").alias("other_product_id"),
        F.col("shared").alias("shared_sessions"),
        (F.col("shared") / norm).alias("similarity"),
    )
