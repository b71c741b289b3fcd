"""Category and product analyses: popularity, funnels and affinity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import activity, affinity, categories, products
from shoptrail.operators.actions import explode_item_events
from shoptrail.sources.tables import read_actions, read_cities, read_products


def category_events(spark: SparkSession, source: str) -> DataFrame:
    """Explode each action into one row per category clicked, ordered or paid for."""
    return explode_item_events(read_actions(spark, source), "category")


def category_universe(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct categories with at least one click, order or payment."""
    return category_events(spark, source).select("category_id").distinct()


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return categories.category_counts(read_actions(spark, source))


def _count_by_category(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("category_id").agg(F.count("*").alias(name))


def category_click_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per category, omitting categories with no clicks."""
    return _count_by_category(
        categories.category_clicks(read_actions(spark, source)), "click_count"
    )


def category_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count orders per category, omitting categories with no orders."""
    category_id = F.explode("order_category_ids").alias("category_id")
    return _count_by_category(
        read_actions(spark, source).select(category_id), "order_count"
    )


def category_pay_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count payments per category, omitting categories with no payments."""
    category_id = F.explode("pay_category_ids").alias("category_id")
    return _count_by_category(
        read_actions(spark, source).select(category_id), "pay_count"
    )


def category_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all categories by clicks, then orders, then payments."""
    return categories.rank_categories(category_counts(spark, source))


def robot_free_category_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank categories excluding bot sessions, with the unfiltered rank for comparison."""
    actions = read_actions(spark, source)
    return categories.rank_categories_excluding_sessions(
        actions, activity.robot_sessions(actions)
    )


def top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the 10 highest-ranked categories."""
    return categories.top_categories(category_counts(spark, source))


def daily_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 categories per day with their previous-day rank."""
    return categories.daily_top_categories(read_actions(spark, source))


def clicks_in_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the click events for the top 10 categories."""
    actions = read_actions(spark, source)
    top_categories_df = top_categories(spark, source)
    clicks = categories.filter_clicks_by_categories(
        actions, top_categories_df, categories.DEFAULT_TOP
    )
    return clicks.select("category_id", "session_id", "user_id", "action_time")


def category_session_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per category and session."""
    return categories.session_clicks(read_actions(spark, source))


def top_sessions_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's 10 most active sessions with their share of its clicks."""
    return categories.top_sessions_with_share(category_session_clicks(spark, source))


def category_purchase_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions at each stage of the click-order-payment funnel, per category."""
    return categories.purchase_funnel(read_actions(spark, source))


def category_click_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Detect days when a category's clicks exceed twice its mean over the previous week."""
    return categories.detect_click_spikes(read_actions(spark, source))


def product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Summarize clicks, orders, payments, buyers and status for each listed product."""
    return products.product_performance(
        read_actions(spark, source), read_products(spark, source)
    )


def area_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 3 products by clicks in each sales area."""
    return products.area_top_products(
        read_actions(spark, source),
        read_products(spark, source),
        read_cities(spark, source),
    )


def basket_category_rules(spark: SparkSession, source: str) -> DataFrame:
    """Mine category association rules from orders, with support, confidence and lift."""
    return affinity.mine_category_rules(read_actions(spark, source))


def also_clicked_products(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's top 10 co-clicked products, based on shared sessions."""
    return affinity.top_co_clicked_products(read_actions(spark, source))
