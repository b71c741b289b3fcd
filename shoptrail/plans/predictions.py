"""Models trained on the action log. Predictions are returned alongside actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    churn,
    embeddings,
    forecast,
    outliers,
    recommend,
    search_intent,
    segments,
    sessions,
)
from shoptrail.plans.standard import (
    ONE_WEEK_HOLDOUT,
    PAGE_FLOW,
    THREE_WEEK_HOLDOUT,
    TWO_WEEK_HOLDOUT,
)
from shoptrail.sources.tables import read_actions, read_users


def predict_session_payment(spark: SparkSession, source: str) -> DataFrame:
    """Predict each session's payment probability after its first three page views."""
    actions = read_actions(spark, source)
    users = read_users(spark, source)
    return sessions.predict_payment(actions, users, THREE_WEEK_HOLDOUT, PAGE_FLOW)


def predict_next_page(spark: SparkSession, source: str) -> DataFrame:
    """Predict a visitor's next page, for prefetching and navigation hints."""
    return sessions.predict_next_page(read_actions(spark, source), THREE_WEEK_HOLDOUT)


def predict_user_churn(spark: SparkSession, source: str) -> DataFrame:
    """Predict each known user's risk of churn, defined as no activity in the next two weeks."""
    actions = read_actions(spark, source)
    users = read_users(spark, source)
    return churn.predict_churn(actions, users, TWO_WEEK_HOLDOUT)


def recommend_products(spark: SparkSession, source: str) -> DataFrame:
    """Recommend 10 unseen products to each user."""
    return recommend.recommend_products(read_actions(spark, source), TWO_WEEK_HOLDOUT)


def cluster_shoppers(spark: SparkSession, source: str) -> DataFrame:
    """Cluster users into eight audience segments based on their category clicks."""
    return segments.cluster_shoppers(read_actions(spark, source))


def classify_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """Predict the intended category of each search."""
    return search_intent.classify_searches(
        read_actions(spark, source), THREE_WEEK_HOLDOUT
    )


def forecast_category_demand(spark: SparkSession, source: str) -> DataFrame:
    """Forecast next week's daily demand per category, measured in sessions."""
    return forecast.forecast_demand(read_actions(spark, source), ONE_WEEK_HOLDOUT)


def learn_product_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Train product embeddings for similarity search."""
    return embeddings.build_product_embeddings(read_actions(spark, source))


def score_unusual_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Compute each session's anomaly score and identify what drives it."""
    return outliers.score_sessions(read_actions(spark, source))
