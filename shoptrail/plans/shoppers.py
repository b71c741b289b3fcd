"""Shopper analyses: searches, purchases and retention."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import experiments, purchases, search, spelling, users
from shoptrail.plans.standard import SPLIT_TEST_DAYS, SPLIT_TEST_SALT, SPLIT_TEST_START
from shoptrail.sources.tables import read_actions, read_products, read_users


def weekly_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 search terms per week with their previous-week counts."""
    return search.weekly_top_terms(read_actions(spark, source))


def search_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute clicks, orders and payments to the preceding search."""
    return search.search_attribution(read_actions(spark, source))


def misspelt_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """Match likely misspellings to much more frequent search terms with similar spelling."""
    return spelling.find_misspelt_terms(read_actions(spark, source))


def search_refinements(spark: SparkSession, source: str) -> DataFrame:
    """Derive related searches from visitors' follow-up queries."""
    return search.search_refinements(read_actions(spark, source))


def fruitless_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 100 zero-click search terms, which may indicate product catalog gaps."""
    return search.get_top_zero_click_terms(read_actions(spark, source))


def order_payment_matching(spark: SparkSession, source: str) -> DataFrame:
    """Match each ordered product to its payment within one day, if any."""
    return purchases.match_payments(purchases.order_ledger(read_actions(spark, source)))


def purchase_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute purchases to pages using first-touch, last-touch and linear models."""
    return purchases.purchase_attribution(read_actions(spark, source))


def browse_abandoners(spark: SparkSession, source: str) -> DataFrame:
    """Build a retargeting audience of users who repeatedly view a product without buying it."""
    return purchases.find_browse_abandoners(
        read_actions(spark, source),
        read_users(spark, source),
        read_products(spark, source),
    )


def user_activity_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Build an activity profile for each account."""
    return users.build_activity_profiles(
        read_actions(spark, source), read_users(spark, source)
    )


def buyer_value_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and volume."""
    return users.buyer_value_scores(read_actions(spark, source))


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Count each weekly cohort's retained users in every subsequent week."""
    return users.weekly_retention(read_actions(spark, source))


def weekly_user_growth(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return users.weekly_growth(read_actions(spark, source))


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users, plus new users and stickiness."""
    return users.rolling_active_users(read_actions(spark, source))


def search_autocomplete(spark: SparkSession, source: str) -> DataFrame:
    """Build an autocomplete table of the top 10 search terms per prefix."""
    return search.get_autocomplete_suggestions(read_actions(spark, source))


def repeat_purchase_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate time to second purchase, accounting for right-censoring at the end of the log."""
    return users.repeat_purchase_survival(read_actions(spark, source))


def split_test_readout(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the preset A/B test's effect on sessions, orders and payments, with standard errors."""
    return experiments.split_test_readout(
        read_actions(spark, source), SPLIT_TEST_START, SPLIT_TEST_DAYS, SPLIT_TEST_SALT
    )
