"""Graph, Markov chain and frequent pattern analyses of the action log."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.graph import components, markov, products
from shoptrail.operators import mining
from shoptrail.sources.tables import read_actions


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of accounts that share sessions, e.g. households or click farms."""
    return components.linked_accounts(read_actions(spark, source))


def product_click_rank(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's PageRank in the click transition graph."""
    return products.click_rank(read_actions(spark, source))


def product_click_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute shortest-path distances from the 10 most clicked products to the other products."""
    return products.click_distance(read_actions(spark, source))


def product_communities(spark: SparkSession, source: str) -> DataFrame:
    """Detect product communities in the click transition graph."""
    return products.click_communities(read_actions(spark, source))


def navigation_traps(spark: SparkSession, source: str) -> DataFrame:
    """Find the product click graph's strongly connected components and identify the sinks."""
    return products.navigation_traps(read_actions(spark, source))


def page_payment_probability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the probability of reaching a payment from each page."""
    return markov.payment_probability(read_actions(spark, source))


def page_removal_effect(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how much conversion would remain if each page were removed."""
    return markov.removal_effect(read_actions(spark, source))


def frequent_category_sets(spark: SparkSession, source: str) -> DataFrame:
    """Mine all frequent itemsets of categories ordered together."""
    return mining.frequent_category_sets(read_actions(spark, source))


def frequent_page_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Mine frequent page sequences from sessions, allowing gaps."""
    return mining.frequent_page_sequences(read_actions(spark, source))
