"""Approximate analyses that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.incremental import VisitorSketchTable
from shoptrail.operators import estimates, similarity
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.runtime import new_scratch_path
from shoptrail.sources.tables import read_actions, read_log


def approx_unique_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users and sessions from stored daily sketches."""
    table = VisitorSketchTable(spark, new_scratch_path(spark, "visitor-sketches"))
    table.merge("all", read_log(spark, source))
    return table.read()


def approx_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each category's reach and the user overlap between each pair of categories."""
    return estimates.audience_overlap(read_actions(spark, source))


def approx_session_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate weekly percentiles of session duration and depth."""
    return estimates.session_quantiles(summarize_sessions(read_actions(spark, source)))


def approx_heavy_search_terms(spark: SparkSession, source: str) -> DataFrame:
    """Find heavy-hitter terms that account for at least 0.5% of all searches."""
    return estimates.heavy_hitter_search_terms(read_actions(spark, source))


def approx_similar_shoppers(spark: SparkSession, source: str) -> DataFrame:
    """Find account pairs that share at least half of their clicked products."""
    return similarity.similar_shoppers(read_actions(spark, source))


def approx_session_rates(spark: SparkSession, source: str) -> DataFrame:
    """Estimate bounce, search, order and payment rates from a 10% sample of sessions."""
    return estimates.sampled_session_rates(read_actions(spark, source))
