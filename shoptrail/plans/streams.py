"""Analyses that replay the stored log through a streaming job and return its result."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.standard import PAGE_FLOW, TASK
from shoptrail.runtime import new_scratch_path
from shoptrail.sources.tables import read_cities, read_log, read_users
from shoptrail.streaming import conversion, ingest, orders, sessions, traffic
from shoptrail.streaming.base import StreamJob, replay


def _replay_job(
    spark: SparkSession, source: str, job: type[StreamJob], *settings
) -> DataFrame:
    return replay(
        job(spark, new_scratch_path(spark, "stream"), *settings),
        read_log(spark, source),
    )


def stream_ingest_actions(spark: SparkSession, source: str) -> DataFrame:
    """Ingest typed actions with exactly-once semantics across restarts."""
    return _replay_job(spark, source, ingest.IngestActions)


def stream_dedupe_actions(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the stream so each action is emitted once."""
    return _replay_job(spark, source, ingest.DedupeActions)


def stream_session_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update the session table, handling out-of-order actions."""
    return _replay_job(spark, source, sessions.SessionRollup)


def stream_session_stats(spark: SparkSession, source: str) -> DataFrame:
    """Incrementally update the session duration and depth report for the standard audience."""
    return _replay_job(
        spark, source, sessions.SessionStats, read_users(spark, source), TASK
    )


def stream_inactivity_visits(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize with a 30-minute inactivity gap, merging visits when late data closes the gap."""
    return _replay_job(spark, source, sessions.InactivityVisits)


def stream_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Maintain a live leaderboard of the top 10 categories."""
    return _replay_job(spark, source, traffic.TopCategories)


def stream_trending_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 3 categories by clicks in a one-hour window sliding every 10 minutes."""
    return _replay_job(spark, source, traffic.TrendingCategories)


def stream_area_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Count hourly views, searches, clicks, orders, payments and users per sales area."""
    return _replay_job(spark, source, traffic.AreaTraffic, read_cities(spark, source))


def stream_click_blocklist(spark: SparkSession, source: str) -> DataFrame:
    """Build a blocklist of users who clicked the same product at least 100 times in a day."""
    return _replay_job(spark, source, traffic.ClickBlocklist)


def stream_page_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Maintain page flow conversion rates, correcting them when late data changes a path."""
    return _replay_job(spark, source, conversion.PageConversion, PAGE_FLOW)


def stream_unpaid_orders(spark: SparkSession, source: str) -> DataFrame:
    """Emit alerts for ordered products with no payment within 30 minutes."""
    return _replay_job(spark, source, orders.UnpaidOrders)
