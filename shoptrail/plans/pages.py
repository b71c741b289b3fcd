"""Page path analyses: hops, conversion, funnels and engagement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import bootstrap, conversion, export, level_shifts, paths
from shoptrail.operators.actions import session_rows
from shoptrail.plans.standard import DATES, PAGE_FLOW
from shoptrail.sources.tables import read_actions, read_users


def page_hops(spark: SparkSession, source: str) -> DataFrame:
    """Pair each page view with the next one in its session."""
    return paths.page_hops(read_actions(spark, source))


def hops_in_flow(spark: SparkSession, source: str) -> DataFrame:
    """Return hops in the standard date range that match a page flow step."""
    hops = paths.page_hops(read_actions(spark, source, DATES))
    return conversion.hops_in_flow(hops, PAGE_FLOW)


def flow_conversion_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the single-hop conversion rate per page flow step in the standard date range."""
    return conversion.flow_conversion(read_actions(spark, source, DATES), PAGE_FLOW)


def conversion_rate_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute step conversion in the standard date range with session-level 95% bootstrap CIs."""
    return bootstrap.conversion_intervals(read_actions(spark, source, DATES), PAGE_FLOW)


def flow_hop_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count hops per page flow step in the standard date range."""
    return flow_conversion_rates(spark, source).select(
        "step", "from_page", "to_page", "hop_count"
    )


def flow_start_views(spark: SparkSession, source: str) -> DataFrame:
    """Count views of the flow's first page in the standard date range."""
    first_page_views = read_actions(spark, source, DATES).filter(
        F.col("page_id") == PAGE_FLOW[0]
    )
    return session_rows(first_page_views).agg(F.count("*").alias("start_views"))


def export_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Serialize the conversion rates into a single string for the conversion report."""
    return export.flatten_conversion(flow_conversion_rates(spark, source))


def daily_page_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily single-hop conversion rates for the page flow."""
    return conversion.daily_conversion(read_actions(spark, source), PAGE_FLOW)


def segment_page_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute single-hop conversion rates for the page flow by sex and age band."""
    actions = read_actions(spark, source)
    users = read_users(spark, source)
    return conversion.segment_conversion(actions, users, PAGE_FLOW)


def ordered_page_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions that follow the page flow in order, allowing other pages between steps."""
    return conversion.ordered_funnel(read_actions(spark, source), PAGE_FLOW)


def page_transition_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the page transition matrix, including site exits."""
    return paths.transition_matrix(read_actions(spark, source))


def flow_drop_offs(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 3 drop-off destinations for each page flow step."""
    return conversion.flow_drop_offs(page_transition_matrix(spark, source), PAGE_FLOW)


def page_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Compute views, entries, exits, bounces and dwell time per page."""
    return paths.page_engagement(read_actions(spark, source))


def top_page_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return the 100 most frequent paths of four consecutive pages as candidate page flows."""
    return paths.top_page_runs(read_actions(spark, source))


def landing_page_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the session conversion rate and time to order per landing page."""
    return paths.landing_page_conversion(read_actions(spark, source))


def traffic_level_shifts(spark: SparkSession, source: str) -> DataFrame:
    """Detect the start dates of level shifts in each page's traffic that last at least a week."""
    return level_shifts.detect_traffic_level_shifts(read_actions(spark, source))
