"""Session analyses: summaries, audiences, distributions, samples and activity over time."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.buckets import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS
from shoptrail.functions.times import day_of
from shoptrail.jobs import ingest, session_mart
from shoptrail.jobs.reports import draw_sample
from shoptrail.operators import (
    activity,
    audience,
    distribution,
    export,
    sampling,
    sessions,
)
from shoptrail.params import Audience
from shoptrail.plans import standard
from shoptrail.plans.standard import AUDIENCE, DATES, SAMPLE_SEED, SAMPLE_SIZE, TASK
from shoptrail.sources.catalog import create_scratch_database
from shoptrail.sources.tables import read_actions, read_users

_PROFILE_AUDIENCE = dataclasses.replace(
    AUDIENCE,
    professionals=standard.PROFESSIONALS,
    cities=standard.CITIES,
    sex=standard.SEX,
)
_INTEREST_AUDIENCE = Audience(
    keywords=standard.KEYWORDS, category_ids=standard.CATEGORY_IDS
)


def _load_all_sessions(spark: SparkSession, source: str) -> DataFrame:
    return sessions.summarize_sessions(read_actions(spark, source))


def _load_audience_sessions(
    spark: SparkSession, source: str, members: Audience
) -> DataFrame:
    actions = read_actions(spark, source, DATES)
    users = read_users(spark, source)
    return audience.audience_sessions(actions, users, members)


def session_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Build one row per session with its user, time span, depth, keywords and categories."""
    return sessions.session_rollup(read_actions(spark, source))


def session_interests(spark: SparkSession, source: str) -> DataFrame:
    """Return each session's distinct keywords and clicked categories."""
    return session_rollup(spark, source).select(
        "session_id", *sessions.INTEREST_COLUMNS
    )


def session_user_join(spark: SparkSession, source: str) -> DataFrame:
    """Inner-join sessions in the standard date range to user profiles."""
    return _load_audience_sessions(spark, source, Audience())


def bucketed_session_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Inner-join all sessions to user profiles using bucketed tables."""
    database = create_scratch_database(spark)
    session_mart.build_mart(
        read_actions(spark, source), read_users(spark, source), database
    )
    return session_mart.read_mart_sessions(spark, database)


def release_anonymous_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Publish and return sessions with IDs removed and k-anonymous user profiles (k=5)."""
    return ingest.publish_anonymous_sessions(
        spark, source, create_scratch_database(spark)
    )


def filter_age(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions of users aged 20 to 50."""
    return _load_audience_sessions(spark, source, AUDIENCE)


def filter_professional(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions of users matching the campaign's profession filter."""
    return _load_audience_sessions(
        spark, source, Audience(professionals=standard.PROFESSIONALS)
    )


def filter_city(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions of users matching the campaign's home city filter."""
    return _load_audience_sessions(spark, source, Audience(cities=standard.CITIES))


def filter_sex(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions of users matching the campaign's sex filter."""
    return _load_audience_sessions(spark, source, Audience(sex=standard.SEX))


def filter_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions with a search for any of the campaign's keywords."""
    return _load_audience_sessions(spark, source, Audience(keywords=standard.KEYWORDS))


def filter_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions with a click in any of the campaign's categories."""
    return _load_audience_sessions(
        spark, source, Audience(category_ids=standard.CATEGORY_IDS)
    )


def filter_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions matching all six campaign filters."""
    campaign_audience = dataclasses.replace(
        _PROFILE_AUDIENCE,
        keywords=standard.KEYWORDS,
        category_ids=standard.CATEGORY_IDS,
    )
    return _load_audience_sessions(spark, source, campaign_audience)


def filter_sessions_by_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return sessions matching the campaign's age, profession, city and sex filters."""
    filtered_df = _load_audience_sessions(spark, source, _PROFILE_AUDIENCE)
    metric_columns = ("start_time", "visit_length", "step_length")
    return filtered_df.select(
        "session_id", "user_id", *audience.PROFILE_COLUMNS, *metric_columns
    )


def filter_sessions_by_interest(spark: SparkSession, source: str) -> DataFrame:
    """Return session rollup rows matching the campaign's keyword and category filters."""
    actions = read_actions(spark, source, DATES)
    users = read_users(spark, source)
    filtered_df = audience.audience_sessions(
        actions, users, _INTEREST_AUDIENCE, *sessions.interest_aggregates()
    )
    return filtered_df.drop(*audience.PROFILE_COLUMNS)


def visit_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions in each of the nine duration buckets."""
    return distribution.histogram(
        _load_all_sessions(spark, source), VISIT_LENGTH_BUCKETS
    )


def step_length_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions in each of the six depth buckets."""
    return distribution.histogram(
        _load_all_sessions(spark, source), STEP_LENGTH_BUCKETS
    )


def daily_session_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily histograms of session duration and depth."""
    sessions_with_day = _load_all_sessions(spark, source).withColumn(
        "day", day_of("start_time")
    )
    return distribution.histogram(sessions_with_day, by=["day"])


def session_bucket_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute the standard audience's session count and the rounded share of each bucket."""
    return distribution.bucket_ratios(
        distribution.bucket_counts(filter_age(spark, source))
    )


def segment_session_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate session metrics by sex, profession and home city, with all subtotals."""
    return audience.segment_cube(read_actions(spark, source), read_users(spark, source))


def sessions_per_hour(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions by start day and hour."""
    return sampling.sessions_per_hour(_load_all_sessions(spark, source))


def hourly_sample_quotas(spark: SparkSession, source: str) -> DataFrame:
    """Allocate the sample size across (day, hour) strata for all sessions."""
    return sampling.sample_quotas(_load_all_sessions(spark, source), SAMPLE_SIZE)


def sample_quotas(spark: SparkSession, source: str) -> DataFrame:
    """Allocate the sample size across (day, hour) strata for the standard audience."""
    return sampling.sample_quotas(filter_age(spark, source), SAMPLE_SIZE)


def stratified_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return the IDs and start times of sessions sampled from the standard audience."""
    return draw_sample(spark, source, TASK, SAMPLE_SIZE, SAMPLE_SEED)


def sampled_session_details(spark: SparkSession, source: str) -> DataFrame:
    """Return all actions in the sampled sessions so analysts can replay them."""
    actions = read_actions(spark, source, DATES)
    return sampling.sampled_actions(
        actions, stratified_sample(spark, source), SAMPLE_SIZE
    )


def export_session_sample(spark: SparkSession, source: str) -> DataFrame:
    """Convert all sessions to the sample report's string-only schema."""
    return export.flatten_sessions(session_rollup(spark, source))


def inactivity_visits(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after a gap of over 30 minutes."""
    return activity.inactivity_visits(read_actions(spark, source))


def robot_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Detect bot sessions, defined as those with at least 40 actions within one minute."""
    return activity.robot_sessions(read_actions(spark, source))


def concurrent_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Compute peak concurrent sessions per hour for capacity planning."""
    return activity.concurrent_sessions(_load_all_sessions(spark, source))
