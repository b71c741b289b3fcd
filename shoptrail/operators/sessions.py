"""Aggregate timestamped actions into a session table with one row per session id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import collect_sorted_set
from shoptrail.functions.times import seconds_between
from shoptrail.operators.actions import session_rows

SUMMARY_COLUMNS = (
    "session_id",
    "user_id",
    "start_time",
    "end_time",
    "visit_length",
    "step_length",
)
INTEREST_COLUMNS = ("search_keywords", "click_category_ids")
ROLLUP_SCHEMA = (
    "session_id string, user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
    "visit_length bigint, step_length bigint, search_keywords array<string>, "
    "click_category_ids array<bigint>"
)


def summarize_sessions(
    actions: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each session's user, time range and action count, followed by ``extra_aggs``.

    ``user_id`` is the minimum signed-in user id, or null for a guest. ``visit_length`` is in
    seconds and ``step_length`` is a row count. The ``by`` columns are additional grouping keys.
    Partial aggregation runs before the shuffle, so even a huge session shuffles one row per task.
    """
    return (
        session_rows(actions)
        .groupBy("session_id", *by)
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            seconds_between(F.min("action_time"), F.max("action_time")).alias(
                "visit_length"
            ),
            F.count("*").alias("step_length"),
            *extra_aggs,
        )
    )


def merge_summaries(
    partial_summaries: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial session summaries into complete ones."""
    return partial_summaries.groupBy("session_id", *by).agg(
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        seconds_between(F.min("start_time"), F.max("end_time")).alias("visit_length"),
        F.sum("step_length").alias("step_length"),
        *extra_aggs,
    )


def interest_aggregates() -> list[Column]:
    """Return aggregate expressions for sorted, distinct search keywords and clicked categories."""
    return [
        collect_sorted_set("search_keyword").alias("search_keywords"),
        collect_sorted_set("click_category_id").alias("click_category_ids"),
    ]


def session_rollup(actions: DataFrame) -> DataFrame:
    """Build the full session table, with summary and interest columns."""
    return summarize_sessions(actions, *interest_aggregates())


def merge_rollups(partial_rollups: DataFrame) -> DataFrame:
    """Merge :func:`session_rollup` results computed from disjoint parts of the log."""
    merged_interests = [
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        for name in INTEREST_COLUMNS
    ]
    return merge_summaries(partial_rollups, *merged_interests)
