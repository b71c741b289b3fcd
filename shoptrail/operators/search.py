"""Search analytics: top terms, attribution, query refinements and autocomplete.

All operators use the search *term*: the keyword, lowercased and with whitespace normalized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_if
from shoptrail.functions.text import null_if_empty, search_term
from shoptrail.functions.times import MINUTE, epoch_seconds, week_start
from shoptrail.operators.actions import (
    has_session,
    is_click,
    is_order,
    is_payment,
    is_search,
    session_rows,
    filter_timed_actions,
    filter_not_null,
)
from shoptrail.operators.ranking import top, top_per_group
from shoptrail.operators.timeline import (
    deduplicate_with_counts,
    add_forward_asof_value,
    build_timeline_window,
)


def filter_searches(actions: DataFrame) -> DataFrame:
    """Return search actions with their normalized ``term``, dropping null terms."""
    searches = actions.filter(is_search()).withColumn(
        "term", search_term("search_keyword")
    )
    return filter_not_null(searches, "term")


def weekly_top_terms(actions: DataFrame, k: int = 20) -> DataFrame:
    """Return each week's ``k`` most searched terms, with their previous week's search counts."""
    weekly_counts = (
        filter_timed_actions(filter_searches(actions))
        .groupBy(week_start("action_time").alias("week"), "term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct(null_if_empty("session_id")).alias("sessions"),
        )
    )
    term_window = Window.partitionBy("term").orderBy("week")
    is_consecutive_week = F.datediff("week", F.lag("week").over(term_window)) == 7
    previous_searches = F.when(
        is_consecutive_week, F.lag("searches").over(term_window)
    ).otherwise(0)
    ranked_df = top_per_group(
        weekly_counts.withColumn("previous_searches", previous_searches),
        ["week"],
        [F.desc("searches"), "term"],
        k,
    )
    return ranked_df.select(
        "week", "rank", "term", "searches", "sessions", "previous_searches"
    )


def search_attribution(actions: DataFrame) -> DataFrame:
    """Count searches and attributed clicks, orders and payments per term.

    Uses last-touch attribution: each action is attributed to the session's latest search at or
    before it. Ties within the same second are broken by the lexicographically smallest term.
    """
    outcomes = {
        "click_rows": is_click(),
        "order_rows": is_order(),
        "payment_rows": is_payment(),
    }
    relevant_actions = session_rows(
        actions.filter(is_search() | is_click() | is_order() | is_payment())
    )
    events = deduplicate_with_counts(
        relevant_actions,
        "session_id",
        "action_time",
        search_term("search_keyword").alias("term"),
        *[condition.alias(name) for name, condition in outcomes.items()],
    )
    recency_key = F.struct(-epoch_seconds("action_time"), "term")
    attributed_df = build_timeline_window(["session_id"]).running_min(
        events, F.when(F.isnotnull("term"), recency_key), "latest"
    )
    term_roles = F.posexplode(F.array("term", "latest.term")).alias("role", "term")
    is_searched_term = F.col("role") == 0
    is_attributed_term = F.col("role") == 1
    return (
        attributed_df.select("copies", *outcomes, term_roles)
        .filter(F.isnotnull("term"))
        .groupBy("term")
        .agg(
            sum_if(is_searched_term, "copies").alias("searches"),
            *[
                sum_if(is_attributed_term & F.col(name), "copies").alias(name)
                for name in outcomes
            ],
        )
    )


def search_outcomes(actions: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Match each distinct search to its session's next category click within ``window_seconds``.

    ``category_id`` and ``click_time`` are null if unmatched. Ties use the smallest category id.
    """
    category_id = F.col("click_category_id")
    events = (
        session_rows(actions.filter(is_search() | category_id.isNotNull()))
        .select(
            "session_id",
            "action_time",
            search_term("search_keyword").alias("term"),
            category_id,
        )
        .distinct()
    )
    click = F.when(category_id.isNotNull(), F.struct("action_time", category_id))
    return (
        add_forward_asof_value(events, ["session_id"], window_seconds, "click", click)
        .filter(F.isnotnull("term"))
        .select(
            "session_id",
            F.col("action_time").alias("search_time"),
            "term",
            F.col("click.click_category_id").alias("category_id"),
            F.col("click.action_time").alias("click_time"),
        )
        .distinct()
    )


def get_top_zero_click_terms(actions: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` terms by sessions that searched for them but never clicked a result."""
    term_sessions = (
        search_outcomes(actions)
        .groupBy("term", "session_id")
        .agg((F.count("category_id") == 0).alias("fruitless"))
    )
    term_stats = term_sessions.groupBy("term").agg(
        F.count("*").alias("sessions"),
        F.count_if("fruitless").alias("fruitless_sessions"),
        (F.count_if("fruitless") / F.count("*")).alias("fruitless_share"),
    )
    return top(term_stats, [F.desc("fruitless_sessions"), "term"], k).select(
        "rank", *term_stats.columns
    )


def search_refinements(
    actions: DataFrame, k: int = 3, min_sessions: int = 2
) -> DataFrame:
    """Return the top ``k`` other terms searched immediately after each term, by session count."""
    searches = (
        session_rows(filter_searches(actions))
        .select("session_id", "action_time", "term")
        .distinct()
    )
    refinements = (
        build_timeline_window(["session_id"], "term")
        .lead(searches, next_term="term")
        .filter(F.col("term") != F.col("next_term"))
        .groupBy("term", "next_term")
        .agg(F.count_distinct("session_id").alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
    )
    ranked_df = top_per_group(
        refinements, ["term"], [F.desc("sessions"), "next_term"], k
    )
    return ranked_df.select("term", "rank", "next_term", "sessions")


def get_autocomplete_suggestions(
    actions: DataFrame, k: int = 10, min_sessions: int = 2
) -> DataFrame:
    """Return the top ``k`` terms by session count for each ``typed`` prefix.

    Terms with fewer than ``min_sessions`` sessions are excluded to avoid exposing private searches.
    """
    term_prefixes = (
        filter_searches(actions.filter(has_session()))
        .groupBy("term")
        .agg(F.count_distinct("session_id").alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("term"))))
        .select(F.left("term", "size").alias("typed"), "term", "sessions")
    )
    ranked_df = top_per_group(term_prefixes, ["typed"], [F.desc("sessions"), "term"], k)
    return ranked_df.select("typed", "rank", "term", "sessions")
