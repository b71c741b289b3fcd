"""Category metrics: popularity rankings, top sessions, purchase funnels and click spikes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null, sum_if, sum_each
from shoptrail.functions.times import day_of
from shoptrail.operators.actions import (
    EVENT_COUNTS,
    event_counts,
    has_session,
    explode_item_events,
    session_rows,
    filter_timed_actions,
)
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.ranking import top, top_per_group
from shoptrail.operators.timeline import build_timeline_window
from shoptrail.runtime import materialize

DEFAULT_TOP = 10


def popularity_order() -> list[Column]:
    """Return the sort order: clicks, orders and payments descending, then category id ascending."""
    return [*[F.desc(name) for name in EVENT_COUNTS], F.asc("category_id")]


def category_counts(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks, orders and payments for each category with events, in one scan and shuffle."""
    return (
        explode_item_events(actions, "category", by)
        .groupBy(*by, "category_id")
        .agg(*event_counts())
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add a popularity ``rank``. The unpartitioned window processes only one row per category."""
    rank = F.row_number().over(Window.orderBy(*popularity_order()))
    return counts.withColumn("rank", rank.cast("long"))


def rank_categories_excluding_sessions(
    actions: DataFrame, excluded_sessions: DataFrame
) -> DataFrame:
    """Rank categories without the actions of ``excluded_sessions``, such as bot sessions.

    ``excluded_clicks`` is the number of clicks removed from a category, and ``raw_rank`` is its
    rank before the exclusion.
    """
    exclusion_flags = materialize(
        excluded_sessions.select("session_id", F.lit(True).alias("excluded"))
    )
    per_session = category_counts(actions, ["session_id"]).join(
        exclusion_flags, "session_id", "left"
    )
    counts = per_session.groupBy("category_id").agg(
        *sum_each(*EVENT_COUNTS),
        F.struct(
            *[sum_if("excluded", name).alias(name) for name in EVENT_COUNTS]
        ).alias("less"),
    )
    adjusted_counts = (
        rank_categories(counts)
        .withColumnRenamed("rank", "raw_rank")
        .withColumns({name: F.col(name) - F.col("less")[name] for name in EVENT_COUNTS})
    )
    excluded_clicks = F.col("less.click_count").alias("excluded_clicks")
    return rank_categories(adjusted_counts).select(
        "rank", "category_id", *EVENT_COUNTS, excluded_clicks, "raw_rank"
    )


def top_categories(
    counts: DataFrame, k: int = DEFAULT_TOP, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most popular categories in ``counts``, overall or per ``by`` group."""
    order = popularity_order()
    ranked = top_per_group(counts, by, order, k) if by else top(counts, order, k)
    return ranked.select(*by, "rank", "category_id", *EVENT_COUNTS)


def daily_top_categories(actions: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """Return each day's top ``k`` categories with their previous-day rank (null if no events)."""
    daily = category_counts(
        filter_timed_actions(actions).withColumn("day", day_of("action_time")), ["day"]
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(*popularity_order()))
    previous_day_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    return (
        daily.select("day", rank.alias("rank"), "category_id", *EVENT_COUNTS)
        .withColumn("previous_rank", F.max("rank").over(previous_day_window))
        .filter(F.col("rank") <= k)
    )


def category_clicks(actions: DataFrame) -> DataFrame:
    """Return category click actions, with the clicked category as ``category_id``."""
    clicks = actions.filter(F.isnotnull("click_category_id"))
    return clicks.withColumn("category_id", F.col("click_category_id"))


def filter_clicks_by_categories(
    actions: DataFrame, categories: DataFrame, max_categories: int
) -> DataFrame:
    """Return clicks on ``categories``, which must have at most ``max_categories`` rows."""
    category_ids = broadcast_if_small(categories.select("category_id"), max_categories)
    return category_clicks(actions).join(category_ids, "category_id", "left_semi")


def session_clicks(actions: DataFrame) -> DataFrame:
    """Compute ``click_count`` per category and session, including clicks with a null timestamp."""
    clicks = category_clicks(actions).filter(has_session())
    return clicks.groupBy("category_id", "session_id").agg(
        F.count("*").alias("click_count")
    )


def top_sessions(clicks: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """Return each category's top ``k`` sessions in :func:`session_clicks`, breaking ties by id."""
    ranked = top_per_group(
        clicks, ["category_id"], [F.desc("click_count"), "session_id"], k
    )
    return ranked.select("category_id", "rank", "session_id", "click_count")


def top_sessions_with_share(clicks: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """Return :func:`top_sessions` with each session's ``click_share`` of the category total."""
    totals = clicks.groupBy("category_id").agg(F.sum("click_count").alias("total"))
    return (
        top_sessions(clicks, k)
        .join(totals, "category_id")
        .withColumn("click_share", F.col("click_count") / F.col("total"))
        .drop("total")
    )


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions reaching each step of the click, order, payment funnel per category.

    Consecutive steps may occur in the same second. Orders count only at or after the session's
    first click on the category, and payments only at or after the first such order.
    """
    group_keys = ["session_id", "category_id"]
    events = explode_item_events(
        session_rows(actions), "category", ["session_id", "action_time"]
    )
    time, kind = F.col("action_time"), F.col("kind")
    with_first_click = build_timeline_window(group_keys).running_min(
        events.distinct(), F.when(kind == "click", time), "first_click"
    )
    session_funnels = (
        with_first_click.filter(F.isnotnull("first_click"))
        .groupBy(*group_keys)
        .agg(
            F.min(F.when(kind == "order", time)).alias("first_order"),
            F.max(F.when(kind == "pay", time)).alias("last_payment"),
        )
    )
    step_counts = session_funnels.groupBy("category_id").agg(
        F.count("*").alias("clicked"),
        F.count("first_order").alias("ordered"),
        F.count_if(F.col("last_payment") >= F.col("first_order")).alias("paid"),
    )
    return step_counts.withColumns(
        {
            "order_rate": F.try_divide("ordered", "clicked"),
            "pay_rate": F.try_divide("paid", "ordered"),
        }
    )


def detect_click_spikes(
    actions: DataFrame, min_clicks: int = 10, factor: int = 2, baseline_days: int = 7
) -> DataFrame:
    """Return the days on which a category's clicks exceed ``factor`` times their trailing mean.

    ``baseline`` is the daily mean over the preceding ``baseline_days`` calendar days. Days at the
    start of the log are skipped because their baseline is incomplete.
    """
    daily = materialize(
        filter_timed_actions(category_clicks(actions))
        .groupBy("category_id", day_of("action_time").alias("day"))
        .agg(F.count("*").alias("click_count"))
    )
    first_day = daily.agg(F.min("day")).scalar()
    baseline_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    clicks = F.col("click_count")
    baseline = F.col("baseline")
    return (
        daily.withColumn(
            "baseline",
            zero_if_null(F.sum(clicks).over(baseline_window)) / baseline_days,
        )
        .filter(F.datediff("day", first_day) >= baseline_days)
        .filter((clicks >= min_clicks) & (clicks > baseline * factor))
        .withColumn("lift", F.try_divide(clicks, baseline))
    )
