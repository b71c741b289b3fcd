"""Run a batch of report tasks, each with its own parameters, in one pass over the log.

These operators take the raw log because task date filters apply to the raw date string. Task
parameters become literals in the query plan, which avoids range joins, and each distinct date range
is processed only once.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import (
    all_of,
    any_of,
    array_literal,
    zero_if_null,
    collect_sorted_set,
    sum_each,
)
from shoptrail.operators import categories, distribution
from shoptrail.operators.actions import (
    EVENT_COUNTS,
    logged_in_range,
    normalize_actions,
    session_rows,
)
from shoptrail.operators.audience import (
    matches_profile,
    interest_filters,
    with_profiles,
)
from shoptrail.operators.conversion import flow_legs
from shoptrail.operators.sessions import (
    SUMMARY_COLUMNS,
    merge_summaries,
    summarize_sessions,
)
from shoptrail.operators.timeline import time_slice
from shoptrail.params import DateRange, Task

Tasks = Mapping[int, Task]

_HOP = ("range_id", "from_page", "to_page")


def _create_numeric_table(
    spark: SparkSession, rows: list[tuple], columns: list[str]
) -> DataFrame:
    row = F.explode(array_literal(rows, "array<array<bigint>>")).alias("row")
    fields = [F.get("row", index).alias(name) for index, name in enumerate(columns)]
    return spark.range(0, 1, numPartitions=1).select(row).select(*fields)


def _assign_range_ids(tasks: Tasks) -> dict[DateRange, int]:
    distinct_ranges = sorted({task.dates for task in tasks.values()})
    return {dates: range_id for range_id, dates in enumerate(distinct_ranges)}


def _actions_in_task_ranges(log: DataFrame, tasks: Tasks) -> DataFrame:
    """Normalize the actions in any task's date range, keeping the raw date string as ``logged``."""
    in_any_range = any_of(map(logged_in_range, _assign_range_ids(tasks)))
    return normalize_actions(
        log.filter(in_any_range).withColumn("logged", F.col("date"))
    )


def _matching_ids(conditions: Iterable[tuple[int, Column]]) -> Column:
    """Build an array containing each id whose condition is true, and null for the others."""
    return F.array(*[F.when(condition, key) for key, condition in conditions]).cast(
        "array<bigint>"
    )


def _explode_ids(df: DataFrame, output_col: str, ids: Column) -> DataFrame:
    return df.withColumn(output_col, F.explode(ids)).filter(F.isnotnull(output_col))


def _explode_date_ranges(
    df: DataFrame, range_ids: Mapping[DateRange, int]
) -> DataFrame:
    ids = _matching_ids(
        (key, logged_in_range(dates, "logged")) for dates, key in range_ids.items()
    )
    return _explode_ids(df, "range_id", ids)


def task_sessions(log: DataFrame, users: DataFrame, tasks: Tasks) -> DataFrame:
    """Summarize the audience's sessions for each ``task_id``, restricted to its date range.

    Sessions are pre-aggregated by log date, so only the daily summaries are replicated per range.
    """
    range_ids = _assign_range_ids(tasks)
    task_flags = {
        task_id: {
            f"{name}_{index}": condition
            for name, condition in interest_filters(task.audience).items()
        }
        for index, (task_id, task) in enumerate(tasks.items())
    }
    all_flags = {
        name: condition
        for flags in task_flags.values()
        for name, condition in flags.items()
    }
    daily_summaries = summarize_sessions(
        _actions_in_task_ranges(log, tasks),
        *[F.bool_or(condition).alias(name) for name, condition in all_flags.items()],
        by=["logged"],
    )
    sessions = merge_summaries(
        _explode_date_ranges(daily_summaries, range_ids),
        *[F.bool_or(name).alias(name) for name in all_flags],
        by=["range_id"],
    )

    def in_audience(task_id: int, task: Task) -> Column:
        in_range = F.col("range_id") == range_ids[task.dates]
        return (
            in_range
            & matches_profile(task.audience)
            & all_of(map(F.col, task_flags[task_id]))
        )

    task_ids = _matching_ids(
        (task_id, in_audience(task_id, task)) for task_id, task in tasks.items()
    )
    matched_sessions = _explode_ids(with_profiles(sessions, users), "task_id", task_ids)
    return matched_sessions.select("task_id", *SUMMARY_COLUMNS)


def task_session_stats(log: DataFrame, users: DataFrame, tasks: Tasks) -> DataFrame:
    """Return each task's session count and bucket ratios, all 0 if it has no sessions."""
    counts = distribution.bucket_counts(task_sessions(log, users, tasks), ["task_id"])
    ids = _create_numeric_table(
        log.sparkSession, [(task_id,) for task_id in tasks], ["task_id"]
    )
    return distribution.bucket_ratios(ids.join(counts, "task_id", "left"), ["task_id"])


def task_top_categories(
    log: DataFrame, users: DataFrame, tasks: Tasks, k: int = categories.DEFAULT_TOP
) -> DataFrame:
    """Return each task's top ``k`` categories over its audience's actions in its date range."""
    session_tasks = (
        task_sessions(log, users, tasks)
        .groupBy("session_id")
        .agg(F.collect_list("task_id").alias("task_ids"))
    )
    daily_counts = categories.category_counts(
        session_rows(_actions_in_task_ranges(log, tasks)), ["session_id", "logged"]
    )
    in_range_task_ids = _matching_ids(
        (task_id, logged_in_range(task.dates, "logged"))
        for task_id, task in tasks.items()
    )
    counts = (
        daily_counts.join(session_tasks, "session_id")
        .withColumn(
            "task_id", F.explode(F.array_intersect("task_ids", in_range_task_ids))
        )
        .groupBy("task_id", "category_id")
        .agg(*sum_each(*EVENT_COUNTS))
    )
    return categories.top_categories(counts, k, ["task_id"])


def task_conversion(log: DataFrame, tasks: Tasks) -> DataFrame:
    """Compute single-hop conversion for tasks with a page flow, one row per task and step."""
    tasks = {task_id: task for task_id, task in tasks.items() if task.page_flow}
    range_ids = _assign_range_ids(tasks)
    # Step 0 counts the views of the flow's first page.
    steps = [
        (task_id, step, range_ids[task.dates], *leg)
        for task_id, task in tasks.items()
        for step, leg in enumerate(
            [(task.page_flow[0], None), *flow_legs(task.page_flow)]
        )
    ]
    legs = {step[-2:] for step in steps}
    counts = _count_hops(
        session_rows(_actions_in_task_ranges(log, tasks)), range_ids, legs
    )
    steps_df = _create_numeric_table(
        log.sparkSession, steps, ["task_id", "step", *_HOP]
    )
    base_count = F.lag("hop_count").over(Window.partitionBy("task_id").orderBy("step"))
    return (
        steps_df.withColumn("hop", F.array(*_HOP))
        .join(counts, "hop", "left")
        .withColumns(
            {"step": F.col("step").cast("int"), "hop_count": zero_if_null("count")}
        )
        .select(
            "task_id",
            "step",
            "from_page",
            "to_page",
            "hop_count",
            base_count.alias("base_count"),
        )
        .filter(F.col("step") > 0)
        .withColumn("rate", F.try_divide("hop_count", "base_count"))
    )


def _count_hops(
    df: DataFrame, range_ids: Mapping[DateRange, int], legs: set[tuple]
) -> DataFrame:
    """Count each ``hop``, which is a date range id plus a page pair from ``legs``.

    A leg with a null destination counts page views. Each time slice of a path is shuffled once,
    with its views' log dates, and only then filtered to each range. Later shuffles carry only
    counts and each slice's first and last pages.
    """

    def get_pages_in_range(dates: DateRange) -> Column:
        return F.filter("views", lambda view: logged_in_range(dates, view["logged"]))[
            "page_id"
        ]

    slices = (
        df.groupBy("session_id", time_slice().alias("slice"))
        .agg(
            collect_sorted_set(F.struct("action_time", "page_id", "logged")).alias(
                "views"
            )
        )
        .withColumn(
            "paths",
            F.array(*map(get_pages_in_range, range_ids)).cast("array<array<bigint>>"),
        )
    )
    page, count = F.col("from_page"), F.col("count")
    intra_slice_hops = (
        slices.select(F.posexplode("paths").alias("range_id", "path"))
        .select("*", F.posexplode("path").alias("at", "from_page"))
        .filter(page.isin([src for src, _ in legs]))
        .groupBy("range_id", page, F.get("path", F.col("at") + 1).alias("to_page"))
        .count()
    )
    views_to_count = df.filter(
        F.col("page_id").isin([src for src, dst in legs if dst in (src, None)])
    )
    daily_counts = views_to_count.groupBy(
        "logged", F.col("page_id").alias("from_page")
    ).count()
    view_counts = _explode_date_ranges(daily_counts, range_ids)

    def build_hop(to_page: Column, hop_count: Column) -> Column:
        return F.struct(
            F.array("range_id", page, to_page).alias("hop"), hop_count.alias("count")
        )

    # Views are deduplicated within a slice. Each dropped duplicate is a hop to the same page, so
    # add the total view count minus the deduplicated count to that hop.
    next_hop = build_hop(F.col("to_page"), F.when(F.isnotnull("to_page"), count))
    return (
        intra_slice_hops.select(F.inline(F.array(next_hop, build_hop(page, -count))))
        .union(
            view_counts.select(
                F.inline(F.array(build_hop(F.lit(None), count), build_hop(page, count)))
            )
        )
        .union(
            _count_boundary_hops(slices, len(range_ids)).select(F.array(*_HOP), count)
        )
        .groupBy("hop")
        .agg(*sum_each("count"))
    )


def _count_boundary_hops(slices: DataFrame, num_ranges: int) -> DataFrame:
    """Count the hops from each slice to the session's next non-empty slice, per date range."""
    boundaries = slices.select(
        "session_id",
        "slice",
        F.transform("paths", lambda path: F.get(path, 0)).alias("to_page"),
        F.transform("paths", lambda path: F.try_element_at(path, F.lit(-1))).alias(
            "last"
        ),
    )
    window = Window.partitionBy("session_id").orderBy("slice")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_pages = [
        F.last(F.get("last", i), ignorenulls=True).over(window)
        for i in range(num_ranges)
    ]
    return (
        boundaries.withColumn("from_page", F.array(*prev_pages).cast("array<bigint>"))
        .select(
            F.posexplode(F.arrays_zip("from_page", "to_page")).alias(
                "range_id", "pages"
            )
        )
        .select("range_id", "pages.*")
        .dropna()
        .groupBy(*_HOP)
        .count()
    )
