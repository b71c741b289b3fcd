"""The five standard reports, each appended to its table in the report store.

Each job takes an optional run id, generates one if it is omitted, and returns the run's rows as
read back from the store. Computation is skipped if the run is already stored.
"""

import functools
import logging
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import collect_sorted_set
from shoptrail.functions.times import week_start
from shoptrail.operators import categories, conversion, distribution, export, sampling
from shoptrail.operators.actions import EVENT_COUNTS, filter_timed_actions
from shoptrail.operators.audience import audience_sessions
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.sessions import session_rollup
from shoptrail.params import Task
from shoptrail.runtime import materialize
from shoptrail.sources.report_store import ReportStore
from shoptrail.sources.tables import read_actions, read_users

logger = logging.getLogger(__name__)

# Consumers of the report database depend on these table names.
SESSION_STATS_TABLE = "session_stat_ratio_0416"
SESSION_SAMPLE_TABLE = "session_extract_0308"
TOP_CATEGORIES_TABLE = "top10_category_0308"
TOP_SESSIONS_TABLE = "top10_session_0308"
PAGE_CONVERSION_TABLE = "page_split_convert_rate_0308"


def publish(
    store: ReportStore, table: str, run_id: str | None, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Append ``compute()`` as a run of ``table`` unless already stored, and read the run back."""
    run_id = str(uuid.uuid4()) if run_id is None else run_id
    if store.is_finished(table, run_id):
        logger.info("Run %s of %s is already stored.", run_id, table)
    else:
        store.append(table, run_id, compute())
        logger.info("Stored run %s of %s.", run_id, table)
    return store.read_run(table, run_id)


def session_stats(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    task: Task,
    run_id: str | None = None,
) -> DataFrame:
    """Report session length and depth distributions for the task's audience and date range."""

    def compute() -> DataFrame:
        actions = read_actions(spark, source, task.dates)
        users = read_users(spark, source)
        sessions = audience_sessions(actions, users, task.audience)
        return distribution.bucket_ratios(distribution.bucket_counts(sessions))

    return publish(store, SESSION_STATS_TABLE, run_id, compute)


def draw_sample(
    spark: SparkSession, source: str, task: Task, size: int, seed: int
) -> DataFrame:
    """Return session ids and start times for a stratified sample of the task's audience."""
    actions = read_actions(spark, source, task.dates)
    users = read_users(spark, source)
    return sampling.stratified_sample(
        audience_sessions(actions, users, task.audience), size, seed
    )


def session_sample(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    task: Task,
    run_id: str | None = None,
    size: int = sampling.DEFAULT_SIZE,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Report a sample of the audience's sessions, stratified by day and hour.

    Keywords and categories are aggregated only for the sampled sessions.
    """

    def compute() -> DataFrame:
        sample = broadcast_if_small(draw_sample(spark, source, task, size, seed), size)
        actions = read_actions(spark, source, task.dates).join(
            sample, "session_id", "left_semi"
        )
        return export.flatten_sessions(session_rollup(actions))

    return publish(store, SESSION_SAMPLE_TABLE, run_id, compute)


def top_categories(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    run_id: str | None = None,
    k: int = categories.DEFAULT_TOP,
) -> DataFrame:
    """Report the ``k`` most popular categories across the entire log."""

    def compute() -> DataFrame:
        counts = categories.category_counts(read_actions(spark, source))
        return _format_ranking_for_export(categories.top_categories(counts, k))

    return publish(store, TOP_CATEGORIES_TABLE, run_id, compute)


def weekly_top_categories(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    k: int = categories.DEFAULT_TOP,
) -> list[str]:
    """Store each week's top categories as run ``week_<Monday's date>`` and return the run ids.

    All weeks are ranked in one pass over the log. Previously stored weeks are left unchanged.
    """
    week = F.concat(F.lit("week_"), week_start("action_time"))
    actions = filter_timed_actions(read_actions(spark, source)).withColumn(
        "run_id", week
    )
    counts = categories.category_counts(actions, ["run_id"])
    ranked = materialize(categories.top_categories(counts, k, ["run_id"]))
    run_ids = ranked.agg(collect_sorted_set("run_id")).first()[0]
    for run_id in run_ids:
        weekly_ranking = ranked.filter(F.col("run_id") == run_id)
        store.append(
            TOP_CATEGORIES_TABLE, run_id, _format_ranking_for_export(weekly_ranking)
        )
    return run_ids


def _format_ranking_for_export(ranked: DataFrame) -> DataFrame:
    return export.select_with_report_names(ranked, "category_id", *EVENT_COUNTS)


def top_sessions(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    category_run_id: str | None = None,
    run_id: str | None = None,
    k: int = categories.DEFAULT_TOP,
) -> DataFrame:
    """Report the ``k`` most active sessions for each category in a stored top-category run.

    ``category_run_id`` defaults to the finished run with the smallest id. If the run is missing or
    unfinished, the job fails without writing anything.
    """

    def compute() -> DataFrame:
        resolved_run_id = store.pick_run(TOP_CATEGORIES_TABLE, category_run_id)
        if resolved_run_id is None:
            run_label = "" if category_run_id is None else f" {category_run_id!r}"
            raise ValueError(f"{TOP_CATEGORIES_TABLE} has no finished run{run_label}.")
        ranking = store.read_run(TOP_CATEGORIES_TABLE, resolved_run_id)
        category_ids = ranking.select(F.col("categoryid").alias("category_id"))
        clicks = categories.filter_clicks_by_categories(
            read_actions(spark, source), category_ids, category_ids.count()
        )
        ranked_sessions = categories.top_sessions(categories.session_clicks(clicks), k)
        return export.select_with_report_names(
            ranked_sessions, "category_id", "session_id", "click_count"
        )

    return publish(store, TOP_SESSIONS_TABLE, run_id, compute)


def page_conversion(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    task: Task,
    run_id: str | None = None,
) -> DataFrame:
    """Report single-hop conversion along the task's page flow for all sessions in its dates."""

    def compute() -> DataFrame:
        rates = conversion.flow_conversion(
            read_actions(spark, source, task.dates), task.page_flow
        )
        return export.flatten_conversion(rates)

    return publish(store, PAGE_CONVERSION_TABLE, run_id, compute)


def iter_reports(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    task: Task,
    run_id: str,
    size: int = sampling.DEFAULT_SIZE,
    seed: int = sampling.DEFAULT_SEED,
) -> Iterator[tuple[str, DataFrame]]:
    """Run the five reports under one run id, yielding each one's name and rows once it is stored.

    Parameters are validated before anything is written.
    """
    conversion.flow_legs(task.page_flow)
    sampling.validate_sample_size(size)
    yield "report_session_stats", session_stats(spark, source, store, task, run_id)
    yield "report_session_sample", session_sample(
        spark, source, store, task, run_id, size, seed
    )
    yield "report_top_categories", top_categories(spark, source, store, run_id)
    yield "report_top_sessions", top_sessions(spark, source, store, run_id, run_id)
    yield "report_page_conversion", page_conversion(spark, source, store, task, run_id)


def all_reports(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    task: Task,
    run_id: str,
    size: int = sampling.DEFAULT_SIZE,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Run all five reports and return the ``stored_rows`` count for each ``report``.

    Rerunning an interrupted run with the same id skips finished reports and computes the rest.
    """
    row_counts = [
        df.agg(F.lit(name).alias("report"), F.count("*").alias("stored_rows"))
        for name, df in iter_reports(spark, source, store, task, run_id, size, seed)
    ]
    return functools.reduce(DataFrame.union, row_counts)
