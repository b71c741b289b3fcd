"""Standard and per-request reports, run against a scratch report store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs import reports, task_reports
from shoptrail.operators import categories, export, multitask
from shoptrail.operators.actions import EVENT_COUNTS
from shoptrail.operators.requests import validate_requests
from shoptrail.plans.standard import (
    WEEKLY_RUN_ID,
    RUN_ID,
    SAMPLE_SEED,
    SAMPLE_SIZE,
    TASK,
)
from shoptrail.sources.report_store import create_scratch_store
from shoptrail.sources.tables import read_actions, read_log, read_requests, read_users


def report_session_stats(spark: SparkSession, source: str) -> DataFrame:
    """Report session duration and depth for the standard audience."""
    return reports.session_stats(
        spark, source, create_scratch_store(spark), TASK, RUN_ID
    )


def report_session_sample(spark: SparkSession, source: str) -> DataFrame:
    """Sample the standard audience's sessions, stratified by day and hour."""
    store = create_scratch_store(spark)
    return reports.session_sample(
        spark, source, store, TASK, RUN_ID, SAMPLE_SIZE, SAMPLE_SEED
    )


def report_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Report the top 10 categories across the full log."""
    return reports.top_categories(spark, source, create_scratch_store(spark), RUN_ID)


def report_top_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Report the 10 most active sessions for each category in a stored top-category run."""
    store = create_scratch_store(spark)
    reports.top_categories(spark, source, store, RUN_ID)
    return reports.top_sessions(
        spark, source, store, category_run_id=RUN_ID, run_id=RUN_ID
    )


def report_page_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Report single-hop conversion rates from the home page to the receipt as a single string."""
    return reports.page_conversion(
        spark, source, create_scratch_store(spark), TASK, RUN_ID
    )


def run_all_reports(spark: SparkSession, source: str) -> DataFrame:
    """Run all five reports as one job and report the rows written by each."""
    store = create_scratch_store(spark)
    return reports.all_reports(
        spark, source, store, TASK, RUN_ID, SAMPLE_SIZE, SAMPLE_SEED
    )


def stored_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Store weekly top-category runs, then read back one run by ID and the default run."""
    store = create_scratch_store(spark)
    if not reports.weekly_top_categories(spark, source, store):
        # The table must exist even if the log yields no weekly runs, so write an empty run.
        reports.top_categories(spark, source, store, k=0)

    def read_labeled_run(label: str, run_id: str | None) -> DataFrame:
        run_df = store.read_run(reports.TOP_CATEGORIES_TABLE, run_id)
        return run_df.select(F.lit(label).alias("pick"), "*")

    return read_labeled_run("named", WEEKLY_RUN_ID).union(
        read_labeled_run("default", None)
    )


def _get_category_counts(spark: SparkSession, source: str) -> DataFrame:
    counts = categories.category_counts(read_actions(spark, source))
    return export.select_with_report_names(counts, "category_id", *EVENT_COUNTS)


def stamp_task(spark: SparkSession, source: str) -> DataFrame:
    """Return category counts in the report table schema, tagged with a run ID."""
    return export.with_run_id(_get_category_counts(spark, source), RUN_ID)


def jdbc_read(spark: SparkSession, source: str) -> DataFrame:
    """Write category counts as one run and read them back over JDBC."""
    store = create_scratch_store(spark)
    store.append("category_counts", RUN_ID, _get_category_counts(spark, source))
    return store.read_run("category_counts", RUN_ID)


def jdbc_append(spark: SparkSession, source: str) -> DataFrame:
    """Append top-3 and top-10 runs to the top-category table and return its contents."""
    store = create_scratch_store(spark)
    for k in (3, 10):
        reports.top_categories(spark, source, store, f"top_{k}", k)
    return store.read_table(reports.TOP_CATEGORIES_TABLE)


def validate_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Validate each report request and return its status and typed parameters."""
    return validate_requests(read_requests(spark, source))


def task_session_stats(spark: SparkSession, source: str) -> DataFrame:
    """Report session duration and depth for each valid request."""
    return task_reports.session_stats(spark, source, create_scratch_store(spark)).drop(
        export.RUN_ID
    )


def task_session_samples(spark: SparkSession, source: str) -> DataFrame:
    """Draw the default sample of up to 100 sessions for each valid request."""
    return task_reports.session_samples(
        spark, source, create_scratch_store(spark)
    ).drop(export.RUN_ID)


def task_page_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Report single-hop conversion rates for each valid request that has a page flow."""
    return task_reports.page_conversion(
        spark, source, create_scratch_store(spark)
    ).drop(export.RUN_ID)


def audience_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 categories for each valid request's date range and audience."""
    log = read_log(spark, source)
    users = read_users(spark, source)
    return task_reports.process_requests(
        read_requests(spark, source),
        lambda tasks: multitask.task_top_categories(log, users, tasks),
    )
