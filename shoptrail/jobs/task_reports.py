"""Reports for every request in the task table.

Invalid requests are skipped with a warning giving the reason. The rest are processed in batches,
one log scan per batch. In the output, ``task_id`` identifies the request and ``taskid`` the run.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.reports import publish
from shoptrail.operators import multitask, sampling
from shoptrail.operators.requests import valid_task_batches
from shoptrail.runtime import materialize
from shoptrail.sources.report_store import ReportStore
from shoptrail.sources.tables import read_log, read_requests, read_users

SESSION_STATS_TABLE = "task_session_stats"
SESSION_SAMPLES_TABLE = "task_session_samples"
PAGE_CONVERSION_TABLE = "task_page_conversion"


def process_requests(
    requests: DataFrame, process_batch: Callable[[multitask.Tasks], DataFrame]
) -> DataFrame:
    """Apply ``process_batch`` to each batch of valid requests and union the results."""
    results = map(process_batch, valid_task_batches(requests))
    # Materialize each batch after the first to keep the query plan small.
    first = next(results)
    return functools.reduce(DataFrame.union, map(materialize, results), first)


def _publish(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    table: str,
    run_id: str | None,
    process_batch: Callable[[multitask.Tasks], DataFrame],
) -> DataFrame:
    return publish(
        store,
        table,
        run_id,
        lambda: process_requests(read_requests(spark, source), process_batch),
    )


def session_stats(
    spark: SparkSession, source: str, store: ReportStore, run_id: str | None = None
) -> DataFrame:
    """Report session length and depth for each request's date range and audience."""

    def process_batch(tasks: multitask.Tasks) -> DataFrame:
        log = read_log(spark, source)
        users = read_users(spark, source)
        return multitask.task_session_stats(log, users, tasks)

    return _publish(spark, source, store, SESSION_STATS_TABLE, run_id, process_batch)


def session_samples(
    spark: SparkSession,
    source: str,
    store: ReportStore,
    run_id: str | None = None,
    size: int = sampling.DEFAULT_SIZE,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Report a stratified sample of each request's audience."""

    def process_batch(tasks: multitask.Tasks) -> DataFrame:
        log = read_log(spark, source)
        users = read_users(spark, source)
        sessions = multitask.task_sessions(log, users, tasks)
        return sampling.stratified_sample(sessions, size, seed, by=["task_id"])

    return _publish(spark, source, store, SESSION_SAMPLES_TABLE, run_id, process_batch)


def page_conversion(
    spark: SparkSession, source: str, store: ReportStore, run_id: str | None = None
) -> DataFrame:
    """Report single-hop conversion for each request that has a page flow."""

    def process_batch(tasks: multitask.Tasks) -> DataFrame:
        return multitask.task_conversion(read_log(spark, source), tasks)

    return _publish(spark, source, store, PAGE_CONVERSION_TABLE, run_id, process_batch)
