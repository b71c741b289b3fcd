"""Spark session setup and shared scratch storage for multi-pass jobs."""

import functools
import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shoptrail import filesystem

SESSION_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs repeat their plans, so let them reuse cached generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 500_000

_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, filesystem.OwnFolder] = (
    WeakKeyDictionary()
)
_STEP_SCRATCH_TABLES: ContextVar[list[DataFrame]] = ContextVar(
    "scratch tables of the current step"
)


def build_session(
    app_name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's default config, overridden by ``settings``."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``ROWS_PER_TASK``."""
    return max(get_shuffle_partitions(spark), math.ceil(rows / ROWS_PER_TASK))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then works in the machine's temporary folder.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


@functools.cache
def _get_application_dir(application_id: str, parent: str) -> str:
    spark = SparkSession.active()
    return filesystem.create_temp_dir(spark, parent, f"shoptrail-{application_id}")


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under the shared directory."""
    return _get_application_dir(spark.sparkContext.applicationId, get_shared_dir(spark))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is valid for the lifetime of the application."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the table only if it is small.
    """
    spark = rows.sparkSession
    scratch_dir = filesystem.OwnFolder(spark, get_scratch_root(spark), "table")
    rows.write.parquet(scratch_dir.path)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    _SCRATCH_TABLES[materialized_df] = scratch_dir
    _STEP_SCRATCH_TABLES.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards.

    Any other DataFrame is ignored.
    """
    for table in tables:
        if scratch_dir := _SCRATCH_TABLES.pop(table, None):
            scratch_dir.remove()


def supersede(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as the next iteration state, then release the previous ``table``."""
    next_df = materialize(rows)
    release_materialized(table)
    return next_df


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``step`` and release its intermediate scratch tables."""
    scratch_tables: list[DataFrame] = []
    token = _STEP_SCRATCH_TABLES.set(scratch_tables)
    try:
        result_df = materialize(step(*args))
        scratch_tables.pop()
        return result_df
    finally:
        _STEP_SCRATCH_TABLES.reset(token)
        release_materialized(*scratch_tables)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
