"""Ingest the shop's source files into tables for downstream jobs."""

import functools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.functions.columns import array_literal
from shoptrail.functions.text import product_status
from shoptrail.operators import anonymity, quality
from shoptrail.sources import catalog, sinks
from shoptrail.sources.tables import (
    CATALOG_PREFIX,
    read_actions,
    read_log,
    read_table,
    read_users,
)

logger = logging.getLogger(__name__)

WAREHOUSE_TABLES = (schemas.LOG_TABLE, schemas.USERS_TABLE, schemas.PRODUCTS_TABLE)
METRICS_TABLE = "load_metrics"
RELEASE_TABLE = "anonymous_sessions"


def load_table(df: DataFrame, database: str, table: str) -> dict[str, int]:
    """Overwrite one of the ``WAREHOUSE_TABLES`` and return its row and data quality fault counts.

    The metrics are observed during the write, so they need no extra scan. There is no shuffle in
    between, so a retried task is counted only once.
    """
    if table == schemas.LOG_TABLE:
        checked = quality.with_faults(df)
        fault_counts = quality.fault_counts()
    elif table == schemas.USERS_TABLE:
        checked = df
        fault_counts = [
            F.count_if(F.expr("age IS NULL OR age < 0")).alias("age_faults")
        ]
    else:
        invalid_status = product_status("extend_info").isNull()
        checked = df
        fault_counts = [F.count_if(invalid_status).alias("status_faults")]
    observation = Observation()
    observed = checked.observe(observation, F.count("*").alias("rows"), *fault_counts)
    catalog.replace_table(observed.select(df.columns), database, table)
    return observation.get


def load_tables(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Load the log, users and products into ``database``, then store and return the load metrics.

    All three inputs are validated before any table is overwritten, and a failed write leaves its
    table unchanged. The log stays in arrival order, so date filters can skip files by statistics.
    """
    inputs = {name: read_table(spark, source, name) for name in WAREHOUSE_TABLES}
    metrics = [
        {"table_name": name, "metric": metric, "value": value}
        for name, df in inputs.items()
        for metric, value in load_table(df, database, name).items()
    ]
    metrics_array = array_literal(
        metrics, "array<struct<table_name: string, metric: string, value: bigint>>"
    )
    catalog.replace_table(
        spark.range(0, 1, 1, 1).select(F.inline(metrics_array)), database, METRICS_TABLE
    )
    if not catalog.has_metastore(spark):
        logger.warning(
            "Spark's catalog ends with this process. Later jobs find the tables again in %s if "
            "they have the same spark.sql.warehouse.dir; other tools need a metastore.",
            catalog.get_database_location(spark, database),
        )
    return catalog.open_table(spark, database, METRICS_TABLE)


def load_warehouse(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Run :func:`load_tables` and profile the stored tables."""
    load_tables(spark, source, database)
    profiles = [
        quality.profile_columns(
            read_table(spark, CATALOG_PREFIX + database, name)
        ).select(F.lit(name).alias("table_name"), "*")
        for name in WAREHOUSE_TABLES
    ]
    return functools.reduce(DataFrame.union, profiles)


def warehouse_coverage(spark: SparkSession, database: str) -> DataFrame:
    """Return per-date coverage of the warehouse in ``database``. Fail if a table is missing."""
    tables = [
        read_table(spark, CATALOG_PREFIX + database, name) for name in WAREHOUSE_TABLES
    ]
    return quality.coverage_by_date(*tables)


def store_typed_actions(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the typed log, partitioned by date, and return it."""
    actions = read_actions(spark, source)
    sinks.replace_partitioned(actions, path, "date")
    return spark.read.schema(actions.schema).parquet(path).select(*actions.columns)


def quarantine(
    spark: SparkSession, source: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and invalid log rows to two new tables and return the invalid rows."""
    valid_df, invalid_df = quality.split_valid_invalid(read_log(spark, source))
    valid_df.write.parquet(clean_path)
    invalid_df.write.parquet(quarantine_path)
    return spark.read.schema(invalid_df.schema).parquet(quarantine_path)


def publish_anonymous_sessions(
    spark: SparkSession,
    source: str,
    database: str,
    min_users: int = anonymity.MIN_USERS,
) -> DataFrame:
    """Overwrite the anonymized sessions table in ``database`` and return the stored rows."""
    actions = read_actions(spark, source)
    users = read_users(spark, source)
    anonymized = anonymity.anonymous_sessions(actions, users, min_users)
    catalog.replace_table(anonymized, database, RELEASE_TABLE)
    return catalog.open_table(spark, database, RELEASE_TABLE)
