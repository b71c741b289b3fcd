"""Audit log deliveries and publish each one to the warehouse atomically.

A delivery is the set of log rows with the same raw date string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null
from shoptrail.functions.times import date_partition_key
from shoptrail.operators import quality
from shoptrail.runtime import materialize, release_materialized
from shoptrail.schemas import DATE_KEY, LOG_TABLE
from shoptrail.sources import catalog

AUDIT_TABLE = "delivery_audits"
MAX_FAULTY_PERCENT = 5


def audit_deliveries(
    log: DataFrame, max_faulty_percent: int = MAX_FAULTY_PERCENT
) -> DataFrame:
    """Count rows and faults per delivery, and set ``published`` if it passes the quality check."""
    deliveries = quality.with_faults(log).groupBy("date")
    counts = deliveries.agg(F.count("*").alias("actions"), *quality.fault_counts())
    passes_audit = 100 * F.col("faulty_actions") <= max_faulty_percent * F.col(
        "actions"
    )
    return counts.withColumn("published", passes_audit)


def publish_deliveries(
    log: DataFrame, database: str, max_faulty_percent: int = MAX_FAULTY_PERCENT
) -> None:
    """Write deliveries that pass their audit to the log table in ``database``, rows unchanged.

    Each delivery overwrites only its own date partition. A rejected delivery or failed write leaves
    the published rows intact. The latest audit for each date is upserted into the audit table.
    """
    spark = log.sparkSession
    audits = latest_audits = materialize(audit_deliveries(log, max_faulty_percent))
    accepted_rows = _join_on_date(log, audits.filter("published"), "semi").withColumn(
        DATE_KEY, date_partition_key()
    )
    catalog.replace_table_partitions(accepted_rows, database, LOG_TABLE, DATE_KEY)
    if catalog.table_exists(spark, database, AUDIT_TABLE):
        existing_audits = catalog.open_table(spark, database, AUDIT_TABLE)
        latest_audits = _join_on_date(existing_audits, audits, "anti").unionByName(
            audits
        )
    catalog.replace_table(latest_audits, database, AUDIT_TABLE)
    release_materialized(audits)


def delivery_report(spark: SparkSession, database: str) -> DataFrame:
    """Return each date's latest audit with its current row count in the log table."""
    published = catalog.open_table(spark, database, LOG_TABLE)
    visible_counts = published.groupBy("date").agg(
        F.count("*").alias("visible_actions")
    )
    report = _join_on_date(
        catalog.open_table(spark, database, AUDIT_TABLE), visible_counts, "left"
    )
    return report.withColumn("visible_actions", zero_if_null("visible_actions"))


def _join_on_date(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the date string using null-safe equality."""
    renamed = right.withColumnRenamed("date", "_date")
    return left.join(renamed, F.col("date").eqNullSafe(F.col("_date")), how).drop(
        "_date"
    )
