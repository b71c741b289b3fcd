"""Source table scans, warehouse loads and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.jobs import deliveries, ingest
from shoptrail.jobs.erasure import StoredLog
from shoptrail.jobs.incremental import DailyCategoryTable, split_at_dates
from shoptrail.operators import drift, quality
from shoptrail.plans.standard import DATES, SECOND_LOAD_START
from shoptrail.runtime import new_scratch_path
from shoptrail.sources import catalog
from shoptrail.sources.catalog import create_scratch_database
from shoptrail.sources.tables import (
    CATALOG_PREFIX,
    read_actions,
    read_cities,
    read_log,
    read_products,
    read_users,
)


def scan_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read the full raw log and validate its schema."""
    return read_log(spark, source)


def scan_actions_date_range(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw log for the standard date range, excluding both endpoints."""
    return read_log(spark, source, DATES)


def scan_users(spark: SparkSession, source: str) -> DataFrame:
    """Read the user table and validate its schema."""
    return read_users(spark, source)


def load_warehouse_tables(spark: SparkSession, source: str) -> DataFrame:
    """Load the catalog tables and return row, null and distinct counts per column."""
    return ingest.load_warehouse(spark, source, create_scratch_database(spark))


def warehouse_load_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Load each table and return the row and data error counts collected during the write."""
    return ingest.load_tables(spark, source, create_scratch_database(spark))


def publish_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Audit deliveries, publish those that pass, and report audit results and published rows."""
    database = create_scratch_database(spark)
    deliveries.publish_deliveries(read_log(spark, source), database)
    return deliveries.delivery_report(spark, database)


def _create_erased_copy(spark: SparkSession, source: str) -> StoredLog:
    stored_log = StoredLog(
        spark, new_scratch_path(spark, "log"), new_scratch_path(spark, "erasures")
    )
    stored_log.store(read_log(spark, source))
    stored_log.erase_closed_accounts(read_users(spark, source))
    return stored_log


def erase_closed_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return a stored copy of the log with closed accounts and their guest rows erased."""
    return _create_erased_copy(spark, source).read()


def erasure_receipt(spark: SparkSession, source: str) -> DataFrame:
    """Count erased rows per date for closed accounts and their guest sessions."""
    return _create_erased_copy(spark, source).receipts().drop("erasure")


def reopen_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Load a warehouse, reopen it using only its storage path, and report coverage per date."""
    warehouse_path = new_scratch_path(spark, "database")
    ingest.load_warehouse(spark, source, create_scratch_database(spark, warehouse_path))
    return ingest.warehouse_coverage(
        spark, create_scratch_database(spark, warehouse_path)
    )


def table_replace(spark: SparkSession, source: str) -> DataFrame:
    """Write the user table to the catalog and read it back."""
    database = create_scratch_database(spark)
    catalog.replace_table(read_users(spark, source), database, schemas.USERS_TABLE)
    return read_users(spark, CATALOG_PREFIX + database)


def normalize_actions(spark: SparkSession, source: str) -> DataFrame:
    """The typed log, read back from a table partitioned by date."""
    return ingest.store_typed_actions(spark, source, new_scratch_path(spark, "actions"))


def quarantine_bad_actions(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine invalid log rows and return them with their validation errors."""
    clean_path = new_scratch_path(spark, "clean")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return ingest.quarantine(spark, source, clean_path, quarantine_path)


def dedupe_actions(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the log and count the occurrences of each row."""
    return quality.dedupe(read_log(spark, source))


def audit_unknown_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find unmatched user, product and city IDs that inner joins would silently drop."""
    return quality.find_unmatched_ids(
        read_actions(spark, source),
        read_users(spark, source),
        read_products(spark, source),
        read_cities(spark, source),
    )


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile ingestion lag in days for each event date."""
    return quality.late_arrival_profile(read_actions(spark, source))


def monitor_log_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure daily drift in page, city and clicked-category distributions from the prior week."""
    return drift.daily_drift(read_actions(spark, source))


def daily_category_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Build daily category counts from an initial load and an incremental load with late data."""
    table = DailyCategoryTable(spark, new_scratch_path(spark, "daily-categories"))
    batches = split_at_dates(read_log(spark, source), [SECOND_LOAD_START.isoformat()])
    for batch_id, batch_df in enumerate(batches):
        table.merge(batch_id, batch_df)
    return table.read()
