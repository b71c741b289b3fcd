"""Catalog tables that persist across Spark applications, with or without a metastore.

Each table is stored in the ``table=<name>`` directory of its database, so it is overwritten like a
partition: only after all new rows are written. Spark's default in-memory catalog is lost when the
application exits, so later applications re-register a table from its directory on first access.
Applications only need to share ``spark.sql.warehouse.dir``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import filesystem
from shoptrail.runtime import new_scratch_path
from shoptrail.sources import sinks

_TABLE = "table"
_BUCKETING = "_bucketing"


class TableNotFoundError(ValueError):
    """Raised when a table is in neither the catalog nor the warehouse directory."""


def has_metastore(spark: SparkSession) -> bool:
    """Return whether the catalog is backed by a persistent metastore visible to other tools."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it doesn't exist, at ``location`` or in the warehouse directory."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
    if location is None:
        spark.sql(statement, {"database": database})
    else:
        spark.sql(
            f"{statement} LOCATION :location",
            {"database": database, "location": location},
        )


def create_scratch_database(spark: SparkSession, location: str | None = None) -> str:
    """Create a uniquely named database at ``location`` or in scratch storage."""
    database = f"shoptrail_scratch_{uuid.uuid4().hex}"
    create_database(spark, database, location or new_scratch_path(spark, "database"))
    return database


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return a database's location, or its default location if it doesn't exist yet."""
    if not spark.catalog.databaseExists(database):
        return f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
    details_df = spark.sql(
        "DESCRIBE DATABASE IDENTIFIER(:database)", {"database": database}
    )
    return dict(details_df.collect())["Location"]


def get_table_location(spark: SparkSession, database: str, table: str) -> str:
    """Return a table's storage location, whether or not the table exists."""
    return sinks.get_partition_path(
        get_database_location(spark, database), _TABLE, table.lower()
    )


def replace_table(df: DataFrame, database: str, table: str) -> None:
    """Create or overwrite a table with ``df``. A failed write leaves the existing table intact.

    Raises ``ValueError`` if the table's directory contains unrelated files.
    """
    spark = df.sparkSession
    create_database(spark, database)
    sinks.replace_partition(
        df, get_database_location(spark, database), _TABLE, table.lower()
    )
    _register_table(spark, database, table, df.schema)


def replace_table_partitions(
    df: DataFrame, database: str, table: str, partition_col: str
) -> None:
    """Like :func:`replace_table`, but overwrite only the partitions present in ``df``."""
    spark = df.sparkSession
    create_database(spark, database)
    location = get_table_location(spark, database, table)
    sinks.replace_partitions(df, location, partition_col)
    if not _list_visible_entries(spark, location):
        # Later applications infer the schema from the files, so even an empty table needs one.
        sinks.replace_partition(
            df.drop(partition_col).limit(0), location, partition_col, "none"
        )
    _register_table(spark, database, table, df.schema)


def create_bucketed_table(
    df: DataFrame, database: str, table: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` as a new table in ``num_buckets`` files, bucketed and sorted by ``keys``.

    Tables with the same bucketing can be joined on their keys without a shuffle.
    """
    spark = df.sparkSession
    if table_exists(spark, database, table):
        raise ValueError(
            f"{database}.{table} exists already, and bucketed tables aren't replaced."
        )
    create_database(spark, database)
    location = get_table_location(spark, database, table)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(f"{database}.{table}", format="parquet", path=location)
    filesystem.write_line(
        spark, f"{location}/{_BUCKETING}", " ".join([str(num_buckets), *keys])
    )


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Return whether a fully written table exists in the catalog or the warehouse directory."""
    if spark.catalog.tableExists(f"{database}.{table}"):
        return True
    return bool(
        _list_visible_entries(spark, get_table_location(spark, database, table))
    )


def open_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table, registering it if needed. A partially written table is treated as missing."""
    full_name = f"{database}.{table}"
    if not spark.catalog.tableExists(full_name):
        location = get_table_location(spark, database, table)
        if not _list_visible_entries(spark, location):
            raise TableNotFoundError(
                f"The warehouse has no table {full_name}; it would be at {location}."
            )
        create_database(spark, database)
        _register_table(spark, database, table, spark.read.parquet(location).schema)
    return spark.table(full_name)


def _list_visible_entries(spark: SparkSession, location: str) -> list[str]:
    return [
        name for name in filesystem.list_names(spark, location) if name[0] not in "._"
    ]


def _register_table(
    spark: SparkSession, database: str, table: str, schema: StructType
) -> None:
    """Create or refresh a table's catalog entry to match the files at its location."""
    full_name = f"{database}.{table}"
    location = get_table_location(spark, database, table)
    partition_col, partition_sep, _ = _list_visible_entries(spark, location)[
        0
    ].partition("=")
    if not _is_registered(spark, full_name, location, schema):
        layout = (
            f"PARTITIONED BY ({_quoted(partition_col)})"
            if partition_sep
            else _get_bucketing_clause(spark, location)
        )
        columns = ", ".join(
            f"{_quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": full_name})
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING parquet {layout} LOCATION :folder",
            {"name": full_name, "folder": location},
        )
    if partition_sep:
        spark.catalog.recoverPartitions(full_name)
    spark.catalog.refreshTable(full_name)


def _is_registered(
    spark: SparkSession, full_name: str, location: str, schema: StructType
) -> bool:
    if not spark.catalog.tableExists(full_name):
        return False
    details = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": full_name}
    ).collect()
    location_matches = ("Location", location) in [row[:2] for row in details]
    return (
        location_matches
        and spark.table(full_name).schema.simpleString() == schema.simpleString()
    )


def _get_bucketing_clause(spark: SparkSession, location: str) -> str:
    if _BUCKETING not in filesystem.list_names(spark, location):
        return ""
    num_buckets, *keys = filesystem.read_line(spark, f"{location}/{_BUCKETING}").split()
    columns = ", ".join(map(_quoted, keys))
    return f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {int(num_buckets)} BUCKETS"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
