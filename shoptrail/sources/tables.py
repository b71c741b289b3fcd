"""Readers for the shop's input tables, with schema validation.

A *source* is either a directory containing ``<table>.parquet`` for each table, or
``catalog:<database>`` for tables of the same names in Spark's catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import filesystem, schemas
from shoptrail.operators.actions import logged_in_range, normalize_actions
from shoptrail.params import DateRange
from shoptrail.sources.catalog import open_table

CATALOG_PREFIX = "catalog:"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select ``table``'s declared columns in order, raising on missing columns or wrong types."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schemas.SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
    return df.select(*schemas.SCHEMAS[table].fieldNames())


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table and validate its schema."""
    if source.startswith(CATALOG_PREFIX):
        return enforce_schema(
            open_table(spark, source.removeprefix(CATALOG_PREFIX), table), table
        )
    return enforce_schema(
        _read_files(spark, f"{source}/{table}.parquet", schemas.SCHEMAS[table]), table
    )


def _read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files with their stored types.

    Partition columns have no stored type, so theirs is taken from ``schema``.
    """
    df = spark.read.parquet(path)
    if df.schema.simpleString() == schema.simpleString():
        return df
    entry_prefixes = {
        name.partition("=")[0] for name in filesystem.list_names(spark, path)
    }
    partition_cols = entry_prefixes.intersection(schema.names)
    fields = [
        schema[field.name] if field.name in partition_cols else field
        for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_log(
    spark: SparkSession, source: str, date_range: DateRange | None = None
) -> DataFrame:
    """Read the raw action log, optionally filtered to rows logged within ``date_range``."""
    log_df = read_table(spark, source, schemas.LOG_TABLE)
    return log_df if date_range is None else log_df.filter(logged_in_range(date_range))


def read_actions(
    spark: SparkSession, source: str, date_range: DateRange | None = None
) -> DataFrame:
    """Read the log with :func:`read_log` and normalize it into typed actions."""
    return normalize_actions(read_log(spark, source, date_range))


def read_users(spark: SparkSession, source: str) -> DataFrame:
    """Read the open user accounts."""
    return read_table(spark, source, schemas.USERS_TABLE)


def read_products(spark: SparkSession, source: str) -> DataFrame:
    """Read the listed products."""
    return read_table(spark, source, schemas.PRODUCTS_TABLE)


def read_cities(spark: SparkSession, source: str) -> DataFrame:
    """Read the cities and their sales areas."""
    return read_table(spark, source, schemas.CITIES_TABLE)


def read_requests(spark: SparkSession, source: str) -> DataFrame:
    """Read the report requests, with their parameters as unparsed JSON strings."""
    return read_table(spark, source, schemas.TASKS_TABLE)
