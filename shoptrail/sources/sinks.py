"""Writers for partitioned Parquet tables."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import filesystem

MAX_OPEN_FILES = 32

_WRITER_FILES = ("_SUCCESS", "._SUCCESS", "_temporary", ".spark-staging")


def require_table_or_empty(
    spark: SparkSession, path: str, prefix: str, kind: str
) -> None:
    """Raise unless each entry in ``path`` starts with ``prefix`` or is a Spark writer artifact."""
    for name in filesystem.list_names(spark, path):
        if not name.startswith((prefix, *_WRITER_FILES)):
            raise ValueError(f"{path} holds {name}, so it is no table {kind}.")


def replace_partitioned(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite the whole table at ``path`` with ``rows``, partitioned by ``column``.

    A path containing anything else is rejected, so a typo can't destroy unrelated data.
    """
    require_partitioned(rows.sparkSession, path, column)
    _write_partitioned(
        rebalance_for_write(rows, column), path, column, overwrite="static"
    )


def replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Like :func:`replace_partitioned`, but overwrite only the partitions present in ``rows``.

    Dynamic partition overwrite stages the new files and swaps them in once every task succeeds,
    so a failed write changes nothing. The input isn't shuffled; call :func:`rebalance_for_write`
    first if it isn't already clustered by ``column``.
    """
    require_partitioned(rows.sparkSession, path, column)
    _write_partitioned(rows, path, column, overwrite="dynamic")


def replace_partition(rows: DataFrame, path: str, column: str, value: str) -> None:
    """Overwrite one partition, even if ``rows`` is empty. A failed write changes nothing."""
    spark = rows.sparkSession
    partition_path = get_partition_path(path, column, value)
    require_table_or_empty(
        spark, partition_path, "part-", "that Spark wrote as a whole"
    )
    previous_files = filesystem.list_names(spark, partition_path)
    _write_partitioned(
        rows.withColumn(column, F.lit(value)), path, column, overwrite="dynamic"
    )
    if filesystem.list_names(spark, partition_path) == previous_files:
        rows.limit(0).write.mode("overwrite").parquet(partition_path)


def get_partition_path(path: str, column: str, value: str) -> str:
    """Return a partition's path, validating ``value`` to prevent path traversal."""
    if not re.fullmatch(r"[\w-]+", value, re.ASCII):
        raise ValueError(
            f"{value!r} must be made of letters, digits, dashes and underscores."
        )
    return f"{path}/{column}={value}"


def require_partitioned(spark: SparkSession, path: str, column: str) -> None:
    """Raise if ``path`` contains anything other than a table partitioned by ``column``."""
    require_table_or_empty(spark, path, f"{column}=", f"partitioned by {column}")


def rebalance_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` so small partitions get one file each and large ones are split."""
    return rows.hint("rebalance", column)


@contextmanager
def unsorted(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with concurrent output writers enabled, to skip the sort before a write.

    Use this when each task writes to only a few partitions. By default Spark sorts a task's rows
    by partition first, spilling them to disk. Here a task keeps one file open per partition and
    sorts the remaining rows only once it reaches ``MAX_OPEN_FILES``. The setting must not affect
    other writes, so the DataFrame is moved to a separate session. Observed metrics don't
    propagate to that session.
    """
    spark = rows.sparkSession
    view_name = f"shoptrail_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        write_session.conf.set(key, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _write_partitioned(rows: DataFrame, path: str, column: str, overwrite: str) -> None:
    writer = rows.write.partitionBy(column).mode("overwrite")
    writer.option("partitionOverwriteMode", overwrite).parquet(path)
