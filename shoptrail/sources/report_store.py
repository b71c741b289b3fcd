"""Report storage: append-only tables in which every row is tagged with a run id.

Writes are idempotent. Appending a finished run again is a no-op, and partial output from an
interrupted attempt is replaced, so a job can always be restarted with the same run id.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.export import RUN_ID, with_run_id
from shoptrail.runtime import (
    is_local,
    materialize,
    release_materialized,
    new_scratch_path,
)
from shoptrail.sources import jdbc
from shoptrail.sources.batch_tables import AppendTable

MAX_RUN_ID_LENGTH = 128

# By default Spark stores strings as large objects (CLOBs), which not every database can compare.
_KEY_TYPE = f"VARCHAR({MAX_RUN_ID_LENGTH})"


class ReportStore(ABC):
    """Base class for report storage backends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def append(self, table: str, run_id: str, report_df: DataFrame) -> None:
        """Write ``report_df`` under ``run_id``, unless that run is finished. Other runs are kept."""
        if not 0 < len(run_id) <= MAX_RUN_ID_LENGTH:
            raise ValueError(
                f"A run id needs 1 to {MAX_RUN_ID_LENGTH} characters: {run_id!r}"
            )
        if not self.is_finished(table, run_id):
            self._write_run(table, run_id, with_run_id(report_df, run_id))

    def read_run(self, table: str, run_id: str | None = None) -> DataFrame:
        """Read a finished run, defaulting to the one with the smallest id.

        The result is empty if the run is missing or unfinished.
        """
        return self.read_table(table).filter(
            F.col(RUN_ID) == F.lit(self.pick_run(table, run_id))
        )

    def pick_run(self, table: str, run_id: str | None = None) -> str | None:
        """Resolve the run id for :meth:`read_run`, or return None if no finished run matches."""
        if run_id is None:
            return min(self.finished_runs(table), default=None)
        return run_id if self.is_finished(table, run_id) else None

    @abstractmethod
    def finished_runs(self, table: str) -> list[str]:
        """Return the ids of all fully written runs."""

    @abstractmethod
    def read_table(self, table: str) -> DataFrame:
        """Read the rows of all runs."""

    @abstractmethod
    def is_finished(self, table: str, run_id: str) -> bool:
        """Return whether a run is fully written, even if it has no rows."""

    @abstractmethod
    def _write_run(self, table: str, run_id: str, rows: DataFrame) -> None:
        """Overwrite the run's output with ``rows``, then mark the run as finished."""


class JdbcReportStore(ReportStore):
    """Report store backed by a SQL database. Missing tables are created.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. Finished runs are
    tracked in the ``report_runs`` table.
    """

    LEDGER = "report_runs"
    MAX_CONNECTIONS = 4
    MAX_ATTEMPTS = 3

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark)
        self._options = {"preferTimestampNTZ": "true", **(options or {}), "url": url}

    def read_table(self, table: str) -> DataFrame:
        df = (
            self.spark.read.format("jdbc")
            .options(**self._options, dbtable=table)
            .load()
        )
        return df.toDF(*[name.lower() for name in df.columns])

    def finished_runs(self, table: str) -> list[str]:
        with jdbc.open_table(self.spark, self._options, self.LEDGER) as runs_table:
            return runs_table.values(RUN_ID, {"report_table": table})

    def is_finished(self, table: str, run_id: str) -> bool:
        with jdbc.open_table(self.spark, self._options, self.LEDGER) as runs_table:
            return runs_table.count({"report_table": table, RUN_ID: run_id}) > 0

    def _write_run(self, table: str, run_id: str, rows: DataFrame) -> None:
        rows = materialize(rows)
        expected_count = rows.count()
        # A task lost just after it commits is retried and writes duplicates, so verify the count.
        for _ in range(self.MAX_ATTEMPTS):
            if self._replace(table, run_id, rows) == expected_count:
                break
        else:
            raise RuntimeError(
                f"{table} doesn't hold the {expected_count} rows of run {run_id}."
            )
        release_materialized(rows)
        run_record = {"report_table": table, RUN_ID: run_id}
        with jdbc.open_table(self.spark, self._options, self.LEDGER) as runs_table:
            runs_table.create_unless_present(dict.fromkeys(run_record, _KEY_TYPE))
            runs_table.insert(run_record)

    def _replace(self, table: str, run_id: str, rows: DataFrame) -> int:
        """Delete the run's existing rows, insert ``rows``, and return the run's new row count."""
        with jdbc.open_table(self.spark, self._options, table) as target_table:
            target_table.delete({RUN_ID: run_id})
            self._insert(table, rows)
            return target_table.count({RUN_ID: run_id})

    def _insert(self, table: str, rows: DataFrame) -> None:
        rows.write.format("jdbc").mode("append").options(
            createTableColumnTypes=f"{RUN_ID} {_KEY_TYPE}",
            numPartitions=self.MAX_CONNECTIONS,
        ).options(**self._options, dbtable=table).save()


class ParquetReportStore(ReportStore):
    """Report store backed by Parquet files in one directory, for deployments without a database."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self._folder = folder

    def read_table(self, table: str) -> DataFrame:
        return self._table(table).read()

    def finished_runs(self, table: str) -> list[str]:
        return self._table(table).batches()

    def is_finished(self, table: str, run_id: str) -> bool:
        return self._table(table).has(run_id)

    def _write_run(self, table: str, run_id: str, rows: DataFrame) -> None:
        self._table(table).append(run_id, rows)

    def _table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self._folder}/{name}")


def open_store(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> ReportStore:
    """Open the report store at a JDBC URL or directory path."""
    if location.startswith("jdbc:"):
        return JdbcReportStore(spark, location, options)
    return ParquetReportStore(spark, location)


def create_scratch_store(spark: SparkSession) -> ReportStore:
    """Create an empty, temporary store for the lifetime of the application.

    Local mode uses an in-memory Derby database, which ships with Spark. Cluster executors can't
    reach that database, so clusters use Parquet files in shared scratch storage.
    """
    if not is_local(spark):
        return ParquetReportStore(spark, new_scratch_path(spark, "reports"))
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return JdbcReportStore(
        spark, f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true"
    )
