"""Parquet tables with atomic, idempotent writes keyed by batch id.

A batch is written to a new directory and then committed by creating an empty marker file. A job
that stops before the commit leaves the table unchanged. Concurrent writers are not supported.
"""

import itertools
import uuid
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import filesystem
from shoptrail.functions.columns import all_of, collect_sorted_set
from shoptrail.functions.times import day_of
from shoptrail.runtime import cached
from shoptrail.sources import sinks

BatchId = int | str


class _Commit(NamedTuple):
    """A committed batch. All of its metadata is encoded in its directory name."""

    folder: str
    batch: str
    reach: int

    @classmethod
    def new(cls, index: int, batch_id: str, reach: int) -> "_Commit":
        attempt_id = uuid.uuid4().hex[:8]
        return cls(
            f"{index:010d}_{attempt_id}_{reach}_{quote(batch_id, safe='')}",
            batch_id,
            reach,
        )

    @classmethod
    def of_folder(cls, dir_name: str) -> "_Commit":
        _, _, reach, batch_id = dir_name.split("_", 3)
        return cls(dir_name, unquote(batch_id), int(reach))


class _BatchTable:
    """Base class that manages a table's batch directories and commit markers.

    ``schema`` is a DDL string. Without it, the table can't be read before its first commit.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self._schema = None if schema is None else StructType.fromDDL(schema)

    def has(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id`` is committed."""
        return str(batch_id) in self.batches()

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [commit.batch for commit in self._commits()]

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def _commits(self, before: BatchId | None = None) -> list[_Commit]:
        commits = map(
            _Commit.of_folder,
            filesystem.list_names(self.spark, f"{self.path}/_commits"),
        )
        stop_batch_id = None if before is None else str(before)
        return list(
            itertools.takewhile(lambda commit: commit.batch != stop_batch_id, commits)
        )

    def _next_folder(self, batch_id: BatchId, reach: int = 0) -> str:
        if batch_id == "":
            raise ValueError("A batch id can't be empty.")
        return _Commit.new(len(self._commits()), str(batch_id), reach).folder

    def _commit(self, dir_name: str) -> None:
        filesystem.touch(self.spark, f"{self.path}/_commits/{dir_name}")

    def _load(self, dirs: Iterable[str], parent: str | None = None) -> DataFrame:
        dirs = [f"{parent or self.path}/{dir_name}" for dir_name in dirs]
        if dirs:
            return self.spark.read.load(dirs, format="parquet", schema=self._schema)
        if self._schema is None:
            raise FileNotFoundError(f"Nothing is stored at {self.path}.")
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self.spark.range(0).select(*columns).limit(0)


class AppendTable(_BatchTable):
    """An append-only table containing the rows of all committed batches."""

    def append(self, batch_id: BatchId, df: DataFrame, reach: int = 0) -> None:
        """Append ``df`` as a batch, unless ``batch_id`` is already committed.

        ``reach`` is the latest time the batch covers, in any unit, used by :meth:`read_reaching`.
        """
        if not self.has(batch_id):
            batch_dir = self._next_folder(batch_id, reach)
            typed_df = df if self._schema is None else df.to(self._schema)
            typed_df.write.parquet(f"{self.path}/{batch_dir}")
            self._commit(batch_dir)

    def read_batch(self, batch_id: BatchId) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._load(
            commit.folder for commit in self._commits() if commit.batch == str(batch_id)
        )

    def read_reaching(self, time: int) -> DataFrame:
        """Read batches with ``reach >= time``, pruning older ones without listing their files."""
        return self._load(
            commit.folder for commit in self._commits() if commit.reach >= time
        )

    def read(self, before: BatchId | None = None) -> DataFrame:
        """Read the whole table, optionally as it was until batch ``before`` was committed."""
        return self._load(commit.folder for commit in self._commits(before))

    def read_latest(self, before: BatchId | None = None) -> DataFrame:
        """Read only the latest batch, for tables where every batch is a full snapshot."""
        return self._load(commit.folder for commit in self._commits(before)[-1:])


class PartitionedTable(_BatchTable):
    """A Hive-style partitioned table at ``rows_path`` whose batches overwrite whole partitions.

    ``partition_col`` names the partition column and ``partition_expr`` computes its value. New
    partitions are derived from the existing ones, so an interrupted overwrite could lose rows.
    They are therefore staged under ``path`` and committed first, so that :meth:`resume` can retry
    the overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        partition_expr: Column,
        rows_path: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.rows_path = rows_path or f"{path}/rows"
        self._column = partition_col
        self._partition = partition_expr.cast("string")
        self._staging = f"{path}/staging"

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        entries = filesystem.list_names(self.spark, self.rows_path)
        partition_dirs = {
            name for name in entries if name.startswith(f"{self._column}=")
        }
        if partitions is not None:
            partition_dirs &= {f"{self._column}={value}" for value in partitions}
        return self._load(sorted(partition_dirs), self.rows_path)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``df``."""
        return (
            df.select(self._partition.alias("name"))
            .agg(collect_sorted_set("name"))
            .first()[0]
        )

    def replace(
        self,
        batch_id: BatchId,
        df: DataFrame,
        partitions: Iterable[str],
        mixed: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, unless ``batch_id`` is already committed.

        Pass ``mixed=False`` to skip the shuffle if ``df`` still has the partitioning it had when
        read from this table.
        """
        if not self.awaits(batch_id):
            return
        sinks.require_partitioned(self.spark, self.rows_path, self._column)
        commit_name = self._next_folder(batch_id)
        staging_dir = filesystem.OwnFolder(self.spark, self._staging, commit_name)
        try:
            self._stage(df, partitions, staging_dir.path, mixed)
            self._commit(commit_name)
            self.resume()
        finally:
            if self._unfinished() is None:
                staging_dir.remove()

    def awaits(self, batch_id: BatchId) -> bool:
        """Run :meth:`resume`, then return whether ``batch_id`` is still uncommitted.

        Call this before reading the table to build the batch.
        """
        self.resume()
        return not self.has(batch_id)

    def resume(self) -> None:
        """Publish the latest commit's staged partitions, unless that has already completed."""
        if (commit_name := self._unfinished()) is None:
            return
        (staging_path,) = [
            path
            for path in self.leftovers()
            if path.startswith(f"{self._staging}/{commit_name}")
        ]
        staged_df = self.spark.read.schema(self._schema).parquet(staging_path)
        with sinks.unsorted(
            staged_df.withColumn(self._column, self._partition)
        ) as output_df:
            sinks.replace_partitions(output_df, self.rows_path, self._column)
        for value in filesystem.read_line(
            self.spark, f"{staging_path}/_emptied"
        ).split():
            sinks.replace_partition(self._load([]), self.rows_path, self._column, value)
        filesystem.touch(self.spark, f"{self.path}/_finished/{commit_name}")

    def leftovers(self) -> list[str]:
        """List staging directories of interrupted runs, safe to delete after :meth:`resume`."""
        entries = filesystem.list_names(self.spark, self._staging)
        return [f"{self._staging}/{name}" for name in entries]

    def _stage(
        self, df: DataFrame, partitions: Iterable[str], output_dir: str, mixed: bool
    ) -> None:
        with_partition_df = df.to(self._schema).withColumn(
            self._column, self._partition
        )
        rebalance_context = nullcontext(
            sinks.rebalance_for_write(with_partition_df, self._column)
        )
        with (
            rebalance_context if mixed else sinks.unsorted(with_partition_df)
        ) as output_df:
            output_df.write.partitionBy(self._column).parquet(output_dir)
        written_dirs = filesystem.list_names(self.spark, output_dir)
        empty_partitions = [
            value
            for value in partitions
            if f"{self._column}={value}" not in written_dirs
        ]
        filesystem.write_line(
            self.spark, f"{output_dir}/_emptied", " ".join(empty_partitions)
        )

    def _unfinished(self) -> str | None:
        finished_commits = filesystem.list_names(self.spark, f"{self.path}/_finished")
        latest = [commit.folder for commit in self._commits()[-1:]]
        return latest[0] if latest != finished_commits[-1:] else None


class DailyTable(PartitionedTable):
    """A table partitioned by day on the ``time`` column and upserted on ``keys``.

    New and late-arriving rows fall in the last few days, so a batch rewrites only those
    partitions. Keys may be null, but ``time`` may not.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ):
        super().__init__(spark, path, schema, "on_day", day_of(time))
        self._keys = list(keys)
        self._time = time

    def upsert(
        self, batch_id: BatchId, df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Delete rows matching the keys in ``delete`` and upsert ``df``, once per ``batch_id``."""
        if not self.awaits(batch_id):
            return
        with cached(df.to(self._schema)) as updates_df:
            keys_df = updates_df.select(self._keys)
            if delete is not None:
                keys_df = keys_df.union(delete.select(self._keys))
            # If the key excludes the time column, look it up by scanning only the key and time.
            stale_df = (
                keys_df
                if self._time in self._keys
                else self._by_key(self.read(), keys_df, "semi")
            )
            days = self.partitions_of(
                updates_df.select(self._time).union(stale_df.select(self._time))
            )
            unchanged_df = self._by_key(self.read(days), keys_df, "anti")
            self.replace(batch_id, unchanged_df.unionByName(updates_df), days)

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the days present in ``df``."""
        return self.read(self.partitions_of(df))

    def _by_key(
        self, existing_df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        join_condition = all_of(
            F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self._keys
        )
        return existing_df.join(
            keys_df.toDF(*[f"_{key}" for key in self._keys]), join_condition, how
        )
