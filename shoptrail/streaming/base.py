"""Shared streaming infrastructure: the log source, job base classes and stored log replay."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail import filesystem, schemas
from shoptrail.jobs.incremental import split_by_date
from shoptrail.runtime import cached, get_scratch_root, get_shuffle_partitions

# State is never evicted, so store it on disk in RocksDB instead of on the executor heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STATE_PARTITIONS_PER_SPLIT = 4
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _apply_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STREAM_SETTINGS``. Queries copy the config when they start."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STREAM_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STREAM_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def read_log_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the raw log from the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.schema(schemas.SCHEMAS[schemas.LOG_TABLE])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``; ``is_new`` flags groups first seen in the current batch.

    ``current_timestamp`` is constant within a micro-batch and unchanged on retry. Unlike
    ``dropDuplicates``, an aggregation combines duplicates map-side, before the shuffle.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*aggregates, is_new)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, log: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no trigger or checkpoint location set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def start(self, log: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume with trigger interval ``every`` (e.g. '1 minute'), else availableNow."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        checkpoint_dir = f"{self.folder}/_checkpoints"
        with _apply_stream_settings(log.sparkSession):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in self.writers(log).items()
            ]

    def run(self, log: DataFrame, every: str | None = None) -> None:
        """Like :meth:`start`, but block until termination. If one query fails, all are stopped."""
        running = self.start(log, every)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in running:
                query.stop()


class MicroBatchJob(StreamJob):
    """A job that transforms the stream and applies each micro-batch to stored tables.

    Spark retries the same batch after a failure, so :meth:`apply` must be idempotent: it must use
    tables that commit each batch only once, and update a table only after writing everything
    derived from that table's previous state.
    """

    # "update" or "complete" for a streaming aggregation, "append" for a stateless stream.
    output_mode = "update"

    @abstractmethod
    def transform(self, log: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the log."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of :meth:`transform` output."""

    def writers(self, log: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.transform(log).writeStream.outputMode(self.output_mode)
        is_stateless = self.output_mode == "append"
        return {
            "main": writer.foreachBatch(
                self.apply if is_stateless else self._apply_stateful
            )
        }

    def _apply_stateful(self, batch_df: DataFrame, batch_id: int) -> None:
        # Computing the batch updates the state store, so compute it once even if already written.
        with cached(batch_df):
            batch_df.write.format("noop").mode("append").save()
            self.apply(batch_df, batch_id)


def _create_sized_session(log: DataFrame) -> SparkSession:
    """Clone the log's Spark session, capping shuffle partitions based on the input size.

    Spark never coalesces state store partitions, and each one writes files in every batch.
    """
    spark = log.sparkSession
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    limit = _STATE_PARTITIONS_PER_SPLIT * max(log.rdd.getNumPartitions(), 1)
    session.conf.set(
        "spark.sql.shuffle.partitions", min(get_shuffle_partitions(spark), limit)
    )
    return session


def replay(job: StreamJob, log: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a stored log through a new ``job`` in date order and return the job's result.

    This simulates scheduled runs: the job resumes for each batch and stops once it has caught up.
    """
    session = _create_sized_session(log)
    with filesystem.folder_for_block(
        job.spark, get_scratch_root(job.spark), "inbox"
    ) as input_dir:
        for batch_df in split_by_date(log, num_batches):
            batch_df.write.mode("append").parquet(input_dir)
            job.run(read_log_stream(session, input_dir))
    return job.result()
