"""Streaming ingestion jobs that parse and validate log rows, or deduplicate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions.times import parse_time
from shoptrail.operators.actions import has_session, normalize_actions, session_rows
from shoptrail.sources.batch_tables import AppendTable
from shoptrail.streaming.base import MicroBatchJob, StreamJob, aggregate_with_new_flag

_LOG_SCHEMA = schemas.SCHEMAS[schemas.LOG_TABLE]


class IngestActions(StreamJob):
    """Write typed actions partitioned by date; quarantine rows with no valid time or no session.

    Both tables are Spark file sinks, which guarantee exactly-once writes across restarts.
    """

    def writers(self, log: DataFrame) -> dict[str, DataStreamWriter]:
        valid_writer = session_rows(normalize_actions(log)).writeStream.partitionBy(
            "date"
        )
        invalid_writer = log.filter(
            ~has_session() | parse_time("action_time").isNull()
        ).writeStream
        return {
            name: writer.format("parquet").option("path", f"{self.folder}/{name}")
            for name, writer in {
                "actions": valid_writer,
                "quarantine": invalid_writer,
            }.items()
        }

    def result(self) -> DataFrame:
        schema = normalize_actions(self.quarantined()).schema
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/actions")
            .select(*schema.names)
        )

    def quarantined(self) -> DataFrame:
        """Return the rejected rows in their raw form."""
        return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.folder}/quarantine")


class DedupeActions(MicroBatchJob):
    """Deduplicate actions, no matter how many duplicates arrive or how late."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType([_LOG_SCHEMA[name] for name in schemas.ACTION_DEDUP_KEYS])
        self._actions = AppendTable(spark, f"{folder}/actions", schema.toDDL())

    def transform(self, log: DataFrame) -> DataFrame:
        return (
            aggregate_with_new_flag(log, schemas.ACTION_DEDUP_KEYS)
            .filter("is_new")
            .drop("is_new")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._actions.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._actions.read()

    def _apply_stateful(self, batch_df: DataFrame, batch_id: int) -> None:
        # The append computes the whole batch once, which updates the state store without caching.
        # Only a batch already written before a restart needs a separate pass to update the state.
        if self._actions.has(batch_id):
            super()._apply_stateful(batch_df, batch_id)
        else:
            self.apply(batch_df, batch_id)
