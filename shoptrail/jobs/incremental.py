"""Tables updated incrementally from batches of new log rows, without rereading earlier rows."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_each
from shoptrail.functions.times import day_of, parse_day
from shoptrail.operators.actions import (
    EVENT_COUNTS,
    normalize_actions,
    filter_timed_actions,
)
from shoptrail.operators.categories import category_counts
from shoptrail.operators.estimates import (
    daily_visitor_sketches,
    merged_visitor_sketches,
    unique_visitors,
)
from shoptrail.operators.sessions import ROLLUP_SCHEMA, merge_rollups, session_rollup
from shoptrail.runtime import materialize, release_materialized
from shoptrail.sources import sinks
from shoptrail.sources.batch_tables import AppendTable, BatchId, DailyTable


def split_at_dates(log: DataFrame, boundaries: list[str]) -> list[DataFrame]:
    """Split the log by ascending date string, nulls first. Each boundary starts a new batch."""
    log_date = F.col("date")
    if not boundaries:
        return [log]
    return [
        log.filter(log_date.isNull() | (log_date < boundaries[0])),
        *[
            log.filter((log_date >= low) & (log_date < high))
            for low, high in itertools.pairwise(boundaries)
        ],
        log.filter(log_date >= boundaries[-1]),
    ]


def split_by_date(log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the log into ``num_batches`` chronological batches with similar numbers of days."""
    if num_batches < 2:
        return [log]
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        log.select("date")
        .distinct()
        .agg(F.percentile_approx(parse_day("date"), quantiles))
    )
    return split_at_dates(log, [day.isoformat() for day in boundaries.first()[0] or []])


class SessionTable:
    """Session table stored at ``path`` and updated incrementally from log batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DailyTable(
            spark, path, ROLLUP_SCHEMA, ["session_id"], "start_time"
        )

    def merge(self, batch_id: BatchId, log: DataFrame) -> None:
        """Insert new sessions and extend existing ones. Already merged batches are skipped."""
        if not self._table.awaits(batch_id):
            return
        incoming = materialize(session_rollup(normalize_actions(log)))
        existing = self._table.read().join(incoming, "session_id", "left_semi")
        self._table.upsert(batch_id, merge_rollups(incoming.unionByName(existing)))
        release_materialized(incoming)

    def read(self) -> DataFrame:
        """Return one row per session across all merged batches."""
        return self._table.read()


class DailyCategoryTable:
    """Daily category counts, stored under ``path`` and partitioned by day.

    Each batch's deltas are recorded in a small ledger. Affected partitions are rebuilt from the
    ledger rather than from their current contents, so an interrupted load is safe to retry.
    """

    _COUNTS = (
        "category_id bigint, click_count bigint, order_count bigint, pay_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._ledger = AppendTable(spark, f"{path}/ledger", f"day date, {self._COUNTS}")
        self.counts_path = f"{path}/counts"

    def merge(self, batch_id: BatchId, log: DataFrame) -> None:
        """Add a batch's counts, rewriting only affected days. Skip already merged batches."""
        if self._ledger.has(batch_id):
            return
        actions = filter_timed_actions(normalize_actions(log)).withColumn(
            "day", day_of("action_time")
        )
        deltas = materialize(category_counts(actions, ["day"]))
        updated_counts = (
            self._ledger.read()
            .join(deltas, "day", "left_semi")
            .unionByName(deltas)
            .groupBy("day", "category_id")
            .agg(*sum_each(*EVENT_COUNTS))
            .withColumn("refreshed", F.lit(not self._ledger.is_new()))
        )
        sinks.replace_partitions(
            sinks.rebalance_for_write(updated_counts, "day"), self.counts_path, "day"
        )
        self._ledger.append(batch_id, deltas)
        release_materialized(deltas)

    def read(self) -> DataFrame:
        """Return the counts. ``refreshed`` flags days updated by any batch after the first."""
        reader = self._spark.read.schema(f"{self._COUNTS}, refreshed boolean, day date")
        counts = reader.parquet(self.counts_path)
        return counts.select("day", "category_id", *EVENT_COUNTS, "refreshed")


class VisitorSketchTable:
    """Daily sketches of bounded size, stored at ``path``, for estimating distinct visitors."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "day date, views bigint, users binary, sessions binary"
        self._days = DailyTable(spark, path, schema, ["day"], "day")

    def merge(self, batch_id: BatchId, log: DataFrame) -> None:
        """Merge a batch into the daily sketches. Already merged batches are skipped."""
        if not self._days.awaits(batch_id):
            return
        incoming = materialize(daily_visitor_sketches(normalize_actions(log)))
        existing = self._days.read_days_of(incoming)
        merged = (
            incoming.unionByName(existing)
            .groupBy("day")
            .agg(*merged_visitor_sketches())
        )
        self._days.upsert(batch_id, merged)
        release_materialized(incoming)

    def read(self) -> DataFrame:
        """Return daily, weekly and total views and estimated users and sessions from sketches."""
        return unique_visitors(self._days.read())
