"""Streaming jobs that maintain sessions, the session length and depth report, and visits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.buckets import ALL_BUCKETS
from shoptrail.functions.columns import sum_each
from shoptrail.functions.times import add_seconds, seconds_between
from shoptrail.operators import activity
from shoptrail.operators.actions import is_payment, logged_in_range, normalize_actions
from shoptrail.operators.audience import (
    matches_profile,
    matches_interests_agg,
    with_profiles,
)
from shoptrail.operators.distribution import bucket_counts, bucket_ratios
from shoptrail.operators.sessions import (
    ROLLUP_SCHEMA,
    session_rollup,
    summarize_sessions,
)
from shoptrail.params import Task
from shoptrail.runtime import cached
from shoptrail.sources.batch_tables import AppendTable, DailyTable
from shoptrail.streaming.base import MicroBatchJob


class SessionRollup(MicroBatchJob):
    """Maintain the session table. Each batch rewrites only the date partitions it changes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sessions = DailyTable(
            spark, f"{folder}/sessions", ROLLUP_SCHEMA, ["session_id"], "start_time"
        )

    def transform(self, log: DataFrame) -> DataFrame:
        return session_rollup(normalize_actions(log))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sessions.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._sessions.read()


class SessionStats(MicroBatchJob):
    """Maintain the session length and depth report for a task's audience.

    When a session changes, its previous counts are retracted and its new ones added, so it isn't
    counted in a bucket or audience that it no longer matches. ``users`` must not change.
    """

    _COUNTS = ("session_count", *[bucket.name for bucket in ALL_BUCKETS])

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame, task: Task):
        super().__init__(spark, folder)
        self._task = task
        self._members = users.filter(matches_profile(task.audience))
        self._sessions = DailyTable(
            spark,
            f"{folder}/sessions",
            "session_id string, user_id bigint, start_time timestamp_ntz, visit_length bigint, "
            "step_length bigint",
            ["session_id"],
            "start_time",
        )
        self._counts = AppendTable(
            spark,
            f"{folder}/counts",
            ", ".join(f"{name} bigint" for name in self._COUNTS),
        )

    def transform(self, log: DataFrame) -> DataFrame:
        actions_df = normalize_actions(log.filter(logged_in_range(self._task.dates)))
        is_interested = matches_interests_agg(self._task.audience).alias("interested")
        return summarize_sessions(actions_df, is_interested).filter("interested")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._sessions.read().join(batch_df, "session_id", "left_semi")
        added_df = bucket_counts(with_profiles(batch_df, self._members))
        removed_df = bucket_counts(with_profiles(previous_df, self._members))
        delta_df = added_df.union(
            removed_df.select(*[F.negative(name) for name in self._COUNTS])
        )
        counts_df = (
            self._counts.read_latest(before=batch_id)
            .union(delta_df)
            .agg(*sum_each(*self._COUNTS))
        )
        self._counts.append(batch_id, counts_df)
        self._sessions.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return bucket_ratios(self._counts.read_latest().agg(*sum_each(*self._COUNTS)))


class InactivityVisits(MicroBatchJob):
    """Sessionize user actions into visits by inactivity gap, merging visits a late event links."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = activity.DEFAULT_INACTIVITY_GAP,
    ):
        super().__init__(spark, folder)
        self._pause = gap_seconds
        self._visits = DailyTable(
            spark,
            f"{folder}/visits",
            "user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, actions bigint, "
            "paid boolean",
            ["user_id", "start_time"],
            "start_time",
        )

    def transform(self, log: DataFrame) -> DataFrame:
        return normalize_actions(log).select(
            "user_id", "action_time", is_payment().alias("paid")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            activity.activity_spans(batch_df, self._pause, _any_paid())
        ) as spans_df:
            self._merge(spans_df.drop("period"), batch_id)

    def result(self) -> DataFrame:
        return self._visits.read()

    def _merge(self, spans_df: DataFrame, batch_id: int) -> None:
        earliest_start_df = spans_df.groupBy("user_id").agg(
            F.min("start_time").alias("news_from")
        )
        cutoff_time = spans_df.agg(
            add_seconds(F.min("start_time"), -self._pause)
        ).scalar()
        affected_df = (
            self._visits.read()
            .filter(F.col("end_time") >= cutoff_time)
            .join(spans_df, "user_id", "left_semi")
            .join(earliest_start_df, "user_id")
            .filter(seconds_between("end_time", "news_from") <= self._pause)
            .drop("news_from")
        )
        visits_df = (
            activity.number_visits(affected_df.unionByName(spans_df), self._pause)
            .groupBy("user_id", "visit_no")
            .agg(*activity.merged_span_aggregates(), _any_paid())
        )
        self._visits.upsert(batch_id, visits_df, delete=affected_df)


def _any_paid() -> Column:
    return F.bool_or("paid").alias("paid")
