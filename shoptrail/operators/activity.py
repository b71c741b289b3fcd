"""Activity over time: inactivity-based sessionization, bot detection and session concurrency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_if, sum_each
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    period_index,
    seconds_between,
)
from shoptrail.operators.actions import has_session, session_rows, user_rows
from shoptrail.operators.timeline import add_forward_aggregate

DEFAULT_INACTIVITY_GAP = 30 * MINUTE


def activity_spans(
    actions: DataFrame, gap_seconds: int, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``start_time``, ``end_time`` and ``actions`` per user and ``period``.

    Periods are tumbling windows of ``gap_seconds``. They are too short to contain an inactivity
    gap, so a span always lies within one visit.
    """
    return (
        user_rows(actions)
        .groupBy(
            "user_id", period_index("action_time", gap_seconds).alias("period"), *by
        )
        .agg(
            F.min("action_time").alias("start_time"),
            F.max("action_time").alias("end_time"),
            F.count("*").alias("actions"),
            *extra_aggs,
        )
    )


def merged_span_aggregates() -> list[Column]:
    """Return aggregates that merge ``start_time``, ``end_time`` and ``actions`` across spans."""
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        *sum_each("actions"),
    ]


def number_visits(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add a 1-based, per-user ``visit_no`` to activity spans. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("start_time", "end_time")
    active_until = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.coalesce(
        seconds_between(active_until, "start_time") > gap_seconds, F.lit(True)
    )
    return (
        spans.withColumn("opens_visit", is_new_visit)
        .withColumn("visit_no", F.count_if("opens_visit").over(user_window))
        .drop("opens_visit")
    )


def inactivity_visits(
    actions: DataFrame, gap_seconds: int = DEFAULT_INACTIVITY_GAP
) -> DataFrame:
    """Split each user's actions into visits at inactivity gaps longer than ``gap_seconds``.

    ``session_ids`` is the number of distinct session ids in a visit. Each session is counted in the
    first period of the visit in which it appears. The per-user window therefore processes only
    per-period counts, regardless of how many actions and sessions the user has.
    """
    session_window = Window.partitionBy("user_id", "session_id").orderBy("period")
    spans = (
        activity_spans(actions, gap_seconds, by=["session_id"])
        .withColumn("last_seen", F.lag("period").over(session_window))
        .groupBy("user_id", "period", "last_seen")
        .agg(*merged_span_aggregates(), F.count_if(has_session()).alias("sessions"))
    )
    visit_keys = ["user_id", "visit_no"]
    seen_in_visit = F.col("last_seen") >= F.min("period").over(
        Window.partitionBy(*visit_keys)
    )
    return (
        number_visits(spans, gap_seconds)
        .withColumn(
            "session_ids", F.when(seen_in_visit, 0).otherwise(F.col("sessions"))
        )
        .groupBy(*visit_keys)
        .agg(*merged_span_aggregates(), *sum_each("session_ids"))
    )


def robot_sessions(
    actions: DataFrame, min_rows: int = 40, window_seconds: int = MINUTE
) -> DataFrame:
    """Return sessions with at least ``min_rows`` rows in a sliding window of ``window_seconds``.

    ``peak_rows`` is the highest row count in any window, and ``peak_start`` is the time of the
    earliest row that starts a window with that count.
    """
    user_id_agg = F.min("user_id").alias("user_id")
    per_second = (
        session_rows(actions)
        .groupBy("session_id", "action_time")
        .agg(user_id_agg, F.count("*").alias("rows"))
    )
    rolling_counts = add_forward_aggregate(
        per_second, ["session_id"], window_seconds - 1, "burst", F.sum("rows")
    )
    peak = F.min(F.struct(F.negative("burst"), "action_time"))
    return (
        rolling_counts.groupBy("session_id")
        .agg(
            user_id_agg,
            F.sum("rows").alias("step_length"),
            F.max("burst").alias("peak_rows"),
            peak["action_time"].alias("peak_start"),
        )
        .filter(F.col("peak_rows") >= min_rows)
    )


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Compute the open session count, peak concurrency and earliest peak time per clock hour.

    A session is open from its first second to its last, inclusive. Sessions spanning several hours
    are reopened at each hour boundary, so the sweep line runs per hour and avoids a global sort.
    """

    def floor_to_hour(second: Column) -> Column:
        return second - F.pmod(second, F.lit(HOUR))

    def build_hourly_delta(first: Column, last: Column, delta: int) -> Column:
        return F.struct(
            first.alias("first"), last.alias("last"), F.lit(delta).alias("change")
        )

    start = F.col("start")
    end = F.col("end")
    change = F.col("change")
    next_hour = floor_to_hour(start) + HOUR
    open_event = build_hourly_delta(start, start, 1)
    carryover_event = F.when(
        end >= next_hour, build_hourly_delta(next_hour, floor_to_hour(end), 1)
    )
    close_event = F.when(
        floor_to_hour(end + 1) <= end, build_hourly_delta(end + 1, end + 1, -1)
    )
    per_second = (
        sessions.select(
            epoch_seconds("start_time").alias("start"),
            epoch_seconds("end_time").alias("end"),
        )
        .select(F.inline(F.array(open_event, carryover_event, close_event)))
        .filter(change.isNotNull())
        .groupBy("first", "last")
        .agg(*sum_each("change"), sum_if(change > 0, change).alias("opened"))
        .withColumn("second", F.explode(F.sequence("first", "last", F.lit(HOUR))))
        .groupBy(floor_to_hour(F.col("second")).alias("hour"), "second")
        .agg(*sum_each("change", "opened"))
    )
    concurrency = F.sum(change).over(Window.partitionBy("hour").orderBy("second"))
    peak = F.min(F.struct(F.negative("open"), "second"))
    return (
        per_second.withColumn("open", concurrency)
        .groupBy("hour")
        .agg(
            from_epoch_seconds("hour").alias("hour_start"),
            F.sum("opened").alias("open_sessions"),
            F.max("open").alias("peak_sessions"),
            from_epoch_seconds(peak["second"]).alias("peak_time"),
        )
        .drop("hour")
    )
