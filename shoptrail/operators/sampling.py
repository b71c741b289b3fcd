"""Deterministic session sampling, stratified by start day and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import day_of, seconds_between
from shoptrail.operators.actions import session_rows
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.ranking import top_per_group

DEFAULT_SIZE = 100
DEFAULT_SEED = 42


def validate_sample_size(size: int) -> None:
    """Raise ``ValueError`` if the sample size is negative."""
    if size < 0:
        raise ValueError(f"A sample size can't be negative: {size}")


def _with_stratum(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {"day": day_of("start_time"), "hour": F.hour("start_time")}
    )


def sessions_per_hour(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``sessions`` that start in each ``day`` and ``hour``."""
    return (
        _with_stratum(sessions)
        .groupBy(*by, "day", "hour")
        .agg(F.count("*").alias("sessions"))
    )


def sample_quotas(sessions: DataFrame, size: int, by: Sequence[str] = ()) -> DataFrame:
    """Allocate ``size`` evenly across days, then across hours in proportion to session count.

    Both allocations round down, so the quotas usually sum to less than ``size`` and are all zero
    if there are more than ``size`` days. The windows process at most 24 rows per day.
    """
    validate_sample_size(size)
    day_window = Window.partitionBy(*by, "day")
    num_days = F.size(F.collect_set("day").over(Window.partitionBy(*by)))
    hourly_share = F.col("sessions") / F.col("day_sessions")
    return (
        sessions_per_hour(sessions, by)
        .withColumn("per_day", F.floor(size / num_days))
        .withColumn("day_sessions", F.sum("sessions").over(day_window))
        .withColumn(
            "quota", F.least(F.floor(hourly_share * F.col("per_day")), "sessions")
        )
        .drop("per_day")
    )


def stratified_sample(
    sessions: DataFrame,
    size: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample each hour's quota, returning the ``by`` columns, ``session_id`` and ``start_time``.

    Sessions with the smallest seeded hash are selected, so the sample doesn't depend on row order
    or partitioning. With ``by``, each group is sampled separately.
    """
    stratum_keys = [*by, "day", "hour"]
    session_starts = sessions.select(*by, "session_id", "start_time")
    quotas = (
        sample_quotas(session_starts, size, by)
        .filter(F.col("quota") > 0)
        .select(*stratum_keys, "quota")
    )
    if not by:
        quotas = broadcast_if_small(quotas, size)
    hashed_df = (
        _with_stratum(session_starts)
        .join(quotas, stratum_keys)
        .withColumn("lot", F.md5(F.concat(F.lit(f"{seed}:"), "session_id")))
    )
    ranked_df = top_per_group(hashed_df, stratum_keys, ["lot", "session_id"], size)
    return ranked_df.filter(F.col("rank") <= F.col("quota")).select(
        *session_starts.columns
    )


def sampled_actions(actions: DataFrame, sample: DataFrame, size: int) -> DataFrame:
    """Return the actions of up to ``size`` sampled sessions, with in-session ``offset_seconds``."""
    sampled_df = session_rows(
        actions.join(broadcast_if_small(sample, size), "session_id")
    )
    offset = seconds_between("start_time", "action_time")
    return sampled_df.select(*actions.columns, offset.alias("offset_seconds"))
