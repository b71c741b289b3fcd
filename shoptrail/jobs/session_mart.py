"""Co-bucketed session and user tables for selecting audiences without a shuffle.

The data is skewed: one user may account for a third of all sessions. To keep buckets balanced, a
hot user's sessions are salted (the ``lane`` column) and the user's row is replicated once per salt
value. Both tables are bucketed by user and salt.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_bucket
from shoptrail.functions.times import day_of
from shoptrail.operators.actions import logged_in_range
from shoptrail.operators.audience import (
    PROFILE_COLUMNS,
    matches_interests,
    matches_profile,
)
from shoptrail.operators.sessions import SUMMARY_COLUMNS, session_rollup
from shoptrail.params import Audience, DateRange
from shoptrail.runtime import materialize, release_materialized, get_shuffle_partitions
from shoptrail.sources import catalog

SESSIONS_TABLE = "sessions_by_user"
PROFILES_TABLE = "profiles_by_user"
SESSIONS_PER_SALT = 10_000

_BUCKET_KEYS = ["user_id", "lane"]


def build_mart(
    actions: DataFrame,
    users: DataFrame,
    database: str,
    buckets: int | None = None,
    sessions_per_lane: int = SESSIONS_PER_SALT,
) -> None:
    """Write the sessions in ``actions`` and the user profiles to a database with no existing mart.

    ``buckets`` defaults to the number of shuffle partitions.
    """
    buckets = buckets or get_shuffle_partitions(actions.sparkSession)
    sessions = materialize(session_rollup(actions))
    per_user = sessions.groupBy(F.col("user_id").alias("busy_user"))
    required_salts = F.ceil(F.count("*") / sessions_per_lane).alias("lanes")
    hot_users = materialize(per_user.agg(required_salts).filter(F.col("lanes") > 1))
    num_salts = F.coalesce("lanes", F.lit(1))
    tables = {
        SESSIONS_TABLE: (sessions, hash_bucket(num_salts, "session_id")),
        PROFILES_TABLE: (
            users.select("user_id", *PROFILE_COLUMNS),
            F.explode(F.sequence(F.lit(0), num_salts - 1)),
        ),
    }
    for name, (df, salt) in tables.items():
        joined = df.join(
            hot_users, F.col("user_id").eqNullSafe(F.col("busy_user")), "left"
        )
        salted = joined.select(*df.columns, salt.alias("lane"))
        catalog.create_bucketed_table(salted, database, name, _BUCKET_KEYS, buckets)
    release_materialized(sessions, hot_users)


def read_mart_sessions(
    spark: SparkSession,
    database: str,
    audience: Audience = Audience(),
    dates: DateRange | None = None,
) -> DataFrame:
    """Return the audience's complete sessions that start within ``dates``, with user profiles.

    Each Spark task joins one pair of bucket files.
    """
    sessions = catalog.open_table(spark, database, SESSIONS_TABLE).filter(
        matches_interests(audience)
    )
    if dates is not None:
        sessions = sessions.filter(logged_in_range(dates, day_of("start_time")))
    profiles = catalog.open_table(spark, database, PROFILES_TABLE).filter(
        matches_profile(audience)
    )
    joined = sessions.join(profiles.hint("merge"), _BUCKET_KEYS)
    return joined.select(*SUMMARY_COLUMNS, *PROFILE_COLUMNS)
