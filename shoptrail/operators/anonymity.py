"""Anonymize sessions by removing identifiers and enforcing k-anonymity on user profiles."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_bucket, sum_each
from shoptrail.operators.actions import is_payment
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.runtime import materialize

MIN_USERS = 5
# Profile attributes, suppressed in order from last to first.
QUASI_IDENTIFIERS = ("sex", "age_band", "city", "professional")

_SUPPRESSION_LEVELS = range(len(QUASI_IDENTIFIERS) + 1)
_AGE_BAND_YEARS = 10


def anonymous_sessions(
    actions: DataFrame, users: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Return the duration, depth and outcome of known users' sessions, with k-anonymous profiles.

    Users in a profile group smaller than ``min_users`` have their last remaining attribute
    suppressed and are regrouped among themselves. ``hidden`` counts the suppressed attributes,
    which are null. Users whose group is still too small after full suppression are dropped. Row
    order does not reveal which user a session belongs to.
    """
    summaries = summarize_sessions(actions, F.bool_or(is_payment()).alias("paid"))
    metrics = ["visit_length", "step_length", "paid"]
    bucket = hash_bucket(2**31, "session_id").alias("lot")
    sessions = materialize(
        summaries.filter(F.isnotnull("user_id")).select("user_id", bucket, *metrics)
    )
    age = F.col("age")
    user_profiles = materialize(
        users.join(sessions.select("user_id").distinct(), "user_id", "semi")
        .withColumn("age_band", F.when(age >= 0, age - age % _AGE_BAND_YEARS))
        .select("user_id", F.struct(*QUASI_IDENTIFIERS).alias("profile"))
    )
    eligible_users = join_aggregate(
        user_profiles, _compute_suppression_levels(user_profiles, min_users), "profile"
    )
    anonymized = (
        sessions.join(
            eligible_users.withColumn("profile", _mask_profile(F.col("hidden"))),
            "user_id",
        )
        .hint("rebalance", "lot")
        .select("hidden", "profile.*", *metrics)
    )
    return anonymized.sortWithinPartitions(anonymized.columns)


def _mask_profile(num_suppressed: Column) -> Column:
    """Return ``profile`` with its last ``num_suppressed`` attributes set to null."""
    masked_fields = [
        F.when(
            num_suppressed < len(QUASI_IDENTIFIERS) - index, F.col("profile")[name]
        ).alias(name)
        for index, name in enumerate(QUASI_IDENTIFIERS)
    ]
    return F.struct(*masked_fields)


def _compute_suppression_levels(user_profiles: DataFrame, min_users: int) -> DataFrame:
    """Return the number of attributes to suppress (``hidden``) for each releasable ``profile``.

    Only aggregated counts are carried between levels. Each profile gets the lowest level at which
    its group has at least ``min_users`` users.
    """
    profile_counts = materialize(
        user_profiles.groupBy("profile").agg(F.count("*").alias("users"))
    )
    groups, eligible_by_level = profile_counts, []
    for level in map(F.lit, _SUPPRESSION_LEVELS):
        groups = groups.groupBy(_mask_profile(level).alias("profile")).agg(
            *sum_each("users")
        )
        eligible = groups.filter(F.col("users") >= min_users)
        eligible_by_level.append(
            eligible.select(level.alias("hidden"), F.col("profile").alias("shown"))
        )
        groups = groups.filter(F.col("users") < min_users)
    return (
        profile_counts.withColumn("hidden", F.explode(F.lit(list(_SUPPRESSION_LEVELS))))
        .withColumn("shown", _mask_profile(F.col("hidden")))
        .join(functools.reduce(DataFrame.union, eligible_by_level), ["hidden", "shown"])
        .groupBy("profile")
        .agg(F.min("hidden").alias("hidden"))
    )
