"""Filter whole sessions by user demographics, search keywords and clicked categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import all_of, sum_each
from shoptrail.operators.actions import is_payment
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.params import Audience

PROFILE_COLUMNS = ("age", "professional", "city", "sex")


def with_profiles(df: DataFrame, users: DataFrame) -> DataFrame:
    """Join the user's age, profession, home city and sex, dropping guests and unmatched users.

    The user table grows over time, so broadcasting and skew handling are left to Spark.
    """
    joined = df.join(users.select("user_id", *PROFILE_COLUMNS), "user_id")
    return joined.select(*df.columns, *PROFILE_COLUMNS)


def matches_profile(audience: Audience) -> Column:
    """Return whether a user matches the age, profession, city and sex filters.

    A null attribute never matches a configured filter.
    """
    conditions = []
    if audience.start_age is not None and audience.end_age is not None:
        conditions.append(F.col("age").between(audience.start_age, audience.end_age))
    if audience.professionals:
        conditions.append(F.col("professional").isin(*audience.professionals))
    if audience.cities:
        conditions.append(F.col("city").isin(*audience.cities))
    if audience.sex:
        conditions.append(F.col("sex") == audience.sex)
    return all_of(conditions)


def interest_filters(audience: Audience) -> dict[str, Column]:
    """Return the configured interest filters by name. Each must match an action in the session."""
    filters = {}
    if audience.keywords:
        filters["searched"] = F.col("search_keyword").isin(*audience.keywords)
    if audience.category_ids:
        filters["clicked"] = F.col("click_category_id").isin(*audience.category_ids)
    return filters


def matches_interests_agg(audience: Audience) -> Column:
    """Return an aggregate that checks whether a session matches the keyword and category filters.

    Shuffles one flag per filter instead of the session's keywords and categories.
    """
    return all_of(
        F.bool_or(condition) for condition in interest_filters(audience).values()
    )


def matches_interests(audience: Audience) -> Column:
    """Return the row-level equivalent of :func:`matches_interests_agg` for the session table."""
    filters = {
        "search_keywords": audience.keywords,
        "click_category_ids": audience.category_ids,
    }
    return all_of(
        F.arrays_overlap(name, F.lit(list(values)))
        for name, values in filters.items()
        if values
    )


def audience_sessions(
    actions: DataFrame, users: DataFrame, audience: Audience, *extra_aggs: Column
) -> DataFrame:
    """Summarize the sessions matching ``audience``, adding ``extra_aggs`` and the user profile."""
    sessions = summarize_sessions(
        actions, *extra_aggs, matches_interests_agg(audience).alias("interested")
    )
    matching_sessions = sessions.filter("interested").drop("interested")
    return with_profiles(matching_sessions, users.filter(matches_profile(audience)))


def demographic_segment() -> dict[str, Column]:
    """Return ``sex`` and ``age_band`` columns, mapping null or unrecognized values to 'unknown'."""
    sex, age = F.col("sex"), F.col("age")
    return {
        "sex": F.when(sex.isin("male", "female"), sex).otherwise("unknown"),
        "age_band": (
            F.when(age > 50, "over_50")
            .when(age >= 20, "20_50")
            .when(age >= 0, "under_20")
            .otherwise("unknown")
        ),
    }


def segment_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of session metrics by sex, profession and home city, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4 for sex, 2 for profession, 1 for city)
    that distinguishes subtotals from null values. Sessions are pre-aggregated per user, so the
    cube's eightfold expansion applies to user rows and user counts need no ``distinct``.
    """
    per_user = (
        summarize_sessions(actions, F.bool_or(is_payment()).alias("paid"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("paid").alias("paying_sessions"),
            *sum_each("visit_length", "step_length"),
        )
    )
    cube = (
        with_profiles(per_user, users)
        .cube("sex", "professional", "city")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("users"),
            F.sum("paying_sessions").alias("paying_sessions"),
            (F.sum("visit_length") / F.sum("sessions")).alias("avg_visit_length"),
            (F.sum("step_length") / F.sum("sessions")).alias("avg_step_length"),
        )
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)
