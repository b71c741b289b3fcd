"""User analytics: behaviour profiles, buyer scores, retention and active-user counts.

Each row is attributed by its own ``user_id``, so guest rows aren't attributed to any user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import (
    sum_columns,
    zero_if_null,
    collect_sorted_set,
    sum_if,
)
from shoptrail.functions.text import null_if_empty
from shoptrail.functions.times import day_of, epoch_seconds, week_start
from shoptrail.operators.actions import (
    ROW_KIND_COUNTS,
    is_payment,
    row_kind_counts,
    user_rows,
)
from shoptrail.operators.timeline import SlicedWindow, deduplicate_with_counts
from shoptrail.runtime import materialize

ACTIVE_USER_WINDOW_DAYS = (1, 7, 30)

_VALUES_PER_SLICE = 10_000


def build_activity_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's session, active-day and action counts, time range and top category."""
    grouping_sets_df = (
        user_rows(actions)
        .withColumns(
            {"session_id": null_if_empty("session_id"), "day": day_of("action_time")}
        )
        .groupingSets(
            [
                ["user_id", "session_id"],
                ["user_id", "day"],
                ["user_id", "click_category_id"],
            ],
            "user_id",
            "session_id",
            "day",
            "click_category_id",
        )
        .agg(
            F.count("*").alias("rows"),
            *row_kind_counts(),
            F.min("action_time").alias("first_time"),
            F.max("action_time").alias("last_time"),
        )
    )
    category_id = F.col("click_category_id")
    top_category = F.min(
        F.when(category_id.isNotNull(), F.struct(F.negative("rows"), category_id))
    )
    profiles = grouping_sets_df.groupBy("user_id").agg(
        F.count("session_id").alias("sessions"),
        F.count("day").alias("active_days"),
        *[sum_if(F.isnotnull("day"), name).alias(name) for name in ROW_KIND_COUNTS],
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        top_category["click_category_id"].alias("top_category_id"),
    )
    all_profiles = users.select("user_id").join(profiles, "user_id", "left")
    return all_profiles.fillna(0, ["sessions", "active_days", *ROW_KIND_COUNTS])


def add_quantile_scores(
    df: DataFrame, measures: dict[str, Column], num_quantiles: int
) -> DataFrame:
    """Score each integer measure as ``1 + floor(num_quantiles * fraction of rows below it)``.

    Exact quantile boundaries are computed from a histogram to avoid sorting the input rows. Only
    those boundaries are collected to the driver.
    """
    df = materialize(df)
    row_count = df.count()
    values = F.array(*[measure.cast("long") for measure in measures.values()])
    unpivoted_df = df.select(F.posexplode(values).alias("measure", "value"))
    histogram = deduplicate_with_counts(unpivoted_df, "measure", "value")
    value_window = SlicedWindow(
        ["measure"], ["value"], F.floor(F.col("value") / _VALUES_PER_SLICE)
    )
    lower_bounds = [
        F.min(
            F.when(
                F.col("smaller") * num_quantiles >= quantile * row_count, F.col("value")
            )
        )
        for quantile in range(num_quantiles)
    ]
    counts_by_measure = value_window.sum_before(histogram, "copies", "smaller").groupBy(
        "measure"
    )
    thresholds = dict(
        counts_by_measure.agg(F.array_compact(F.array(*lower_bounds))).collect()
    )

    def compute_score(index: int, measure: Column) -> Column:
        return sum_columns(
            (measure >= bound).cast("int") for bound in thresholds.get(index, [0])
        )

    return df.withColumns(
        {
            name: compute_score(index, measure)
            for index, (name, measure) in enumerate(measures.items())
        }
    )


def buyer_value_scores(actions: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_quantiles`` on payment recency, frequency and volume."""
    buyers = (
        user_rows(actions.filter(is_payment()))
        .groupBy("user_id")
        .agg(
            F.max("action_time").alias("last_payment"),
            F.count_distinct(day_of("action_time")).alias("payment_days"),
            F.sum(F.size("pay_product_ids")).alias("products_paid"),
        )
    )
    measures = {
        "recency_score": epoch_seconds("last_payment"),
        "frequency_score": F.col("payment_days"),
        "volume_score": F.col("products_paid"),
    }
    return add_quantile_scores(buyers, measures, num_quantiles)


def _get_active_weeks(actions: DataFrame) -> DataFrame:
    """Return one row per user and active ``week``, with the user's sorted active ``weeks``."""
    return (
        user_rows(actions)
        .groupBy("user_id")
        .agg(collect_sorted_set(week_start("action_time")).alias("weeks"))
        .withColumn("week", F.explode("weeks"))
    )


def weekly_growth(actions: DataFrame) -> DataFrame:
    """Compute week-over-week growth accounting for each week with activity.

    Active users are classified as new, retained from the previous week, or returning after a gap.
    Lapsed users were active in the previous week but not in the current one.
    """
    week = F.col("week")
    weekly_counts = (
        _get_active_weeks(actions)
        .groupBy(week)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(week == F.get("weeks", 0)).alias("new_users"),
            F.count_if(F.array_contains("weeks", F.date_sub(week, 7))).alias(
                "retained_users"
            ),
        )
    )
    active_users = F.col("active_users")
    retained_users = F.col("retained_users")
    previous_week_window = Window.orderBy(F.unix_date(week)).rangeBetween(-7, -7)
    return weekly_counts.withColumns(
        {
            "returning_users": active_users - F.col("new_users") - retained_users,
            "lapsed_users": zero_if_null(F.max(active_users).over(previous_week_window))
            - retained_users,
        }
    )


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, with users grouped by their first active week."""
    user_weeks = _get_active_weeks(actions).withColumn("cohort_week", F.get("weeks", 0))
    cohorts = (
        deduplicate_with_counts(user_weeks, "cohort_week", "week")
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "copies"))).alias(
                "active"
            ),
            F.max("week").alias("last_week"),
        )
        .withColumn("last_week", F.max("last_week").over(Window.partitionBy()))
    )
    week_spine = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    active_by_week = F.col("active")
    return (
        cohorts.select("*", F.posexplode(week_spine).alias("weeks_later", "week"))
        .select(
            "cohort_week",
            "weeks_later",
            active_by_week[F.col("cohort_week")].alias("cohort_users"),
            zero_if_null(active_by_week[F.col("week")]).alias("active_users"),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def rolling_active_users(actions: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active users, new users and stickiness per active day.

    Each active day covers the interval up to the user's next one, so a user counts once per day
    without a distinct count. Identical intervals are aggregated before being exploded into days.
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_days = F.datediff(F.lead("day").over(user_window), "day")
    active_days = (
        user_rows(actions)
        .select("user_id", day_of("action_time").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(gap_days, F.lit(max_window_days)).alias("vouches_for"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
    )
    days_since_active = F.col("age")
    return (
        deduplicate_with_counts(active_days, "day", "vouches_for", "is_new")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("vouches_for") - 1)))
        .groupBy(F.date_add("day", days_since_active).alias("day"))
        .agg(
            *[
                sum_if(days_since_active < days, "copies").alias(f"users_{days}d")
                for days in ACTIVE_USER_WINDOW_DAYS
            ],
            sum_if((days_since_active == 0) & F.col("is_new"), "copies").alias(
                "new_users"
            ),
        )
        .filter(F.col("users_1d") > 0)
        .withColumn(
            "stickiness", F.col("users_1d") / F.col(f"users_{max_window_days}d")
        )
    )


def repeat_purchase_survival(actions: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the time from first to second purchase day.

    Buyers with no second purchase day are ``censored`` at the log's last day. The windows run over
    one row per distinct duration, so their size depends on the date range, not the buyer count.
    """
    day = day_of("action_time")
    second_purchase_day = F.get("days", 1)
    last_day = actions.agg(F.max(day)).scalar()
    repeat_buyers = F.col("repeaters")
    at_risk = F.sum(repeat_buyers + F.col("censored")).over(
        Window.orderBy(F.desc("wait_days"))
    )
    survival = F.product(1 - repeat_buyers / F.col("at_risk")).over(
        Window.orderBy("wait_days")
    )
    return (
        user_rows(actions.filter(is_payment()))
        .groupBy("user_id")
        .agg(collect_sorted_set(day).alias("days"))
        .withColumn(
            "wait_days",
            F.datediff(F.coalesce(second_purchase_day, last_day), F.get("days", 0)),
        )
        .groupBy("wait_days")
        .agg(
            F.count(second_purchase_day).alias("repeaters"),
            F.count_if(second_purchase_day.isNull()).alias("censored"),
        )
        .select("wait_days", at_risk.alias("at_risk"), "repeaters", "censored")
        .withColumn("survival", survival)
    )
