"""User churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_if
from shoptrail.functions.times import day_of
from shoptrail.models.classifier import fit_and_score, profile_features
from shoptrail.operators.actions import is_payment, user_rows
from shoptrail.operators.audience import with_profiles
from shoptrail.runtime import materialize

LOOKBACK_WINDOWS_DAYS = (7, 14, 28)


def predict_churn(
    actions: DataFrame, users: DataFrame, holdout: date, horizon_days: int = 14
) -> DataFrame:
    """Score each user's risk of being inactive for ``horizon_days`` starting at ``holdout``.

    Only users in ``users`` with activity before ``holdout`` are scored. The model is trained on a
    snapshot from one horizon earlier, whose labels are known by ``holdout``. Later rows are used
    only for ``churned``, the ground truth for evaluating the score.
    """
    daily_activity = (
        user_rows(actions)
        .groupBy("user_id", day_of("action_time").alias("day"))
        .agg(F.count("*").alias("rows"), F.count_if(is_payment()).alias("payments"))
    )
    days_ago = F.datediff("as_of", "day")
    is_past = days_ago > 0
    lookbacks = {
        f"days_of_last_{days}": days_ago.between(1, days)
        for days in LOOKBACK_WINDOWS_DAYS
    }
    snapshots = (
        daily_activity.withColumn(
            "as_of", F.explode(F.lit([holdout - timedelta(horizon_days), holdout]))
        )
        .groupBy("user_id", "as_of")
        .agg(
            F.count_if(is_past).alias("active_days"),
            *[
                F.count_if(in_window).alias(name)
                for name, in_window in lookbacks.items()
            ],
            F.min(F.when(is_past, days_ago)).alias("days_idle"),
            F.max(days_ago).alias("days_known"),
            sum_if(is_past, "rows").alias("rows"),
            sum_if(is_past, "payments").alias("payments"),
            (~F.bool_or(days_ago.between(1 - horizon_days, 0))).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )
    examples = materialize(with_profiles(snapshots, users))
    count_cols = (
        "active_days",
        *lookbacks,
        "days_idle",
        "days_known",
        "rows",
        "payments",
    )
    scored = fit_and_score(
        training=examples.filter(F.col("as_of") < holdout),
        label=F.col("churned"),
        scoring=examples.filter(F.col("as_of") == holdout),
        features=[*map(F.log1p, count_cols), F.col("days_idle"), *profile_features()],
    )
    return scored.select("user_id", "churned", "score")
