"""Forecast daily demand per category, measured in sessions with a click."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null
from shoptrail.functions.times import day_of
from shoptrail.operators.actions import session_rows
from shoptrail.operators.categories import category_clicks
from shoptrail.runtime import materialize

LEVEL_DAYS = 28
SHARE_HALF_LIFE_DAYS = 21


def daily_demand(actions: DataFrame) -> DataFrame:
    """Count the distinct sessions that clicked each category per day, as ``demand``."""
    return (
        session_rows(category_clicks(actions))
        .groupBy("category_id", day_of("action_time").alias("day"))
        .agg(F.count_distinct("session_id").alias("demand"))
    )


def _forecast_total_demand(
    daily_totals: dict[date, int], forecast_days: list[date]
) -> list[float]:
    """Forecast shop-wide demand as the recent level times a day-of-week seasonal factor.

    Both are medians, so that outliers such as sale days don't skew the forecast.
    """
    if not daily_totals:
        return [0.0] * len(forecast_days)
    median_demand = median(daily_totals.values())
    by_weekday = defaultdict(list)
    for day, demand in daily_totals.items():
        by_weekday[day.weekday()].append(demand / median_demand)
    factors = {weekday: median(ratios) for weekday, ratios in by_weekday.items()}
    recent_days = sorted(daily_totals)[-LEVEL_DAYS:]
    level = median(daily_totals[day] / factors[day.weekday()] for day in recent_days)
    return [level * factors.get(day.weekday(), 1.0) for day in forecast_days]


def forecast_demand(
    actions: DataFrame, holdout: date, horizon_days: int = 7
) -> DataFrame:
    """Return ``forecast`` and ``actual`` daily demand per known category, starting at ``holdout``.

    Per-category series are too noisy to estimate weekly seasonality, so the forecast is top-down:
    shop-wide demand is forecast from daily totals, then allocated by each category's recent share.
    """
    demand = materialize(daily_demand(actions))
    history = demand.filter(F.col("day") < holdout)
    days = [holdout + timedelta(offset) for offset in range(horizon_days)]
    daily_totals = dict(history.groupBy("day").agg(F.sum("demand")).collect())
    total_forecast = F.map_from_arrays(
        F.lit(days), F.lit(_forecast_total_demand(daily_totals, days))
    )

    latest_day = F.lit(max(daily_totals, default=holdout))
    decay = F.pow(0.5, F.datediff(latest_day, "day") / SHARE_HALF_LIFE_DAYS)
    day_share = F.col("demand") / F.sum("demand").over(Window.partitionBy("day"))
    weights = (
        history.withColumn("weight", day_share * decay)
        .groupBy("category_id")
        .agg(F.sum("weight").alias("weight"))
    )
    share = F.col("weight") / weights.agg(F.sum("weight")).scalar()
    return (
        weights.select(
            "category_id",
            share.alias("share"),
            F.explode(total_forecast).alias("day", "total"),
        )
        .join(demand, ["category_id", "day"], "left")
        .select(
            "category_id",
            "day",
            zero_if_null("demand").alias("actual"),
            (F.col("share") * F.col("total")).alias("forecast"),
        )
    )
