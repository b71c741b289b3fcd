"""Distribution drift detection, to catch broken tracking that row-level validation misses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_if
from shoptrail.functions.times import day_of
from shoptrail.operators.actions import filter_timed_actions
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.timeline import deduplicate_with_counts
from shoptrail.runtime import materialize
from shoptrail.schemas import NO_ID

MONITORED_COLUMNS = ("page_id", "city_id", "click_category_id")


def daily_drift(
    actions: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
    baseline_days: int = 7,
) -> DataFrame:
    """Compare each id column's daily distribution with that of the preceding ``baseline_days``.

    ``distance`` is the total variation distance. ``top_value`` has the largest change in share
    (``top_shift``), with ties going to the smallest value. ``new_values`` and ``lost_values`` count
    values seen only on the day or only in the baseline. A missing id is treated as its own value.
    Days without a baseline are excluded.
    """
    keys = ["day", "column_name"]
    unpivoted = (
        filter_timed_actions(actions)
        .fillna(NO_ID, columns)
        .withColumn("day", day_of("action_time"))
        .unpivot("day", list(columns), "column_name", "value")
    )
    lag = F.col("age")
    counts = materialize(
        deduplicate_with_counts(unpivoted, *keys, "value")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(F.date_add("day", lag).alias("day"), "column_name", "value")
        .agg(
            sum_if(lag == 0, "copies").alias("now"),
            sum_if(lag > 0, "copies").alias("before"),
        )
    )
    totals = counts.groupBy(keys).agg(
        F.sum("now").alias("actions"), F.sum("before").alias("baseline_actions")
    )
    current_count, baseline_count, current_total, baseline_total = (
        F.col(name).cast("decimal(18)")
        for name in ("now", "before", "actions", "baseline_actions")
    )
    # Use a common denominator so that shifts can be compared exactly.
    shift = current_count * baseline_total - baseline_count * current_total
    denominator = current_total.cast("double") * baseline_total
    largest_shift = F.min(F.struct(-F.abs(shift), "value", shift.alias("shift")))
    return (
        join_aggregate(
            counts, totals.filter((current_total > 0) & (baseline_total > 0)), keys
        )
        .groupBy(*keys, "actions", "baseline_actions")
        .agg(
            (F.sum(F.abs(shift)) / denominator / 2).alias("distance"),
            largest_shift["value"].alias("top_value"),
            (largest_shift["shift"] / denominator).alias("top_shift"),
            F.count_if(baseline_count == 0).alias("new_values"),
            F.count_if(current_count == 0).alias("lost_values"),
        )
    )
