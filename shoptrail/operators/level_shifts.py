"""Change point detection for daily page traffic, using optimal partitioning.

An optimal segmentation consists of a final segment plus an optimal segmentation of the prefix
before it (Jackson et al., 2005). A series has one value per day regardless of log size, so it fits
in one row, and the dynamic program runs as a fold over that row's array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null, collect_sorted_set
from shoptrail.functions.times import day_of
from shoptrail.operators.actions import session_rows
from shoptrail.runtime import materialize

MIN_DAYS = 7


def detect_traffic_level_shifts(
    actions: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Segment each page's daily session counts, returning ``start_days`` and mean ``levels``.

    Days with no sessions site-wide are skipped. On other days, an unvisited page counts as 0.
    """
    daily = materialize(
        session_rows(actions)
        .groupBy("page_id", day_of("action_time").alias("day"))
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    series = (
        daily.groupBy("page_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "sessions"))).alias(
                "by_day"
            )
        )
        .withColumn("days", daily.agg(collect_sorted_set("day")).scalar())
        .withColumn(
            "series",
            F.transform("days", lambda day: zero_if_null(F.col("by_day")[day])),
        )
    )
    start_days = F.transform("starts", lambda i: F.get("days", i)).alias("start_days")
    return detect_change_points(series, min_days).select(
        "page_id", "penalty", "cost", start_days, "levels"
    )


def detect_change_points(df: DataFrame, min_length: int = MIN_DAYS) -> DataFrame:
    """Optimally segment each non-empty ``series``, adding 0-based ``starts`` and mean ``levels``.

    ``cost`` is the sum of squared errors (SSE) plus a ``penalty`` per change point. The penalty is
    log(length) times the mean squared successive difference, a noise estimate that is robust to
    level shifts. Each segment has at least ``min_length`` values, unless it is the only one.
    """
    if min_length < 1:
        raise ValueError(f"A level must last at least one value, not {min_length}.")
    series = F.col("series")
    n = F.size("series")
    penalty = F.col("penalty")
    sq_diffs = F.zip_with(
        F.slice(series, 2, n), series, lambda a, b: zero_if_null(F.pow(a - b, 2))
    )
    # Subtract the first value to avoid losing floating-point precision on high-traffic series.
    offsets = F.transform(series, lambda value: (value - series[0]).cast("double"))
    with_stats = df.withColumns(
        {
            "penalty": zero_if_null(F.try_divide(F.log(n) * _total(sq_diffs), n - 1)),
            "sums": _prefix_sums(offsets),
            "squares": _prefix_sums(F.transform(offsets, lambda value: value * value)),
        }
    )

    def sum_range(prefix_col: str, start: Column, end: Column) -> Column:
        return F.get(prefix_col, end) - F.get(prefix_col, start)

    def append_optimum(best: Column, end: Column) -> Column:
        """Append the minimum cost of the first ``end`` values and their last change point."""

        def score_split(start: Column) -> Column:
            sum_sq = sum_range("squares", start, end)
            total = sum_range("sums", start, end)
            cost = (
                best[start]["cost"] + penalty + sum_sq - F.pow(total, 2) / (end - start)
            )
            return F.struct(cost.alias("cost"), start.alias("start"))

        last = end - min_length
        splits = F.when(
            last >= min_length, F.sequence(F.lit(min_length), last)
        ).otherwise(F.array())
        return F.array_append(
            best, F.array_min(F.transform(F.array_prepend(splits, 0), score_split))
        )

    def backtrack(starts: Column, _: Column) -> Column:
        with_previous = F.array_prepend(starts, F.get("best", starts[0])["start"])
        return F.when(starts[0] > 0, with_previous).otherwise(starts)

    def compute_sse(segment: Column, mean: Column) -> Column:
        return _total(F.transform(segment, lambda value: F.pow(value - mean, 2)))

    def slice_segment(start: Column, i: Column) -> Column:
        return F.slice(series, start + 1, F.coalesce(F.get("starts", i + 1), n) - start)

    ends = F.sequence(F.lit(1), n)
    base_case = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("start")))
    last_start = F.array(F.get("best", n)["start"])
    total_sse = _total(F.zip_with("segments", "levels", compute_sse))
    return (
        with_stats.withColumn("best", F.aggregate(ends, base_case, append_optimum))
        .withColumn("starts", F.aggregate(ends, last_start, backtrack))
        .withColumn("segments", F.transform("starts", slice_segment))
        .withColumn(
            "levels", F.transform("segments", lambda seg: _total(seg) / F.size(seg))
        )
        .withColumn("cost", total_sse + penalty * (F.size("starts") - 1))
        .drop("sums", "squares", "best", "segments")
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of ``values``, with a leading 0."""

    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + value)

    return F.aggregate(values, F.array(F.lit(0.0)), append_sum)
