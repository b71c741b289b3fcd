"""Streaming traffic metrics: top and trending categories, sales area traffic and click abuse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null, sum_if
from shoptrail.functions.times import HOUR, day_of, period_start
from shoptrail.operators import categories
from shoptrail.operators.actions import (
    ROW_KIND_COUNTS,
    normalize_actions,
    row_kind_counts,
    filter_timed_actions,
    user_rows,
)
from shoptrail.operators.products import with_area
from shoptrail.operators.ranking import top_per_group
from shoptrail.runtime import materialize, release_materialized
from shoptrail.sources.batch_tables import AppendTable, DailyTable
from shoptrail.streaming.base import MicroBatchJob, aggregate_with_new_flag


class TopCategories(MicroBatchJob):
    """Publish the ``k`` most popular categories so far after every batch."""

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, k: int = categories.DEFAULT_TOP
    ):
        super().__init__(spark, folder)
        self._k = k
        self._leaderboard = AppendTable(
            spark,
            f"{folder}/leaderboard",
            "rank int, category_id bigint, click_count bigint, order_count bigint, "
            "pay_count bigint",
        )

    def transform(self, log: DataFrame) -> DataFrame:
        return categories.category_counts(normalize_actions(log))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._leaderboard.append(batch_id, categories.top_categories(batch_df, self._k))

    def result(self) -> DataFrame:
        return self._leaderboard.read_latest()


class TrendingCategories(MicroBatchJob):
    """Maintain the top ``k`` categories by clicks for each sliding window.

    Counts only increase, so only a window's previous top ``k`` and the categories updated in the
    batch need to be ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 3,
        window_duration: str = "60 minutes",
        slide_duration: str = "10 minutes",
    ):
        super().__init__(spark, folder)
        self._k = k
        self._window = F.window("action_time", window_duration, slide_duration)
        self._leaders = DailyTable(
            spark,
            f"{folder}/leaders",
            "window_start timestamp_ntz, rank int, category_id bigint, click_count bigint",
            ["window_start"],
            "window_start",
        )

    def transform(self, log: DataFrame) -> DataFrame:
        return (
            filter_timed_actions(categories.category_clicks(normalize_actions(log)))
            .groupBy(self._window, "category_id")
            .agg(F.count("*").alias("click_count"))
            .select(
                F.col("window.start").alias("window_start"),
                "category_id",
                "click_count",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._leaders.read_days_of(batch_df).join(
            batch_df, "window_start", "left_semi"
        )
        candidates_df = (
            previous_df.drop("rank")
            .unionByName(batch_df)
            .groupBy("window_start", "category_id")
            .agg(F.max("click_count").alias("click_count"))
        )
        order_by = [F.desc("click_count"), "category_id"]
        self._leaders.upsert(
            batch_id, top_per_group(candidates_df, ["window_start"], order_by, self._k)
        )

    def result(self) -> DataFrame:
        return self._leaders.read()


class AreaTraffic(MicroBatchJob):
    """Maintain hourly views, counts by action type and exact distinct users per sales area.

    The state store holds a total row per hour and area, plus a row per user seen in that group.
    A user's first event increments the stored count, so user IDs are never collected into one set.
    """

    _CELL = ["hour_start", "area"]
    _TOTALS = ("views", *ROW_KIND_COUNTS)

    def __init__(self, spark: SparkSession, folder: str, cities: DataFrame):
        super().__init__(spark, folder)
        self._cities = cities
        counts_ddl = ", ".join(f"{name} bigint" for name in (*self._TOTALS, "users"))
        schema = f"hour_start timestamp_ntz, area string, {counts_ddl}"
        self._hours = DailyTable(
            spark, f"{folder}/hours", schema, self._CELL, "hour_start"
        )

    def transform(self, log: DataFrame) -> DataFrame:
        visitor_keys = F.array_distinct(F.array(F.lit(None), "user_id"))
        exploded_df = (
            with_area(filter_timed_actions(normalize_actions(log)), self._cities)
            .withColumn("hour_start", period_start("action_time", HOUR))
            .withColumn("visitor", F.explode(visitor_keys))
        )
        aggregates = [F.count("*").alias("views"), *row_kind_counts()]
        return aggregate_with_new_flag(
            exploded_df, [*self._CELL, "visitor"], *aggregates
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_total = F.isnull("visitor")
        updates_df = batch_df.groupBy(*self._CELL).agg(
            *[sum_if(is_total, name).alias(name) for name in self._TOTALS],
            F.count_if(~is_total & F.col("is_new")).alias("new_users"),
        )
        previous_df = self._hours.read_days_of(batch_df).select(*self._CELL, "users")
        joined_df = updates_df.join(previous_df, self._CELL, "left")
        self._hours.upsert(
            batch_id,
            joined_df.withColumn("users", zero_if_null("users") + F.col("new_users")),
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class ClickBlocklist(MicroBatchJob):
    """Blocklist users who click the same product at least ``min_clicks`` times in a day."""

    def __init__(self, spark: SparkSession, folder: str, min_clicks: int = 100):
        super().__init__(spark, folder)
        self._min_clicks = min_clicks
        self._offences = DailyTable(
            spark,
            f"{folder}/offences",
            "user_id bigint, day date, click_product_id bigint, clicks bigint",
            ["user_id", "day", "click_product_id"],
            "day",
        )
        self._blocklist = DailyTable(
            spark,
            f"{folder}/blocklist",
            "user_id bigint, first_day date, offences bigint, max_clicks bigint",
            ["user_id"],
            "first_day",
        )

    def transform(self, log: DataFrame) -> DataFrame:
        return (
            user_rows(normalize_actions(log).filter(F.isnotnull("click_product_id")))
            .groupBy("user_id", day_of("action_time").alias("day"), "click_product_id")
            .agg(F.count("*").alias("clicks"))
            .filter(F.col("clicks") >= self._min_clicks)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A plan that references the batch twice hits the cache only once; the miss would repeat the
        # state update for all of the batch's clicks. There are few offences, so materialize them.
        updates_df = materialize(batch_df)
        try:
            self._record(updates_df, batch_id)
        finally:
            release_materialized(updates_df)

    def result(self) -> DataFrame:
        return self._blocklist.read()

    def _record(self, updates_df: DataFrame, batch_id: int) -> None:
        self._offences.upsert(batch_id, updates_df)
        blocked_users_df = (
            self._offences.read()
            .join(updates_df, "user_id", "left_semi")
            .groupBy("user_id")
            .agg(
                F.min("day").alias("first_day"),
                F.count("*").alias("offences"),
                F.max("clicks").alias("max_clicks"),
            )
        )
        self._blocklist.upsert(batch_id, blocked_users_df)
