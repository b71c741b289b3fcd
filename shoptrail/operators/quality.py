"""Data quality checks for the log: invalid rows, duplicates, late arrivals and unmatched ids."""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_if
from shoptrail.functions.text import has_malformed_id, null_if_empty
from shoptrail.functions.times import day_of, parse_day, parse_time
from shoptrail.operators.actions import has_session, filter_timed_actions
from shoptrail.runtime import estimate_num_partitions
from shoptrail.schemas import ACTION_DEDUP_KEYS, ID_LIST_COLUMNS, NO_ID

_VIEW_KEYS = ("user_id", "session_id", "page_id", "action_time")
# The lowest support that Spark's freqItems accepts.
_MIN_HOT_KEY_SHARE = 1e-4


def _validation_checks() -> dict[str, Column]:
    return {
        "date": parse_day("date").isNull(),
        "session": ~has_session(),
        "time": parse_time("action_time").isNull(),
        "list": has_malformed_id(F.concat_ws(",", *ID_LIST_COLUMNS)),
    }


def with_faults(log: DataFrame) -> DataFrame:
    """Add a ``faults`` array of each row's failed checks: 'date', 'session', 'time' or 'list'."""
    faults = [
        F.when(failed, name).otherwise("")
        for name, failed in _validation_checks().items()
    ]
    return log.withColumn("faults", F.array_remove(F.array(*faults), ""))


def fault_counts() -> list[Column]:
    """Return aggregates counting the :func:`with_faults` rows failing each check and any check."""
    counts_per_check = [
        F.count_if(F.array_contains("faults", name)).alias(f"{name}_faults")
        for name in _validation_checks()
    ]
    return [*counts_per_check, F.count_if(F.size("faults") > 0).alias("faulty_actions")]


def split_valid_invalid(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into valid rows and invalid rows with their ``faults``. No rows are dropped."""
    validated = with_faults(log)
    is_invalid = F.size("faults") > 0
    return validated.filter(~is_invalid).drop("faults"), validated.filter(is_invalid)


def dedupe(log: DataFrame) -> DataFrame:
    """Deduplicate actions, keeping the earliest log date and the row count as ``copies``.

    Rows are duplicates if all their raw values except the date are equal. Duplicates are rare, so
    rows are sorted only after the shuffle, in partitions of bounded size. A first pass detects hot
    keys that would skew those partitions, and their rows are pre-aggregated before the shuffle.
    """
    num_partitions = estimate_num_partitions(log.sparkSession, log.count())
    view_hash = F.xxhash64(*_VIEW_KEYS)
    hot_key_share = max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    is_hot_key = view_hash.isin(
        log.select(view_hash.alias("view"))
        .freqItems(["view"], hot_key_share)
        .first()[0]
    )
    # Spark uses a sort-based aggregate here, so put the most selective key, session_id, first.
    dedup_keys = sorted(ACTION_DEDUP_KEYS, key=lambda name: name != "session_id")

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*dedup_keys).agg(
            F.min(null_if_empty("date")).alias("date"), F.count("*").alias("copies")
        )

    non_skewed = log.filter(~is_hot_key).repartition(num_partitions, *_VIEW_KEYS)
    actions = merge_duplicates(non_skewed).union(
        merge_duplicates(log.filter(is_hot_key))
    )
    return actions.select("date", *ACTION_DEDUP_KEYS, "copies")


def find_unmatched_ids(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find user, product and city ids missing from their dimension tables, with usage statistics.

    References are aggregated before the join, so only distinct ids are looked up.
    """
    ids = F.concat(
        F.array("user_id", F.nullif("city_id", F.lit(NO_ID)), "click_product_id"),
        "order_product_ids",
        "pay_product_ids",
    )
    position = F.col("position")
    kind = (
        F.when(position == 0, "user").when(position == 1, "city").otherwise("product")
    )
    id_usage = (
        actions.select("action_time", F.posexplode(ids).alias("position", "id"))
        .filter(F.isnotnull("id"))
        .groupBy(kind.alias("kind"), "id")
        .agg(
            F.count("*").alias("uses"),
            F.min("action_time").alias("first_time"),
            F.max("action_time").alias("last_time"),
        )
    )
    known_ids = [
        table.select(F.lit(name).alias("kind"), F.col(f"{name}_id").alias("id"))
        for name, table in {"user": users, "product": products, "city": cities}.items()
    ]
    unmatched = id_usage.join(
        functools.reduce(DataFrame.union, known_ids), ["kind", "id"], "left_anti"
    )
    return unmatched.withColumnRenamed("id", "missing_id")


def late_arrival_profile(actions: DataFrame) -> DataFrame:
    """Count actions by event day and logging delay in days, with the day's cumulative share."""
    day = day_of("action_time")
    delays = (
        filter_timed_actions(actions)
        .groupBy(day.alias("day"), F.datediff("date", day).alias("delay_days"))
        .agg(F.count("date").alias("actions"))
        .filter(F.col("actions") > 0)
    )
    day_window = Window.partitionBy("day")
    running_total = F.sum("actions").over(day_window.orderBy("delay_days"))
    return delays.withColumn(
        "complete_share", running_total / F.sum("actions").over(day_window)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct value counts for each column of a flat table."""
    columns = df.columns
    frequencies = df.groupingSets([[name] for name in columns], *columns).agg(
        F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in columns]).alias(
            "_column"
        ),
        F.count("*").alias("_rows"),
    )

    def build_profile(name: str) -> Column:
        matches_column = F.col("_column") == name
        return F.struct(
            F.lit(name).alias("column_name"),
            sum_if(matches_column, "_rows").alias("row_count"),
            sum_if(matches_column & F.isnull(name), "_rows").alias("null_count"),
            F.count(name).alias("distinct_count"),
        )

    return frequencies.agg(
        F.array(*map(build_profile, columns)).alias("columns")
    ).select(F.inline("columns"))


def coverage_by_date(
    log: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Count rows, sessions, known-user actions and catalog product clicks per raw date string.

    A single pass aggregates by session, user and product, so only distinct ids are looked up.
    """
    keys = ["session_id", "user_id", "click_product_id"]
    counts = log.groupingSets([["date", key] for key in keys], "date", *keys).agg(
        F.count("*").alias("rows"), (F.grouping("session_id") == 0).alias("by_session")
    )
    known_ids = users.select(F.lit(True), "user_id").union(
        products.select(F.lit(False), "product_id")
    )
    known_ids = known_ids.toDF("is_user", "id").filter(F.col("id") != NO_ID).distinct()
    # Session rows never match, but hashing the session id avoids skew from null join keys.
    join_key = F.coalesce("user_id", "click_product_id", F.xxhash64("session_id"))
    is_user = F.when(~F.col("by_session"), F.isnotnull("user_id"))
    joined = counts.join(
        known_ids, (join_key == F.col("id")) & (is_user == F.col("is_user")), "left"
    )
    return joined.groupBy("date").agg(
        sum_if("by_session", "rows").alias("actions"),
        F.count_if(has_session()).alias("sessions"),
        sum_if("is_user", "rows").alias("listed_user_actions"),
        sum_if(~F.col("is_user"), "rows").alias("listed_product_clicks"),
    )
