"""Session outlier scoring, to detect scrapers and click farms that fixed rules miss."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns, array_literal, zero_if_null, sum_if
from shoptrail.functions.times import MINUTE, period_index
from shoptrail.operators.actions import is_search, session_rows
from shoptrail.runtime import materialize

# Features computed per session. For all of them, higher values are more suspicious.
SESSION_FEATURES = (
    "step_length",
    "active_minutes",
    "peak_rows_per_minute",
    "searches",
    "products_clicked",
    "clicks_on_one_product",
    "views_of_one_page",
)

_BINS_PER_DOUBLING = 4


def extract_session_features(actions: DataFrame) -> DataFrame:
    """Return one row per session with its user ID and all ``SESSION_FEATURES``."""
    dimensions = ("minute", "click_product_id", "page_id")
    counts = (
        session_rows(actions)
        .withColumn("minute", period_index("action_time", MINUTE))
        .groupingSets(
            [["session_id", dim] for dim in dimensions], "session_id", *dimensions
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_search()).alias("searches"),
            F.min("user_id").alias("user_id"),
        )
    )
    is_minute_group = F.isnotnull("minute")
    max_rows = {
        dim: zero_if_null(F.max(F.when(F.isnotnull(dim), F.col("rows"))))
        for dim in dimensions
    }
    return counts.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        sum_if(is_minute_group, "rows").alias("step_length"),
        F.count("minute").alias("active_minutes"),
        max_rows["minute"].alias("peak_rows_per_minute"),
        sum_if(is_minute_group, "searches").alias("searches"),
        F.count("click_product_id").alias("products_clicked"),
        max_rows["click_product_id"].alias("clicks_on_one_product"),
        max_rows["page_id"].alias("views_of_one_page"),
    )


def _surprisal_by_bin(histogram: dict[int, int]) -> list[float]:
    """Return each bin's surprisal: the negative log of the fraction of sessions in or above it."""
    total = tail_count = sum(histogram.values())
    surprisals = []
    for bin_index in range(max(histogram, default=-1) + 1):
        surprisals.append(math.log(total / tail_count))
        tail_count -= histogram.get(bin_index, 0)
    return surprisals


def score_sessions(actions: DataFrame) -> DataFrame:
    """Return each session's features, outlier ``score`` and top contributing feature (``reason``).

    The baseline is one log-scale histogram per feature, with at most a few hundred bins. Surprisal
    grows as fewer sessions reach a feature's value, and the score is the mean surprisal. A score of
    0 is entirely typical, and 7 is about one in a thousand on every feature.
    """
    features = materialize(extract_session_features(actions))
    bins = [
        F.floor(F.log2(F.col(name) + 1) * _BINS_PER_DOUBLING).cast("int")
        for name in SESSION_FEATURES
    ]
    binned = features.select(F.posexplode(F.array(*bins)).alias("trait", "bin"))
    histograms = defaultdict(dict)
    for feature, bin_index, session_count in (
        binned.groupBy("trait", "bin").count().collect()
    ):
        histograms[feature][bin_index] = session_count

    surprisals = [
        F.get(
            array_literal(_surprisal_by_bin(histograms[feature]), "array<double>"),
            bin_index,
        )
        for feature, bin_index in enumerate(bins)
    ]
    top_feature_position = F.array_position("surprises", F.array_max("surprises")).cast(
        "int"
    )
    return features.withColumn("surprises", F.array(*surprisals)).select(
        "session_id",
        "user_id",
        (sum_columns(surprisals) / len(SESSION_FEATURES)).alias("score"),
        F.element_at(F.lit(list(SESSION_FEATURES)), top_feature_position).alias(
            "reason"
        ),
        *SESSION_FEATURES,
    )
