"""Approximate metrics from sketches and samples, with memory use independent of log size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_bucket, hash_fraction, sum_each
from shoptrail.functions.text import null_if_empty
from shoptrail.functions.times import day_of, week_start
from shoptrail.operators.actions import (
    is_order,
    is_payment,
    is_search,
    filter_timed_actions,
)
from shoptrail.operators.categories import category_clicks
from shoptrail.operators.joins import tiled_self_join
from shoptrail.operators.search import filter_searches
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.runtime import materialize

# Sketches of 2 ** 14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (50, 90, 99)

_TERM_SKETCHES = 16
_SKETCHES_PER_TILE = 32


def daily_visitor_sketches(actions: DataFrame) -> DataFrame:
    """Compute each day's exact view count and HyperLogLog sketches of its users and sessions."""
    return (
        filter_timed_actions(actions)
        .groupBy(day_of("action_time").alias("day"))
        .agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
            F.hll_sketch_agg(null_if_empty("session_id"), SKETCH_BITS).alias(
                "sessions"
            ),
        )
    )


def merged_visitor_sketches() -> list[Column]:
    """Return aggregate expressions that merge rows of :func:`daily_visitor_sketches`."""
    return [
        *sum_each("views"),
        *[F.hll_union_agg(name).alias(name) for name in ("users", "sessions")],
    ]


def unique_visitors(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into views and estimated users and sessions: daily, weekly, total."""
    periods = F.create_map(
        F.lit("day"), "day", F.lit("week"), week_start("day"), F.lit("all"), F.lit(None)
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            *merged_visitor_sketches(),
        )
        .withColumns(
            {name: F.hll_sketch_estimate(name) for name in ("users", "sessions")}
        )
        .drop("period")
    )


def audience_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the individual and shared user counts for each pair of clicked categories.

    The self-join runs on one theta sketch per category, not on user-level rows.
    """
    audiences = materialize(
        category_clicks(actions.filter(F.isnotnull("user_id")))
        .groupBy("category_id")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )
    intersection = F.theta_intersection("sketch", "other_sketch")
    return (
        tiled_self_join(audiences, [], "category_id", _SKETCHES_PER_TILE)
        .filter(F.col("category_id") < F.col("other_category_id"))
        .select(
            "category_id",
            "other_category_id",
            F.theta_sketch_estimate("sketch").alias("users"),
            F.theta_sketch_estimate("other_sketch").alias("other_users"),
            F.theta_sketch_estimate(intersection).alias("shared_users"),
        )
    )


def session_quantiles(sessions: DataFrame) -> DataFrame:
    """Compute the exact maximum and approximate percentiles of duration and depth by start week."""
    unpivoted = sessions.withColumn("week", week_start("start_time")).unpivot(
        "week", ["visit_length", "step_length"], "measure", "value"
    )
    quantiles = F.percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    return unpivoted.groupBy("week", "measure").agg(
        F.count("*").alias("sessions"),
        F.max("value").alias("max_value"),
        *[quantiles[i].alias(f"p{pct}") for i, pct in enumerate(PERCENTILES)],
    )


def heavy_hitter_search_terms(
    actions: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find terms with at least ``min_share`` of all searches; share error is at most ``max_error``.

    Frequent-item sketches drop the long tail on the map side, so it is never shuffled. Terms are
    hashed to several sketches, which are merged in parallel. The sketches never underestimate a
    count, so there are no false negatives.
    """
    # A sketch's count error is at most 3.5 / map size of its total count; its load factor is 0.75.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_terms = F.call_function(
        "approx_top_k",
        F.col("term"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(max_items_tracked),
    )
    sketches = materialize(
        filter_searches(actions)
        .groupBy(hash_bucket(_TERM_SKETCHES, "term").alias("sketch"))
        .agg(F.count("*").alias("rows"), top_terms.alias("terms"))
    )
    total = sketches.agg(F.sum("rows")).scalar().alias("total_searches")
    terms = sketches.select(F.inline("terms").alias("term", "searches"), total)
    return terms.filter(
        F.col("searches") >= F.col("total_searches") * (min_share - 1e-12)
    )


def sampled_session_rates(
    actions: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate bounce, search, order and payment rates and standard errors from a session sample.

    Sampling by a hash of the session id keeps sessions intact and filters before the shuffle.
    """
    sample = actions.filter(hash_fraction(F.lit(seed), "session_id") < fraction)
    metrics = {
        "bounce": F.count("*") == 1,
        "search": F.bool_or(is_search()),
        "order": F.bool_or(is_order()),
        "payment": F.bool_or(is_payment()),
    }
    sessions = summarize_sessions(
        sample, *[flag.alias(name) for name, flag in metrics.items()]
    )

    def estimate(metric: str) -> Column:
        rate = F.avg(F.col(metric).cast("int"))
        sample_size = F.count("*")
        return F.struct(
            F.lit(metric).alias("metric"),
            sample_size.alias("sampled_sessions"),
            rate.alias("rate"),
            F.sqrt(F.try_divide(rate * (1 - rate), sample_size)).alias(
                "standard_error"
            ),
        )

    return sessions.agg(F.array(*map(estimate, metrics)).alias("rates")).select(
        F.inline("rates")
    )
