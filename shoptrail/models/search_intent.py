"""Predict the target category of a search from the clicks that followed earlier searches."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_each
from shoptrail.functions.times import timestamp_literal
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.search import search_outcomes
from shoptrail.runtime import materialize

# Smoothing pseudo-count added to the denominator to down-weight rare features.
_PRIOR_SESSIONS = 3


def _explode_term_features() -> Column:
    """Explode a search term into one row per feature: the full term and each distinct token."""
    tokens = F.regexp_extract_all("term", F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.explode(F.array_union(F.array("term"), tokens)).alias("cue")


def classify_searches(actions: DataFrame, holdout: date) -> DataFrame:
    """Predict the clicked category of each search on or after ``holdout``, using only its term.

    Each feature (the full term and each token) votes for its most frequent category before
    ``holdout``, weighted by that category's smoothed share of sessions. Terms with no known
    features fall back to the most common category.
    """
    holdout_start = timestamp_literal(holdout)
    examples = materialize(search_outcomes(actions).dropna(subset="category_id"))
    train_df = examples.filter(F.col("click_time") < holdout_start)
    holdout_df = examples.filter(F.col("search_time") >= holdout_start).drop(
        "click_time"
    )

    sessions = F.col("sessions")
    feature_sessions = F.sum(sessions).over(Window.partitionBy("cue"))
    feature_scores = (
        train_df.select(_explode_term_features(), "category_id", "session_id")
        .groupBy("cue", "category_id")
        .agg(F.count_distinct("session_id").alias("sessions"))
        .withColumn("vote", sessions / (feature_sessions + _PRIOR_SESSIONS))
    )
    vote_order = [F.desc("vote"), "category_id"]
    feature_votes = materialize(top_per_group(feature_scores, ["cue"], vote_order, 1))
    term_scores = (
        holdout_df.select("term")
        .distinct()
        .select("term", _explode_term_features())
        .join(feature_votes, "cue")
        .groupBy("term", "category_id")
        .agg(*sum_each("vote"))
    )
    predictions = top_per_group(term_scores, ["term"], vote_order, 1).select(
        "term", F.col("category_id").alias("winner")
    )
    fallback_category = train_df.agg(F.mode("category_id", deterministic=True)).scalar()
    return holdout_df.join(materialize(predictions), "term", "left").select(
        *holdout_df.columns,
        F.coalesce("winner", fallback_category).alias("predicted_category_id")
    )
