"""Session-level models for payment and next-page prediction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_if, sum_each
from shoptrail.functions.times import seconds_between, timestamp_literal
from shoptrail.models.classifier import fit_and_score, profile_features
from shoptrail.operators import paths
from shoptrail.operators.actions import (
    is_click,
    is_order,
    is_payment,
    is_search,
    session_rows,
)
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.timeline import deduplicate_with_counts, build_timeline_window
from shoptrail.runtime import materialize

_ROW_KINDS = ("searches", "clicks", "orders")


def _summarize_session_prefixes(
    actions: DataFrame, prefix_length: int, pages: Sequence[int]
) -> DataFrame:
    """Aggregate each session up to ``cut``, the time at which it reaches ``prefix_length`` rows.

    Excludes sessions that are shorter or have already paid by that time.
    """
    kind_conditions = dict(zip(_ROW_KINDS, (is_search(), is_click(), is_order())))
    deduplicated = deduplicate_with_counts(
        session_rows(actions),
        "session_id",
        "action_time",
        "page_id",
        "user_id",
        is_payment().alias("pays"),
        *[condition.alias(name) for name, condition in kind_conditions.items()],
    )
    time = F.col("action_time")
    in_prefix = F.col("rows_before") < prefix_length
    page_conditions = {page: in_prefix & (F.col("page_id") == page) for page in pages}
    cutoff_time = F.max(F.when(in_prefix, time))
    sessions = (
        build_timeline_window(["session_id"])
        .sum_before(deduplicated, "copies", "rows_before")
        .groupBy("session_id")
        .agg(
            F.min(time).alias("start_time"),
            cutoff_time.alias("cut"),
            F.min(F.when(F.col("pays"), time)).alias("paid_at"),
            F.min(F.when(in_prefix, F.col("user_id"))).alias("user_id"),
            sum_if(in_prefix, "copies").alias("views"),
            *[
                sum_if(in_prefix & F.col(name), "copies").alias(name)
                for name in kind_conditions
            ],
            *[
                sum_if(on_page, "copies").alias(f"views_of_{page}")
                for page, on_page in page_conditions.items()
            ],
            *[
                (F.max(F.when(on_page, time)) == cutoff_time).alias(f"at_{page}")
                for page, on_page in page_conditions.items()
            ],
        )
    )
    unpaid_at_cutoff = F.isnull("paid_at") | (F.col("paid_at") > F.col("cut"))
    return sessions.filter((F.col("views") >= prefix_length) & unpaid_at_cutoff)


def predict_payment(
    actions: DataFrame,
    users: DataFrame,
    holdout: date,
    flow: Sequence[int],
    prefix_length: int = 3,
) -> DataFrame:
    """Score the payment propensity of sessions starting on or after ``holdout``.

    Features cover the first ``prefix_length`` views: the session's activity, its position in the
    purchase ``flow``, and the user's profile if they have signed in by then. The model is trained
    only on rows before ``holdout``.
    """
    holdout_start = timestamp_literal(holdout)
    profiles = users.select("user_id", "age", "sex")
    examples = materialize(
        _summarize_session_prefixes(actions, prefix_length, flow).join(
            profiles, "user_id", "left"
        )
    )
    pages = dict.fromkeys(flow)
    features = [
        *[F.log1p(name) for name in ("views", *_ROW_KINDS)],
        *[F.log1p(f"views_of_{page}") for page in pages],
        *[F.col(f"at_{page}") for page in pages],
        F.log1p(seconds_between("start_time", "cut")),
        F.isnull("user_id"),
        *profile_features(),
    ]
    scored = fit_and_score(
        training=examples.filter(F.col("cut") < holdout_start),
        label=F.coalesce(F.col("paid_at") < holdout_start, F.lit(False)),
        scoring=examples.filter(F.col("start_time") >= holdout_start),
        features=features,
    )
    return scored.select("session_id", F.isnotnull("paid_at").alias("paid"), "score")


def predict_next_page(actions: DataFrame, holdout: date) -> DataFrame:
    """Predict each page transition in sessions starting on or after ``holdout``.

    The prediction is the page that most often followed the current page before ``holdout``. Pages
    with no observed successor fall back to the most viewed page.
    """
    before_holdout = F.col("action_time") < timestamp_literal(holdout)
    train_views = materialize(paths.page_views(actions).filter(before_holdout))
    transitions = materialize(
        paths.page_moves(paths.with_next_view(train_views))
        .groupBy("from_page", "to_page")
        .agg(*sum_each("moves"))
    )
    top_transitions = top_per_group(
        transitions.dropna(), ["from_page"], [F.desc("moves"), "to_page"], 1
    )
    most_viewed = (
        transitions.groupBy("from_page")
        .agg(*sum_each("moves"))
        .orderBy(F.desc("moves"), "from_page")
        .select("from_page")
        .limit(1)
    )
    train_sessions = train_views.select("session_id").distinct()
    holdout_views = (
        session_rows(actions)
        .filter(~before_holdout)
        .select("session_id", "action_time", "page_id")
    )
    new_session_views = materialize(
        join_aggregate(holdout_views, train_sessions, "session_id", "left_anti")
    )
    predictions = top_transitions.select("from_page", F.col("to_page").alias("guess"))
    return join_aggregate(
        paths.page_hops(new_session_views), predictions, "from_page", "left"
    ).select(
        "session_id",
        "step",
        "from_page",
        "to_page",
        F.coalesce("guess", most_viewed.scalar()).alias("predicted_page"),
    )
