"""Tests that models outperform simple baselines on holdout data without data leakage."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from shoptrail import schemas
from shoptrail.models import (
    churn,
    forecast,
    outliers,
    recommend,
    search_intent,
    segments,
    sessions,
)
from shoptrail.plans import predictions, sql
from shoptrail.plans.index import get_analyses
from tests.comparison import connect
from tests.shops import (
    make_action,
    make_actions_df,
    generate_edge_case_log,
    make_table_df,
    collect_sorted,
)

HOLDOUT_START = date(2019, 9, 16)


@pytest.fixture
def ask(small_shop):
    """Return a function that runs SQL against the shop's tables and derived views."""
    connection = connect(small_shop)
    for name in (
        "session_rows",
        "user_rows",
        "paths",
        "product_mentions",
        "robot_sessions",
    ):
        connection.sql(sql.build_statement(name)).create_view(name)
    return lambda query: connection.sql(query).df()


@pytest.fixture(scope="module")
def trained(spark, small_shop):
    """Return a function that gets model output by name. Models train concurrently to save time."""

    def train(analysis) -> pd.DataFrame:
        return to_pandas(analysis(spark, small_shop))

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            name: pool.submit(train, analysis)
            for name, analysis in get_analyses().items()
            if analysis.__module__ == predictions.__name__
        }
    return lambda name: futures[name].result()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame):
    sorted_rows = [
        sorted(pdf[expected.columns].itertuples(index=False))
        for pdf in (actual, expected)
    ]
    assert sorted_rows[0] == sorted_rows[1]


def test_recommends_all_unseen_products_when_few_remain(spark):
    log = [make_action(user_id=1, click_product_id=product) for product in range(60)]
    log += [make_action(user_id=2, click_product_id=product) for product in range(63)]
    recommendations_df = recommend.recommend_products(
        make_actions_df(spark, log), HOLDOUT_START
    )
    assert collect_sorted(recommendations_df, "user_id", "rank", "product_id") == [
        (1, 1, 60),
        (1, 2, 61),
        (1, 3, 62),
    ]


def test_recommends_long_tail_products_from_preferred_category(spark):
    def make_clicks(user: int, category: int, products) -> list[dict]:
        click = make_action(user_id=user, click_category_id=category)
        return [click | {"click_product_id": product} for product in products]

    log = make_clicks(1, 5, range(20)) + make_clicks(2, 5, range(21))
    log += [
        row for user in range(3, 9) for row in make_clicks(user, 6, range(100, 115))
    ]
    recommendations_df = recommend.recommend_products(
        make_actions_df(spark, log), HOLDOUT_START
    ).where("user_id = 1")
    assert collect_sorted(
        recommendations_df.where("rank = 1"), "product_id", "score"
    ) == [(20, pytest.approx(1 / 41))]


def test_clustering_separates_groups_differing_only_in_low_variance_categories(spark):
    # 600 users each have their own category, with higher variance than any in the two groups.
    clicks = [(user, user) for user in range(600) for _ in range(5)]
    clicks += [
        (user, user // 100 * 1000 + n) for user in range(2040, 2160) for n in range(9)
    ]
    log = [
        make_action(user_id=user, click_category_id=category)
        for user, category in clicks
    ]
    segment_by_user = dict(
        collect_sorted(
            segments.cluster_shoppers(make_actions_df(spark, log)), "user_id", "segment"
        )
    )
    segments_a, segments_b = (
        {segment_by_user[user] for user in range(start, start + 60)}
        for start in (2040, 2100)
    )
    assert len(segments_a) == len(segments_b) == 1
    assert segments_a != segments_b


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    source = str(data_dir / "sf0.1")
    forecast_pdf = to_pandas(predictions.forecast_category_demand(spark, source))
    clicks = (
        connect(source)
        .sql(sql.build_statement("session_rows"))
        .filter("click_category_id >= 0")
    )
    daily_pdf = clicks.aggregate(
        "click_category_id AS id, day, count(DISTINCT session_id) AS n"
    ).df()
    demand = daily_pdf.pivot(index="id", columns="day", values="n").fillna(0).to_numpy()
    history, actual = demand[:, :-7], demand[:, -7:]
    assert (
        forecast_pdf.pivot(index="category_id", columns="day", values="actual")
        == actual
    ).all(None)
    baseline_error = np.abs(actual - history.mean(axis=1, keepdims=True)).sum()
    assert (forecast_pdf.forecast >= 0).all()
    assert (
        forecast_pdf.forecast - forecast_pdf.actual
    ).abs().sum() < 0.9 * baseline_error


def test_outlier_reason_is_most_anomalous_feature(spark):
    log = [
        make_action(f"ordinary-{i}", step, page_id=step, click_product_id=step)
        for i in range(9)
        for step in range(3)
    ]
    log += [
        make_action("clicker", step, page_id=step, click_product_id=7)
        for step in range(3)
    ]
    scores_df = outliers.score_sessions(make_actions_df(spark, log))
    scores = {row.session_id: row for row in scores_df.collect()}
    outlier = scores.pop("clicker")
    assert (outlier.reason, outlier.clicks_on_one_product) == (
        "clicks_on_one_product",
        3,
    )
    assert outlier.score == pytest.approx(np.log(10) / len(outliers.SESSION_FEATURES))
    # Inliers also score slightly above zero: only 9 of 10 sessions click three distinct products.
    inlier_score = np.log(10 / 9) / len(outliers.SESSION_FEATURES)
    assert [row.score for row in scores.values()] == pytest.approx([inlier_score] * 9)


def test_holdout_data_does_not_leak_into_predictions(spark):
    probe_rows = [
        make_action(
            "probe",
            f"2019-09-20 10:00:0{step}",
            search_keyword="ledreve",
            click_category_id=7,
        )
        for step in range(3)
    ]
    log = generate_edge_case_log(seed=4, sessions=60)
    training_rows = [
        row for row in log if (row["action_time"] or "") < HOLDOUT_START.isoformat()
    ]
    users_df = make_table_df(
        spark,
        schemas.USERS_TABLE,
        [{"user_id": user_id, "age": 30} for user_id in range(1, 13)],
    )
    is_probe = "session_id = 'probe'"
    models = [
        lambda actions: sessions.predict_payment(
            actions, users_df, HOLDOUT_START, [1, 2]
        ).where(is_probe),
        lambda actions: sessions.predict_next_page(actions, HOLDOUT_START).where(
            is_probe
        ),
        lambda actions: search_intent.classify_searches(actions, HOLDOUT_START).where(
            is_probe
        ),
        lambda actions: churn.predict_churn(actions, users_df, HOLDOUT_START).drop(
            "churned"
        ),
        lambda actions: forecast.forecast_demand(actions, HOLDOUT_START).drop("actual"),
        lambda actions: recommend.recommend_products(actions, HOLDOUT_START),
    ]

    def predict_with_and_without_holdout(model) -> list[list[tuple]]:
        return [
            collect_sorted(model(make_actions_df(spark, rows + probe_rows)))
            for rows in (log, training_rows)
        ]

    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        for with_holdout, without_holdout in pool.map(
            predict_with_and_without_holdout, models
        ):
            assert (
                [row[:-1] for row in with_holdout]
                == [row[:-1] for row in without_holdout]
                != []
            )
            assert [row[-1] for row in with_holdout] == pytest.approx(
                [row[-1] for row in without_holdout]
            )
