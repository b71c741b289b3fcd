"""Test conversion rate confidence intervals against a per-session bootstrap and known rates."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators.bootstrap import conversion_intervals, with_poisson_draws
from tests.shops import make_action, make_actions_df, collect_sorted


def make_page_views(paths: list[list[int]]) -> list[dict]:
    return [
        make_action(f"s{session_index}", 20 * step, page_id=page)
        for session_index, path in enumerate(paths)
        for step, page in enumerate(path)
    ]


@pytest.mark.parametrize("mean", [1, 100, 101, 10**6])
def test_draws_follow_poisson_distribution(spark, mean):
    draws_df = with_poisson_draws(spark.range(mean, mean + 1), "id", 20_000, seed=1)
    samples = draws_df.toArrow()["drawn"].to_numpy()
    values = np.arange(max(0, mean - 6_000), mean + 6_000)
    pmf = np.exp([n * math.log(mean) - mean - math.lgamma(n + 1) for n in values])
    empirical_cdf = np.searchsorted(np.sort(samples), values, side="right") / len(
        samples
    )
    assert np.abs(empirical_cdf - pmf.cumsum()).max() < 0.015


def test_bounds_match_per_session_bootstrap_regardless_of_row_order(spark):
    paths = [
        [1, 2] * 300,
        *[[1]] * 400,
        *[[1, 2]] * 150,
        *[[1, 1, 2, 3]] * 7,
        [1, 2, 3, 1, 2],
    ]
    rows = make_page_views(paths)
    flow = (1, 2, 3, 4, 5)
    actual = collect_sorted(conversion_intervals(make_actions_df(spark, rows), flow))
    assert actual == collect_sorted(
        conversion_intervals(make_actions_df(spark, rows[::-1]).coalesce(3), flow)
    )

    transitions = [list(zip(path, path[1:])) for path in paths]
    counts = np.array(
        [
            [p.count(1), t.count((1, 2)), t.count((2, 3))]
            for p, t in zip(paths, transitions)
        ]
    )
    resampled = np.random.default_rng(1).poisson(size=(20_000, len(paths))) @ counts
    for step, *_, rate, low, high in actual[:2]:
        rates = resampled[:, step] / resampled[:, step - 1]
        assert rate == counts[:, step].sum() / counts[:, step - 1].sum()
        assert 0.01 < (rates < low).mean() < 0.04
        assert 0.01 < (rates > high).mean() < 0.04
    assert actual[2:] == [(3, 3, 4, 0.0, 0.0, 0.0), (4, 4, 5, None, None, None)]


def test_interval_coverage_is_about_95_percent(spark):
    """Each experiment uses three distinct pages. A session converts on all attempts or on none."""
    rng = np.random.default_rng(2)
    num_experiments = 20
    true_rate = 0.3
    paths = [
        [3 * experiment, 3 * experiment + 1, *[3 * experiment + 2] * converted]
        * attempts
        for experiment in range(num_experiments)
        for converted, attempts in zip(
            rng.binomial(1, true_rate, 80), rng.choice([1, 9], 80)
        )
    ]
    result_df = conversion_intervals(
        make_actions_df(spark, make_page_views(paths)),
        range(3 * num_experiments),
        0.95,
        400,
    )
    intervals = collect_sorted(
        result_df.filter(F.col("step") % 3 == 2), "rate_low", "rate_high"
    )
    assert (
        sum(low <= true_rate <= high for low, high in intervals) >= num_experiments - 3
    )
    assert all(0.15 < high - low < 0.35 for low, high in intervals)
