"""Tests for stratified sampling: quota edge cases and reproducibility."""

from collections import Counter

from shoptrail.functions.times import DAY, HOUR
from shoptrail.operators.sampling import sample_quotas, stratified_sample
from tests.shops import time_after_noon, make_df, collect_sorted


def make_sessions_df(spark, start_offsets):
    rows = [
        (f"s{i}", time_after_noon(seconds)) for i, seconds in enumerate(start_offsets)
    ]
    return make_df(spark, "session_id string, start_time timestamp_ntz", rows)


def test_quotas_are_floored_in_double_precision(spark):
    sessions_df = make_sessions_df(spark, [0] * 29 + [HOUR] * 71)
    assert collect_sorted(sample_quotas(sessions_df, 100), "sessions", "quota") == [
        (29, 28),
        (71, 71),
    ]


def test_sample_is_empty_when_day_count_exceeds_sample_size(spark):
    assert (
        stratified_sample(make_sessions_df(spark, [0, DAY, 2 * DAY]), size=2).count()
        == 0
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    sessions_df = make_sessions_df(spark, [0] * 3000 + [HOUR] * 1000 + [DAY] * 5)
    sample = collect_sorted(stratified_sample(sessions_df, 4000, seed=1))
    assert Counter(start for _, start in sample) == {
        time_after_noon(0): 1500,
        time_after_noon(HOUR): 500,
        time_after_noon(DAY): 5,
    }
    assert (
        collect_sorted(stratified_sample(sessions_df.repartition(7), 4000, seed=1))
        == sample
    )
    assert collect_sorted(stratified_sample(sessions_df, 4000, seed=2)) != sample
