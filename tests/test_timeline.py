"""Test time-bucketed windows against a Python reference, using keys that span many buckets."""

import random

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.joins import tiled_self_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.timeline import (
    add_forward_asof_value,
    add_forward_aggregate,
    repeat_rows,
    build_timeline_window,
)
from tests.shops import time_after_noon, make_df, collect_sorted


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return sorted (key, second, tie, value) tuples near hour boundaries, with some hours empty."""
    rng = random.Random(3)
    seconds = [
        hour * 3600 + offset
        for hour in (0, 1, 2, 5, 6, 30)
        for offset in (-60, -1, 0, 59)
    ]
    sort_keys = {
        (key, rng.choice(seconds), rng.randrange(3)) for key in "aaaaaaaabbc" * 8
    }
    return [
        (*sort_key, rng.choice([None, None, None, 1, 2, 5]))
        for sort_key in sorted(sort_keys)
    ]


@pytest.fixture(scope="module")
def rows(spark, events):
    schema = "key string, second int, tie int, value int, action_time timestamp_ntz"
    return make_df(
        spark, schema, [(*event, time_after_noon(event[1])) for event in events]
    ).repartition(5)


def collect_column(df, column: str) -> list:
    return [row[-1] for row in collect_sorted(df, "key", "second", "tie", column)]


def values_between(events, key, start, end) -> list[tuple[int, int]]:
    """Return the key's sorted, non-null (second, value) pairs with second in [start, end]."""
    pairs = [
        (second, value)
        for row_key, second, _, value in events
        if row_key == key and value
    ]
    return sorted(pair for pair in pairs if start <= pair[0] <= end)


def test_lead_crosses_bucket_boundaries(rows, events):
    result_df = build_timeline_window(["key"], "tie").lead(
        rows, next_second="second", next_value="value"
    )
    adjacent_pairs = list(zip(events, [*events[1:], (None,)]))
    for column, index in {"next_second": 1, "next_value": 3}.items():
        expected = [
            lead[index] if lead[0] == row[0] else None for row, lead in adjacent_pairs
        ]
        assert collect_column(result_df, column) == expected


def test_sum_before_excludes_ties(rows, events):
    expected = [
        sum(value for _, value in values_between(events, key, -999, second - 1))
        for key, second, _, _ in events
    ]
    assert (
        collect_column(
            build_timeline_window(["key"]).sum_before(rows, "value", "sum"), "sum"
        )
        == expected
    )


def test_running_min_includes_ties(rows, events):
    expected = [
        min(
            (value for _, value in values_between(events, key, -999, second)),
            default=None,
        )
        for key, second, _, _ in events
    ]
    assert (
        collect_column(
            build_timeline_window(["key"]).running_min(rows, "value", "min"), "min"
        )
        == expected
    )


def test_forward_aggregate_includes_rows_from_next_bucket(rows, events):
    expected = [
        len(values_between(events, key, second, second + 60))
        for key, second, _, _ in events
    ]
    assert (
        collect_column(
            add_forward_aggregate(rows, ["key"], 60, "n", F.count("value")), "n"
        )
        == expected
    )


@pytest.mark.parametrize("tolerance", [0, 60, 7200])
def test_forward_asof_returns_nearest_value_within_tolerance(rows, events, tolerance):
    frames = [
        values_between(events, key, second, second + tolerance)
        for key, second, *_ in events
    ]
    result_df = add_forward_asof_value(
        rows, ["key"], tolerance, "first", F.col("value")
    )
    assert collect_column(result_df, "first") == [
        frame[0][1] if frame else None for frame in frames
    ]


def test_repeat_rows_handles_large_counts(spark):
    counts_df = make_df(
        spark, "key string, n bigint", [("none", 0), ("one", 1), ("many", 25_001)]
    )
    grouped = repeat_rows(counts_df, "n", "i").groupBy("key")
    actual = collect_sorted(
        grouped.agg(F.count("*"), F.count_distinct("i"), F.min("i"), F.max("i"))
    )
    assert actual == [("many", 25_001, 25_001, 1, 25_001), ("one", 1, 1, 1, 1)]


def test_top_per_group_handles_large_k(spark):
    numbers_df = spark.range(6000).withColumn("hot", F.col("id") > 5)
    actual = collect_sorted(
        top_per_group(numbers_df, ["hot"], [F.desc("id")], 1500), "id"
    )
    assert [number for (number,) in actual] == [*range(6), *range(4500, 6000)]


def test_tiled_self_join_emits_each_pair_once(spark):
    members = [
        (group, member)
        for group, size in enumerate([1, 3, 17])
        for member in range(size)
    ]
    joined_df = tiled_self_join(
        make_df(spark, "grp int, member int", members), ["grp"], "member", 4
    )
    expected = [
        (group, a, b) for group, a in members for other, b in members if other == group
    ]
    assert collect_sorted(joined_df, "grp", "member", "other_member") == expected
