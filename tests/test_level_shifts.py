"""Tests for change point detection against a brute-force search of all segmentations."""

import itertools
import math
import random
from statistics import fmean

import pytest

from shoptrail.functions.times import DAY
from shoptrail.operators.level_shifts import (
    detect_change_points,
    detect_traffic_level_shifts,
)
from tests.shops import (
    make_action,
    make_actions_df,
    time_after_noon,
    make_df,
    collect_sorted,
)


def enumerate_splits(start: int, size: int, min_length: int) -> list[tuple[int, ...]]:
    split_points = range(start + min_length, size - min_length + 1)
    return [
        (start,),
        *[
            (start, *rest)
            for point in split_points
            for rest in enumerate_splits(point, size, min_length)
        ],
    ]


def split_segments(series: list[int], starts) -> list[list[int]]:
    return [
        series[start:end] for start, end in itertools.pairwise([*starts, len(series)])
    ]


def segmentation_cost(series: list[int], starts, penalty: float) -> float:
    segments = [(segment, fmean(segment)) for segment in split_segments(series, starts)]
    squared_error = sum(
        (value - mean) ** 2 for segment, mean in segments for value in segment
    )
    return squared_error + penalty * (len(starts) - 1)


@pytest.mark.parametrize(("shortest", "longest_series"), [(7, 40), (1, 10)])
def test_segmentation_cost_matches_brute_force_minimum(spark, shortest, longest_series):
    rng = random.Random(1)
    rows = [([5] * longest_series,)]
    for size, base in itertools.product(range(1, longest_series + 1), (0, 10**10)):
        levels, segment_length = [rng.randrange(20) for _ in range(size)], rng.randint(
            3, 12
        )
        rows.append(
            (
                [
                    base + levels[day // segment_length] + rng.randrange(4)
                    for day in range(size)
                ],
            )
        )
    actual = detect_change_points(
        make_df(spark, "series array<bigint>", rows), shortest
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        series, size = row.series, len(row.series)
        mean_squared_diff = fmean(
            [(a - b) ** 2 for a, b in itertools.pairwise(series)] or [0]
        )
        assert row.penalty == pytest.approx(math.log(size) * mean_squared_diff)
        costs = {
            starts: segmentation_cost(series, starts, row.penalty)
            for starts in enumerate_splits(0, size, shortest)
        }
        assert row.cost == pytest.approx(min(costs.values()))
        assert row.cost == pytest.approx(costs[tuple(row.starts)])
        assert row.levels == list(map(fmean, split_segments(series, row.starts)))


def test_detects_level_shift_dates_and_ignores_short_spike(spark):
    days = [day for day in range(36) if day != 3]
    traffic_by_page = {
        1: lambda day: 9 if 10 <= day < 24 else 2,
        2: lambda day: 12 if day == 17 else 3,
        3: lambda day: 4 * (day >= 20),
    }
    rows = [
        make_action(f"s{i}", day * DAY, page_id=page)
        for page, get_session_count in traffic_by_page.items()
        for day in days
        for i in range(get_session_count(day))
    ]
    shifts_df = detect_traffic_level_shifts(make_actions_df(spark, rows * 2))
    assert collect_sorted(shifts_df, "page_id", "start_days", "levels") == [
        (1, [time_after_noon(day * DAY).date() for day in (0, 10, 24)], [2, 9, 2]),
        (2, [time_after_noon(0).date()], [(34 * 3 + 12) / 35]),
        (3, [time_after_noon(day * DAY).date() for day in (0, 20)], [0, 4]),
    ]
