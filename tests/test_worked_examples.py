"""Test analyses on small action logs with hand-computed results. ``NOON`` is on a Saturday."""

from datetime import date
from hashlib import md5

import numpy as np
import pytest

from shoptrail.functions.times import DAY, HOUR, WEEK
from shoptrail.plans.index import get_analyses
from tests.shops import make_action, time_after_noon, collect_sorted, write_shop


@pytest.fixture
def analyze(spark, tmp_path):
    def run_analysis(name: str, actions: list[dict], *columns: str) -> list[tuple]:
        source = write_shop(tmp_path / name, user_visit_action=actions)
        return collect_sorted(get_analyses()[name](spark, source), *columns)

    return run_analysis


def day(offset: int) -> date:
    return time_after_noon(offset * DAY).date()


def make_daily_actions(days_by_user: dict[int, list[int]], **fields) -> list[dict]:
    return [
        make_action(time=offset * DAY, user_id=user, **fields)
        for user, day_offsets in days_by_user.items()
        for offset in day_offsets
    ]


def test_concurrent_sessions_use_inclusive_start_and_end_times(analyze):
    actions = [
        make_action("long", 10),
        make_action("long", 2 * HOUR + 5),
        make_action("one row", 2 * HOUR + 5),
    ]
    actions += [
        make_action("a", 20),
        make_action("a", 30),
        make_action("b", 31),
        make_action("b", 40),
        make_action("c", 40),
    ]
    assert analyze("concurrent_sessions", actions) == [
        (time_after_noon(0), 4, 3, time_after_noon(40)),
        (time_after_noon(HOUR), 1, 1, time_after_noon(HOUR)),
        (time_after_noon(2 * HOUR), 2, 2, time_after_noon(2 * HOUR + 5)),
    ]


def test_purchase_attribution_uses_one_week_lookback(analyze):
    touchpoints = [(-WEEK - 1, 9), (-WEEK, 2), (-5, 3), (-5, 3), (0, 3), (0, 4), (1, 9)]
    actions = [
        make_action(time=time, page_id=page, click_product_id=7)
        for time, page in touchpoints
    ]
    actions += [
        make_action(pay_product_ids="7,7,8"),
        make_action(time=-1, user_id=2, click_product_id=8),
    ]
    assert analyze("purchase_attribution", actions) == [
        (None, 1, 1, 1.0),
        (2, 1, 0, 0.25),
        (3, 0, 0, 0.5),
        (4, 0, 1, 0.25),
    ]


def test_rolling_windows_end_on_current_day(analyze):
    actions = make_daily_actions({1: [0, 0], 2: [0, 6], 3: [7, 29, 30], -1: [1]})
    assert analyze("rolling_active_users", actions) == [
        (day(0), 2, 2, 2, 2, 1.0),
        (day(6), 1, 2, 2, 0, 1 / 2),
        (day(7), 1, 2, 3, 1, 1 / 3),
        (day(29), 1, 1, 3, 0, 1 / 3),
        (day(30), 1, 1, 2, 0, 1 / 2),
    ]


def test_retention_and_growth_weeks_start_on_monday(analyze):
    actions = make_daily_actions({1: [0, 2, 16], 2: [1], 3: [2, 8]})
    assert analyze("weekly_retention", actions) == [
        (day(-5), 0, 2, 2, 1.0),
        (day(-5), 1, 2, 1, 0.5),
        (day(-5), 2, 2, 0, 0.0),
        (day(-5), 3, 2, 1, 0.5),
        (day(2), 0, 1, 1, 1.0),
        (day(2), 1, 1, 0, 0.0),
        (day(2), 2, 1, 0, 0.0),
    ]
    columns = ["week", "new_users", "retained_users", "returning_users", "lapsed_users"]
    assert analyze("weekly_user_growth", actions, *columns) == [
        (day(-5), 2, 0, 0, 0),
        (day(2), 1, 1, 0, 1),
        (day(16), 0, 0, 1, 0),
    ]


def test_tied_buyers_get_equal_scores(analyze):
    actions = make_daily_actions(
        {1: [0], 2: [0], 3: [0, 1], 4: [2, 2]}, pay_product_ids="5"
    )
    actions += make_daily_actions({5: [1, 2, 3], -1: [9]}, pay_category_ids="5")
    assert analyze("buyer_value_scores", actions) == [
        (1, time_after_noon(0), 1, 1, 1, 1, 2),
        (2, time_after_noon(0), 1, 1, 1, 1, 2),
        (3, time_after_noon(DAY), 2, 2, 3, 4, 4),
        (4, time_after_noon(2 * DAY), 1, 2, 4, 1, 4),
        (5, time_after_noon(3 * DAY), 3, 0, 5, 5, 1),
    ]


def test_category_ranking_excludes_bot_clicks(analyze):
    actions = [
        make_action("robot", second, click_category_id=1) for second in range(40)
    ]
    actions += [
        make_action("person", second, click_category_id=2) for second in range(39)
    ]
    columns = ["rank", "category_id", "click_count", "excluded_clicks", "raw_rank"]
    actual = analyze("robot_free_category_ranking", actions, *columns)
    assert actual == [(1, 2, 39, 0, 2), (2, 1, 0, 40, 1)]


def test_drop_offs_exclude_same_page_transitions(analyze):
    paths = {"a": [1, 1, 2, 9], "b": [1, 8], "c": [1, 8], "d": [1]}
    actions = [
        make_action(session, step, page_id=page)
        for session in paths
        for step, page in enumerate(paths[session])
    ]
    assert analyze(
        "flow_drop_offs", actions, "step", "rank", "went_to", "moves", "share"
    ) == [
        (1, 1, 8, 2, 0.4),
        (1, 2, None, 1, 0.2),
        (2, 1, 9, 1, 1.0),
    ]


def test_search_is_abandoned_without_click_within_five_minutes(analyze):
    actions = [make_action(session, search_keyword="Tea ") for session in "abc"]
    actions += [make_action("a", search_keyword="mug")]
    actions += [
        make_action("a", 300, click_category_id=1),
        make_action("b", 301, click_category_id=1),
    ]
    actual = analyze("fruitless_search_terms", actions)
    assert actual == [(1, "tea", 3, 2, 2 / 3), (2, "mug", 1, 0, 0.0)]


def test_autocomplete_suggests_terms_for_every_prefix(analyze):
    sessions_by_term = {"A😀": "123", "a b": "12", "ab": "11"}
    actions = [
        make_action(session, None, search_keyword=term)
        for term in sessions_by_term
        for session in sessions_by_term[term]
    ]
    assert analyze("search_autocomplete", actions) == [
        ("a", 1, "a😀", 3),
        ("a", 2, "a b", 2),
        ("a ", 1, "a b", 2),
        ("a b", 1, "a b", 2),
        ("a😀", 1, "a😀", 3),
    ]


def test_drift_uses_previous_seven_days_as_baseline(analyze):
    pages_by_day = {0: [1, 1, 2, 3], 7: [2, 4], 15: [1]}
    actions = [
        make_action(time=offset * DAY, page_id=page)
        for offset, pages in pages_by_day.items()
        for page in pages
    ]
    assert analyze("monitor_log_drift", actions) == [
        (day(7), "city_id", 2, 4, 0.0, 1, 0.0, 0, 0),
        (day(7), "click_category_id", 2, 4, 0.0, -1, 0.0, 0, 0),
        (day(7), "page_id", 2, 4, 0.75, 1, -0.5, 1, 2),
    ]


def test_buyers_without_repeat_purchase_are_censored_at_end_of_log(analyze):
    actions = make_daily_actions(
        {1: [0, 2, 3], 2: [3, 3], 3: [0, 4], 4: [0], 5: [5]}, pay_product_ids="5"
    )
    assert analyze("repeat_purchase_survival", actions) == [
        (0, 5, 0, 1, 1.0),
        (2, 4, 1, 1, 0.75),
        (4, 2, 1, 0, 0.375),
        (5, 1, 0, 1, 0.375),
    ]


def test_ab_test_adjusts_for_pre_experiment_behaviour(analyze):
    pre_counts = np.array([0, 1, 4, 2, 0, 3, 5, 1])
    test_counts = np.array([1, 2, 5, 2, 3, 3, 7, 1])
    actions = [
        make_action(f"{start_date}-{n}", f"{start_date} 10:00:00", user_id=user)
        for start_date, counts in [
            ("2019-08-05", [*pre_counts, 9]),
            ("2019-09-29", test_counts),
        ]
        for user, count in enumerate(counts)
        for n in range(count)
    ]
    in_group_a = np.array(
        [md5(f"42:{user}".encode()).hexdigest() < "8" for user in range(8)]
    )
    adjusted = test_counts - np.polyfit(pre_counts, test_counts, 1)[0] * pre_counts
    a, b = adjusted[in_group_a], adjusted[~in_group_a]
    std_error = (a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)) ** 0.5
    orders_row, _, sessions_row = analyze("split_test_readout", actions * 2)
    assert orders_row == ("orders", len(a), len(b), 0.0, 0.0, 0.0, 0.0)
    means = test_counts[in_group_a].mean(), test_counts[~in_group_a].mean()
    assert sessions_row[3:] == pytest.approx((*means, b.mean() - a.mean(), std_error))
