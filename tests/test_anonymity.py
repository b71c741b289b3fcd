"""Tests for session k-anonymity: at least five users must share each released profile."""

from collections import Counter

from shoptrail import schemas
from shoptrail.operators.anonymity import anonymous_sessions
from tests.shops import make_action, make_actions_df, make_table_df, collect_sorted

FIVE = range(5)
PROFILES = [
    *[("f", 30 + n, "Ost", None) for n in FIVE],
    *[("f", 39, "Ost", f"job{n % 2}") for n in FIVE],
    *[("f", [-1, None][n % 2], f"town{n}", "job") for n in FIVE],
    *[("m", 10 * n, "Ost", "job") for n in FIVE],
    *[(f"sex{n}", 30, "Ost", "job") for n in FIVE],
]
GROUPS = [
    (0, "f", 30, "Ost", None),
    (1, "f", 30, "Ost", None),
    (2, "f", None, None, None),
    (3, "m", None, None, None),
    (4, None, None, None, None),
]


def count_released_profiles(spark, num_active_users: int) -> Counter:
    columns = ("user_id", "sex", "age", "city", "professional")
    users = [
        dict(zip(columns, (user_id, *profile)))
        for user_id, profile in enumerate(PROFILES)
    ]
    rows = [
        make_action(f"{user_id}-{n}", user_id=user_id)
        for user_id in [-1, *range(num_active_users)]
        for n in "ab"
    ]
    result_df = anonymous_sessions(
        make_actions_df(spark, rows), make_table_df(spark, schemas.USERS_TABLE, users)
    )
    return Counter(row[:5] for row in collect_sorted(result_df))


def test_each_group_uses_minimal_generalization(spark):
    assert count_released_profiles(spark, len(PROFILES)) == dict.fromkeys(GROUPS, 10)


def test_suppresses_group_of_four_regardless_of_session_count_and_inactive_users(spark):
    assert count_released_profiles(spark, len(PROFILES) - 1) == dict.fromkeys(
        GROUPS[:-1], 10
    )
