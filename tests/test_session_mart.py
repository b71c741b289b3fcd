"""Tests that the bucketed session-user join matches a plain join, without shuffle or bucket skew."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail import Audience, DateRange, schemas
from shoptrail.jobs.session_mart import SESSIONS_TABLE, build_mart, read_mart_sessions
from shoptrail.operators.audience import audience_sessions
from shoptrail.sources.catalog import (
    get_database_location,
    open_table,
    create_scratch_database,
)
from tests.plans import iter_executed_nodes
from tests.shops import make_action, make_actions_df, make_table_df, collect_sorted

NUM_SESSIONS = 1_500


@pytest.fixture(scope="module")
def shop(spark):
    """Build a skewed mart in which one user has a third of the sessions and guests another third.

    Some user IDs are missing from the users table.
    """
    rows = [
        make_action(
            f"s{i}",
            i * 200,
            user_id=(0, -1, i)[i % 3],
            search_keyword=f"term{i % 4}",
            click_category_id=i % 5,
        )
        for i in range(NUM_SESSIONS)
    ]
    users_df = make_table_df(
        spark,
        schemas.USERS_TABLE,
        [{"user_id": n, "age": n % 70} for n in range(1_200)],
    )
    actions_df = make_actions_df(spark, rows)
    database = create_scratch_database(spark)
    build_mart(actions_df, users_df, database, buckets=10, sessions_per_lane=10)
    return actions_df, users_df, database


@pytest.mark.parametrize(
    "audience",
    [
        Audience(),
        Audience(start_age=0, end_age=30, keywords=("term1",), category_ids=(2, 3)),
    ],
    ids=["everyone", "filtered"],
)
def test_mart_sessions_match_unbucketed_join(spark, shop, audience):
    actions_df, users_df, database = shop
    expected = collect_sorted(audience_sessions(actions_df, users_df, audience))
    assert (
        collect_sorted(read_mart_sessions(spark, database, audience)) == expected != []
    )
    date_range = DateRange(date(2019, 8, 10), date(2019, 8, 12))
    filtered_df = read_mart_sessions(spark, database, audience, date_range)
    assert collect_sorted(filtered_df) == [row for row in expected if row[2].day == 11]


def test_reopened_mart_joins_without_exchange(spark, shop):
    reopened_database = create_scratch_database(
        spark, get_database_location(spark, shop[-1])
    )
    node_names = [
        node.nodeName()
        for node in iter_executed_nodes(read_mart_sessions(spark, reopened_database))
    ]
    assert "SortMergeJoin" in node_names
    assert not [name for name in node_names if "Exchange" in name]


def test_skewed_user_is_spread_across_buckets(spark, shop):
    rows_per_file_df = (
        open_table(spark, shop[-1], SESSIONS_TABLE).groupBy(F.input_file_name()).count()
    )
    bucket_sizes = [row["count"] for row in rows_per_file_df.collect()]
    assert (len(bucket_sizes), sum(bucket_sizes)) == (10, NUM_SESSIONS)
    assert max(bucket_sizes) < 0.2 * NUM_SESSIONS


def test_build_mart_raises_if_mart_exists(shop):
    with pytest.raises(ValueError, match="exists already"):
        build_mart(*shop)
