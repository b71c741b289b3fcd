"""Tests for the physical plan properties that the analyses rely on at scale."""

import itertools
import re

import pytest

from shoptrail.plans.index import get_analyses


@pytest.fixture
def final_plan(spark, tiny_shop):
    """Return a function that runs an analysis and returns its final AQE physical plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def get_final_plan(name: str) -> str:
        result_df = get_analyses()[name](session, tiny_shop)
        result_df.collect()
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )

    return get_final_plan


def find_log_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if re.search("FileScan.*user_visit_action", line)
    ]


def test_scans_push_down_date_and_age_filters_and_prune_columns(final_plan):
    plan = final_plan("session_bucket_ratios")
    (scan,) = find_log_scans(plan)
    assert "GreaterThan(date,2019-08-01), LessThan(date,2019-09-30)" in scan
    assert (
        "struct<date:string,user_id:bigint,session_id:string,action_time:string>"
        in scan
    )
    assert "GreaterThanOrEqual(age,20)" in plan


def test_conversion_partially_aggregates_views_before_first_shuffle(final_plan):
    bottom_up_lines = final_plan("flow_conversion_rates").splitlines()[::-1]
    pre_shuffle_lines = itertools.takewhile(
        lambda line: "Exchange" not in line, bottom_up_lines
    )
    assert any("partial_collect_set" in line for line in pre_shuffle_lines)


def test_top_categories_uses_one_scan_one_shuffle_and_no_global_sort(final_plan):
    plan = final_plan("top_categories")
    assert len(find_log_scans(plan)) == 1
    assert plan.count("Exchange") == 1
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["top_sessions_per_category", "stratified_sample"])
def test_ranking_uses_partial_window_group_limit(final_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "flow_conversion_rates",
        "conversion_rate_intervals",
        "page_hops",
        "hops_in_flow",
        "top_page_paths",
        "landing_page_conversion",
        "search_attribution",
        "search_refinements",
        "category_purchase_funnel",
        "stratified_sample",
        "top_sessions_per_category",
        "inactivity_visits",
    ],
)
def test_plan_branches_share_one_log_scan(final_plan, name):
    assert len(find_log_scans(final_plan(name))) == 1
