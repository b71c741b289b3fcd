"""Tests for the five reports and the report stores, using a log small enough to verify by hand."""

import dataclasses
import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail import Audience, DateRange, Task
from shoptrail.jobs import reports
from shoptrail.operators.export import with_run_id
from shoptrail.sources.report_store import (
    JdbcReportStore,
    ParquetReportStore,
    create_scratch_store,
)
from tests.shops import make_action, collect_sorted, write_shop

TASK = Task(
    DateRange(date(2019, 8, 1), date(2019, 9, 30)), Audience(20, 50), (1, 2, 3, 4, 5)
)
TABLES = (
    reports.SESSION_STATS_TABLE,
    reports.SESSION_SAMPLE_TABLE,
    reports.TOP_CATEGORIES_TABLE,
    reports.TOP_SESSIONS_TABLE,
    reports.PAGE_CONVERSION_TABLE,
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a dataset where the date filter drops s6, the user join s5 and the age filter s4."""
    log_rows = [
        make_action("s1", "2019-08-02 9:59:58", page_id=1, search_keyword="green tea"),
        make_action("s1", "2019-08-02 9:59:59", page_id=2, search_keyword="green"),
        make_action("s1", "2019-08-02 10:00:00", page_id=3, click_category_id=7),
        make_action("s1", "2019-08-02 10:00:01", page_id=2, click_category_id=7),
        make_action(
            "s2", "2019-08-02 10:00:00", user_id=2, page_id=1, click_category_id=7
        ),
        make_action(
            "s2", "2019-08-02 10:10:00", user_id=2, page_id=2, order_category_ids="7,8"
        ),
        make_action(
            "s2", "2019-08-02 10:30:00", user_id=2, page_id=3, pay_category_ids="8,9"
        ),
        make_action(
            "s3", "2019-08-03 0:00:05", user_id=2, page_id=1, click_category_id=8
        ),
        make_action(
            "s4", "2019-08-03 12:00:00", user_id=3, page_id=2, click_category_id=8
        ),
        make_action(
            "s4", "2019-08-03 12:00:31", user_id=3, page_id=3, click_category_id=44
        ),
        make_action(
            "s5", "2019-08-03 13:00:00", user_id=9, page_id=1, order_category_ids="8,8"
        ),
        make_action("s6", "2019-08-01 8:00:00", page_id=1, click_category_id=8),
    ]
    user_rows = [
        {"user_id": user_id, "age": age}
        for user_id, age in {1: 20, 2: 50, 3: 51}.items()
    ]
    return write_shop(
        tmp_path_factory.mktemp("shop"), user_visit_action=log_rows, user_info=user_rows
    )


@pytest.fixture(params=["database", "folder"])
def any_store(request, spark, tmp_path):
    if request.param == "folder":
        return ParquetReportStore(spark, str(tmp_path))
    return create_scratch_store(spark)


@pytest.fixture
def store(spark) -> JdbcReportStore:
    return create_scratch_store(spark)


def test_zero_second_session_is_counted_but_has_no_duration_bucket(spark, shop, store):
    row = reports.session_stats(spark, shop, store, TASK, "run").first().asDict()
    assert {name: value for name, value in row.items() if value} == {
        "taskid": "run",
        "session_count": 3,
        "visit_length_1s_3s_ratio": 0.33,
        "visit_length_10m_30m_ratio": 0.33,
        "step_length_1_3_ratio": 0.67,
        "step_length_4_6_ratio": 0.33,
    }


def test_session_sample_lists_whole_keywords_and_floors_quotas(spark, shop, store):
    assert collect_sorted(reports.session_sample(spark, shop, store, TASK, "run")) == [
        ("run", "s1", "2019-08-02 09:59:58", "green,green tea", "7"),
        ("run", "s2", "2019-08-02 10:00:00", None, "7"),
        ("run", "s3", "2019-08-03 00:00:05", None, "8"),
    ]
    one_per_day_df = reports.session_sample(spark, shop, store, TASK, size=2)
    assert collect_sorted(one_per_day_df, "sessionid") == [("s3",)]


def test_top_sessions_uses_only_selected_category_run(spark, shop, store):
    categories_df = reports.top_categories(spark, shop, store, "b").drop("taskid")
    assert collect_sorted(categories_df) == [
        (7, 3, 1, 0),
        (8, 3, 3, 1),
        (9, 0, 0, 1),
        (44, 1, 0, 0),
    ]
    reports.top_categories(spark, shop, store, "a", k=1)

    category_8_rows = [(8, "s3", 1), (8, "s4", 1), (8, "s6", 1)]
    sessions_df = reports.top_sessions(spark, shop, store, category_run_id="b").drop(
        "taskid"
    )
    assert collect_sorted(sessions_df) == [
        (7, "s1", 2),
        (7, "s2", 1),
        *category_8_rows,
        (44, "s4", 1),
    ]
    assert (
        collect_sorted(reports.top_sessions(spark, shop, store, k=2).drop("taskid"))
        == category_8_rows[:2]
    )


def test_top_sessions_requires_finished_category_run_and_can_be_retried(
    spark, shop, any_store
):
    with pytest.raises(ValueError, match="no finished run"):
        reports.top_sessions(spark, shop, any_store, run_id="run")
    reports.top_categories(spark, shop, any_store, "monday")
    with pytest.raises(ValueError, match="no finished run 'mondya'"):
        reports.top_sessions(spark, shop, any_store, "mondya", "run")
    assert any_store.finished_runs(reports.TOP_SESSIONS_TABLE) == []
    assert reports.top_sessions(spark, shop, any_store, "monday", "run").count() == 6


def test_partially_written_run_is_never_selected(spark, shop, store):
    finished_df = reports.top_categories(spark, shop, store, "b")
    store._insert(
        reports.TOP_CATEGORIES_TABLE,
        with_run_id(finished_df.drop("taskid").limit(1), "a"),
    )
    assert collect_sorted(
        store.read_run(reports.TOP_CATEGORIES_TABLE)
    ) == collect_sorted(finished_df)
    with pytest.raises(ValueError, match="no finished run 'a'"):
        reports.top_sessions(spark, shop, store, "a")


def test_jdbc_store_uses_explicit_driver_class(spark):
    options = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc_store = JdbcReportStore(spark, "jdbc:derby:memory:named;create=true", options)
    jdbc_store.append("numbers", "run", spark.range(2))
    assert jdbc_store.finished_runs("numbers") == ["run"]


def test_conversion_rate_can_exceed_one_and_is_null_after_missing_transition(
    spark, shop, store
):
    row = reports.page_conversion(spark, shop, store, TASK).first()
    assert row.convert == "1_2=0.500000|2_3=1.500000|3_4=0.000000|4_5=null"


def test_generates_unique_run_id_when_omitted(spark, shop, store):
    for _ in range(2):
        reports.top_categories(spark, shop, store)
    rows_per_run_df = (
        store.read_table(reports.TOP_CATEGORIES_TABLE).groupBy("taskid").count()
    )
    assert collect_sorted(rows_per_run_df, "count") == [(4,), (4,)]


def test_invalid_parameters_fail_before_any_write(spark, shop, store):
    with pytest.raises(ValueError, match="two pages"):
        reports.all_reports(
            spark, shop, store, dataclasses.replace(TASK, page_flow=(1,)), "run"
        )
    assert not any(store.is_finished(table, "run") for table in TABLES)


def test_resumed_run_matches_uninterrupted_run(spark, shop, store):
    expected = collect_sorted(reports.all_reports(spark, shop, store, TASK, "unbroken"))
    list(itertools.islice(reports.iter_reports(spark, shop, store, TASK, "resumed"), 3))
    assert [store.is_finished(table, "resumed") for table in TABLES] == [True] * 3 + [
        False
    ] * 2

    assert (
        collect_sorted(reports.all_reports(spark, shop, store, TASK, "resumed"))
        == expected
    )
    for table in TABLES:
        run_dfs = [
            store.read_run(table, run_id).drop("taskid")
            for run_id in ("resumed", "unbroken")
        ]
        assert collect_sorted(run_dfs[0]) == collect_sorted(run_dfs[1]) != []


def test_finished_run_is_not_overwritten_even_if_empty(spark, any_store):
    any_store.append("numbers", "it's a/run", spark.range(2))
    any_store.append("numbers", "no rows", spark.range(0))
    for run_id in ("it's a/run", "no rows"):
        any_store.append("numbers", run_id, spark.range(5))
    assert collect_sorted(any_store.read_table("numbers")) == [
        ("it's a/run", 0),
        ("it's a/run", 1),
    ]
    assert any_store.read_run("numbers").count() == 2
    assert any_store.read_run("numbers", "absent").count() == 0


def test_append_replaces_rows_from_interrupted_attempt(spark, store):
    store.append("numbers", "other", spark.range(1))
    store._insert("numbers", with_run_id(spark.range(2), "run"))
    store.append("numbers", "run", spark.range(3))
    assert collect_sorted(store.read_table("numbers")) == [
        ("other", 0),
        ("run", 0),
        ("run", 1),
        ("run", 2),
    ]


def test_append_rewrites_run_when_task_retry_duplicates_rows(spark, store, monkeypatch):
    original_insert = store._insert
    attempts = itertools.count()

    def insert_with_simulated_task_retry(table, df):
        if next(attempts) == 0:
            original_insert(table, df.filter(F.col("id") == 0))
        original_insert(table, df)

    monkeypatch.setattr(store, "_insert", insert_with_simulated_task_retry)
    store.append("numbers", "run", spark.range(2))
    assert collect_sorted(store.read_run("numbers", "run"), "id") == [(0,), (1,)]
