"""Tests for report request validation and batch processing. The malformed JSON is synthetic."""

from datetime import date

import pytest

from shoptrail import Audience, DateRange, Task, schemas
from shoptrail.jobs.task_reports import process_requests
from shoptrail.operators import multitask
from shoptrail.operators.requests import (
    TASKS_PER_PASS,
    InvalidTask,
    parse_task,
    valid_task_batches,
    validate_requests,
)
from tests.shops import make_action, make_log_df, make_table_df, collect_sorted

DATE_PARAMS = 'startDate: "2019-08-01", endDate: "2019-09-30"'


def make_requests_df(spark, payloads):
    rows = [
        {"task_id": task_id, "task_param": payload}
        for task_id, payload in enumerate(payloads)
    ]
    return make_table_df(spark, schemas.TASKS_TABLE, rows)


def test_status_reports_first_validation_error(spark):
    cases = {
        None: "bad_json",
        "": "bad_json",
        "null": "bad_json",
        f"[{{{DATE_PARAMS}}}]": "bad_json",
        f"{{{DATE_PARAMS}": "bad_json",
        f"{{{DATE_PARAMS}}} x": "bad_json",
        f"{{{DATE_PARAMS}}},{{}}] junk": "bad_json",
        f"{{{DATE_PARAMS}, endAge: 01.5}}": "bad_json",
        "{}": "bad_date",
        '{startDate: "2019-08-01", endDate: "2019-09-31", startAge: "x"}': "bad_date",
        f'{{{DATE_PARAMS}, startAge: "twenty", targetPageFlow: "1"}}': "bad_number",
        f"{{{DATE_PARAMS}, endAge: -1}}": "bad_number",
        f"{{{DATE_PARAMS}, startAge: -0, endAge: 5}}": "bad_number",
        f"{{{DATE_PARAMS}, endAge: 20.5}}": "bad_number",
        f'{{{DATE_PARAMS}, categoryIds: "1, 2"}}': "bad_number",
        f'{{{DATE_PARAMS}, targetPageFlow: "1,1234567890"}}': "bad_number",
        f'{{{DATE_PARAMS}, targetPageFlow: ",3,"}}': "short_flow",
        f"{{{DATE_PARAMS}, targetPageFlow: 3}}": "short_flow",
        f'{{{DATE_PARAMS}, startAge: 50, endAge: "20", sex: null, extra: [{{}}]}}': "ok",
    }
    actual = collect_sorted(
        validate_requests(make_requests_df(spark, cases)), "task_id", "status"
    )
    assert [status for _, status in actual] == list(cases.values())


def test_parse_task_preserves_list_order_and_ignores_incomplete_age_range(spark):
    payload = f'{{{DATE_PARAMS}, startAge: 20, cities: "b, a,,b", sex: "", targetPageFlow: "2,1,2"}}'
    date_range = DateRange(date(2019, 8, 1), date(2019, 9, 30))
    assert parse_task(spark, payload) == Task(
        date_range, Audience(cities=("b", " a", "b")), (2, 1, 2)
    )


def test_parse_task_preserves_numeric_literals_verbatim(spark):
    task = parse_task(
        spark, rf'{{{DATE_PARAMS}, cities: "a\": 1.50,b", keywords: 1e3 , sex: 2.50}}'
    )
    assert task.audience == Audience(
        cities=('a": 1.50', "b"), keywords=("1e3",), sex="2.50"
    )


def test_invalid_task_error_includes_reason(spark):
    with pytest.raises(InvalidTask, match="startDate or endDate"):
        parse_task(spark, "{}")


def test_invalid_requests_are_skipped_and_logged(spark, caplog):
    requests_df = make_requests_df(
        spark, [f"{{{DATE_PARAMS}}}", "{", f"{{{DATE_PARAMS}}}", f"{{{DATE_PARAMS}}}"]
    )
    assert [list(batch) for batch in valid_task_batches(requests_df, 2)] == [
        [0, 2],
        [3],
    ]
    assert "Skipping task 1 (bad_json)" in caplog.text


def test_processes_all_requests_across_multiple_batches(spark):
    num_requests = TASKS_PER_PASS + 3
    requests_df = make_requests_df(
        spark,
        [f'{{{DATE_PARAMS}, targetPageFlow: "1,{n}"}}' for n in range(num_requests)],
    )
    log_df = make_log_df(
        spark,
        [make_action(time=0, page_id=1), make_action(time=1, page_id=num_requests - 1)],
    )
    rates_df = process_requests(
        requests_df, lambda tasks: multitask.task_conversion(log_df, tasks)
    )
    assert collect_sorted(rates_df, "task_id", "rate") == [
        (n, float(n == num_requests - 1)) for n in range(num_requests)
    ]
