"""Tests for parsing, rounding and bucketing edge cases. Malformed inputs are synthetic."""

import itertools
import re
from datetime import date, datetime
from decimal import Decimal

from shoptrail.functions import text, times
from shoptrail.functions.buckets import STEP_LENGTH_BUCKETS, VISIT_LENGTH_BUCKETS
from shoptrail.functions.ratios import rounded_ratio
from shoptrail.operators.distribution import histogram
from tests.shops import make_df, collect_sorted


def assert_maps(spark, column_fn, cases: dict):
    df = make_df(spark, "value string", [(value,) for value in cases])
    assert dict(df.select("value", column_fn("value")).collect()) == cases


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid_inputs = [
        None,
        "",
        "2019-09-31 10:00:00",
        "2019-09-01 24:00:00",
        "2019-09-01 10:00:60",
    ]
    invalid_inputs += [
        "2019-09-01 10:00",
        "2019-09-01T10:00:00",
        "2019-09-01 10:00:00\n",
    ]
    invalid_inputs += [
        " 2019-09-01 10:00:00",
        "2019-9-01 10:00:00",
        "2019-09-01 10:00:00.5",
    ]
    invalid_inputs += [
        "0000-01-01 00:00:00",
        "２０１９-09-01 10:00:00",
        "2019-09-01 010:00:00",
    ]
    valid_cases = {
        "2019-09-01 7:05:09": datetime(2019, 9, 1, 7, 5, 9),
        "2020-02-29 07:05:09": datetime(2020, 2, 29, 7, 5, 9),
    }
    assert_maps(spark, times.parse_time, dict.fromkeys(invalid_inputs) | valid_cases)


def test_parse_day_requires_valid_date_in_exact_format(spark):
    invalid_inputs = [
        None,
        "",
        "2019-02-29",
        "2019-9-1",
        "2019-09-01 ",
        "2019-09-01 10:00:00",
        "2019",
    ]
    assert_maps(
        spark,
        times.parse_day,
        dict.fromkeys(invalid_inputs) | {"2019-09-01": date(2019, 9, 1)},
    )


def test_time_arithmetic_ignores_dst_in_session_time_zone(spark):
    df = make_df(
        spark, "a string, b string", [("2019-10-06 1:50:00", "2019-10-06 2:10:00")]
    )
    start = times.parse_time("a")
    end = times.parse_time("b")
    result_df = df.select(
        times.seconds_between(start, end),
        times.period_start(end, times.HOUR),
        times.week_start(end),
    )
    assert tuple(result_df.first()) == (
        1200,
        datetime(2019, 10, 6, 2),
        date(2019, 9, 30),
    )


def test_parse_ids_preserves_order_and_duplicates_and_skips_invalid_entries(spark):
    cases = {
        None: [],
        "": [],
        "8,8": [8, 8],
        " 2 ,,007,": [2, 7],
        "null,-1,1;2,3 4,\t5,6\n,9": [9],
        f"{'9' * 18},{'9' * 19}": [10**18 - 1],
    }
    assert_maps(spark, text.parse_ids, cases)


def test_blank_list_entries_are_not_malformed(spark):
    well_formed = [None, "", " ", "1, 2 ,,", "9" * 18]
    malformed = ["null", "1,-1", "1 2", "1\n", "9" * 19]
    cases = dict.fromkeys(well_formed, False) | dict.fromkeys(malformed, True)
    assert_maps(spark, text.has_malformed_id, cases)


def test_search_term_normalizes_only_case_and_ascii_whitespace(spark):
    cases = {
        " Green\t\r\n TEA ": "green tea",
        "CAFÉ": "café",
        "Café": "café",
        "Ｚ　": "ｚ　",
        " \t": None,
        None: None,
    }
    assert_maps(spark, text.search_term, cases)


def test_text_parsers_match_python_reference_on_short_strings(spark):
    inputs = [
        "".join(chars) for chars in itertools.product(["", *"07, \n-Σ"], repeat=5)
    ]
    entries = {
        value: [entry.strip(" ") for entry in value.split(",")] for value in inputs
    }
    expected_ids = {
        value: [int(token) for token in tokens if token.isdigit()]
        for value, tokens in entries.items()
    }
    assert_maps(spark, text.parse_ids, expected_ids)
    expected_malformed = {
        value: sum(map(bool, entries[value])) > len(expected_ids[value])
        for value in inputs
    }
    assert_maps(spark, text.has_malformed_id, expected_malformed)
    expected_terms = {
        value: re.sub("[ \n]+", " ", value.lower()).strip(" ") or None
        for value in inputs
    }
    assert_maps(spark, text.search_term, expected_terms)


def test_product_status_requires_single_valid_json_object(spark):
    cases = {
        '{"product_status": 1}': "1",
        ' {"note": [1, {}], "product_status": "0"} ': "0",
        '{"product_status": null}': None,
        '{"inner": {"product_status": 1}}': None,
        '{"product_status": 1, "note": "cut': None,
        '{"product_status": 1} trailing': None,
        '{"product_status": 1}, {}': None,
        '{"product_status":1},{}] x': None,
        '{"product_status": 1.0, "note": "' + 'a\\":' * 50_000 + '"}': "1.0",
        '[{"product_status": 1}]': None,
        "{'product_status': 1}": None,
        "{product_status: 1}": None,
        "": None,
    }
    assert_maps(spark, text.product_status, cases)


def test_ratios_round_half_up_exactly(spark):
    pairs = [(1, 8), (57, 200), (2, 3), (3, 2), (1, 0), (10**17, 8 * 10**17)]
    df = make_df(spark, "part bigint, whole bigint", pairs)
    actual = [row[0] for row in df.select(rounded_ratio("part", "whole", 2)).collect()]
    expected = ["0.13", "0.29", "0.67", "1.50", None, "0.13"]
    assert actual == [value and Decimal(value) for value in expected]


def test_bucket_bounds_are_inclusive(spark):
    seconds = [
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
        10**7,
    ]
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 10**10] + [None] * 7
    sessions_df = make_df(
        spark, "visit_length bigint, step_length bigint", zip(seconds, steps)
    )
    for buckets in (VISIT_LENGTH_BUCKETS, STEP_LENGTH_BUCKETS):
        actual = collect_sorted(
            histogram(sessions_df, buckets), "bucket", "sessions", "share"
        )
        assert actual == sorted((bucket.label, 2, 2 / 19) for bucket in buckets)
