"""Tests that sketch- and sample-based estimates stay within their error bounds."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import estimates as operators
from shoptrail.plans import estimates, sql
from tests.comparison import connect
from tests.shops import make_df, collect_sorted


def run_exact_query(source: str, statement_name: str, query: str) -> list[tuple]:
    return (
        connect(source)
        .sql(f"WITH t AS ({sql.build_statement(statement_name)}) {query}")
        .fetchall()
    )


def test_approx_unique_visitors_within_tolerance(spark, small_shop):
    count_exprs = (
        "count(*), count(DISTINCT user_id), count(DISTINCT nullif(session_id, ''))"
    )
    query = " UNION ALL ".join(
        f"SELECT '{grain}', {start_expr}, {count_exprs} FROM t WHERE day IS NOT NULL GROUP BY ALL"
        for grain, start_expr in {
            "all": "min(day)",
            "day": "day",
            "week": "week",
        }.items()
    )
    expected = sorted(run_exact_query(small_shop, "described", query))
    actual = collect_sorted(estimates.approx_unique_visitors(spark, small_shop))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimate, exact in zip(actual, expected):
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_approx_audience_overlap_within_tolerance(spark, small_shop):
    query = """
        SELECT click_category_id, list(DISTINCT user_id) FROM t
        WHERE click_category_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    audience_pairs = itertools.combinations(
        run_exact_query(small_shop, "actions", query), 2
    )
    actual = collect_sorted(estimates.approx_audience_overlap(spark, small_shop))
    for row, ((category_a, users_a), (category_b, users_b)) in zip(
        actual, audience_pairs, strict=True
    ):
        assert row[:2] == (category_a, category_b)
        assert row[2:] == pytest.approx(
            (len(users_a), len(users_b), len(set(users_a) & set(users_b))), rel=0.05
        )


def test_audience_overlap_above_sketch_capacity(spark):
    user_id_ranges = {1: (0, 200_000), 2: (150_000, 300_000), 3: (900_000, 900_010)}
    clicks_df = make_df(spark, "user_id bigint, click_category_id bigint", [])
    for category, id_range in user_id_ranges.items():
        clicks_df = clicks_df.union(
            spark.range(*id_range).withColumn("category", F.lit(category))
        )
    expected = [
        (1, 2, 200_000, 150_000, 50_000),
        (1, 3, 200_000, 10, 0),
        (2, 3, 150_000, 10, 0),
    ]
    for estimate, exact in zip(
        collect_sorted(operators.audience_overlap(clicks_df)), expected, strict=True
    ):
        assert estimate == pytest.approx(exact, rel=0.05)


def test_approx_quantiles_within_rank_error(spark, small_shop):
    query = """
        SELECT date_trunc('week', start_time)::DATE, measure, list(value ORDER BY value)
        FROM t UNPIVOT (value FOR measure IN (visit_length, step_length)) GROUP BY ALL ORDER BY ALL
    """
    actual = collect_sorted(estimates.approx_session_quantiles(spark, small_shop))
    for row, (*key, values) in zip(
        actual, run_exact_query(small_shop, "session_rollup", query), strict=True
    ):
        assert row[:4] == (*key, len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = math.floor((quantile - 0.005) * len(values))
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * len(values))]
            )


def test_heavy_hitter_counts_within_tolerance(spark, small_shop):
    query = "SELECT term, count(*) FROM t WHERE term IS NOT NULL GROUP BY term"
    counts = dict(run_exact_query(small_shop, "described", query))
    total = sum(counts.values())
    heavy_hitters = {
        term: count for term, count in counts.items() if count >= 0.005 * total
    }
    actual = collect_sorted(estimates.approx_heavy_search_terms(spark, small_shop))
    assert {term: count for term, count, _ in actual} == pytest.approx(
        heavy_hitters, abs=0.001 * total
    )
    assert {row[2] for row in actual} == {total}


def test_detects_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    keyword = (
        F.when(bucket < 300, "Hot ")
        .when(bucket < 305, "borderline")
        .when(bucket < 308, "light")
        .otherwise(F.col("id").cast("string"))
    )
    searches_df = spark.range(400_000).select(keyword.alias("search_keyword"))
    actual = collect_sorted(operators.heavy_hitter_search_terms(searches_df))
    terms, counts, totals = zip(*actual)
    assert (terms, totals) == (("borderline", "hot"), (400_000, 400_000))
    assert counts == pytest.approx((2_000, 120_000), abs=400)


def test_sampled_rates_within_sampling_error(spark, small_shop):
    query = """
        SELECT count(*), avg(COLUMNS(*)::INT) FROM (
            SELECT count(*) = 1, bool_or(is_order), bool_or(is_payment), bool_or(is_search)
            FROM t GROUP BY session_id
        )
    """
    ((session_count, *exact_rates),) = run_exact_query(
        small_shop, "session_rows", query
    )
    actual = collect_sorted(estimates.approx_session_rates(spark, small_shop))
    assert [row[0] for row in actual] == ["bounce", "order", "payment", "search"]
    for (_, sample_size, rate, standard_error), exact_rate in zip(actual, exact_rates):
        assert sample_size == pytest.approx(
            session_count / 10, abs=1.5 * math.sqrt(session_count)
        )
        assert standard_error == pytest.approx(
            math.sqrt(rate * (1 - rate) / sample_size)
        )
        assert rate == pytest.approx(exact_rate, abs=4 * standard_error)
