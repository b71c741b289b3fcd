"""Tests for data skew in an untuned Spark session where one key holds a third of the rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail import Audience, DateRange, Task
from shoptrail.graph.markov import count_page_transitions
from shoptrail.operators import conversion, multitask, paths
from shoptrail.operators.actions import normalize_actions
from shoptrail.operators.purchases import (
    USER_PRODUCT_KEYS,
    match_payments,
    order_ledger,
)
from shoptrail.plans import sql
from shoptrail.sources.tables import read_actions, read_log
from tests.comparison import assert_matches_sql
from tests.plans import iter_executed_nodes, get_metric
from tests.shops import make_action, write_edge_case_shop, write_shop

NUM_ROWS = 30_000
PLAIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Return a log with one session per user: one has a third of the rows, the rest 100 each."""
    rows = []
    for i in range(NUM_ROWS):
        key = 0 if i < NUM_ROWS // 3 else i // 100
        purchase_fields = {
            "order_product_ids": "7",
            "pay_product_ids": "7" if key % 9 == 1 else None,
        }
        rows.append(
            make_action(
                f"s{key}", i * 36, user_id=key, page_id=i % 7, **purchase_fields
            )
        )
    session = spark.newSession()
    for key, value in PLAIN_SETTINGS.items():
        session.conf.set(key, value)
    return read_log(
        session, write_shop(tmp_path_factory.mktemp("hot"), user_visit_action=rows)
    )


def max_window_partition_share(df) -> float:
    """Return the largest partition's share of bytes in the largest shuffle feeding a window."""
    sizes_by_shuffle = []
    for node in iter_executed_nodes(df):
        if node.nodeName() == "Window":
            while node.nodeName() != "ShuffleQueryStage":
                node = node.children().head()
            sizes_by_shuffle.append(list(node.mapStats().get().bytesByPartitionId()))
    partition_sizes = max(sizes_by_shuffle, key=sum)
    return max(partition_sizes) / sum(partition_sizes)


def get_shuffle_bytes(df) -> list[int]:
    exchanges = [
        node for node in iter_executed_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sorted(get_metric(node, "dataSize") for node in exchanges)


def test_page_transitions_split_hot_session_across_partitions(log):
    assert (
        max_window_partition_share(count_page_transitions(normalize_actions(log))) < 0.2
    )


def test_match_payments_avoids_skew_after_join_on_same_keys(log):
    ledger_df = order_ledger(normalize_actions(log))
    joined_df = ledger_df.join(
        ledger_df.select(USER_PRODUCT_KEYS).distinct(), USER_PRODUCT_KEYS, "left_semi"
    )
    assert max_window_partition_share(match_payments(joined_df, within=1800)) < 0.2


def test_page_hops_shuffle_log_once_and_split_hot_session(log):
    hops_df = paths.page_hops(normalize_actions(log))
    *other_sizes, largest_size = get_shuffle_bytes(hops_df)
    assert sum(other_sizes) < largest_size / 10
    rows_per_partition = [
        row["count"]
        for row in hops_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_partition) < 0.2 * sum(rows_per_partition)


def test_task_conversion_shuffles_log_once_for_any_number_of_date_ranges(log):
    def measure_shuffle_bytes(num_ranges: int) -> list[int]:
        date_ranges = [
            DateRange(date(2019, 7, 1 + n), date(2019, 12, 1))
            for n in range(num_ranges)
        ]
        tasks = {
            task_id: Task(date_range, Audience(), (1, 2, 3))
            for task_id, date_range in enumerate(date_ranges)
        }
        return get_shuffle_bytes(multitask.task_conversion(log, tasks))

    *other_sizes, largest_size = measure_shuffle_bytes(8)
    assert largest_size == measure_shuffle_bytes(1)[-1]
    assert sum(other_sizes) < largest_size / 10


def test_flow_hops_scan_and_shuffle_log_once(log):
    hops_df = conversion.hops_in_flow(
        paths.page_hops(normalize_actions(log)), (1, 2, 3)
    )
    *other_sizes, largest_size = get_shuffle_bytes(hops_df)
    assert sum(other_sizes) < largest_size / 10
    assert (
        sum(node.nodeName().startswith("Scan") for node in iter_executed_nodes(hops_df))
        == 1
    )


def test_duplicates_are_aggregated_before_shuffle_and_exploded_across_partitions(log):
    duplicates_df = log.limit(1).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(5 * NUM_ROWS)))
    )
    baseline_df, skewed_df = (
        paths.page_hops(normalize_actions(df))
        for df in (log, log.union(duplicates_df.drop("copy")))
    )
    partition_counts_df = skewed_df.groupBy(F.spark_partition_id()).agg(
        F.count("to_page").alias("hops")
    )
    assert (
        get_shuffle_bytes(partition_counts_df)[-1]
        < 1.01 * get_shuffle_bytes(baseline_df)[-1]
    )
    hop_counts = [row.hops for row in partition_counts_df.collect()]
    assert sum(hop_counts) == baseline_df.count() + 5 * NUM_ROWS
    assert max(hop_counts) < 0.2 * sum(hop_counts)


@pytest.mark.parametrize("copies_per_block", [1, 2])
def test_page_hops_match_sql_when_duplicates_are_exploded_in_blocks(
    spark, tmp_path, copies_per_block
):
    source = write_edge_case_shop(tmp_path, seed=9)
    hops_df = paths.page_hops(read_actions(spark, source), copies_per_block)
    assert_matches_sql(hops_df, sql.build_statement("page_hops"), source)
