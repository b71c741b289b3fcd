"""Tests for batched frequent page sequence mining against a brute-force reference."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from shoptrail import runtime
from shoptrail.operators import mining
from tests.shops import make_action, make_actions_df, collect_sorted


def test_large_log_is_split_across_tasks_and_batches_without_changing_counts(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_paths_fn = mining._paths
    partition_sizes = []
    paths = [
        rng.choices(range(6), [9, 5, 3, 2, 1, 0.1], k=rng.randint(1, 12))
        for _ in range(300)
    ]
    log_rows = [
        make_action(f"s{i}", step * 1000, page_id=page)
        for i, path in enumerate(paths)
        for step, page in enumerate(path)
    ]
    log_rows += [make_action("untimed", None)] * 20 + [
        make_action(None),
        make_action(""),
    ]

    def record_partition_sizes(views_df):
        partition_sizes.extend(
            row_count
            for _, row_count in views_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return original_paths_fn(views_df)

    monkeypatch.setattr(mining, "_paths", record_partition_sizes)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 200)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 1)
    isolated_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    result_df = mining.frequent_page_sequences(
        make_actions_df(isolated_spark, log_rows), long_path=10
    )
    support_counts = Counter(
        pages
        for path, length in itertools.product(paths, range(2, 6))
        for pages in set(itertools.combinations(path, length))
    )
    expected = [
        (list(pages), count, count / 300)
        for pages, count in support_counts.items()
        if count >= 15
    ]
    assert collect_sorted(result_df) == sorted(expected)
    assert max(partition_sizes) < 400
