"""Tests that deduplication keeps partition sizes bounded as the log grows."""

from pyspark.sql import functions as F

from shoptrail import runtime
from shoptrail.operators.quality import dedupe
from tests.plans import iter_executed_nodes, get_metric
from tests.shops import make_action, time_after_noon, make_log_df, collect_sorted


def test_dedupe_bounds_partition_size_and_aggregates_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 250)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    log = [make_action("crawler", second) for second in range(2000)]
    log += [
        make_action("crawler", 1, date="2019-08-09"),
        make_action("crawler", 1, date=""),
    ]
    log += [make_action(None, None, date="")] * 2000
    deduped_df = dedupe(make_log_df(session, log).coalesce(2))

    exchanges = [
        node
        for node in iter_executed_nodes(deduped_df)
        if node.nodeName() == "Exchange"
    ]
    assert sum(get_metric(node, "shuffleRecordsWritten") for node in exchanges) < 2010
    assert (
        max(
            row_count
            for _, row_count in deduped_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 250
    )
    expected = [
        ("crawler", str(time_after_noon(second)), "2019-08-10", 1)
        for second in range(2000)
    ]
    expected[1] = ("crawler", str(time_after_noon(1)), "2019-08-09", 3)
    columns = ("session_id", "action_time", "date", "copies")
    assert collect_sorted(deduped_df, *columns) == [(None, None, None, 2000), *expected]
