"""Tests for warehouse data visibility after successful, rejected and failed loads."""

import pytest
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.jobs import ingest
from shoptrail.jobs.deliveries import delivery_report, publish_deliveries
from shoptrail.sources.catalog import (
    get_database_location,
    open_table,
    replace_table,
    create_scratch_database,
)
from shoptrail.sources.tables import read_log
from tests.shops import make_action, make_log_df, collect_sorted, write_shop

MONDAY = "2019-08-05"
TUESDAY = "2019-08-06"
WEDNESDAY = "2019-08-07"


def make_log_batch(
    date: str | None, num_valid: int, num_invalid: int = 0
) -> list[dict]:
    return [make_action(date=date)] * num_valid + [
        make_action(None, date=date, pay_product_ids="x")
    ] * num_invalid


def make_unregistered_database(spark, database: str) -> str:
    """Create a database at the same location, with no tables registered in the catalog."""
    return create_scratch_database(spark, get_database_location(spark, database))


def test_failed_write_preserves_table_and_empty_write_replaces_it(spark):
    database = create_scratch_database(spark)
    spark.range(7).write.saveAsTable(f"{database}.numbers")
    replace_table(spark.range(3), database, "numbers")
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "broken off").isNull()
    )
    with pytest.raises(Exception, match="broken off"):
        replace_table(failing_df, database, "numbers")
    for reader_database in (database, make_unregistered_database(spark, database)):
        assert collect_sorted(open_table(spark, reader_database, "numbers")) == [
            (0,),
            (1,),
            (2,),
        ]
    replace_table(spark.range(3).filter("id < 0").toDF("renamed"), database, "numbers")
    empty_df = spark.table(f"{database}.numbers")
    assert (empty_df.columns, empty_df.count()) == (["renamed"], 0)


def test_delivery_overwrites_its_partition_only_if_valid_and_fully_written(spark):
    database = create_scratch_database(spark)

    def collect_report() -> list[tuple]:
        report_df = delivery_report(spark, database)
        return collect_sorted(
            report_df, "date", "faulty_actions", "published", "visible_actions"
        )

    initial_rows = (
        make_log_batch(MONDAY, 19, 1)
        + make_log_batch(TUESDAY, 3)
        + make_log_batch(WEDNESDAY, 18, 1)
    )
    publish_deliveries(
        make_log_df(
            spark, initial_rows + make_log_batch(None, 1) + make_log_batch("", 2)
        ),
        database,
    )
    rejected = [(None, 1, False, 0), ("", 2, False, 0), (WEDNESDAY, 1, False, 0)]
    initial_report = {*rejected, (MONDAY, 1, True, 20), (TUESDAY, 0, True, 3)}
    assert set(collect_report()) == initial_report

    redelivery_df = make_log_df(
        spark, make_log_batch(MONDAY, 5) + make_log_batch(TUESDAY, 5)
    ).repartition(2, "date")
    failing_page_id = F.when(
        F.col("date") == TUESDAY, F.raise_error("broken off")
    ).otherwise(F.col("page_id"))
    with pytest.raises(Exception, match="broken off"):
        publish_deliveries(
            redelivery_df.withColumn("page_id", failing_page_id), database
        )
    assert set(collect_report()) == initial_report

    database = make_unregistered_database(spark, database)
    publish_deliveries(
        make_log_df(spark, make_log_batch(MONDAY, 1, 1) + make_log_batch(TUESDAY, 7)),
        database,
    )
    assert set(collect_report()) == {
        *rejected,
        (MONDAY, 1, False, 20),
        (TUESDAY, 0, True, 7),
    }
    published_df = read_log(
        spark, f"catalog:{make_unregistered_database(spark, database)}"
    )
    assert collect_sorted(published_df) == collect_sorted(
        make_log_df(spark, make_log_batch(MONDAY, 19, 1) + make_log_batch(TUESDAY, 7))
    )


def test_load_metrics_trigger_no_extra_spark_job(spark, tmp_path):
    rows = (
        make_log_batch(MONDAY, 10, 3)
        + make_log_batch("", 2)
        + [make_action(time="noon", date=MONDAY)]
    )
    log_df = read_log(spark, write_shop(tmp_path, user_visit_action=rows))
    database = create_scratch_database(spark)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", database)
    metrics = ingest.load_table(log_df, database, schemas.LOG_TABLE)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(database)) == 1
    fault_counts = {
        "date_faults": 2,
        "session_faults": 3,
        "time_faults": 1,
        "list_faults": 3,
    }
    assert metrics == {"rows": 16, **fault_counts, "faulty_actions": 6}
