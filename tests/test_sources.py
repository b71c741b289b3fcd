"""Tests for schema enforcement on read, and for loading and reopening the warehouse."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail import DateRange, schemas
from shoptrail.jobs import ingest
from shoptrail.sources.catalog import TableNotFoundError, create_database, replace_table
from shoptrail.sources.tables import (
    SchemaMismatchError,
    enforce_schema,
    read_log,
    read_table,
)
from tests.shops import (
    make_action,
    make_log_df,
    make_table_df,
    collect_sorted,
    write_edge_case_shop,
    write_shop,
)


def test_schema_error_lists_missing_and_mistyped_columns(spark):
    users_df = (
        make_table_df(spark, schemas.USERS_TABLE, [])
        .drop("city")
        .withColumn("age", F.lit("20"))
    )
    with pytest.raises(
        SchemaMismatchError, match="age is string, not int; city is missing"
    ):
        enforce_schema(users_df, schemas.USERS_TABLE)


def test_read_log_prunes_date_partitions(spark, tmp_path):
    log_df = make_log_df(
        spark, [make_action(time=f"2019-08-0{day} 1:00:00") for day in (1, 2, 3)]
    )
    log_df.write.partitionBy("date").parquet(
        str(tmp_path / f"{schemas.LOG_TABLE}.parquet")
    )
    filtered_df = read_log(
        spark, str(tmp_path), DateRange(date(2019, 8, 1), date(2019, 8, 3))
    )
    assert collect_sorted(filtered_df, "date") == [("2019-08-02",)]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_store_typed_actions_overwrites_only_date_partitioned_tables(spark, tmp_path):
    output_path = str(tmp_path / "typed")
    for day in (1, 2):
        log_rows = [make_action(time=f"2019-08-0{day} 1:00:00")]
        source = write_shop(tmp_path / f"shop-{day}", user_visit_action=log_rows)
        stored_df = ingest.store_typed_actions(spark, source, output_path)
        assert collect_sorted(stored_df, "date") == [(date(2019, 8, day),)]
    with pytest.raises(ValueError, match="no table partitioned by date"):
        ingest.store_typed_actions(spark, source, str(tmp_path / "shop-1"))


def test_load_warehouse_overwrites_tables_and_preserves_source_values(
    spark, tiny_shop, tmp_path
):
    source = write_edge_case_shop(tmp_path, seed=5)
    for input_path in (tiny_shop, source):
        ingest.load_warehouse(spark, input_path, "loaded")
    for table in ingest.WAREHOUSE_TABLES:
        stored_df = read_table(spark, "catalog:loaded", table)
        source_df = read_table(spark, source, table)
        assert collect_sorted(stored_df) == collect_sorted(source_df)


def test_unregistered_tables_are_discovered_and_replaced(spark, tmp_path, caplog):
    for num_rows in (3, 2):
        source = write_shop(
            tmp_path / str(num_rows), user_visit_action=[make_action()] * num_rows
        )
        ingest.load_warehouse(spark, source, "forgotten")
        # Simulate a new process, which starts with an empty catalog over the same directories.
        for table in ingest.WAREHOUSE_TABLES:
            spark.sql(f"DROP TABLE forgotten.{table}")
    assert "catalog ends with this process" in caplog.text
    assert collect_sorted(ingest.warehouse_coverage(spark, "forgotten")) == [
        ("2019-08-10", 2, 1, 0, 0)
    ]
    with pytest.raises(TableNotFoundError, match="never_loaded.user_visit_action"):
        ingest.warehouse_coverage(spark, "never_loaded")


def test_replace_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "table=numbers").mkdir()
    (tmp_path / "table=numbers" / "notes.txt").touch()
    create_database(spark, "occupied", str(tmp_path))
    with pytest.raises(ValueError, match="notes.txt"):
        replace_table(spark.range(1), "occupied", "numbers")


def test_union_of_clean_and_quarantined_rows_equals_input(spark, tmp_path):
    source = write_edge_case_shop(tmp_path / "shop", seed=5)
    clean_path = str(tmp_path / "clean")
    quarantined_df = ingest.quarantine(
        spark, source, clean_path, str(tmp_path / "faulty")
    ).drop("faults")
    assert collect_sorted(
        spark.read.parquet(clean_path).union(quarantined_df)
    ) == collect_sorted(read_log(spark, source))
