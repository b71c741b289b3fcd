"""Tests for scratch storage in local and cluster mode, and settings that must not change results."""

from types import SimpleNamespace

import pytest

from shoptrail import filesystem, runtime
from shoptrail.plans import sql
from shoptrail.plans.index import get_analyses
from shoptrail.sources import report_store
from tests.comparison import assert_matches_sql
from tests.shops import write_edge_case_shop


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_cluster_requires_shared_checkpoint_dir():
    conf = {"spark.checkpoint.dir": "hdfs:///checkpoints"}
    assert (
        runtime.get_shared_dir(make_fake_session("yarn", conf)) == "hdfs:///checkpoints"
    )
    assert runtime.get_shared_dir(make_fake_session("local[2]", {})).startswith(
        "file://"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_dir(make_fake_session(master, {}))


def test_temp_dir_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with filesystem.folder_for_block(spark, str(tmp_path), "work") as temp_dir:
        filesystem.touch(spark, f"{temp_dir}/inner/file")
        assert filesystem.list_names(spark, temp_dir) == ["inner"]
    assert filesystem.list_names(spark, str(tmp_path)) == ["kept"]


def test_materialize_step_keeps_result_and_deletes_only_its_intermediate_tables(
    spark, tmp_path
):
    def step(df):
        return runtime.materialize(runtime.materialize(df).filter("id > 0")).filter(
            "id < 3"
        )

    spark.range(5).write.parquet(path := str(tmp_path / "input"))
    input_df = spark.read.parquet(path)
    upstream_df = runtime.supersede(input_df, input_df)
    scratch_before = filesystem.list_names(spark, runtime.get_scratch_root(spark))
    assert runtime.materialize_step(step, upstream_df).count() == 2
    assert (
        len(filesystem.list_names(spark, runtime.get_scratch_root(spark)))
        == len(scratch_before) + 1
    )
    assert input_df.count() == upstream_df.count() == 5


@pytest.mark.parametrize("name", ["report_top_sessions", "stored_top_categories"])
def test_reports_run_on_cluster_without_database(spark, tiny_shop, monkeypatch, name):
    monkeypatch.setattr(report_store, "is_local", lambda _: False)
    result_df = get_analyses()[name](spark, tiny_shop)
    assert result_df.inputFiles()
    assert_matches_sql(result_df, sql.build_statement(name), tiny_shop)


@pytest.mark.parametrize("name", ["linked_accounts", "frequent_category_sets"])
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, tiny_shop, name
):
    result_df = get_analyses()[name](spark, tiny_shop)
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result_df, sql.build_statement(name), tiny_shop)


@pytest.mark.parametrize(
    "name", ["page_hops", "flow_conversion_rates", "top_page_paths", "robot_sessions"]
)
def test_shorter_time_slices_do_not_change_results(spark, tmp_path, name):
    source = write_edge_case_shop(tmp_path, seed=9)
    spark.conf.set("spark.shoptrail.sliceSeconds", "7")
    try:
        assert_matches_sql(
            get_analyses()[name](spark, source), sql.build_statement(name), source
        )
    finally:
        spark.conf.unset("spark.shoptrail.sliceSeconds")
