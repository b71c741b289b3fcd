"""End-to-end tests for the CLI commands on a small shop dataset."""

import subprocess
import sys
from pathlib import Path

import pytest

import shoptrail
from shoptrail.cli import main
from shoptrail.jobs import reports
from shoptrail.jobs.incremental import SessionTable
from shoptrail.operators.sessions import session_rollup
from shoptrail.plans import sql
from shoptrail.sources.report_store import open_store
from tests.shops import make_action, collect_sorted, write_shop

TASK_JSON = (
    '{startDate: "2019-08-01", endDate: "2019-09-30", sex: "", targetPageFlow: "1,2,3"}'
)


def run(command: str, **options) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([command, *flags])


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    log_rows = [
        make_action(f"s{i}", step, user_id=i % 5, page_id=step, click_category_id=step)
        for i in range(50)
        for step in range(1, 2 + i % 4)
    ]
    users = [{"user_id": user_id} for user_id in range(5)]
    return Path(
        write_shop(
            tmp_path_factory.mktemp("shop"), user_visit_action=log_rows, user_info=users
        )
    )


def test_loaded_warehouse_persists_across_processes(spark, shop):
    run("load-warehouse", source=shop, database="kept")
    settings = [f"spark.sql.warehouse.dir={spark.conf.get('spark.sql.warehouse.dir')}"]
    settings += ["spark.master=local[1]", "spark.sql.shuffle.partitions=1"]
    command = [
        "describe-warehouse",
        "--database=kept",
        *(f"--conf={setting}" for setting in settings),
    ]
    output = subprocess.check_output(
        [sys.executable, "-m", "shoptrail", *command],
        cwd=Path(shoptrail.__file__).parents[1],
        text=True,
        timeout=300,
    )
    assert "|2019-08-10|123|50|123|0|" in output.replace(" ", "")


def test_report_commands_read_from_catalog_and_write_to_jdbc(spark, shop, tmp_path):
    (tmp_path / "task.json").write_text(TASK_JSON)
    run("load-warehouse", source=shop, database="shop")
    url = "jdbc:derby:memory:commands;create=true"
    common_options = {"source": "catalog:shop", "store": url, "run_id": "monday"}
    for command in ("session-stats", "session-sample", "page-conversion"):
        run(command, task=f"@{tmp_path / 'task.json'}", **common_options)
    run("top-categories", top=2, **common_options)
    run("top-sessions", top=3, category_run="monday", **common_options)
    run("all-reports", task=TASK_JSON, **common_options)

    store = open_store(spark, url)
    assert (
        store.read_run(reports.SESSION_STATS_TABLE, "monday").first().session_count
        == 50
    )
    assert store.read_table(reports.TOP_SESSIONS_TABLE).count() == 6


def test_stream_processes_files_in_multiple_micro_batches(shop, tmp_path, capsys):
    input_dir = shop / "user_visit_action.parquet"
    options = {
        "inbox": input_dir,
        "output": tmp_path,
        "source": shop,
        "task": TASK_JSON,
        "max_files": 2,
    }
    run("stream", job="session-stats", **options)
    assert " 50|" in capsys.readouterr().out


def test_analyze_writes_to_output_path(spark, shop, tmp_path):
    run("analyze", name="session_rollup", source=shop, output=tmp_path / "sessions")
    assert spark.read.parquet(str(tmp_path / "sessions")).count() == 50


def test_log_is_normalized_validated_and_merged(spark, shop, tmp_path):
    normalized_path, valid_path, table_path = (
        str(tmp_path / name) for name in ("typed", "clean", "sessions")
    )
    run("normalize", source=shop, output=normalized_path)
    run("quarantine", source=shop, output=valid_path, quarantine=tmp_path / "faulty")
    for _ in range(2):
        run("merge", table="sessions", source=shop, batch="monday", output=table_path)

    actions_df = spark.read.parquet(normalized_path)
    assert spark.read.parquet(valid_path).count() == actions_df.count()
    assert collect_sorted(SessionTable(spark, table_path).read()) == collect_sorted(
        session_rollup(actions_df)
    )


def test_publish_release_mart_store_and_erase_commands(spark, shop, tmp_path, capsys):
    for command in ("publish-deliveries", "release-sessions", "build-mart"):
        run(command, source=shop, database="served")
    assert spark.table("served.user_visit_action").count() == 123
    assert spark.table("served.anonymous_sessions").count() == 50
    capsys.readouterr()
    run("mart-session-stats", database="served", task=TASK_JSON)
    assert " 50|" in capsys.readouterr().out

    paths = {"log": tmp_path / "log", "records": tmp_path / "records"}
    run("store-log", source=shop, **paths)
    single_user_source = write_shop(tmp_path / "later", user_info=[{"user_id": 0}])
    run("erase-closed-accounts", source=single_user_source, **paths)
    assert collect_sorted(
        spark.read.parquet(str(paths["log"])).select("user_id").distinct()
    ) == [(0,)]


def test_invalid_parameters_exit_with_error_message(shop, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("session-stats", source=shop, store=tmp_path, task="{}")
    assert "isn't a real yyyy-MM-dd day" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []
