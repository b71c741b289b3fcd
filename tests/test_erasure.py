"""Tests for closed-account erasure: row deletion, partition rewrites and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shoptrail import filesystem, schemas
from shoptrail.jobs import erasure
from shoptrail.jobs.erasure import StoredLog
from shoptrail.sources import sinks
from tests.shops import make_action, make_log_df, make_table_df, collect_sorted

LISTED, CLOSED, GUEST = 1, 2, -1
RETAINED_ROWS = [
    *[make_action("shared", user_id=LISTED, date="2019-08-01")] * 2,
    make_action("", user_id=GUEST, date="2019-08-01"),
    make_action(None, user_id=GUEST, date=None),
    make_action("other", user_id=GUEST, date=""),
    make_action("other", user_id=LISTED, date="2019-08-04"),
]
ERASED_ROWS = [
    *[make_action("shared", None, user_id=CLOSED, date="2019-08-01")] * 2,
    make_action("", user_id=CLOSED, date=""),
    make_action("shared", user_id=GUEST, date=None),
    make_action("shared", user_id=GUEST, date="2019-08-02"),
    make_action(None, user_id=CLOSED, date="../outside"),
]
EXPECTED_RECEIPT = [
    (None, 1, 0, 1),
    ("", 1, 1, 0),
    ("../outside", 1, 1, 0),
    ("2019-08-01", 2, 2, 0),
    ("2019-08-02", 1, 0, 1),
]


def open_stored_log(spark, base_dir: Path) -> StoredLog:
    return StoredLog(spark, str(base_dir / "log"), str(base_dir / "records"))


def run_erasure(spark, base_dir: Path):
    users_df = make_table_df(spark, schemas.USERS_TABLE, [{"user_id": LISTED}])
    return open_stored_log(spark, base_dir).erase_closed_accounts(users_df)


def assert_erased(spark, base_dir: Path) -> None:
    stored_log = open_stored_log(spark, base_dir)
    assert collect_sorted(stored_log.read()) == collect_sorted(
        make_log_df(spark, RETAINED_ROWS)
    )
    assert collect_sorted(stored_log.receipts().drop("erasure")) == EXPECTED_RECEIPT
    allowed_rows = make_log_df(spark, RETAINED_ROWS).toArrow().to_pylist()
    for file in [
        *base_dir.glob("log/**/*.parquet"),
        *base_dir.glob("records/staging/**/*.parquet"),
    ]:
        assert all(
            row in allowed_rows for row in pq.ParquetFile(file).read().to_pylist()
        )


@pytest.fixture
def folder(spark, tmp_path) -> Path:
    open_stored_log(spark, tmp_path).store(
        make_log_df(spark, RETAINED_ROWS + ERASED_ROWS).coalesce(1)
    )
    return tmp_path


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(spark, folder):
    def list_data_files() -> set[Path]:
        return set(folder.glob("log/*/*.parquet"))

    files_before = list_data_files()
    assert (
        collect_sorted(run_erasure(spark, folder).drop("erasure")) == EXPECTED_RECEIPT
    )
    files_after = list_data_files()
    assert {file.parent.name for file in files_before & files_after} == {
        "date_key=day-2019-08-04"
    }
    assert run_erasure(spark, folder).isEmpty()
    assert list_data_files() == files_after
    assert not list(folder.glob("records/staging/*"))
    assert_erased(spark, folder)


@pytest.mark.parametrize(
    ("module", "step"),
    [
        (filesystem, "write_line"),
        (sinks, "replace_partitions"),
        (sinks, "replace_partition"),
    ],
    ids=[
        "before the commit",
        "after the commit",
        "when guests can't be traced any more",
    ],
)
def test_interrupted_erasure_completes_on_next_run(
    spark, folder, monkeypatch, module, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, raise_interrupted)
        run_erasure(spark, folder)
    run_erasure(spark, folder)
    assert_erased(spark, folder)


def test_rejects_directory_with_unexpected_files(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "notes.txt").touch()
    with pytest.raises(ValueError, match="notes.txt"):
        open_stored_log(spark, tmp_path).store(make_log_df(spark, RETAINED_ROWS))
    with pytest.raises(ValueError, match="notes.txt"):
        run_erasure(spark, tmp_path)


def test_writes_do_not_shuffle_or_sort_full_rows(spark, tmp_path, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        df = writer._df
        if schemas.DATE_KEY in df.columns and not df.isEmpty():
            max_writers = df.sparkSession.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
            plans.append(
                (int(max_writers), df._jdf.queryExecution().executedPlan().toString())
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    original_conf = session.conf.getAll
    open_stored_log(session, tmp_path).store(
        make_log_df(session, RETAINED_ROWS + ERASED_ROWS)
    )
    run_erasure(session, tmp_path)
    assert [(writer_limit, "- Exchange" in plan) for writer_limit, plan in plans] == [
        (32, False)
    ] * 3
    assert session.conf.getAll == original_conf
    assert_erased(session, tmp_path)


def test_erasure_succeeds_above_broadcast_and_open_file_limits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(erasure, "MAX_BROADCAST_TRACES", 1)
    monkeypatch.setattr(sinks, "MAX_OPEN_FILES", 2)
    open_stored_log(spark, tmp_path).store(
        make_log_df(spark, RETAINED_ROWS + ERASED_ROWS).coalesce(1)
    )
    run_erasure(spark, tmp_path)
    assert_erased(spark, tmp_path)


def test_erasure_keys_exclude_sessions_without_guest_rows(spark):
    log = (
        RETAINED_ROWS
        + ERASED_ROWS
        + [make_action(f"s{i}", user_id=CLOSED) for i in range(50)]
    )
    users_df = make_table_df(spark, schemas.USERS_TABLE, [{"user_id": LISTED}])
    assert collect_sorted(
        erasure._find_erasure_keys(make_log_df(spark, log), users_df)
    ) == [(GUEST, "shared"), (CLOSED, "")]
