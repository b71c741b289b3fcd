"""Tests for incremental tables: replayed batches, interrupted writes and late-arriving rows."""

from pathlib import Path

import pytest

from shoptrail import filesystem
from shoptrail.functions.times import DAY
from shoptrail.jobs.incremental import (
    DailyCategoryTable,
    SessionTable,
    VisitorSketchTable,
    split_by_date,
)
from shoptrail.plans import sql
from shoptrail.runtime import get_scratch_root
from shoptrail.sources import sinks
from shoptrail.sources.batch_tables import AppendTable, DailyTable
from shoptrail.sources.tables import read_log
from tests.comparison import assert_matches_sql
from tests.shops import (
    make_action,
    time_after_noon,
    make_df,
    make_log_df,
    collect_sorted,
    write_edge_case_shop,
)


def stop_before_commit(monkeypatch, write_fn) -> None:
    """Run ``write_fn`` and interrupt it just before it commits."""

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", interrupt)
        write_fn()


def test_append_is_idempotent_and_visible_only_after_commit(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    stop_before_commit(monkeypatch, lambda: table.append("2019/08_01", spark.range(5)))
    assert table.read().count() == 0
    for batch_id, value in [("2019/08_01", 1), (7, 2), ("2019/08_01", 3)]:
        table.append(batch_id, spark.range(value, value + 1), reach=-value)
    assert collect_sorted(table.read()) == [(1,), (2,)]
    assert collect_sorted(table.read_latest()) == [(2,)]
    assert collect_sorted(table.read(before=7)) == [(1,)]
    assert collect_sorted(table.read_reaching(-1)) == [(1,)]


def test_upsert_replaces_moves_and_deletes_rows_by_key_in_plain_parquet(
    spark, tmp_path
):
    schema = "key string, value int, time timestamp_ntz"
    table = DailyTable(spark, str(tmp_path), schema, ["key"], "time")
    batches = [
        ([("a", 1), ("a", 2), ("b", 1), (None, 1)], []),
        ([("a", 3)], ["b"]),
        ([(None, 2)], [None]),
        ([("b", 4)], ["a"]),
    ]
    for batch_id, (rows, deleted_keys) in enumerate(batches):
        updates_df = make_df(
            spark,
            schema,
            [(key, value, time_after_noon(value * DAY)) for key, value in rows],
        )
        table.upsert(
            batch_id, updates_df, make_df(spark, "key string", zip(deleted_keys))
        )
    for rows in (table.read(), spark.read.parquet(table.rows_path)):
        assert collect_sorted(rows, "key", "value") == [(None, 2), ("b", 4)]
    assert table.leftovers() == []


def test_large_session_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = SessionTable(spark, str(tmp_path))
    table.merge(
        0, make_log_df(spark, [make_action(f"s{n}", n % 8 * DAY) for n in range(1600)])
    )
    scratch_before = filesystem.list_names(spark, get_scratch_root(spark))
    files_before = set(tmp_path.rglob("part-*"))
    table.merge(
        1,
        make_log_df(
            spark, [make_action(f"s{n}", 7 * DAY + 60) for n in range(7, 1600, 8)]
        ),
    )
    changed_partitions = {
        file.parent.name for file in files_before ^ set(tmp_path.rglob("part-*"))
    }
    assert changed_partitions == {f"on_day={time_after_noon(7 * DAY).date()}"}
    assert filesystem.list_names(spark, get_scratch_root(spark)) == scratch_before
    assert collect_sorted(table.read().groupBy("visit_length").count()) == [
        (0, 1400),
        (60, 200),
    ]


def test_committed_but_unapplied_batch_is_recovered_before_next_merge(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "replace_partitions", interrupt)
        SessionTable(spark, str(tmp_path)).merge(
            0, make_log_df(spark, [make_action(time=DAY)])
        )
    table = SessionTable(spark, str(tmp_path))
    table.merge(1, make_log_df(spark, [make_action(time=0)]))
    assert collect_sorted(table.read(), "visit_length", "step_length") == [(DAY, 2)]


def test_session_table_handles_replayed_and_interrupted_batches(
    spark, tmp_path, monkeypatch
):
    source = write_edge_case_shop(tmp_path / "shop", seed=3)
    first_df, second_df, third_df = split_by_date(read_log(spark, source), 3)
    table = SessionTable(spark, str(tmp_path / "sessions"))
    table.merge("third", third_df)
    stop_before_commit(monkeypatch, lambda: table.merge("first", first_df))
    for batch_id, log_df in {
        "first": first_df,
        "third": third_df,
        "second": second_df,
    }.items():
        table.merge(batch_id, log_df)
    assert_matches_sql(table.read(), sql.build_statement("session_rollup"), source)


def test_category_merge_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    def make_clicks_df(*days: int):
        return make_log_df(
            spark, [make_action(time=day * DAY, click_category_id=5) for day in days]
        )

    def list_data_files() -> set[Path]:
        return set(Path(table.counts_path).glob("day=*/*.parquet"))

    table = DailyCategoryTable(spark, str(tmp_path))
    table.merge(0, make_clicks_df(0, 1))
    files_after_first = list_data_files()
    stop_before_commit(monkeypatch, lambda: table.merge(1, make_clicks_df(1, 2)))
    table.merge(1, make_clicks_df(1, 2))
    files_after_second = list_data_files()
    table.merge(1, make_clicks_df(1, 2))

    assert list_data_files() == files_after_second
    assert {file.parent.name for file in files_after_first & files_after_second} == {
        f"day={time_after_noon(0).date()}"
    }
    actual = collect_sorted(table.read(), "day", "click_count", "refreshed")
    assert [row[1:] for row in actual] == [(1, False), (2, True), (1, True)]


def test_late_rows_are_merged_into_daily_sketch(spark, tmp_path):
    table = VisitorSketchTable(spark, str(tmp_path))
    table.merge(
        0,
        make_log_df(
            spark, [make_action("a", user_id=1), make_action("b", DAY, user_id=-1)]
        ),
    )
    table.merge(
        1,
        make_log_df(spark, [make_action("a", user_id=1), make_action("c", user_id=2)]),
    )
    assert collect_sorted(table.read(), "grain", "views", "users", "sessions") == [
        ("all", 4, 2, 3),
        ("day", 1, 0, 1),
        ("day", 3, 2, 2),
        ("week", 4, 2, 3),
    ]
