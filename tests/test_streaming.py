"""Tests for streaming jobs with out-of-order rows and crashes between commits."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from shoptrail import filesystem
from shoptrail.functions.times import DAY, HOUR
from shoptrail.plans import sql, standard
from shoptrail.sources.tables import read_cities, read_users
from shoptrail.streaming import conversion, ingest, orders, sessions, traffic
from shoptrail.streaming.base import STREAM_SETTINGS, StreamJob, read_log_stream
from tests.plans import get_executed_stages
from tests.shops import (
    make_action,
    time_after_noon,
    make_log_df,
    generate_edge_case_log,
    collect_sorted,
    write_edge_case_shop,
)

SEED = 6

# Maps the name of each reference SQL statement to the job that must match it and the job's inputs.
JOBS = {
    "stream_dedupe_actions": (ingest.DedupeActions, ()),
    "stream_session_rollup": (sessions.SessionRollup, ()),
    "stream_session_stats": (sessions.SessionStats, ("users", "task")),
    "stream_inactivity_visits": (sessions.InactivityVisits, ()),
    "stream_top_categories": (traffic.TopCategories, ()),
    "stream_trending_categories": (traffic.TrendingCategories, ()),
    "stream_area_traffic": (traffic.AreaTraffic, ("cities",)),
    "stream_click_blocklist": (traffic.ClickBlocklist, ()),
    "stream_page_conversion": (conversion.PageConversion, ("flow",)),
    "stream_unpaid_orders": (orders.UnpaidOrders, ()),
}


def deliver_with_restarts(job: StreamJob, rows: list[dict]) -> int:
    """Append input rows, restart the job until it catches up, and return the number of crashes."""
    input_dir = f"{job.folder}/inbox"
    make_log_df(job.spark, rows).coalesce(1).write.mode("append").parquet(input_dir)
    for num_crashes in range(10):
        try:
            job.run(read_log_stream(job.spark, input_dir))
            return num_crashes
        except StreamingQueryException as error:
            if "InterruptedError" not in str(error):
                raise
    raise AssertionError("The job never caught up.")


def run_single_batch(job: StreamJob, rows: list[dict]) -> StreamingQuery:
    """Append input rows, run a single-query job, and return the query once it terminates."""
    input_dir = f"{job.folder}/inbox"
    make_log_df(job.spark, rows).coalesce(1).write.mode("append").parquet(input_dir)
    (query,) = job.start(read_log_stream(job.spark, input_dir))
    query.awaitTermination()
    return query


@pytest.fixture(scope="module")
def crash_runs(spark, tmp_path_factory):
    """Run each job on three randomly ordered batches, crashing repeatedly during the second.

    Return the source path and a future holding each job's result.
    """
    source = write_edge_case_shop(tmp_path_factory.mktemp("shop"), SEED)
    log_rows = generate_edge_case_log(SEED)
    base_dir = tmp_path_factory.mktemp("crashing")
    original_touch = filesystem.touch
    inputs = {
        "users": read_users(spark, source),
        "cities": read_cities(spark, source),
        "task": standard.TASK,
        "flow": standard.PAGE_FLOW,
    }

    def crash_after_second_table_commit(spark_session, marker_path: str):
        original_touch(spark_session, marker_path)
        if (
            len(filesystem.list_names(spark_session, str(Path(marker_path).parent)))
            == 2
        ):
            raise InterruptedError

    def run_job(name: str):
        job_class, input_names = JOBS[name]
        job = job_class(
            spark, str(base_dir / name), **{key: inputs[key] for key in input_names}
        )
        assert sum(deliver_with_restarts(job, log_rows[i::3]) for i in range(3)) > 0
        return job.result()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(filesystem, "touch", crash_after_second_table_commit)
        return source, {name: pool.submit(run_job, name) for name in JOBS}


def test_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    job = ingest.IngestActions(spark, str(tmp_path))
    deliver_with_restarts(
        job,
        [
            make_action("a"),
            make_action("a"),
            make_action(None),
            make_action("a", "no time"),
        ],
    )
    # Simulate a crash after the output is written but before the checkpoint commit.
    for commit_file in tmp_path.glob("_checkpoints/*/commits/*0*"):
        commit_file.unlink()
    deliver_with_restarts(job, [make_action("b", date="")])
    assert collect_sorted(job.result(), "session_id", "date") == [
        ("a", time_after_noon(0).date())
    ] * 2 + [("b", None)]
    assert collect_sorted(job.quarantined(), "session_id") == [(None,), ("a",)]


def test_running_job_publishes_after_every_batch(spark, tmp_path):
    job = traffic.TopCategories(spark, str(tmp_path), k=1)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (query,) = job.start(
        read_log_stream(spark, str(input_dir)), every="100 milliseconds"
    )
    try:
        for category_id, num_clicks in [(5, 1), (6, 2)]:
            batch_df = make_log_df(
                spark, [make_action(click_category_id=category_id)] * num_clicks
            )
            batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
            # Wait twice: the first call can return on a file listing that began before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(job.result(), "category_id", "click_count") == [
                (category_id, num_clicks)
            ]
    finally:
        query.stop()


def test_uses_rocksdb_state_store_with_default_session_config(spark, tmp_path):
    deliver_with_restarts(
        ingest.DedupeActions(spark, str(tmp_path)), [make_action("a"), make_action("b")]
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "_checkpoints/main/offsets/0").read_text()
    )
    assert list(tmp_path.glob("_checkpoints/main/state/**/*.changelog"))
    assert [spark.conf.get(key, None) for key in STREAM_SETTINGS] == [None, None]


def test_late_row_merges_two_visits(spark, tmp_path):
    job = sessions.InactivityVisits(spark, str(tmp_path))
    deliver_with_restarts(
        job, [make_action(time=0), make_action(time=3600, pay_product_ids="1")]
    )
    assert job.result().count() == 2
    deliver_with_restarts(job, [make_action(time=1800)])
    assert collect_sorted(job.result()) == [
        (1, time_after_noon(0), time_after_noon(3600), 3, True)
    ]


def test_alert_is_raised_at_deadline_and_cleared_by_late_arriving_payment(
    spark, tmp_path
):
    job = orders.UnpaidOrders(spark, str(tmp_path))
    deliver_with_restarts(
        job,
        [
            make_action(time=0, order_product_ids="5,6"),
            make_action(time=1799, user_id=2),
        ],
    )
    assert job.result().count() == 0
    deliver_with_restarts(job, [make_action(time=1800, user_id=2)])
    assert collect_sorted(job.result(), "product_id") == [(5,), (6,)]
    deliver_with_restarts(
        job,
        [
            make_action(time=1800, pay_product_ids="5"),
            make_action(time=1801, pay_product_ids="6"),
        ],
    )
    assert collect_sorted(job.result()) == [
        (1, time_after_noon(0), 6, time_after_noon(1800))
    ]


def test_blocklist_updates_each_state_row_once_per_batch(spark, tmp_path):
    job = traffic.ClickBlocklist(spark, str(tmp_path), min_clicks=2)
    clicks = [make_action(user_id=user_id, click_product_id=5) for user_id in (1, 1, 2)]
    for expected in ([(1, 2)], [(1, 4), (2, 2)]):
        (state_operator,) = run_single_batch(job, clicks).lastProgress.stateOperators
        assert state_operator.numRowsUpdated == 2
        assert collect_sorted(job.result(), "user_id", "max_clicks") == expected


def test_blocklist_counts_duplicate_and_late_clicks_but_ignores_incomplete_rows(
    spark, tmp_path
):
    job = traffic.ClickBlocklist(spark, str(tmp_path), min_clicks=2)
    missing_values = [
        {"user_id": None},
        {"user_id": -1},
        {"click_product_id": None},
        {"action_time": None},
    ]
    deliver_with_restarts(
        job,
        [make_action(click_product_id=5) | override for override in missing_values] * 2,
    )
    assert collect_sorted(job.result()) == []
    deliver_with_restarts(
        job,
        [make_action(None, DAY, click_product_id=5)] * 3
        + [make_action(click_product_id=5)],
    )
    deliver_with_restarts(job, [])
    assert collect_sorted(job.result()) == [(1, time_after_noon(DAY).date(), 1, 3)]
    deliver_with_restarts(job, [make_action("", click_product_id=5)])
    assert collect_sorted(job.result()) == [(1, time_after_noon(0).date(), 2, 3)]


def test_conversion_does_not_rescan_history_unaffected_by_late_rows(spark, tmp_path):
    job = conversion.PageConversion(spark, str(tmp_path), [1, 2])
    history = [
        make_action("old", time, page_id=page)
        for time in range(HOUR)
        for page in (1, 2, 3)
    ]
    deliver_with_restarts(job, history)
    deliver_with_restarts(job, [make_action("open", DAY)])
    query = run_single_batch(
        job,
        [
            make_action("open", DAY + 1, page_id=2),
            make_action("slow clock", -400 * DAY),
        ],
    )
    rows_read = sum(stage.inputRecords() for stage in get_executed_stages(spark, query))
    assert 0 < rows_read < len(history) / 10
    assert collect_sorted(job.result(), "hop_count", "base_count") == [
        (HOUR + 1, HOUR + 2)
    ]


def test_conversion_handles_late_duplicate_and_incomplete_rows(spark, tmp_path):
    job = conversion.PageConversion(spark, str(tmp_path), [1, 1, 2])
    incomplete_rows = [
        make_action(None),
        make_action(""),
        make_action(time=None),
        make_action(time="no time"),
    ]
    page_views = [
        make_action(time=time, page_id=page)
        for time, page in [(0, 1), (10, 2), (20, 1), (DAY, 2)]
    ]
    for rows, expected_counts in [
        (incomplete_rows, [(0, 0), (0, 0)]),
        (page_views, [(0, 2), (2, 0)]),
        (
            [
                make_action(time=0),
                make_action(time=5, page_id=None),
                make_action("other"),
            ],
            [(1, 4), (1, 1)],
        ),
        ([], [(1, 4), (1, 1)]),
        ([make_action(time=0), make_action(time=HOUR, page_id=3)], [(2, 5), (0, 2)]),
    ]:
        deliver_with_restarts(job, rows)
        steps = collect_sorted(job.result(), "step", "hop_count", "base_count")
        assert [step[1:] for step in steps] == expected_counts


def test_dedupe_scans_each_batch_once(spark, tmp_path):
    job = ingest.DedupeActions(spark, str(tmp_path))
    stages = get_executed_stages(
        spark,
        run_single_batch(job, [make_action("a"), make_action("a"), make_action("b")]),
    )
    stage_io_counts = sorted(
        (stage.inputRecords(), stage.outputRecords()) for stage in stages
    )
    assert stage_io_counts == [(0, 2), (3, 0)]


def test_dedupe_retains_state_for_incomplete_rows_across_batch_replay(spark, tmp_path):
    job = ingest.DedupeActions(spark, str(tmp_path))
    rows = [
        {},
        make_action(None, None),
        make_action("", None),
        make_action("a", "no time"),
    ]
    deliver_with_restarts(job, rows * 2)
    # Simulate a crash after the output is written but before the checkpoint commit.
    for commit_file in tmp_path.glob("_checkpoints/main/commits/*0*"):
        commit_file.unlink()
    deliver_with_restarts(job, [])
    deliver_with_restarts(
        job, [row | {"date": "2019-12-31"} for row in rows] + [make_action("b", None)]
    )
    assert collect_sorted(job.result(), "user_id", "session_id", "action_time") == [
        (None, None, None),
        (1, None, None),
        (1, "", None),
        (1, "a", "no time"),
        (1, "b", None),
    ]
