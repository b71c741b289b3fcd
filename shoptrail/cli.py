"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import (
    deliveries,
    incremental,
    ingest,
    reports,
    session_mart,
    task_reports,
)
from shoptrail.jobs.erasure import StoredLog
from shoptrail.operators import anonymity, categories, distribution, sampling
from shoptrail.operators.requests import parse_task
from shoptrail.params import Task
from shoptrail.plans.index import get_analyses
from shoptrail.runtime import build_session
from shoptrail.sources.report_store import ReportStore, open_store
from shoptrail.sources.tables import read_actions, read_cities, read_log, read_users
from shoptrail.streaming import conversion, orders, sessions, traffic
from shoptrail.streaming import ingest as stream_ingest
from shoptrail.streaming.base import read_log_stream

PASSWORD_VARIABLE = "SHOPTRAIL_DB_PASSWORD"

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

_INCREMENTAL_TABLES = {
    "sessions": incremental.SessionTable,
    "daily-categories": incremental.DailyCategoryTable,
    "visitor-sketches": incremental.VisitorSketchTable,
}

# Maps each streaming job to its class and the inputs it requires besides the output directory.
_STREAMS = {
    "ingest-actions": (stream_ingest.IngestActions, ()),
    "dedupe-actions": (stream_ingest.DedupeActions, ()),
    "session-rollup": (sessions.SessionRollup, ()),
    "session-stats": (sessions.SessionStats, ("users", "task")),
    "inactivity-visits": (sessions.InactivityVisits, ()),
    "top-categories": (traffic.TopCategories, ()),
    "trending-categories": (traffic.TrendingCategories, ()),
    "area-traffic": (traffic.AreaTraffic, ("cities",)),
    "click-blocklist": (traffic.ClickBlocklist, ()),
    "page-conversion": (conversion.PageConversion, ("flow",)),
    "unpaid-orders": (orders.UnpaidOrders, ()),
}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _int_option(default: int, help_text: str) -> dict:
    return {"type": int, "default": default, "help": f"{help_text} (default {default})"}


def _key_value_option(help_text: str) -> dict:
    return {
        "type": _setting,
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


_OPTIONS = {
    "source": {"help": "folder of the shop's Parquet tables, or catalog:DATABASE"},
    "task": {"help": "the task parameters as JSON, or @FILE to read them from a file"},
    "store": {
        "help": "JDBC URL of the report database, or a folder to keep the reports in"
    },
    "store-option": _key_value_option(
        f"a JDBC option; the password is read from ${PASSWORD_VARIABLE}"
    ),
    "run-id": {
        "help": "id to stamp on the run's rows; a stored run isn't stored again"
    },
    "category-run": {
        "help": "id of the stored top-category run (default: the smallest)"
    },
    "size": _int_option(sampling.DEFAULT_SIZE, "sample budget"),
    "seed": _int_option(sampling.DEFAULT_SEED, "random seed"),
    "top": _int_option(categories.DEFAULT_TOP, "how many to keep"),
    "database": {"help": "catalog database of the warehouse"},
    "output": {"help": "where to write the result"},
    "quarantine": {"help": "where to write the faulty rows"},
    "max-faulty": _int_option(
        deliveries.MAX_FAULTY_PERCENT, "percent of rows that may be faulty"
    ),
    "log": {"help": "folder of the raw log, stored by date"},
    "records": {
        "help": "folder for the receipts and the progress of that log's erasures"
    },
    "buckets": {
        "type": int,
        "help": "number of buckets (default: the shuffle partitions)",
    },
    "min-users": _int_option(
        anonymity.MIN_USERS, "fewest users who must share a released profile"
    ),
    "table": {"choices": _INCREMENTAL_TABLES, "help": "which table to keep current"},
    "batch": {"help": "id of this batch of the log; a batch is merged only once"},
    "job": {"choices": _STREAMS, "help": "which streaming job to run"},
    "inbox": {"help": "folder in which Parquet files of the log arrive"},
    "every": {"help": "keep running, with a batch this often, like '1 minute'"},
    "max-files": {"type": int, "help": "most files to take into one batch"},
    "name": {
        "choices": get_analyses(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "conf": _key_value_option("a Spark setting"),
}

_COMMANDS: dict[str, tuple[Handler, Sequence[str], Sequence[str]]] = {}


def _command(
    required: Sequence[str], optional: Sequence[str] = ()
) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, with the given ``_OPTIONS``."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, required, optional)
        return handler

    return register


def _report_command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Handler], Handler]:
    return _command(
        ["source", "store", *required], ["store-option", "run-id", *optional]
    )


def _require_option(args: Arguments, option: str) -> str:
    if getattr(args, option) is None:
        raise ValueError(f"This job needs --{option}.")
    return getattr(args, option)


def _task(spark: SparkSession, args: Arguments) -> Task:
    text = _require_option(args, "task")
    return parse_task(
        spark, Path(text[1:]).read_text("utf-8") if text.startswith("@") else text
    )


def _open_report_store(spark: SparkSession, args: Arguments) -> ReportStore:
    options = dict(args.store_option or [])
    if PASSWORD_VARIABLE in os.environ:
        options["password"] = os.environ[PASSWORD_VARIABLE]
    return open_store(spark, args.store, options)


@_report_command("task")
def session_stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report how long and how deep an audience's sessions run."""
    task = _task(spark, args)
    store = _open_report_store(spark, args)
    return reports.session_stats(spark, args.source, store, task, args.run_id)


@_report_command("task", optional=["size", "seed"])
def session_sample(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report a sample of an audience's sessions, stratified by day and hour."""
    task = _task(spark, args)
    store = _open_report_store(spark, args)
    return reports.session_sample(
        spark, args.source, store, task, args.run_id, args.size, args.seed
    )


@_report_command(optional=["top"])
def top_categories(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the most popular categories."""
    return reports.top_categories(
        spark, args.source, _open_report_store(spark, args), args.run_id, args.top
    )


@_report_command(optional=["category-run", "top"])
def top_sessions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the most active sessions of each category of a stored top-category run."""
    store = _open_report_store(spark, args)
    return reports.top_sessions(
        spark, args.source, store, args.category_run, args.run_id, args.top
    )


@_report_command("task")
def page_conversion(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report single-hop conversion along a page flow."""
    task = _task(spark, args)
    store = _open_report_store(spark, args)
    return reports.page_conversion(spark, args.source, store, task, args.run_id)


@_report_command("task", "run-id", optional=["size", "seed"])
def all_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the five reports under one run id; run it again to resume after a stop."""
    task = _task(spark, args)
    store = _open_report_store(spark, args)
    return reports.all_reports(
        spark, args.source, store, task, args.run_id, args.size, args.seed
    )


@_command(["source", "store"], ["store-option", "top"])
def weekly_top_categories(spark: SparkSession, args: Arguments) -> None:
    """Store each week's top categories as a run of its own."""
    reports.weekly_top_categories(
        spark, args.source, _open_report_store(spark, args), args.top
    )


@_report_command()
def task_session_stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report session length and depth for every valid request in the task table."""
    return task_reports.session_stats(
        spark, args.source, _open_report_store(spark, args), args.run_id
    )


@_report_command(optional=["size", "seed"])
def task_session_samples(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report a stratified sample for every valid request in the task table."""
    return task_reports.session_samples(
        spark,
        args.source,
        _open_report_store(spark, args),
        args.run_id,
        args.size,
        args.seed,
    )


@_report_command()
def task_page_conversion(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report page-flow conversion for every valid request in the task table."""
    return task_reports.page_conversion(
        spark, args.source, _open_report_store(spark, args), args.run_id
    )


@_command(["source", "database"])
def load_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the log, users and products into catalog tables, replacing what is there."""
    return ingest.load_warehouse(spark, args.source, args.database)


@_command(["source", "database"], ["max-faulty"])
def publish_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Audit each date of the log, and publish those that pass in place of earlier deliveries."""
    deliveries.publish_deliveries(
        read_log(spark, args.source), args.database, args.max_faulty
    )
    return deliveries.delivery_report(spark, args.database).orderBy("published", "date")


@_command(["source", "log", "records"])
def store_log(spark: SparkSession, args: Arguments) -> None:
    """Store the raw log by date, so that accounts can be erased from it."""
    StoredLog(spark, args.log, args.records).store(read_log(spark, args.source))


@_command(["source", "log", "records"])
def erase_closed_accounts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase from a stored log all accounts that the user table lacks; run it again after a stop."""
    stored_log = StoredLog(spark, args.log, args.records)
    return stored_log.erase_closed_accounts(read_users(spark, args.source)).orderBy(
        "date"
    )


@_command(["source", "database"], ["min-users"])
def release_sessions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the sessions without ids, hiding as much of each profile as anonymity takes."""
    anonymized = ingest.publish_anonymous_sessions(
        spark, args.source, args.database, args.min_users
    )
    return anonymized.groupBy("hidden").count().orderBy("hidden")


@_command(["source", "database"], ["buckets"])
def build_mart(spark: SparkSession, args: Arguments) -> None:
    """Store sessions and users in matching buckets, in a database that has no mart yet."""
    actions = read_actions(spark, args.source)
    users = read_users(spark, args.source)
    session_mart.build_mart(actions, users, args.database, args.buckets)


@_command(["database", "task"])
def mart_session_stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show from a mart the length and depth of the sessions that an audience starts in a range."""
    task = _task(spark, args)
    audience_sessions = session_mart.read_mart_sessions(
        spark, args.database, task.audience, task.dates
    )
    return distribution.bucket_ratios(distribution.bucket_counts(audience_sessions))


@_command(["database"])
def describe_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show, date by date, what a warehouse holds that any earlier program loaded."""
    return ingest.warehouse_coverage(spark, args.database).orderBy("date")


@_command(["source", "output"])
def normalize(spark: SparkSession, args: Arguments) -> None:
    """Write the typed log, partitioned by date, replacing any earlier one."""
    ingest.store_typed_actions(spark, args.source, args.output)


@_command(["source", "output", "quarantine"])
def quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split the log into clean and faulty rows, and count the faults."""
    invalid_rows = ingest.quarantine(spark, args.source, args.output, args.quarantine)
    return invalid_rows.groupBy("faults").count()


@_command(["table", "source", "batch", "output"])
def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of new log rows into a stored table."""
    table = _INCREMENTAL_TABLES[args.table](spark, args.output)
    table.merge(args.batch, read_log(spark, args.source))


@_command(["job", "inbox", "output"], ["every", "max-files", "source", "task"])
def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Start or resume a streaming job. Without --every, it stops once it has caught up."""
    loaders = {
        "users": lambda: read_users(spark, _require_option(args, "source")),
        "cities": lambda: read_cities(spark, _require_option(args, "source")),
        "task": lambda: _task(spark, args),
        "flow": lambda: _task(spark, args).page_flow,
    }
    job_class, required_inputs = _STREAMS[args.job]
    job = job_class(
        spark, args.output, **{name: loaders[name]() for name in required_inputs}
    )
    job.run(read_log_stream(spark, args.inbox, args.max_files), args.every)
    return job.result()


@_command(["name", "source"], ["output"])
def analyze(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a ready-made analysis, and show its result or write it as a new Parquet table."""
    result = get_analyses()[args.name](spark, args.source)
    return result if args.output is None else result.write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "shoptrail", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for option in dict.fromkeys([*required, *optional, "conf"]):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.conf or []))
    try:
        result = args.handler(spark, args)
    except ValueError as error:
        parser.exit(2, f"shoptrail: {error}\n")
    if result is not None:
        result.show(25, truncate=100)
