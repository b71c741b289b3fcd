"""Builders for small shop test datasets. All names, keywords and invalid values are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.operators.actions import normalize_actions

NOON = datetime(2019, 8, 10, 12)
FILES_PER_TABLE = 3


def time_after_noon(seconds: int) -> datetime:
    """Return ``NOON`` plus the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def make_action(
    session_id: str | None = "s", time: int | str | None = 0, **values
) -> dict:
    """Build a raw log row. ``time`` is a timestamp string or an offset in seconds from ``NOON``."""
    action_time = str(time_after_noon(time)) if isinstance(time, int) else time
    defaults = {
        "user_id": 1,
        "page_id": 1,
        "click_category_id": -1,
        "click_product_id": -1,
    }
    event_fields = {
        "date": action_time and action_time[:10],
        "session_id": session_id,
        "action_time": action_time,
    }
    return {**defaults, "city_id": 1, **event_fields, **values}


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.SCHEMAS[table]))


def make_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the given shop table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def make_log_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_table_df(spark, schemas.LOG_TABLE, rows)


def make_actions_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return normalize_actions(make_log_df(spark, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_shop(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all shop tables as Parquet and return the source path. Omitted tables are empty.

    Rows are distributed round-robin across files so that sessions span multiple tasks.
    """
    for name in schemas.SCHEMAS:
        rows = list(tables.get(name, []))
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                _to_arrow_table(name, rows[part::FILES_PER_TABLE]),
                table_dir / f"{part}.parquet",
            )
    return str(output_dir)


def generate_edge_case_log(seed: int, sessions: int = 150) -> list[dict]:
    """Generate a shuffled log with many ties, boundary gaps, duplicates, late rows and invalid values."""
    rng = random.Random(seed)
    choice = rng.choice
    start_times = [
        "2019-08-01 23:59",
        "2019-09-02 00:00",
        "2019-09-15 23:30",
        "2019-09-22 23:59",
    ]
    start_times += ["2019-09-09 00:00", "2019-09-29 23:59", "2019-10-06 01:59"]
    gaps = [0, 0, 0, 1, 1, 1, 3, 4, 59, 60, 300, 301, 1800, 1801, 3600]
    long_gaps = [86400, 86401, 604800, 604801]
    keywords = [
        "ledreve",
        "Ledreve ",
        "棠屿棠绮",
        "a,b|c=d",
        " \t",
        "",
        "É\ne",
        "😀",
        "ｚ",
        "zilelzi",
    ]
    id_lists = [
        "22",
        "22,44",
        " 44 ,22,44,",
        "1;2",
        "null,62",
        "-1",
        "",
        "9" * 19,
        "007,67",
        "98",
    ]
    categories = [22, 44, 62, 67, 7, 0]
    products = [22, 44, 62, 67, 7, 0, 5, 6, 3_000_000_001]
    invalid_overrides = [
        {"action_time": None},
        {"action_time": "2019-09-31 10:00:00"},
        {"action_time": "2019-09-02 24:00:00"},
        {"action_time": "2019-09-02 10:00:00\n"},
        {"session_id": None},
        {"session_id": ""},
        {"date": None},
        {"date": ""},
        {"date": "2019-08-32"},
        {"date": "2019-9-2"},
    ]

    def maybe_choose(probability: float, values: Sequence, default=None):
        return choice(values) if rng.random() < probability else default

    rows = []
    for session_index in range(sessions):
        time = datetime.fromisoformat(choice(start_times)) + timedelta(
            seconds=choice([0, 0, 58, 59])
        )
        user_id = choice([-1, *range(1, 13), 5_000_000_001])
        page_id = choice([1, 1, 1, 3])
        for _ in range(choice([1, 2, 3, 4, 7, 10, 31]) if session_index else 400):
            row = make_action(
                f"session-{session_index}",
                f"{time:%Y-%m-%d} {time.hour:{choice(['', '02'])}}:{time:%M:%S}",
                date=str(time.date() + timedelta(maybe_choose(0.1, [-1, 1, 5], 0))),
                user_id=maybe_choose(0.02, [-1, 2, 12], user_id),
                page_id=page_id,
                search_keyword=maybe_choose(0.3, keywords),
                click_category_id=maybe_choose(0.5, categories, -1),
                click_product_id=maybe_choose(0.5, products, -1),
                city_id=choice([-1, 1, 2, 3, 4, 99]),
                **{
                    name: maybe_choose(0.08, id_lists)
                    for name in schemas.ID_LIST_COLUMNS
                },
            )
            rows += [row | maybe_choose(0.08, invalid_overrides, {})] * maybe_choose(
                0.1, [2, 3], 1
            )
            time += timedelta(seconds=maybe_choose(0.02, long_gaps, choice(gaps)))
            page_id = maybe_choose(0.3, [0, 1, 2, 3, page_id, 2**40], page_id % 7 + 1)
    rows += [
        make_action("robot", 3570 + step // 2, click_product_id=22)
        for step in range(130)
    ]
    rows += [row | {"date": "2019-10-05"} for row in rng.sample(rows, 20)]
    rng.shuffle(rows)
    return rows


def write_edge_case_shop(output_dir: Path, seed: int) -> str:
    """Write a shop dataset with a log from :func:`generate_edge_case_log`.

    The other tables also contain missing and edge-case values.
    """
    ages = [20, 50, 19, 51, None, -1, 35, 0, 30, 44]
    users = [
        {
            "user_id": user_id,
            "age": age,
            "professional": ["clerk", "clerk", "Clerk ", None][user_id % 4],
            "city": ["", "Velmorra", "Velmorra", "Port Zelumi", None][user_id % 5],
            "sex": ["male", "female", "female", "Female", None, "female"][user_id % 6],
        }
        for user_id, age in zip([*range(1, 10), 5_000_000_001], ages)
    ]
    extend_infos = [
        '{"product_status": 1}',
        '{"product_status": "0"}',
        '{"product_status": 1',
        None,
    ]
    extend_infos += ['{"a": {"product_status": 1}}', '{"product_status": 1} x', "[1]"]
    products = [
        {
            "product_id": product_id,
            "product_name": f" item {product_id}",
            "extend_info": extend_info,
        }
        for product_id, extend_info in zip(
            [22, 44, 62, 7, 0, 3_000_000_001, 12345], extend_infos
        )
    ]
    cities = [
        dict(zip(["city_id", "city_name", "area"], city))
        for city in [
            (1, "Ost", "east"),
            (2, "Ost", "east"),
            (3, None, "west"),
            (4, "Nul", None),
        ]
    ]
    wide_date_range = 'startDate: "2019-07-01", endDate: "2019-12-01"'
    task_params = [
        f'{{{wide_date_range}, targetPageFlow: "1,1,2,1,2,99"}}',
        f'{{{wide_date_range}, keywords: "ledreve,,😀", categoryIds: "22,0", startAge: 0, endAge: "50"}}',
        f'{{{wide_date_range}, sex: "female", cities: "Velmorra", professionals: "clerk", endAge: 3}}',
        '{startDate: "2019-09-15", endDate: "2019-09-17", targetPageFlow: "2,3"}',
        '{startDate: "2019-08-31", endDate: "2019-09-01"}',
        '{startDate: "2019-10-01", endDate: "2019-08-01", targetPageFlow: "1,2"}',
        '{startDate: "2019-02-29", endDate: "2019-08-01"}',
        None,
    ]
    return write_shop(
        output_dir,
        user_visit_action=generate_edge_case_log(seed),
        user_info=users,
        product_info=products,
        city_info=cities,
        analysis_task=[
            {"task_id": task_id, "task_param": param}
            for task_id, param in enumerate(task_params)
        ],
    )
