"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.shops import make_df, collect_sorted

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "one",
    "trailing spaces  ",
    "x\n\n\ny \n z\r\n    　w\u0085 \x1c\x00 it's we'll I'M",
    "Grüße 漢字かな 😀👍🏽 é İıſK ١٢٣ 1234567 <|endoftext|>",
    "a" * 30_000,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text with enough stop words to resemble English."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and"])
        return "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))

    return " ".join(generate_word() for _ in range(num_words))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with a sequential ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).coalesce(2)


def with_clashing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns whose names collide with output and intermediate columns."""
    return df.withColumns(
        {name: F.lit("clash") for name in [*names, "_fields", "key", "a.b"]}
    )


def assert_matches_sql(df: DataFrame, sql: str, table: str, path: str) -> None:
    """Assert that column names and rows match a DuckDB query over one Parquet table."""
    connection = duckdb.connect()
    connection.read_parquet(path).create_view(table)
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert collect_sorted(df) == sorted(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
