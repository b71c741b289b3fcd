"""Helpers for comparing a DataFrame with the result of a DuckDB SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail import schemas


def connect(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each shop table in ``source_dir``."""
    connection = duckdb.connect()
    for table in schemas.SCHEMAS:
        path = Path(source_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def _sort_key(value):
    if isinstance(value, float):
        return (1, float(f"{value:.6g}"))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_sql(
    df: DataFrame, sql: str, source_dir: str | Path, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = connect(source_dir).sql(sql).to_arrow_table()
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if row != expected_row:
            assert all(
                _is_close(*pair, tolerance) for pair in zip(row, expected_row)
            ), (row, expected_row)
