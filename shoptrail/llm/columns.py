"""Column helpers that make Spark evaluate an expensive expression once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if lambdas in ``body`` use it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing any existing columns with the same names.

    The struct goes through ``explode`` so that predicate pushdown can't duplicate its expression.
    """
    temp_col = "_fields"
    while temp_col in map(str.lower, df.columns):
        temp_col += "_"
    exploded = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    field_names = exploded.schema[temp_col].dataType.names
    return exploded.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
