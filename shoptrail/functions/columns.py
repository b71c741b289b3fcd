"""Helpers for composing column expressions."""

import functools
import json
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_VALUE_COUNTS_CAPACITY = 1_000_000


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_literal(value: list, data_type: str) -> Column:
    """Build an array literal from a list of any size or depth, sent to Spark as one JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return functools.reduce(operator.add, columns)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(as_column(condition), as_column(value))))


def sum_each(*names: str) -> list[Column]:
    """Return a sum aggregate for each named column, aliased to the original name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]


def collect_sorted_set(value: ColumnOrName) -> Column:
    """Aggregate the distinct non-null values into an array in ascending order."""
    return F.sort_array(F.collect_set(value))


def value_counts(value: ColumnOrName) -> Column:
    """Compute the exact ``count`` of each distinct ``item`` per group, with map-side aggregation.

    Spark's frequent-items sketch is a hash table that grows on demand and is exact until it is
    full. A group with a million distinct values raises an error before counts become approximate.
    """
    capacity = F.lit(_VALUE_COUNTS_CAPACITY)
    entries = F.call_function("approx_top_k", as_column(value), capacity, capacity)
    overflow = F.raise_error(
        f"A group has over {_VALUE_COUNTS_CAPACITY:,} distinct values to tally."
    )
    return F.when(F.size(entries) < capacity, entries).otherwise(overflow)


def hash_bucket(num_buckets: int | Column, *values: ColumnOrName) -> Column:
    """Hash ``values`` to a deterministic, pseudo-random bucket from 0 to ``num_buckets - 1``.

    Unlike ``rand()``, the result is stable across task retries and repartitioning.
    """
    return F.pmod(F.xxhash64(*values), F.lit(num_buckets))


def hash_fraction(*values: ColumnOrName) -> Column:
    """Hash ``values`` like :func:`hash_bucket`, but to a uniform fraction in [0, 1)."""
    return hash_bucket(2**53, *values) / 2**53
