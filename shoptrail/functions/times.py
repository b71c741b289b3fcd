"""Parsing and arithmetic for the log's naive timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# A cast alone is too lenient, so these patterns check the format and the cast validates the value.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d\z"

_EPOCH = datetime(1970, 1, 1)


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        f"if({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"
    )


def parse_day(column: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return _cast_if_matches(column, _DATE_PATTERN, "date")


def parse_time(column: str) -> Column:
    """Parse a ``yyyy-MM-dd H:mm:ss`` timestamp with optional hour padding; null if invalid."""
    return _cast_if_matches(column, _TIMESTAMP_PATTERN, "timestamp_ntz")


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def add_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return as_column(timestamp) + F.lit(seconds).cast("interval second")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the Unix epoch."""
    return seconds_between(timestamp_literal(_EPOCH), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return add_seconds(timestamp_literal(_EPOCH), as_column(seconds))


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(epoch_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the start of the fixed-length period containing ``timestamp``."""
    return from_epoch_seconds(period_index(timestamp, period_seconds) * period_seconds)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the Monday that starts its week."""
    return F.trunc(day_of(timestamp), "week")


def date_partition_key(column: str = "date") -> Column:
    """Build a path-safe partition key from a date string. Null and empty get distinct keys."""
    date_key = F.concat(F.lit("day-"), column)
    hashed_key = F.concat(F.lit("text-"), F.sha2(column, 256))
    return F.coalesce(
        F.when(parse_day(column).isNotNull(), date_key), hashed_key, F.lit("none")
    )
