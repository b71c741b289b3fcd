"""Histogram buckets for session duration and depth."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Bucket(NamedTuple):
    """An inclusive range from ``low`` to ``high`` on the ``measure`` column."""

    measure: str
    label: str
    low: int
    high: int | None

    @property
    def name(self) -> str:
        """The bucket's column name in reports."""
        return f"{self.measure}_{self.label}"

    def holds(self) -> Column:
        """Return a predicate that is true for sessions in this bucket."""
        bounds = (
            f">= {self.low}"
            if self.high is None
            else f"BETWEEN {self.low} AND {self.high}"
        )
        return F.expr(f"{self.measure} {bounds}")


# Session duration in seconds. Zero-second sessions don't match any bucket.
VISIT_LENGTH_BUCKETS = (
    Bucket("visit_length", "1s_3s", 1, 3),
    Bucket("visit_length", "4s_6s", 4, 6),
    Bucket("visit_length", "7s_9s", 7, 9),
    Bucket("visit_length", "10s_30s", 10, 30),
    Bucket("visit_length", "30s_60s", 31, 60),
    Bucket("visit_length", "1m_3m", 61, 180),
    Bucket("visit_length", "3m_10m", 181, 600),
    Bucket("visit_length", "10m_30m", 601, 1800),
    Bucket("visit_length", "30m", 1801, None),
)

# Number of rows per session.
STEP_LENGTH_BUCKETS = (
    Bucket("step_length", "1_3", 1, 3),
    Bucket("step_length", "4_6", 4, 6),
    Bucket("step_length", "7_9", 7, 9),
    Bucket("step_length", "10_30", 10, 30),
    Bucket("step_length", "30_60", 31, 60),
    Bucket("step_length", "60", 61, None),
)

ALL_BUCKETS = VISIT_LENGTH_BUCKETS + STEP_LENGTH_BUCKETS
