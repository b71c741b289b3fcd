"""Clickstream analytics for online shops, built on Spark DataFrames."""

from shoptrail.params import Audience, DateRange, Task
from shoptrail.runtime import build_session

__all__ = ["Audience", "DateRange", "Task", "build_session"]
