"""Registry of the built-in analyses."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import (
    estimates,
    merchandise,
    pages,
    patterns,
    predictions,
    reports,
    sessions,
    shoppers,
    streams,
    warehouse,
)

Analysis = Callable[[SparkSession, str], DataFrame]

ANALYSIS_MODULES = (
    reports,
    warehouse,
    sessions,
    merchandise,
    pages,
    shoppers,
    streams,
    patterns,
    estimates,
    predictions,
)


def get_analyses() -> dict[str, Analysis]:
    """Return all analyses keyed by function name, in module order."""
    return {
        name: function
        for module in ANALYSIS_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
