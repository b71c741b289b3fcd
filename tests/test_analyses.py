"""Tests for the built-in analyses on regular, edge-case and empty shop datasets.

An analysis with a reference SQL statement must exactly match that statement's result in DuckDB.
"""

import pytest

from shoptrail.plans import sql
from shoptrail.plans.index import get_analyses

# Unpivoting empty tables yields no rows, so the SQL cannot report per-column zero counts.
WITHOUT_SQL_WHEN_EMPTY = {"load_warehouse_tables"}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def test_every_sql_statement_has_registered_analysis():
    assert set(sql.names()) <= set(get_analyses())
