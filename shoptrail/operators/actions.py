"""Parse the raw log into typed actions, and filter and classify them for downstream analyses."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, as_column
from shoptrail.functions.text import null_if_empty, parse_ids
from shoptrail.functions.times import parse_day, parse_time
from shoptrail.params import DateRange
from shoptrail.schemas import ID_LIST_COLUMNS, NO_ID

EVENT_COUNTS = ("click_count", "order_count", "pay_count")
ROW_KIND_COUNTS = ("search_rows", "click_rows", "order_rows", "payment_rows")


def logged_in_range(dates: DateRange, column: ColumnOrName = "date") -> Column:
    """Return whether the raw date string is strictly between the bounds of ``dates``.

    Comparing strings allows predicate pushdown to the file scan.
    """
    raw_date = as_column(column)
    return (raw_date > dates.start.isoformat()) & (raw_date < dates.end.isoformat())


def normalize_actions(log: DataFrame) -> DataFrame:
    """Parse the raw log into typed columns, preserving all rows and any columns outside its schema.

    Unparseable dates and times, placeholder ids and empty keywords become null. Comma-separated
    lists become arrays of ids. With column pruning, Spark parses only the columns a query uses.
    """
    optional_ids = ("user_id", "click_category_id", "click_product_id")
    return log.withColumns(
        {
            "date": parse_day("date"),
            "action_time": parse_time("action_time"),
            "search_keyword": null_if_empty("search_keyword"),
            **{name: F.expr(f"nullif({name}, {NO_ID})") for name in optional_ids},
            **{name: parse_ids(name) for name in ID_LIST_COLUMNS},
        }
    )


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive computed column is null, evaluating it only once.

    Spark pushes a plain filter below the projection, which computes the column twice. The
    single-element ``explode`` prevents this, as the filter can't be pushed below the generator.
    """
    return df.withColumn(column, F.explode(F.array(column))).filter(F.isnotnull(column))


def has_session() -> Column:
    """Return whether a row has a non-null, non-empty session id."""
    return F.isnotnull("session_id") & (F.col("session_id") != "")


def filter_timed_actions(actions: DataFrame) -> DataFrame:
    """Return actions with a valid timestamp."""
    return filter_not_null(actions, "action_time")


def session_rows(actions: DataFrame) -> DataFrame:
    """Return actions with a valid timestamp and a session id."""
    return filter_timed_actions(actions.filter(has_session()))


def user_rows(actions: DataFrame) -> DataFrame:
    """Return signed-in users' actions that have a valid timestamp, with or without a session id."""
    return filter_timed_actions(actions.filter(F.isnotnull("user_id")))


def is_search() -> Column:
    """Return whether an action has a search keyword."""
    return F.isnotnull("search_keyword")


def is_click() -> Column:
    """Return whether an action is a category or product click."""
    return F.isnotnull("click_category_id") | F.isnotnull("click_product_id")


def is_order() -> Column:
    """Return whether an action has any ordered categories or products."""
    return F.size("order_category_ids") + F.size("order_product_ids") > 0


def is_payment() -> Column:
    """Return whether an action has any paid categories or products."""
    return F.size("pay_category_ids") + F.size("pay_product_ids") > 0


def row_kind_counts() -> list[Column]:
    """Return aggregates counting search, click, order and payment rows. Kinds may overlap."""
    conditions = (is_search(), is_click(), is_order(), is_payment())
    return [
        F.count_if(cond).alias(name) for name, cond in zip(ROW_KIND_COUNTS, conditions)
    ]


def explode_item_events(
    actions: DataFrame,
    item_type: Literal["category", "product"],
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode actions into one row per clicked, ordered or paid category or product.

    Returns ``keep_columns``, ``<item_type>_id`` and ``kind`` ('click', 'order' or 'pay'). Duplicate
    ids in a list each produce a row. All three kinds are extracted in a single pass.
    """
    clicked_id = F.col(f"click_{item_type}_id")
    clicks = F.when(clicked_id.isNotNull(), F.array(clicked_id)).otherwise(F.array())
    orders = f"order_{item_type}_ids"
    payments = f"pay_{item_type}_ids"
    exploded = actions.select(
        *keep_columns,
        F.size(clicks).alias("orders_from"),
        (F.size(clicks) + F.size(orders)).alias("payments_from"),
        F.posexplode(F.concat(clicks, orders, payments)).alias(
            "position", f"{item_type}_id"
        ),
    )
    position = F.col("position")
    kind = (
        F.when(position < F.col("orders_from"), "click")
        .when(position < F.col("payments_from"), "order")
        .otherwise("pay")
    )
    return exploded.select(*keep_columns, f"{item_type}_id", kind.alias("kind"))


def event_counts() -> list[Column]:
    """Return aggregates counting clicks, orders and payments from :func:`explode_item_events`."""
    return [
        F.count_if(F.col("kind") == name.removesuffix("_count")).alias(name)
        for name in EVENT_COUNTS
    ]
