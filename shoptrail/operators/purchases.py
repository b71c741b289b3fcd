"""Cross-session analysis of the click, order and payment funnel for each user and product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null, sum_each
from shoptrail.functions.times import DAY, WEEK, day_of, add_seconds, seconds_between
from shoptrail.operators.actions import explode_item_events, user_rows
from shoptrail.operators.timeline import (
    SlicedWindow,
    add_forward_asof_value,
    build_timeline_window,
)
from shoptrail.runtime import materialize

USER_PRODUCT_KEYS = ["user_id", "product_id"]

_TOUCHES_PER_SLICE = 10_000

# Credit uses fixed-point arithmetic so that positive and negative deltas cancel exactly.
_CREDIT_SCALE = 10**18


def order_ledger(actions: DataFrame) -> DataFrame:
    """Return one row per user, product and second in which it was ``ordered`` or ``paid`` for."""
    transactions = actions.filter(
        F.size("order_product_ids") + F.size("pay_product_ids") > 0
    )
    kind = F.col("kind")
    return (
        explode_item_events(
            user_rows(transactions), "product", ["user_id", "action_time"]
        )
        .filter(kind != "click")
        .groupBy(*USER_PRODUCT_KEYS, "action_time")
        .agg(
            F.bool_or(kind == "order").alias("ordered"),
            F.bool_or(kind == "pay").alias("paid"),
        )
    )


def match_payments(ledger: DataFrame, within: int = DAY) -> DataFrame:
    """Match each :func:`order_ledger` order to its first payment up to ``within`` seconds later.

    ``pay_time`` and ``wait_seconds`` are null if unmatched. One payment may match several orders.
    """
    pay_time = F.when(F.col("paid"), F.col("action_time"))
    matched = add_forward_asof_value(
        ledger, USER_PRODUCT_KEYS, within, "pay_time", pay_time
    )
    return matched.filter("ordered").select(
        "user_id",
        F.col("action_time").alias("order_time"),
        "product_id",
        "pay_time",
        seconds_between("action_time", "pay_time").alias("wait_seconds"),
    )


def _index_touchpoints(
    actions: DataFrame, lookback: int
) -> tuple[DataFrame, DataFrame]:
    """Index touchpoints from 0 per buyer and purchased product, and find each purchase's range.

    Returns the touchpoints with their index as ``number``, and the purchases with the half-open
    index range ``[first, end)``. Both boundaries of each lookback window are unioned with the
    touchpoints, so a single running count yields all the indices.
    """
    purchases = materialize(
        user_rows(actions.filter(F.size("pay_product_ids") > 0))
        .select(
            "user_id",
            F.explode("pay_product_ids").alias("product_id"),
            F.col("action_time").alias("pay_time"),
        )
        .distinct()
    )
    touchpoints = (
        user_rows(actions.filter(F.isnotnull("click_product_id")))
        .select(
            "user_id",
            F.col("click_product_id").alias("product_id"),
            "action_time",
            "page_id",
        )
        .distinct()
    )
    boundary = F.explode(
        F.array(add_seconds("pay_time", -lookback), add_seconds("pay_time", 1))
    )
    events = (
        touchpoints.join(purchases, USER_PRODUCT_KEYS, "left_semi")
        .unionByName(
            purchases.withColumn("action_time", boundary), allowMissingColumns=True
        )
        .withColumns(
            {"is_touch": F.isnull("pay_time"), "page_id": zero_if_null("page_id")}
        )
    )
    is_touch = F.col("is_touch")
    boundaries_first_window = build_timeline_window(
        USER_PRODUCT_KEYS, "is_touch", "page_id"
    )
    indexed = materialize(
        boundaries_first_window.sum_before(events, is_touch.cast("long"), "number")
    )
    ranges = (
        indexed.filter(~is_touch)
        .groupBy(*USER_PRODUCT_KEYS, "pay_time")
        .agg(F.min("number").alias("first"), F.max("number").alias("end"))
    )
    return (
        indexed.filter(is_touch).select(*USER_PRODUCT_KEYS, "number", "page_id"),
        ranges,
    )


def purchase_attribution(actions: DataFrame, lookback: int = WEEK) -> DataFrame:
    """Attribute purchases to the pages on which the buyer previously clicked the product.

    A purchase's *touchpoints* are those clicks within ``lookback`` seconds. ``first_touch`` and
    ``last_touch`` each give full credit to one touchpoint, and ``linear_credit`` splits it equally.
    Purchases without touchpoints are attributed to a null page.

    To avoid a range join between purchases and touchpoints, each purchase emits a positive credit
    delta at the start of its range and a negative one at the end. A running sum of the deltas gives
    each touchpoint's credit.
    """
    touchpoints, purchases = _index_touchpoints(actions, lookback)
    first, end = F.col("first"), F.col("end")
    credit_per_touch = (_CREDIT_SCALE / (end - first)).cast("decimal(19, 0)")

    def build_delta(
        index: Column, delta: Column, first_touch: int, last_touch: int
    ) -> Column:
        return F.struct(
            index.alias("number"),
            delta.alias("change"),
            F.lit(first_touch).alias("first_touch"),
            F.lit(last_touch).alias("last_touch"),
        )

    deltas = F.array(
        build_delta(first, credit_per_touch, first_touch=1, last_touch=0),
        build_delta(end - 1, F.lit(0), first_touch=0, last_touch=1),
        build_delta(end, -credit_per_touch, first_touch=0, last_touch=0),
    )
    touchpoint_deltas = (
        purchases.filter(end > first)
        .select(*USER_PRODUCT_KEYS, F.inline(deltas))
        .unionByName(touchpoints, allowMissingColumns=True)
        .groupBy(*USER_PRODUCT_KEYS, "number")
        .agg(
            F.max("page_id").alias("page_id"),
            *sum_each("change", "first_touch", "last_touch"),
        )
    )
    window = SlicedWindow(
        USER_PRODUCT_KEYS, ["number"], F.floor(F.col("number") / _TOUCHES_PER_SLICE)
    )
    credit = (F.col("credit_before") + zero_if_null("change")).cast(
        "double"
    ) / _CREDIT_SCALE
    attributed = (
        window.sum_before(touchpoint_deltas, "change", "credit_before")
        .select("page_id", "first_touch", "last_touch", credit.alias("linear_credit"))
        .filter(F.col("linear_credit") > 0)
    )
    unattributed = purchases.filter(end == first).select(
        F.lit(None), F.lit(1), F.lit(1), F.lit(1.0)
    )
    metrics = ("first_touch", "last_touch", "linear_credit")
    return (
        attributed.union(unattributed)
        .groupBy("page_id")
        .agg(*sum_each(*metrics))
        .fillna(0, metrics)
    )


def find_browse_abandoners(
    actions: DataFrame, users: DataFrame, products: DataFrame, min_days: int = 2
) -> DataFrame:
    """Find known users who clicked a catalog product on at least ``min_days`` days without buying.

    Only an order or payment at or after the first click counts as buying.
    """
    action_time = F.col("action_time")
    is_click = F.col("kind") == "click"
    daily_activity = (
        explode_item_events(user_rows(actions), "product", ["user_id", "action_time"])
        .groupBy(*USER_PRODUCT_KEYS, day_of(action_time))
        .agg(
            F.min(F.when(is_click, action_time)).alias("first_click"),
            F.max(F.when(is_click, action_time)).alias("last_click"),
            F.max(F.when(~is_click, action_time)).alias("last_bought"),
        )
    )
    activity = daily_activity.groupBy(*USER_PRODUCT_KEYS).agg(
        F.count("first_click").alias("click_days"),
        F.min("first_click").alias("first_click"),
        F.max("last_click").alias("last_click"),
        F.max("last_bought").alias("last_bought"),
    )
    not_converted = F.isnull("last_bought") | (
        F.col("last_bought") < F.col("first_click")
    )
    return (
        activity.filter((F.col("click_days") >= min_days) & not_converted)
        .join(users.select("user_id"), "user_id")
        .join(products.select("product_id"), "product_id")
        .select(*USER_PRODUCT_KEYS, "click_days", "first_click", "last_click")
    )
