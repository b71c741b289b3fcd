"""Sales performance of catalog products, overall and by sales area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null, collect_sorted_set, sum_each
from shoptrail.functions.text import product_status
from shoptrail.operators.actions import EVENT_COUNTS, event_counts, explode_item_events
from shoptrail.operators.joins import broadcast_if_small
from shoptrail.operators.ranking import top_per_group

UNKNOWN_AREA = "unknown"


def product_details(products: DataFrame) -> DataFrame:
    """Return each product's id, name and ``status``."""
    status = product_status("extend_info")
    return products.select("product_id", "product_name", status.alias("status"))


def with_area(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_name`` and ``area`` by joining on ``city_id``. The area defaults to 'unknown'."""
    joined = df.join(broadcast_if_small(cities, cities.count()), "city_id", "left")
    return joined.withColumn("area", F.coalesce("area", F.lit(UNKNOWN_AREA)))


def product_performance(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Count clicks, orders, payments and distinct signed-in buyers for every catalog product."""
    buyer_id = F.when(F.col("kind") == "pay", F.col("user_id"))
    counts = (
        explode_item_events(actions, "product", ["user_id"])
        .groupBy("product_id")
        .agg(*event_counts(), F.count_distinct(buyer_id).alias("buyers"))
    )
    return (
        product_details(products)
        .join(counts, "product_id", "left")
        .withColumns({name: zero_if_null(name) for name in (*EVENT_COUNTS, "buyers")})
        .withColumn("pays_per_click", F.try_divide("pay_count", "click_count"))
    )


def area_top_products(
    actions: DataFrame, products: DataFrame, cities: DataFrame, k: int = 3
) -> DataFrame:
    """Return each sales area's ``k`` most clicked catalog products and the clicks' cities."""
    city_clicks = (
        actions.filter(F.isnotnull("click_product_id"))
        .groupBy(F.col("click_product_id").alias("product_id"), "city_id")
        .agg(F.count("*").alias("click_count"))
    )
    area_clicks = (
        with_area(city_clicks, cities)
        .groupBy("product_id", "area")
        .agg(
            *sum_each("click_count"),
            collect_sorted_set("city_name").alias("city_names")
        )
        .join(product_details(products), "product_id")
    )
    ranked = top_per_group(
        area_clicks, ["area"], [F.desc("click_count"), "product_id"], k
    )
    return ranked.select(
        "area",
        "rank",
        "product_id",
        "product_name",
        "status",
        "click_count",
        "city_names",
    )
