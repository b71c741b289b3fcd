"""Product embeddings learned from co-clicks within sessions.

Each product is initialized with a random vector, then updated to the mean of the other products in
its sessions. After a few hops, products with similar neighbors have similar embeddings (iterated
random projection, Chen et al. 2019). The vectors are ordinary columns throughout, so no model has
to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import array_literal, hash_fraction
from shoptrail.operators.actions import session_rows
from shoptrail.operators.joins import join_aggregate
from shoptrail.runtime import materialize, supersede

# Fraction of the initial vector that is added back to prevent zero vectors.
_EPSILON = 1e-6


def build_product_embeddings(
    actions: DataFrame,
    dimensions: int = 32,
    min_sessions: int = 5,
    hops: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Build a unit-length ``embedding`` for each product clicked in at least ``min_sessions``."""
    axis_cols = [f"axis_{axis}" for axis in range(dimensions)]
    clicks = materialize(
        session_rows(actions.filter(F.isnotnull("click_product_id")))
        .select("session_id", F.col("click_product_id").alias("product_id"))
        .distinct()
    )
    initial_vector = F.transform(
        array_literal(axis_cols, "array<string>"),
        lambda axis: hash_fraction(F.lit(seed), axis, "product_id") - 0.5,
    )
    products = materialize(
        clicks.groupBy("product_id")
        .agg(F.count("*").alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
        .withColumn("start", initial_vector)
        .withColumns(
            {axis: F.expr(f"float(start[{i}])") for i, axis in enumerate(axis_cols)}
        )
        .drop("start")
    )
    for _ in range(hops):
        products = supersede(
            products, _propagate_embeddings(products, clicks, axis_cols)
        )

    # Subtract the mean, since a component common to all products doesn't distinguish them.
    centroid = array_literal(
        list(products.agg(*map(F.avg, axis_cols)).first()), "array<double>"
    )
    origin = F.zip_with(
        centroid, initial_vector, lambda mean, initial: mean - initial * _EPSILON
    )
    centred = F.zip_with(
        F.array(*axis_cols), origin, lambda value, offset: value - offset
    )
    return (
        products.select("product_id", "sessions", centred.alias("vector"))
        .withColumn("length", _l2_norm(F.col("vector")))
        .withColumn(
            "embedding", F.transform("vector", lambda value: value / F.col("length"))
        )
        .drop("vector", "length")
    )


def _propagate_embeddings(
    products: DataFrame, clicks: DataFrame, axis_cols: list[str]
) -> DataFrame:
    """Update each vector to the mean of its co-clicked products; isolated products are unchanged.

    Vectors are summed once per session and each product's own contribution is then subtracted,
    which avoids generating product pairs. Sessions are weighted equally regardless of size.
    """

    def build_axis_exprs(template: str, prefix: str = "") -> list[Column]:
        return [
            F.expr(f"float({template.format(axis)}) AS {prefix}{axis}")
            for axis in axis_cols
        ]

    session_sums = (
        clicks.join(products, "product_id")
        .groupBy("session_id")
        .agg((F.count("*") - 1).alias("companions"), *build_axis_exprs("sum({0})"))
        .filter(F.col("companions") > 0)
    )
    contributions = (
        join_aggregate(clicks, session_sums, "session_id")
        .groupBy("product_id")
        .agg(
            F.expr("avg(1 / companions) AS own_part"),
            *build_axis_exprs("avg({0} / companions)", "pull_"),
        )
    )
    updated_cols = build_axis_exprs("coalesce(pull_{0} - own_part * {0}, {0})")
    return products.join(contributions, "product_id", "left").select(
        "product_id", "sessions", *updated_cols
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
