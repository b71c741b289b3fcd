"""Set similarity join on users' clicked products, avoiding an all-pairs comparison.

With each user's products sorted by ascending frequency, similar users must have overlapping
prefixes (prefix filtering). Only users with comparable set sizes and a shared prefix product are
compared. Oversized buckets also require a second shared product. No filter causes false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns, hash_bucket, zero_if_null
from shoptrail.operators.joins import join_aggregate, tiled_self_join
from shoptrail.operators.timeline import SlicedWindow
from shoptrail.runtime import materialize

MAX_BUCKET_SIZE = 1_000

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]
_SLICES_PER_RARITY = 16
_EPSILON = 1e-9


def similar_shoppers(
    actions: DataFrame,
    threshold: float = 0.5,
    min_products: int = 5,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return user pairs whose clicked products have a Jaccard similarity of at least ``threshold``.

    Users with fewer than ``min_products`` products are excluded. ``max_bucket`` affects only the
    execution strategy, not the result.
    """
    if not 1 / min_products < threshold <= 1:
        raise ValueError(
            "The threshold must be at most 1 and ask for two or more shared products."
        )
    user_products = materialize(
        actions.select("user_id", F.col("click_product_id").alias("product_id"))
        .dropna()
        .distinct()
    )
    user_signatures = materialize(
        user_products.groupBy("user_id")
        .agg(F.count("*").alias("size"), *_bitmap_aggregates())
        .filter(F.col("size") >= min_products)
    )
    bucket_entries = _build_bucket_entries(
        _build_prefixes(user_products, user_signatures, threshold), max_bucket
    )

    size = F.col("size")
    other_size = F.col("other_size")
    # The bitmaps' Hamming distance is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = sum_columns(
        F.bit_count(F.col(word).bitwiseXOR(F.col(f"other_{word}")))
        for word in _BITMAP_COLUMNS
    )
    max_symmetric_diff = (size + other_size) * (
        (1 - threshold) / (1 + threshold) + _EPSILON
    )
    pair_columns = ["user_id", "other_user_id", "size", "other_size"]
    candidates = (
        tiled_self_join(
            bucket_entries, ["band", "product_id", "second_id"], "user_id", max_bucket
        )
        .filter(F.col("user_id") < F.col("other_user_id"))
        .filter(
            F.greatest(hamming_distance, F.abs(size - other_size)) <= max_symmetric_diff
        )
        .select(*pair_columns)
        .distinct()
    )
    intersection_size = F.col("shared_products")
    return (
        materialize(candidates)
        .join(user_products, "user_id")
        .join(
            user_products.toDF("other_user_id", "product_id"),
            ["other_user_id", "product_id"],
        )
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared_products"))
        .withColumn(
            "similarity", intersection_size / (size + other_size - intersection_size)
        )
        .filter(F.col("similarity") >= threshold)
        .drop("size", "other_size")
    )


def _bitmap_aggregates() -> list[Column]:
    """Return aggregate expressions that hash products into a bitmap, each toggling one bit."""
    word_index = hash_bucket(len(_BITMAP_COLUMNS), F.lit("word"), "product_id")
    bit_position = hash_bucket(64, F.lit("bit"), "product_id").cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    return [
        zero_if_null(F.bit_xor(F.when(word_index == index, bit_mask))).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    ]


def _build_prefixes(
    user_products: DataFrame, user_signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return each user's rarest products, covering the first two shared with any similar user.

    ``leads`` flags products that can be the first match. Each user is assigned to their own size
    ``band`` and the next, so any two users whose set sizes could meet the threshold share a band.
    """
    salt = hash_bucket(_SLICES_PER_RARITY, "product_id")
    frequency_buckets = user_products.groupBy("product_id").agg(
        (F.floor(F.log2(F.count("*"))) * _SLICES_PER_RARITY + salt).alias("rarity")
    )
    bucketed_df = materialize(
        join_aggregate(user_products, frequency_buckets, "product_id")
    )
    frequency_window = SlicedWindow(
        ["user_id"], ["rarity", "product_id"], F.col("rarity")
    )
    max_unshared = F.col("size") - F.ceil(F.col("size") * (threshold - _EPSILON))
    size_band = F.floor(F.log(1 / threshold + 0.01, "size"))
    return materialize(
        frequency_window.sum_before(bucketed_df, F.lit(1), "place")
        .join(user_signatures, "user_id")
        .filter(F.col("place") <= max_unshared + 1)
        .withColumn("leads", F.col("place") <= max_unshared)
        .withColumn("band", F.explode(F.array(size_band, size_band + 1)))
    )


def _build_bucket_entries(prefixes: DataFrame, max_bucket: int) -> DataFrame:
    """Return the leading prefix products, with a ``second_id`` key to split oversized buckets."""
    bucket_keys = ["band", "product_id"]
    leading_df = prefixes.filter("leads")
    oversized_buckets = materialize(
        leading_df.groupBy(*bucket_keys).count().filter(F.col("count") > max_bucket)
    )
    if oversized_buckets.isEmpty():
        return leading_df.withColumn("second_id", F.col("product_id"))
    second_products = prefixes.select(
        "user_id",
        "band",
        F.col("product_id").alias("second_id"),
        F.col("place").alias("later"),
    )
    split_df = (
        leading_df.join(oversized_buckets, bucket_keys, "left_semi")
        .join(second_products, ["user_id", "band"])
        .filter(F.col("later") > F.col("place"))
        .drop("later")
    )
    unsplit_df = leading_df.join(
        oversized_buckets, bucket_keys, "left_anti"
    ).withColumn("second_id", F.col("product_id"))
    return materialize(unsplit_df.unionByName(split_df))
