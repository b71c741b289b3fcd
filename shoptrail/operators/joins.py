"""Join helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_bucket
from shoptrail.runtime import get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
TILE_SIDE = 1_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a narrow ``df`` for broadcast if ``max_rows``, a guaranteed bound, is small enough."""
    return F.broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just aggregated by the join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which an
    aggregate on the join key doesn't. Rebalancing the aggregate, the small side, adds that shuffle.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def tiled_self_join(
    df: DataFrame, keys: Sequence[str], bucket_col: str, tile_size: int = TILE_SIDE
) -> DataFrame:
    """Self-join ``df`` on ``keys``, prefixing the right side's non-key columns with ``other_``.

    Large groups are hashed by ``bucket_col`` into tiles of about ``tile_size`` rows per side, which
    run as separate tasks. The cost is still quadratic in group size, so callers should reduce their
    groups first.
    """
    keys = list(keys)
    tiles = df.groupBy(*keys).agg(F.ceil(F.count("*") / tile_size).alias("_tiles"))
    tiled_df = (
        join_aggregate(df, tiles, keys)
        if keys
        else df.withColumn("_tiles", tiles.scalar())
    )
    tile_id = hash_bucket(F.col("_tiles"), bucket_col)
    all_tile_ids = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    value_cols = [name for name in df.columns if name not in keys]
    left = tiled_df.select(
        *keys, *value_cols, tile_id.alias("_row"), all_tile_ids.alias("_column")
    )
    right = tiled_df.select(
        *keys,
        *[F.col(name).alias(f"other_{name}") for name in value_cols],
        all_tile_ids.alias("_row"),
        tile_id.alias("_column"),
    )
    join_keys = [*keys, "_row", "_column"]
    # Tiles are small in bytes but expensive to process, so their partitions must not be coalesced.
    repartitioned = left.repartition(
        get_shuffle_partitions(df.sparkSession), *join_keys
    )
    return repartitioned.join(right, join_keys).drop("_row", "_column")
