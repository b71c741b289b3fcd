"""Top-k operators that prune rows before the final shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, hash_bucket

_NUM_SALTS = 256


def top(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``rank``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group sorted by ``order_by``, with a 1-based ``rank``.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark limits each group to ``k`` rows per task
    before the shuffle. Above it, a salted top-k runs first, so no task receives an entire hot group.
    """
    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = hash_bucket(_NUM_SALTS, *df.columns)
        df = _top_k_by_window(df, [*keys, salt], order_by, k).drop("rank")
    return _top_k_by_window(df, keys, order_by, k)


def _top_k_by_window(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
