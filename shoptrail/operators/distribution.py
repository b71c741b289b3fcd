"""Session duration and depth distributions, as counts and shares per bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.buckets import ALL_BUCKETS, Bucket
from shoptrail.functions.ratios import rounded_ratio


def bucket_counts(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with its ``session_count`` and a count for each bucket."""
    return sessions.groupBy(*by).agg(
        F.count("*").alias("session_count"),
        *[F.count_if(bucket.holds()).alias(bucket.name) for bucket in ALL_BUCKETS],
    )


def bucket_ratios(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert :func:`bucket_counts` to ratios rounded half-up to two decimals; 0 if no sessions."""
    ratios = {
        f"{bucket.name}_ratio": rounded_ratio(bucket.name, "session_count", 2).cast(
            "double"
        )
        for bucket in ALL_BUCKETS
    }
    metric_cols = ["session_count", *ratios]
    return counts.withColumns(ratios).select(*by, *metric_cols).fillna(0, metric_cols)


def histogram(
    sessions: DataFrame, buckets: Sequence[Bucket] = ALL_BUCKETS, by: Sequence[str] = ()
) -> DataFrame:
    """Return session counts and unrounded shares per group and bucket, including empty buckets."""
    bins = ", ".join(
        f"'{bucket.measure}', '{bucket.label}', {bucket.name}" for bucket in buckets
    )
    return (
        bucket_counts(sessions, by)
        .selectExpr(
            "*", f"stack({len(buckets)}, {bins}) AS (measure, bucket, sessions)"
        )
        .withColumn("share", F.try_divide("sessions", "session_count"))
        .select(*by, "measure", "bucket", "sessions", "share")
    )
