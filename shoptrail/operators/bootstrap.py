"""Confidence intervals for conversion rates, using a session-level Poisson bootstrap.

Each resample gives every session a Poisson(1) weight, so the m sessions with the same hop and base
counts for a step have a combined Poisson(m) weight. A single scan therefore aggregates the log into
a few distinct count patterns, and the cost of resampling them is independent of the session count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_fraction
from shoptrail.operators.conversion import (
    Flow,
    HopCounter,
    conversion_rates,
    session_counts,
)
from shoptrail.runtime import get_shuffle_partitions

RESAMPLES = 2_000

_PATTERN_COLUMNS = ["step", "from_page", "to_page", "hop_count", "base_count"]
_LARGE_MEAN = 100


def conversion_intervals(
    actions: DataFrame,
    flow: Flow,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute the exact ``rate`` and its bounds, ``rate_low`` and ``rate_high``, per ``flow`` step.

    The bounds are percentiles of the resampled rates, excluding resamples with a zero base count.
    They are null when the rate is null. Sampling depends only on ``seed`` and the counts, so it is
    deterministic regardless of row order or task retries.
    """
    if not (0 < confidence < 1 and resamples > 0):
        raise ValueError(
            "confidence must lie between 0 and 1, and resamples must be positive."
        )
    counter = HopCounter(flow)
    # An all-zero session gives every step a row even if the log is empty, without affecting rates.
    zero_session = actions.sparkSession.range(0, 1, 1, 1).select(
        [F.col("id")] * len(counter.names)
    )
    sessions = (
        session_counts(actions, counter).select(counter.names).union(zero_session)
    )
    patterns = conversion_rates(sessions, flow).groupBy(_PATTERN_COLUMNS).count()

    repartitioned = patterns.repartition(
        get_shuffle_partitions(actions.sparkSession), *_PATTERN_COLUMNS
    )
    resample = F.col("resample")
    # Resample 0 uses the observed counts.
    weight = F.when(resample == 0, F.col("count")).otherwise(F.col("drawn"))
    rates = (
        with_poisson_draws(repartitioned, "count", resamples + 1, seed)
        .groupBy("step", "from_page", "to_page", "resample")
        .agg(
            F.try_divide(
                *[F.sum(weight * F.col(name)) for name in _PATTERN_COLUMNS[-2:]]
            ).alias("rate")
        )
    )
    tail = (1 - confidence) / 2
    bounds = F.percentile(F.when(resample > 0, F.col("rate")), [tail, 1 - tail])
    return rates.groupBy("step", "from_page", "to_page").agg(
        F.min_by("rate", resample).alias("rate"),
        bounds[0].alias("rate_low"),
        bounds[1].alias("rate_high"),
    )


def with_poisson_draws(
    df: DataFrame, mean: str, num_draws: int, seed: int
) -> DataFrame:
    """Explode each row into ``num_draws`` Poisson samples (``drawn``), indexed by ``resample``.

    The index starts at 0, and samples are determined by the row's values and ``seed``. An integer
    ``mean`` up to 100 uses inverse transform sampling. Larger means use a skewness-corrected normal
    approximation whose CDF is within 0.0002 of the exact CDF.
    """
    mean = F.col(mean)
    cdf = F.col("table")
    first_uniform = F.col("first")
    uniforms = {
        name: hash_fraction(F.lit(seed), F.lit(name), "resample", *df.columns)
        for name in ("first", "second")
    }
    normal = F.sqrt(-2 * F.log(1 - first_uniform)) * F.cos(2 * F.pi() * F.col("second"))
    approx_sample = F.floor(
        mean + F.sqrt(mean) * normal + (F.pow(normal, 2) - 1) / 6 + 0.5
    )
    inverse_cdf_sample = F.size(
        F.filter(cdf, lambda probability: probability <= first_uniform)
    )
    return (
        df.withColumn("table", _poisson_cdf(mean))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_draws - 1))))
        .withColumns(uniforms)
        .withColumn(
            "drawn", F.when(cdf.isNull(), approx_sample).otherwise(inverse_cdf_sample)
        )
        .drop("table", *uniforms)
    )


def _poisson_cdf(mean: Column) -> Column:
    """Return the Poisson CDF at 0, 1, 2, ... for an integer ``mean``, or null if it exceeds 100."""

    def extend_cdf(acc: Column, k: Column) -> Column:
        pmf = acc["chance"] * mean / k
        cdf = F.array_append(acc["table"], F.element_at(acc["table"], -1) + pmf)
        return F.struct(pmf.alias("chance"), cdf.alias("table"))

    pmf_at_zero = F.exp(-mean)
    initial = F.struct(pmf_at_zero.alias("chance"), F.array(pmf_at_zero).alias("table"))
    values = F.sequence(F.lit(1), 2 * mean + 15)
    return F.when(
        mean <= _LARGE_MEAN, F.aggregate(values, initial, extend_cdf)["table"]
    )
