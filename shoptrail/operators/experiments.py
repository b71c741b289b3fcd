"""Analysis of A/B tests whose arms are assigned by a hash of the user id."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null
from shoptrail.functions.text import null_if_empty
from shoptrail.functions.times import day_of
from shoptrail.operators.actions import is_order, is_payment, user_rows

METRICS = ("sessions", "orders", "payments")


def in_arm_b(salt: int) -> Column:
    """Check if a user is in arm B: the MD5 digest of ``<salt>:<user id>`` starts with 8 to f."""
    return F.md5(F.concat(F.lit(f"{salt}:"), "user_id")) >= "8"


def split_test_readout(
    actions: DataFrame, start_date: date, num_days: int, salt: int
) -> DataFrame:
    """Compute each arm's size and mean, and B's ``effect`` and ``standard_error``, per metric.

    Participants are the users active during the test. The effect is adjusted using a pre-experiment
    period of equal length (CUPED; Deng et al., 2013), which reduces variance without adding bias.
    Duplicate rows count once, and a statistic is null if there are too few users to compute it.
    """
    day = day_of("action_time")
    in_range = day.between(
        start_date - timedelta(num_days), start_date + timedelta(num_days - 1)
    )
    time = F.col("action_time").cast("string")
    events = [
        null_if_empty("session_id"),
        F.when(is_order(), time),
        F.when(is_payment(), time),
    ]
    in_test = F.col("in_test")

    def count_events(in_period: Column) -> Column:
        is_event = in_period & F.isnotnull("event")
        return F.array(
            *[F.count_if(is_event & (F.col("at") == i)) for i in range(len(METRICS))]
        )

    participants = (
        user_rows(actions)
        .filter(in_range)
        .withColumn("in_test", day >= start_date)
        .select("user_id", in_test, F.posexplode(F.array(*events)).alias("at", "event"))
        .distinct()
        .groupBy("user_id")
        .agg(
            count_events(~in_test).alias("x"),
            count_events(in_test).alias("y"),
            F.bool_or(in_test).alias("took_part"),
        )
        .filter("took_part")
        .withColumn("in_b", in_arm_b(salt))
    )
    summaries = [
        _summarize_metric(name, F.col("x")[i], F.col("y")[i])
        for i, name in enumerate(METRICS)
    ]
    return participants.agg(F.array(*summaries).alias("readouts")).select(
        F.inline("readouts")
    )


def _summarize_metric(metric: str, covariate: Column, outcome: Column) -> Column:
    """Aggregate one metric into a struct, deriving CUPED-adjusted moments from unadjusted ones."""
    theta = zero_if_null(
        F.try_divide(F.covar_pop(covariate, outcome), F.var_pop(covariate))
    )
    user_counts = []
    means = []
    adjusted_means = []
    squared_std_errors = []
    for in_arm in (~F.col("in_b"), F.col("in_b")):
        x = F.when(in_arm, covariate)
        y = F.when(in_arm, outcome)
        variance = (
            F.var_samp(y)
            - 2 * theta * F.covar_samp(x, y)
            + theta * theta * F.var_samp(x)
        )
        user_counts.append(F.count(y))
        means.append(F.avg(y))
        adjusted_means.append(F.avg(y) - theta * F.avg(x))
        squared_std_errors.append(F.try_divide(F.abs(variance), F.count(y)))
    return F.struct(
        F.lit(metric).alias("metric"),
        user_counts[0].alias("users_a"),
        user_counts[1].alias("users_b"),
        means[0].alias("mean_a"),
        means[1].alias("mean_b"),
        (adjusted_means[1] - adjusted_means[0]).alias("effect"),
        F.sqrt(squared_std_errors[0] + squared_std_errors[1]).alias("standard_error"),
    )
