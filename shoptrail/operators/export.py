"""Flatten reports to match the table schemas of the report database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.ratios import rounded_ratio
from shoptrail.functions.text import null_if_empty

RUN_ID = "taskid"


def with_run_id(report: DataFrame, run_id: str) -> DataFrame:
    """Prepend a constant run id column."""
    return report.select(F.lit(run_id).alias(RUN_ID), "*")


def select_with_report_names(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, removing underscores from their names to match the report tables."""
    return df.select(*[F.col(name).alias(name.replace("_", "")) for name in columns])


def _join_with_commas(column: str) -> Column:
    return null_if_empty(F.array_join(F.col(column).cast("array<string>"), ","))


def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """Format sessions as strings; keywords and categories are comma-separated, or null if empty."""
    return sessions.select(
        F.col("session_id").alias("sessionid"),
        F.col("start_time").cast("string").alias("starttime"),
        _join_with_commas("search_keywords").alias("searchkeywords"),
        _join_with_commas("click_category_ids").alias("clickcategoryids"),
    )


def flatten_conversion(rates: DataFrame) -> DataFrame:
    """Serialize a flow's step rates as one string, like ``1_2=0.500000|2_3=0.000000|3_4=null``."""
    rate = F.coalesce(
        rounded_ratio("hop_count", "base_count", 6).cast("string"), F.lit("null")
    )
    entry = F.format_string("%s_%s=%s", "from_page", "to_page", rate).alias("entry")
    sorted_entries = F.sort_array(F.collect_list(F.struct("step", entry)))["entry"]
    return rates.agg(F.array_join(sorted_entries, "|").alias("convert"))
