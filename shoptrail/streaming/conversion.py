"""Streaming page-flow conversion rates, with corrections for late-arriving events."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import any_of, collect_sorted_set
from shoptrail.functions.times import HOUR, from_epoch_seconds, period_index
from shoptrail.operators.actions import normalize_actions, session_rows
from shoptrail.operators.conversion import Flow, HopCounter, conversion_rates
from shoptrail.operators.timeline import deduplicate_with_counts
from shoptrail.runtime import cached, materialize, release_materialized
from shoptrail.sources.batch_tables import AppendTable, DailyTable
from shoptrail.streaming.base import MicroBatchJob

_SESSION_SLICE_KEYS = ["session_id", "slice"]
_FLAG_COLUMNS = ["stored", "reopened"]
_MAX_FILTER_TERMS = 16


def _in_hours(hours: list[int]) -> Column:
    """Build a predicate matching page views in ``hours``, which must be sorted ascending.

    Parquet skips pages using the min and max of an IN list, so one outlier timestamp would force a
    scan of everything in between. To avoid this, the list is split at its largest gaps.
    """
    indices_by_gap = sorted(range(1, len(hours)), key=lambda i: hours[i - 1] - hours[i])
    bounds = sorted([0, *indices_by_gap[: _MAX_FILTER_TERMS - 1], len(hours)])
    return any_of(
        F.col("slice").isin(hours[lo:hi]) for lo, hi in itertools.pairwise(bounds)
    )


class PageConversion(MicroBatchJob):
    """Publish single-hop conversion rates along ``flow`` after every batch.

    A late event splits one hop into two, so all page views are retained. Each hourly *slice* of a
    session is summarized in the ``stretches`` table by its first page, last page and hop counts.
    A batch aggregates its own views, rereads older ones only for the stored slices that received
    new events, and applies the resulting delta to the totals.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, flow: Flow):
        super().__init__(spark, folder)
        self._flow = flow
        self._counter = HopCounter(flow)
        counts_ddl = ", ".join(f"{name} bigint" for name in self._counter.names)
        self._views = AppendTable(
            spark,
            f"{folder}/views",
            "session_id string, slice bigint, action_time timestamp_ntz, page_id bigint, "
            "copies bigint",
        )
        self._stretches = DailyTable(
            spark,
            f"{folder}/stretches",
            "session_id string, slice bigint, hour_start timestamp_ntz, first_page bigint, "
            f"last_page bigint, {counts_ddl}",
            ["session_id", "hour_start"],
            "hour_start",
        )
        self._totals = AppendTable(spark, f"{folder}/totals", counts_ddl)

    def transform(self, log: DataFrame) -> DataFrame:
        hour = period_index("action_time", HOUR).alias("slice")
        actions_df = session_rows(normalize_actions(log))
        return actions_df.select("session_id", hour, "action_time", "page_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._stretches.awaits(batch_id):
            return
        with cached(deduplicate_with_counts(batch_df, *batch_df.columns)) as views_df:
            (max_hour,) = views_df.agg(F.max("slice")).first()
            if max_hour is None:
                return
            # Sort so that Parquet predicate pushdown can skip the hours a recount doesn't need.
            self._views.append(
                batch_id, views_df.sortWithinPartitions("slice"), reach=max_hour
            )
        with cached(
            self._with_stored(self._count(self._views.read_batch(batch_id)))
        ) as slices_df:
            recounted_df = self._recount(
                slices_df.filter("stored AND reopened").drop(*_FLAG_COLUMNS)
            )
            try:
                self._record(slices_df, recounted_df, batch_id)
            finally:
                release_materialized(recounted_df)

    def result(self) -> DataFrame:
        return conversion_rates(
            self._counter.totals(self._totals.read_latest()), self._flow
        )

    def _count(self, views_df: DataFrame) -> DataFrame:
        # A slice's views are spread across files, so map-side aggregation would save nothing.
        hour_start = from_epoch_seconds(F.col("slice") * HOUR).alias("hour_start")
        return self._counter.count_within_stretches(
            views_df.repartition(*_SESSION_SLICE_KEYS), hour_start
        )

    def _with_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Union the incoming slices with the ``stored`` slices of the same sessions.

        A slice present in both is flagged ``reopened``; each of its two rows holds partial counts.
        """
        window = Window.partitionBy("session_id").orderBy("slice")
        session_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        flags = {
            "untouched": F.bool_and("stored").over(session_window),
            "reopened": F.count("*").over(slice_window) > 1,
        }
        return (
            incoming_df.withColumn("stored", F.lit(False))
            .unionByName(self._stretches.read().withColumn("stored", F.lit(True)))
            .withColumns(flags)
            .filter("NOT untouched")
            .drop("untouched")
        )

    def _recount(self, reopened_df: DataFrame) -> DataFrame:
        """Recompute the slices in ``reopened_df`` from both their old and new page views."""
        (hours,) = reopened_df.agg(collect_sorted_set("slice")).first()
        if not hours:
            return reopened_df.limit(0)
        views_df = self._views.read_reaching(hours[0]).filter(_in_hours(hours))
        # With accurate size stats, Spark can broadcast a small key set and not shuffle the views.
        keys_df = materialize(reopened_df.select(_SESSION_SLICE_KEYS))
        try:
            return materialize(
                self._count(views_df.join(keys_df, _SESSION_SLICE_KEYS, "left_semi"))
            )
        finally:
            release_materialized(keys_df)

    def _record(
        self, slices_df: DataFrame, recounted_df: DataFrame, batch_id: int
    ) -> None:
        previous_df = slices_df.filter("stored").drop(*_FLAG_COLUMNS)
        current_df = (
            slices_df.filter("NOT reopened")
            .drop(*_FLAG_COLUMNS)
            .unionByName(recounted_df)
        )
        updates_df = (
            slices_df.filter("NOT (reopened OR stored)")
            .drop(*_FLAG_COLUMNS)
            .unionByName(recounted_df)
        )
        self._correct_totals(previous_df, current_df, batch_id)
        self._stretches.upsert(batch_id, updates_df)

    def _correct_totals(
        self, previous_df: DataFrame, current_df: DataFrame, batch_id: int
    ) -> None:
        """Retract the affected sessions' previous counts from the totals and add their new ones."""
        counter = self._counter
        corrected_df = (
            self._totals.read_latest(before=batch_id)
            .union(counter.add_crossings(current_df).select(*counter.names))
            .union(
                counter.add_crossings(previous_df).select(
                    *map(F.negative, counter.names)
                )
            )
        )
        self._totals.append(batch_id, counter.totals(corrected_df))
