"""Window functions for skewed keys that are too large for a single task.

``Window.partitionBy("session_id")`` sorts a whole session in one task, and a single crawler can
account for a third of the log. This module range-partitions each key's rows into slices. Slices are
sorted independently, and only one or two rows per slice are shuffled together to combine results
across slice boundaries. The results are identical to those of a standard window.

Callers first apply :func:`deduplicate_with_counts`, so duplicate rows can't inflate a slice. Time
slices default to one hour. If a key is still skewed within an hour, lower
``spark.shoptrail.sliceSeconds``; this setting never affects results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName, all_of, zero_if_null
from shoptrail.functions.times import HOUR, epoch_seconds, period_index

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"
_REPEATS_PER_BLOCK = 10_000


def deduplicate_with_counts(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the distinct values of ``columns``, with their row counts as ``copies``."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Copies are distributed across partitions in blocks, so no single task explodes a huge count.
    """
    block_start = F.explode(F.sequence(F.lit(1), count_col, F.lit(_REPEATS_PER_BLOCK)))
    blocks = df.filter(F.col(count_col) > 0).withColumn("_first", block_start)
    block_end = F.least(F.col("_first") + (_REPEATS_PER_BLOCK - 1), count_col)
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(index_col, F.explode(F.sequence("_first", block_end)))
        .drop("_first")
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys``, sorted ascending by ``order`` and sliced by ``slice_by``.

    ``slice_by`` must be non-decreasing in the sort order. Key and order columns must be non-null.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column

    def lead(self, df: DataFrame, **columns: str) -> DataFrame:
        """For each ``name=column``, add the value from the key's next row. Rows must not tie."""

        def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.lead(column).over(window) for name, column in columns.items()
            }

        slice_window = self._within_slice()
        sliced_df = self._dealt_out(df).withColumns(
            {
                **build_lead_columns(slice_window),
                "_opens": F.row_number().over(slice_window) == 1,
                "_closes": F.lead(_SLICE_COLUMN).over(slice_window).isNull(),
            }
        )
        # The last row of a slice takes its lead values from the first row of the next slice.
        boundary_df = (
            sliced_df.filter(F.col("_opens") | F.col("_closes"))
            .withColumns(
                build_lead_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
            .filter("_closes")
        )
        interior_df = sliced_df.filter(~F.col("_closes"))
        return interior_df.unionByName(boundary_df).drop(
            _SLICE_COLUMN, "_opens", "_closes"
        )

    def sum_before(
        self, df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the sum of ``value`` over the key's strictly earlier rows, or 0 if there are none."""
        slice_window = self._within_slice()
        running_sum = F.sum(value).over(slice_window)
        peer_sum = F.sum(value).over(
            slice_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        partial_df = self._carry(
            df,
            F.sum,
            value,
            output_col,
            zero_if_null(running_sum) - zero_if_null(peer_sum),
        )
        return partial_df.withColumn(
            output_col, F.col(output_col) + zero_if_null(_CARRY_COLUMN)
        ).drop(_CARRY_COLUMN)

    def running_min(
        self, df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the running minimum of ``value`` per key, including the current row and its ties."""
        partial_df = self._carry(
            df, F.min, value, output_col, F.min(value).over(self._within_slice())
        )
        return partial_df.withColumn(
            output_col, F.least(output_col, _CARRY_COLUMN)
        ).drop(_CARRY_COLUMN)

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice. Spark would skip this shuffle after a join on the key."""
        non_null_df = df.filter(all_of(map(F.isnotnull, self.keys)))
        return non_null_df.repartition(*self.keys, self.slice_by).withColumn(
            _SLICE_COLUMN, self.slice_by
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _carry(
        self,
        df: DataFrame,
        agg_func: Callable[[ColumnOrName], Column],
        value: ColumnOrName,
        output_col: str,
        slice_expr: Column,
    ) -> DataFrame:
        """Add ``slice_expr`` as ``output_col``, along with the aggregate of all earlier slices."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        # The slice aggregates reuse this exchange only if Spark can't push down further filters or
        # prune columns on their branch. So null keys are dropped first and every column is read.
        sliced_df = self._dealt_out(df)
        pruning_guard = F.max(F.hash(*df.columns)).isNotNull()
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(F.when(pruning_guard, agg_func(value)).alias(_CARRY_COLUMN))
            .withColumn(_CARRY_COLUMN, agg_func(_CARRY_COLUMN).over(preceding_window))
            .filter(F.isnotnull(_CARRY_COLUMN))
        )
        return (
            sliced_df.withColumn(output_col, slice_expr)
            .join(carry_df, slice_keys, "left")
            .drop(_SLICE_COLUMN)
        )


def _get_slice_seconds() -> int:
    return int(
        SparkSession.active().conf.get("spark.shoptrail.sliceSeconds", str(HOUR))
    )


def time_slice() -> Column:
    """Return the index of the time slice that contains ``action_time``."""
    return period_index("action_time", _get_slice_seconds())


def build_timeline_window(keys: Sequence[str], *tiebreakers: str) -> SlicedWindow:
    """Build a time-sliced window over ``keys``, ordered by ``action_time`` then ``tiebreakers``."""
    return SlicedWindow(keys, ["action_time", *tiebreakers], time_slice())


def add_forward_aggregate(
    df: DataFrame, keys: Sequence[str], seconds: int, output_col: str, agg_expr: Column
) -> DataFrame:
    """Add ``agg_expr`` over the key's rows from the current row's time to ``seconds`` later.

    The aggregate is recomputed for each row, so use this only for short windows.
    """
    return _add_lookahead_column(
        df,
        keys,
        seconds,
        output_col,
        lambda window: agg_expr.over(
            window.orderBy("_second").rangeBetween(0, seconds)
        ),
    )


def add_forward_asof_value(
    df: DataFrame, keys: Sequence[str], seconds: int, output_col: str, value: Column
) -> DataFrame:
    """Add the key's first non-null ``value`` from the current row's time to ``seconds`` later.

    This is a forward as-of join with a tolerance. Ties within a second use the smallest value.
    """
    earliest_match = F.min(
        F.when(value.isNotNull(), F.struct("_second", value.alias("value")))
    )

    def build_asof_value(window: WindowSpec) -> Column:
        next_match = earliest_match.over(window.orderBy(F.desc("_second")))
        return F.when(
            next_match["_second"] <= F.col("_second") + seconds, next_match["value"]
        )

    return _add_lookahead_column(df, keys, seconds, output_col, build_asof_value)


def _add_lookahead_column(
    df: DataFrame,
    keys: Sequence[str],
    seconds: int,
    output_col: str,
    window_func: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add a column computed over time slices that each overlap the next by ``seconds``."""
    slice_seconds = max(seconds, _get_slice_seconds())
    row_slice = F.floor(F.col("_second") / slice_seconds)
    overlapping_slices = F.sequence(
        F.floor((F.col("_second") - seconds) / slice_seconds), row_slice
    )
    return (
        df.withColumn("_second", epoch_seconds("action_time"))
        .withColumn(_SLICE_COLUMN, F.explode(overlapping_slices))
        .repartition(*keys, _SLICE_COLUMN)
        .withColumn(output_col, window_func(Window.partitionBy(*keys, _SLICE_COLUMN)))
        .filter(F.col(_SLICE_COLUMN) == row_slice)
        .drop(_SLICE_COLUMN, "_second")
    )
