"""Navigation path analysis. A path is a session's pages ordered by time, then by page id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import (
    zero_if_null,
    collect_sorted_set,
    sum_if,
    sum_each,
    value_counts,
)
from shoptrail.functions.times import epoch_seconds, from_epoch_seconds, seconds_between
from shoptrail.operators.actions import is_order, is_payment, session_rows
from shoptrail.operators.ranking import top
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.operators.timeline import (
    deduplicate_with_counts,
    time_slice,
    build_timeline_window,
)

COPIES_PER_BLOCK = 1_000

# Base offset for synthetic slice ids, low enough never to collide with a real time slice.
_SPARE_SLICES = -(2**62)


def page_views(actions: DataFrame) -> DataFrame:
    """Deduplicate to one row per session, second and page, with the row count as ``copies``."""
    return deduplicate_with_counts(
        session_rows(actions), "session_id", "action_time", "page_id"
    )


def with_next_view(views: DataFrame) -> DataFrame:
    """Add ``next_page`` and ``next_time`` to :func:`page_views`; null at the end of a path."""
    path_window = build_timeline_window(["session_id"], "page_id")
    return path_window.lead(views, next_page="page_id", next_time="action_time")


def page_moves(steps: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Convert :func:`with_next_view` rows into page transitions.

    Returns ``from_page``, ``to_page``, ``seconds`` and the transition count ``moves``. Each log row
    contributes one transition. All but the last duplicate of a view are zero-second
    self-transitions, and the last row of a path has a null ``to_page``.
    """
    page = F.col("page_id")

    def build_transition(to_page: Column, seconds: Column, count: Column) -> Column:
        return F.struct(
            to_page.alias("to_page"), seconds.alias("seconds"), count.alias("moves")
        )

    to_next = build_transition(
        F.col("next_page"), seconds_between("action_time", "next_time"), F.lit(1)
    )
    to_self = build_transition(page, F.lit(0), F.col("copies") - 1)
    transitions = steps.select(
        *keep_cols, page.alias("from_page"), F.inline(F.array(to_next, to_self))
    )
    return transitions.filter(F.col("moves") > 0)


def page_hops(
    actions: DataFrame, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Return every pair of consecutive views in a path, with its 1-based ``step``.

    Duplicate rows are pre-aggregated, so each session slice is shuffled once, as counts of its
    distinct views. All it needs from the session's other slices is the number of preceding rows and
    the next view.
    """
    # With a nullable key, Spark would filter nulls on one side of the join and scan once per side.
    keys = [zero_if_null(time_slice()).alias("slice"), "session_id"]
    encoded_view = F.concat_ws(" ", epoch_seconds("action_time"), "page_id")
    slices = (
        session_rows(actions)
        .groupBy(keys)
        .agg(value_counts(encoded_view).alias("tally"))
    )
    boundaries = _with_slice_boundaries(slices, copies_per_block).hint("shuffle_hash")
    window_sql = "PARTITION BY slice, session_id ORDER BY second, page"
    return (
        slices.join(boundaries, ["slice", "session_id"], "right")
        .selectExpr(
            "slice", "session_id", "before", "after", "inline(coalesce(tally, block))"
        )
        .selectExpr(
            "*",
            f"{_decode_view_sql('item')}.second AS second",
            f"{_decode_view_sql('item')}.page AS page",
        )
        .selectExpr(
            "*",
            f"before + sum(count) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS last",
            f"coalesce(lead(second) OVER ({window_sql}), after.second) AS next_second",
            f"coalesce(lead(page) OVER ({window_sql}), after.page) AS next_page",
        )
        .selectExpr(
            "*",
            f"explode(sequence(last - least(count, {copies_per_block:d}) + 1, last)) AS step",
        )
        .filter("step < last OR next_page IS NOT NULL")
        .select(
            "session_id",
            "step",
            F.col("page").alias("from_page"),
            F.expr("if(step < last, page, next_page) AS to_page"),
            from_epoch_seconds("second").alias("from_time"),
            F.expr("if(step < last, 0, next_second - second) AS seconds"),
        )
    )


def _decode_view_sql(encoded_view: str) -> str:
    """Build the SQL that decodes an encoded view into a struct of ``second`` and ``page``."""
    second, page = (
        f"bigint(substring_index({encoded_view}, ' ', {index}))" for index in (1, -1)
    )
    return f"named_struct('second', {second}, 'page', {page})"


def _with_slice_boundaries(slices: DataFrame, copies_per_block: int) -> DataFrame:
    """Compute each slice's preceding row count (``before``) and next view (``after``).

    A slice explodes only the last block of a view's duplicates. Each earlier ``block`` is emitted
    as a synthetic slice, which spreads heavily duplicated views across tasks to avoid skew.
    """

    def sum_counts_sql(entries: str) -> str:
        return f"aggregate({entries}.count, 0L, (total, more) -> total + more)"

    block_size = f"{copies_per_block:d}"
    view_offset = sum_counts_sql(
        f"filter(tally, one -> {_decode_view_sql('one.item')} < {_decode_view_sql('flood.item')})"
    )
    hot_view = f"named_struct('item', flood.item, 'spare', flood.count - {block_size}, 'within', {view_offset})"
    window_sql = "PARTITION BY session_id ORDER BY slice"
    block_offset = "before + flood.within + skipped"
    block = f"named_struct('item', flood.item, 'count', least(flood.spare - skipped, {block_size}))"
    return (
        slices.selectExpr(
            "slice",
            "session_id",
            f"{sum_counts_sql('tally')} AS size",
            f"array_min(transform(tally.item, item -> {_decode_view_sql('item')})) AS first",
            f"transform(filter(tally, one -> one.count > {block_size}), flood -> {hot_view}) AS floods",
        )
        .selectExpr(
            "*",
            f"sum(size) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) - size AS before",
            f"lead(first) OVER ({window_sql}) AS after",
        )
        .selectExpr("*", "explode(concat(array(NULL), floods)) AS flood")
        .selectExpr(
            "*", f"explode_outer(sequence(0, flood.spare - 1, {block_size})) AS skipped"
        )
        .selectExpr(
            f"coalesce({_SPARE_SLICES} + {block_offset}, slice) AS slice",
            "session_id",
            f"coalesce({block_offset}, before) AS before",
            f"if(flood IS NULL, after, {_decode_view_sql('flood.item')}) AS after",
            f"if(flood IS NULL, NULL, array({block})) AS block",
        )
    )


def transition_matrix(actions: DataFrame) -> DataFrame:
    """Compute each transition's count, sessions and probability. A null ``to_page`` is an exit."""
    transitions = page_moves(with_next_view(page_views(actions)), ["session_id"])
    matrix = transitions.groupBy("from_page", "to_page").agg(
        *sum_each("moves"), F.count_distinct("session_id").alias("sessions")
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_page"))
    return matrix.withColumn("probability", F.col("moves") / outgoing_total)


def first_page() -> Column:
    """Return an aggregate expression for the first page of a path."""
    return F.min(F.struct("action_time", "page_id"))["page_id"]


def page_engagement(actions: DataFrame) -> DataFrame:
    """Compute each page's views, sessions, entries, exits, bounces and mean and median dwell time.

    Dwell time is the number of seconds until the next view. The median is exact and is computed
    from a per-page histogram of whole seconds rather than from individual views.
    """
    transitions = page_moves(with_next_view(page_views(actions)))
    seconds, count = F.col("seconds"), F.col("moves")
    dwell_stats = (
        transitions.groupBy(F.col("from_page").alias("page_id"), "seconds")
        .agg(*sum_each("moves"))
        .groupBy("page_id")
        .agg(
            F.sum(count).alias("views"),
            sum_if(seconds.isNull(), count).alias("exits"),
            F.try_divide(F.sum(seconds * count), sum_if(seconds >= 0, count)).alias(
                "avg_dwell"
            ),
            F.percentile(seconds, 0.5, count).alias("median_dwell"),
        )
    )
    sessions = summarize_sessions(
        actions,
        first_page().alias("landing_page"),
        F.collect_set("page_id").alias("pages"),
    )
    visit_stats = (
        sessions.withColumn("page_id", F.explode("pages"))
        .groupBy("page_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("page_id") == F.col("landing_page")).alias("entries"),
            F.count_if(F.col("step_length") == 1).alias("bounces"),
        )
    )
    return dwell_stats.join(visit_stats, "page_id").select(
        "page_id",
        "views",
        "sessions",
        "entries",
        "exits",
        "bounces",
        "avg_dwell",
        "median_dwell",
    )


def pages_in_order() -> Column:
    """Return an aggregate of a session slice's ``pages`` in path order, with views deduplicated."""
    return collect_sorted_set(F.struct("action_time", "page_id"))["page_id"].alias(
        "pages"
    )


def _collapse_reloads(df: DataFrame) -> DataFrame:
    """Remove consecutive duplicates from ``pages``."""
    collapsed = F.filter(
        "pages", lambda page, index: ~page.eqNullSafe(F.get("pages", index - 1))
    )
    return df.withColumn("pages", collapsed)


def _split_paths(actions: DataFrame, length: int) -> DataFrame:
    """Split paths into short ``pages`` arrays that together contain each run of ``length`` once.

    Each long session slice becomes its own segment. Runs that cross slice boundaries are covered by
    one extra session-level segment, in which the middle of every long slice is replaced by a null.
    """
    slices = _collapse_reloads(
        session_rows(actions)
        .groupBy("session_id", time_slice().alias("slice"))
        .agg(pages_in_order())
    )
    overlap = length - 1
    is_long = F.size("pages") > 2 * overlap
    boundary_pages = F.concat(
        F.slice("pages", 1, overlap),
        F.array(F.lit(None)),
        F.slice("pages", -overlap, overlap),
    )
    session_segment = F.lit(None)
    segment_ids = F.when(is_long, F.array(session_segment, "slice")).otherwise(
        F.array(session_segment)
    )
    pages = (
        F.when(is_long & F.isnull("piece"), boundary_pages)
        .otherwise(F.col("pages"))
        .alias("pages")
    )
    ordered_pages = F.sort_array(F.collect_list(F.struct("slice", pages)))["pages"]
    return _collapse_reloads(
        slices.withColumn("piece", F.explode(segment_ids))
        .groupBy("session_id", "piece")
        .agg(F.flatten(ordered_pages).alias("pages"))
    )


def top_page_runs(actions: DataFrame, length: int = 4, k: int = 100) -> DataFrame:
    """Return the top ``k`` runs of ``length`` consecutive pages by sessions, ignoring reloads."""
    if length < 2:
        raise ValueError(f"A run needs at least two pages, not {length}.")
    page_cols = {
        f"page_{offset}": F.get("pages", F.col("at") + offset)
        for offset in range(length)
    }
    runs = (
        _split_paths(actions, length)
        .select("session_id", "pages", F.posexplode("pages").alias("at", "page"))
        .withColumns(page_cols)
        .dropna(subset=list(page_cols))
        .groupBy(*page_cols)
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count("*").alias("occurrences"),
        )
        .withColumn("pages", F.array(*page_cols))
    )
    ranked = top(runs, [F.desc("sessions"), F.desc("occurrences"), "pages"], k)
    return ranked.select("rank", "pages", "sessions", "occurrences")


def landing_page_conversion(actions: DataFrame) -> DataFrame:
    """Compute ordering and paying session counts and time to first order for each landing page."""
    views = deduplicate_with_counts(
        session_rows(actions),
        "session_id",
        "action_time",
        "page_id",
        is_order().alias("orders"),
        is_payment().alias("pays"),
    )
    has_order = F.col("orders")
    first_order_time = F.min(F.when(has_order, F.col("action_time")))
    sessions = (
        build_timeline_window(["session_id"])
        .sum_before(views, "copies", "rows_before")
        .groupBy("session_id")
        .agg(
            first_page().alias("landing_page"),
            F.bool_or("pays").alias("paid"),
            seconds_between(F.min("action_time"), first_order_time).alias(
                "seconds_to_order"
            ),
            F.min(F.when(has_order, F.col("rows_before"))).alias("rows_before_order"),
        )
    )
    return sessions.groupBy("landing_page").agg(
        F.count("*").alias("sessions"),
        F.count("seconds_to_order").alias("ordering_sessions"),
        F.count_if("paid").alias("paying_sessions"),
        (F.count("seconds_to_order") / F.count("*")).alias("order_rate"),
        F.avg("seconds_to_order").alias("avg_seconds_to_order"),
        F.avg("rows_before_order").alias("avg_rows_before_order"),
    )
