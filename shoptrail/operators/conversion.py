"""Page flow conversion: single-hop conversion rates and ordered funnels.

A *leg* is a pair of consecutive pages in a flow. Single-hop conversion counts every occurrence of a
leg, whether or not the session completed the earlier legs, so a rate can exceed 1. The ordered
funnel requires the earlier steps.

Both split each session into time slices (*stretches*). Each slice is shuffled as one row holding
its distinct views, at most one per second and page. It is then reduced to a few numbers, and only
those are combined per session.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import array_literal, sum_each
from shoptrail.functions.times import day_of
from shoptrail.operators.actions import session_rows
from shoptrail.operators.audience import demographic_segment, with_profiles
from shoptrail.operators.paths import pages_in_order
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.timeline import time_slice

Flow = Sequence[int]


def flow_legs(flow: Flow) -> list[tuple[int, int]]:
    """Return the consecutive page pairs of ``flow``, which must have at least two pages."""
    if len(flow) < 2:
        raise ValueError(f"A page flow needs at least two pages, not {list(flow)}.")
    if min(flow) < 0:
        raise ValueError(f"Page ids can't be negative: {list(flow)}.")
    return list(itertools.pairwise(flow))


def hops_in_flow(hops: DataFrame, flow: Flow) -> DataFrame:
    """Keep the hops whose ``from_page`` and ``to_page`` match a leg of ``flow``."""
    legs = array_literal(flow_legs(flow), "array<array<bigint>>")
    return hops.filter(F.array_contains(legs, F.array("from_page", "to_page")))


def _views_counter(page: int) -> str:
    return f"views_{page:d}"


def _hops_counter(from_page: int, to_page: int) -> str:
    return f"hops_{from_page:d}_{to_page:d}"


def flow_counter_names(flow: Flow) -> list[str]:
    """Return the first-page and per-leg count columns. Each is the denominator for the next."""
    hop_cols = [_hops_counter(*leg) for leg in flow_legs(flow)]
    return [_views_counter(flow[0]), *hop_cols]


class HopCounter:
    """Counts the views and hops needed for a flow's conversion rates, in the columns ``names``."""

    def __init__(self, flow: Flow):
        self.names = sorted(set(flow_counter_names(flow)))
        self._legs = sorted(set(flow_legs(flow)))
        self._pages = sorted({flow[0]} | {src for src, dst in self._legs if src == dst})

    def count(self, actions: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row per session and time slice, with its counts and ``extra_aggs``."""
        views = actions.withColumns({"slice": time_slice(), "copies": F.lit(1)})
        return self.add_crossings(self.count_within_stretches(views, *extra_aggs))

    def count_within_stretches(
        self, views: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        """Compute each slice's ``first_page``, ``last_page`` and counts, without its outgoing hop.

        ``views`` holds session rows with their ``slice`` and occurrence count (``copies``).
        """
        view_aggs = [
            F.expr(f"sum(if(page_id = {page}, copies, 0))").alias(_views_counter(page))
            for page in self._pages
        ]
        slices = views.groupBy("session_id", "slice").agg(
            pages_in_order(), *view_aggs, *extra_aggs
        )
        # For each view, the 1-based index of the leg it forms with the next view, or 0 if none.
        legs = array_literal(self._legs, "array<array<bigint>>")
        leg_ids = F.transform(
            "pages",
            lambda page, i: F.array_position(
                legs, F.array(page, F.get("pages", i + 1))
            ),
        )

        def count_sql(array_col: str, value: int) -> str:
            return f"(size({array_col}) - size(array_remove({array_col}, {value}L)))"

        def count_hops(leg_id: int, src: int, dst: int) -> Column:
            # Views are deduplicated within a slice, so add each duplicate back as a self-loop.
            duplicates = f"{_views_counter(src)} - {count_sql('pages', src)}"
            return F.expr(
                f"{count_sql('taken', leg_id)} + {duplicates if src == dst else '0L'}"
            )

        counts = {
            _hops_counter(*leg): count_hops(i + 1, *leg)
            for i, leg in enumerate(self._legs)
        }
        endpoints = {
            "first_page": F.element_at("pages", 1),
            "last_page": F.element_at("pages", -1),
        }
        slice_counts = slices.withColumn("taken", leg_ids).withColumns(
            counts | endpoints
        )
        return slice_counts.drop("pages", "taken")

    def add_crossings(self, slices: DataFrame) -> DataFrame:
        """Update each slice's counts with the hop into the next slice of the same session."""
        session_window = Window.partitionBy("session_id").orderBy("slice")
        counts = {}
        for src, dst in self._legs:
            name = _hops_counter(src, dst)
            counts[name] = F.expr(
                f"{name} + if(last_page = {src} AND next_page = {dst}, 1, 0)"
            )
        with_next_page = slices.withColumn(
            "next_page", F.lead("first_page").over(session_window)
        )
        return with_next_page.withColumns(counts)

    def totals(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Sum the counts, overall or per ``by`` group."""
        return counts.groupBy(*by).agg(*sum_each(*self.names)).fillna(0, self.names)


def conversion_rates(
    totals: DataFrame, flow: Flow, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a flow's counts into one row per step; a zero denominator gives a null rate."""
    count_cols = flow_counter_names(flow)
    steps = [
        f"{step}, {from_page}L, {to_page}L, {count_cols[step]}, {count_cols[step - 1]}"
        for step, (from_page, to_page) in enumerate(flow_legs(flow), start=1)
    ]
    columns = "step, from_page, to_page, hop_count, base_count"
    unpivoted = totals.selectExpr(
        *by, f"stack({len(steps)}, {', '.join(steps)}) AS ({columns})"
    )
    return unpivoted.withColumn("rate", F.try_divide("hop_count", "base_count"))


def flow_conversion(actions: DataFrame, flow: Flow) -> DataFrame:
    """Compute single-hop conversion over all sessions, with one row per leg of ``flow``."""
    counter = HopCounter(flow)
    return conversion_rates(counter.totals(counter.count(session_rows(actions))), flow)


def session_counts(
    actions: DataFrame, counter: HopCounter, *min_cols: str
) -> DataFrame:
    """Return each session's counts and its minimum of each column in ``min_cols``."""
    min_aggs = [F.min(name).alias(name) for name in min_cols]
    slices = counter.count(session_rows(actions), *min_aggs)
    return slices.groupBy("session_id").agg(*min_aggs, *sum_each(*counter.names))


def daily_conversion(actions: DataFrame, flow: Flow) -> DataFrame:
    """Compute single-hop conversion per ``day``, attributing each session to its start date."""
    counter = HopCounter(flow)
    sessions = session_counts(actions, counter, "action_time")
    totals = counter.totals(sessions.withColumn("day", day_of("action_time")), ["day"])
    return conversion_rates(totals, flow, ["day"])


def segment_conversion(actions: DataFrame, users: DataFrame, flow: Flow) -> DataFrame:
    """Compute single-hop conversion per ``sex`` and ``age_band`` for the sessions of ``users``."""
    counter = HopCounter(flow)
    segment = demographic_segment()
    counts = session_counts(actions, counter, "user_id")
    sessions = with_profiles(counts, users).withColumns(segment)
    return conversion_rates(
        counter.totals(sessions, list(segment)), flow, list(segment)
    )


def flow_drop_offs(transitions: DataFrame, flow: Flow, k: int = 3) -> DataFrame:
    """Return the top ``k`` drop-off destinations per step, given a transition matrix.

    ``went_to`` is null for site exits, and ``share`` is relative to all transitions from the step's
    page. Self-loops don't count as drop-offs.
    """
    legs = F.posexplode(array_literal(flow_legs(flow), "array<array<bigint>>")).alias(
        "at", "leg"
    )
    page = F.col("from_page")
    went_to = F.col("went_to")
    leg = F.col("leg")
    drop_offs = (
        transitions.select(
            page, F.col("to_page").alias("went_to"), "moves", "probability", legs
        )
        .filter(
            (page == leg[0]) & ~went_to.eqNullSafe(leg[1]) & ~went_to.eqNullSafe(page)
        )
        .withColumns(
            {"step": F.col("at") + 1, "to_page": leg[1], "share": F.col("probability")}
        )
    )
    ranked = top_per_group(drop_offs, ["step"], [F.desc("moves"), "went_to"], k)
    return ranked.select(
        "step", "from_page", "to_page", "rank", "went_to", "moves", "share"
    )


def _compute_funnel_depth(actions: DataFrame, flow: Flow) -> DataFrame:
    """Count the steps ``reached`` in order by each session that viewed a flow page.

    Each slice is reduced to a state transition table that maps every possible entry step to an exit
    step. Composing a session's tables in order gives the exact depth.
    """
    flow_pages = array_literal(list(flow), "array<bigint>")

    def advance(depth: Column, page: Column) -> Column:
        return F.when(F.get(flow_pages, depth) == page, depth + 1).otherwise(depth)

    entry_steps = F.sequence(F.lit(0), F.lit(len(flow)))
    exit_steps = F.transform(
        entry_steps, lambda step: F.aggregate("pages", step, advance)
    )
    slices = (
        session_rows(actions.filter(F.col("page_id").isin(*flow)))
        .groupBy("session_id", time_slice().alias("slice"))
        .agg(pages_in_order())
        .withColumn("left_at", exit_steps)
    )
    sorted_tables = F.sort_array(F.collect_list(F.struct("slice", "left_at")))[
        "left_at"
    ]
    final_depth = F.aggregate(
        sorted_tables, F.lit(0), lambda depth, table: table[depth]
    )
    return slices.groupBy("session_id").agg(final_depth.alias("reached"))


def ordered_funnel(actions: DataFrame, flow: Flow) -> DataFrame:
    """Count the sessions that reach each step in order, allowing other pages in between."""
    steps = range(1, len(flow_legs(flow)) + 2)
    totals = _compute_funnel_depth(actions, flow).agg(
        F.array(*[F.count_if(F.col("reached") >= step) for step in steps]).alias(
            "totals"
        )
    )
    index = F.col("index")
    return totals.select(
        "totals", F.posexplode("totals").alias("index", "sessions")
    ).select(
        (index + 1).alias("step"),
        F.get(array_literal(list(flow), "array<bigint>"), index).alias("page_id"),
        "sessions",
        F.try_divide("sessions", F.get("totals", index - 1)).alias("step_rate"),
        F.try_divide("sessions", F.get("totals", 0)).alias("overall_rate"),
    )
