"""Page navigation as an absorbing Markov chain that ends in payment or drop-off.

Paying sessions are truncated at their first payment. A page's metric is its own contribution plus
the expected metric of the next page, so all metrics are solved as flows over reversed transitions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_bucket, zero_if_null, sum_if, sum_each
from shoptrail.graph.flow import solve_flow
from shoptrail.graph.strong_components import strongly_connected_components
from shoptrail.operators.actions import is_payment, session_rows
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.paths import page_moves, page_views, with_next_view
from shoptrail.runtime import (
    materialize,
    materialize_step,
    release_materialized,
    supersede,
)

PAGES_PER_BLOCK = 100

_TOLERANCE = 1e-11
_ROUNDING_TOLERANCE = 1e-9


def count_page_transitions(actions: DataFrame) -> DataFrame:
    """Count ``moves`` per page pair. A null ``to_page`` ends a journey, ``paid`` or not."""
    first_payments = (
        session_rows(actions.filter(is_payment()))
        .groupBy("session_id")
        .agg(F.min("action_time").alias("paid_at"))
    )
    paid_at = F.col("paid_at")
    views = join_aggregate(page_views(actions), first_payments, "session_id", "left")
    journey_views = views.filter(paid_at.isNull() | (F.col("action_time") <= paid_at))
    is_conversion = F.isnull("to_page") & paid_at.isNotNull()
    return (
        page_moves(with_next_view(journey_views), ["paid_at"])
        .groupBy("from_page", "to_page")
        .agg(*sum_each("moves"), sum_if(is_conversion, "moves").alias("paid"))
    )


def _build_markov_chain(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-page counts and reversed links from each page to its predecessors.

    Reloads (self-loops) only prolong a visit, so they are excluded from the links and ``exits``.
    """
    transitions = materialize(count_page_transitions(actions))
    is_exit = ~F.col("from_page").eqNullSafe(F.col("to_page"))
    incoming_counts = transitions.groupBy(F.col("to_page").alias("node")).agg(
        *sum_each("moves")
    )
    pages = materialize(
        transitions.groupBy(F.col("from_page").alias("node"))
        .agg(
            F.sum("moves").alias("views"),
            sum_if(is_exit, "moves").alias("exits"),
            *sum_each("paid")
        )
        .join(incoming_counts, "node", "left")
        .withColumn("starts", F.col("views") - zero_if_null("moves"))
        .drop("moves")
    )
    links = (
        transitions.filter(is_exit & F.isnotnull("to_page"))
        .join(pages, F.col("from_page") == F.col("node"))
        .select("to_page", "from_page", F.col("moves") / F.col("exits"))
    )
    return pages, links.toDF("src", "dst", "share")


def _add_absorption_stats(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Add each page's ``pay_probability`` and ``expected_moves`` until absorption."""
    paying = F.col("paying")
    supply = pages.withColumn("paying", F.explode(F.lit([True, False]))).select(
        "node",
        paying,
        (
            F.when(paying, F.col("paid")).otherwise(F.col("views")) / F.col("exits")
        ).alias("amount"),
    )
    probability = F.greatest(F.lit(0.0), F.least(sum_if(paying, "amount"), F.lit(1.0)))
    stats = (
        solve_flow(links, supply, _TOLERANCE)
        .groupBy("node")
        .agg(
            probability.alias("pay_probability"),
            sum_if(~paying, "amount").alias("expected_moves"),
        )
    )
    return pages.join(stats, "node")


def _expected_visits_by_inversion(links: DataFrame) -> DataFrame:
    """Compute expected visits per ``node`` by inverting the matrix of each small ``component``."""

    def invert(component: pa.Table) -> pa.Table:
        src, dst, share = (
            component[name].to_numpy() for name in ("src", "dst", "share")
        )
        nodes = np.unique(src)
        matrix = np.eye(len(nodes))
        np.subtract.at(
            matrix, (nodes.searchsorted(dst), nodes.searchsorted(src)), share
        )
        return pa.table(
            {"node": nodes.astype(np.int64), "stays": np.linalg.inv(matrix).diagonal()}
        )

    return links.groupBy("component").applyInArrow(invert, "node bigint, stays double")


def expected_visits(
    nodes: DataFrame, links: DataFrame, pages_per_block: int
) -> DataFrame:
    """Compute the expected number of visits (``stays``) to each ``node``, starting from that node.

    A visitor who leaves a page's strongly connected component never returns, so each page needs a
    flow over its own component only, and singleton components need none. Flows are solved in
    batches of about ``pages_per_block`` per component, which bounds the state rows per page.
    Components of at most that many pages are each solved directly in a single task.
    """
    components = strongly_connected_components(nodes, links)
    block = hash_bucket(F.ceil(F.col("size") / pages_per_block), "node")
    cyclic_nodes = materialize(
        components.filter(F.col("size") > 1).withColumn("block", block)
    )
    node_components = cyclic_nodes.select("node", "component", "size")
    src_nodes, dst_nodes = (
        node_components.withColumnRenamed("node", name) for name in ("src", "dst")
    )
    internal_links = materialize(
        links.join(src_nodes, "src").join(dst_nodes, ["dst", "component", "size"])
    )
    is_large = F.col("size") > pages_per_block
    singletons = nodes.join(cyclic_nodes, "node", "anti").select(
        "node", F.lit(1.0).alias("stays")
    )
    visits = singletons.union(
        _expected_visits_by_inversion(internal_links.filter(~is_large))
    )
    for block_id in range(
        cyclic_nodes.filter(is_large).agg(zero_if_null(F.max("block") + 1)).first()[0]
    ):
        block_nodes = cyclic_nodes.filter(is_large & (F.col("block") == block_id))
        supply = block_nodes.select(
            "node", F.col("node").alias("counted"), F.lit(1.0).alias("amount")
        )
        solution = materialize_step(
            solve_flow, internal_links.filter(is_large), supply, _TOLERANCE
        )
        visits = supersede(
            visits, visits.union(solution.filter("node = counted").drop("counted"))
        )
        release_materialized(solution)
    return visits


def payment_probability(actions: DataFrame) -> DataFrame:
    """Return each page's probability of eventual payment and expected remaining transitions."""
    pages = _add_absorption_stats(*_build_markov_chain(actions)).withColumnRenamed(
        "node", "page_id"
    )
    return pages.select("page_id", "views", "pay_probability", "expected_moves")


def removal_effect(
    actions: DataFrame, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return the site's conversion rate and, per page, the rate if all its visitors dropped off.

    The lost conversion is the probability of reaching the page times the probability of paying
    from there, so the chain isn't rebuilt for each page.
    """
    pages, links = _build_markov_chain(actions)
    visits = expected_visits(pages.select("node"), links, pages_per_block)
    pages = materialize(_add_absorption_stats(pages, links).join(visits, "node"))
    pay_probability = F.col("pay_probability")
    conversion = F.col("conversion")
    num_journeys = pages.agg(F.sum("starts")).scalar()
    # In a chain fitted to the journeys, the expected visits per journey equal the observed mean.
    reach_probability = F.col("exits") / num_journeys / F.col("stays")
    remaining = conversion - reach_probability * pay_probability
    conversion_without = F.when(
        remaining > conversion * _ROUNDING_TOLERANCE, remaining
    ).otherwise(0.0)
    return (
        pages.withColumn(
            "conversion",
            pages.agg(F.sum(F.col("starts") * pay_probability)).scalar() / num_journeys,
        )
        .select(
            F.col("node").alias("page_id"),
            conversion,
            conversion_without.alias("conversion_without"),
        )
        .withColumn("kept_share", F.try_divide("conversion_without", conversion))
    )
