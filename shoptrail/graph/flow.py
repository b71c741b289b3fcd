"""Solver for ``amount = supply + flow(amount)``, where ``flow`` sends a share along every link.

Each pass propagates the residual through the graph for several steps, then takes the linear
combination of those steps that minimizes the residual (restarted GMRES). This needs as few as half
the steps of power iteration, whose late convergence is slowed by small closed cycles. The links
stay partitioned, and only the latest residual is shuffled. Long chains and cycles slow down any
combination of steps, so when a pass converges slowly the solver switches to two-hop links, provided
that this adds few links.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import array_literal, hash_bucket, zero_if_null
from shoptrail.runtime import (
    cached,
    materialize,
    release_materialized,
    get_shuffle_partitions,
    supersede,
)

STEPS_PER_PASS = 10
MAX_LINKS_PER_SHARD = 100_000
FLOWS_PER_TASK = 100_000

_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(STEPS_PER_PASS + 1)]
# Steps materialized together reuse shuffles, but the plan grows quadratically with their number.
_STEPS_PER_TABLE = 4
_MIN_SCALE = 1e-3
# A pass is slow if more than this fraction of the squared residual remains.
_SLOW_CONVERGENCE_THRESHOLD = 0.1

_PushFunction = Callable[[DataFrame], DataFrame]


def solve_flow(
    links: DataFrame,
    supply: DataFrame,
    tolerance: float,
    max_links_per_shard: int = MAX_LINKS_PER_SHARD,
) -> DataFrame:
    """Solve for ``amount`` per ``node``, where ``links`` send a ``share`` from ``src`` to ``dst``.

    ``supply`` has ``node`` and ``amount`` columns. Any other columns identify independent systems
    that are solved together. Unreachable nodes are omitted. All flow must eventually decay to
    zero. Iteration stops once no residual exceeds ``tolerance`` times its amount.
    """
    keys = [
        "node",
        *(name for name in supply.columns if name not in ("node", "amount")),
    ]
    residual = F.col("residual_0")
    is_unconverged = F.abs(residual) > tolerance * F.greatest(
        F.abs("amount"), F.lit(_MIN_SCALE)
    )
    links = materialize(links.select("src", "dst", "share"))
    state = steps = materialize(
        supply.withColumns(
            {"residual_0": F.col("amount").cast("double"), "amount": F.lit(0.0)}
        )
    )
    num_systems = state.select(keys[1:]).distinct().count()
    while True:
        with _partition_links(links, keys, max_links_per_shard, num_systems) as push:
            for num_passes in itertools.count(1):
                if state.filter(is_unconverged).isEmpty():
                    release_materialized(links)
                    return state.drop("residual_0")
                steps = _propagate_residuals(state, steps, keys, push, STEPS_PER_PASS)
                weights, residual_ratio = _best_mix(steps)
                state = _apply_step_weights(steps, weights)
                # Back off exponentially so two-hop attempts never cost more than the prior passes.
                if (
                    residual_ratio > _SLOW_CONVERGENCE_THRESHOLD
                    and num_passes.bit_count() == 1
                ):
                    if (
                        two_hop_links := _build_two_hop_links(
                            links, num_passes * STEPS_PER_PASS
                        )
                    ) is not None:
                        break
            # Two-hop links skip every other step, so add one single-hop step to the residual.
            steps = _propagate_residuals(state, steps, keys, push, 1)
        state = steps.select(
            *keys, "amount", (residual + F.col("residual_1")).alias("residual_0")
        )
        release_materialized(links)
        links = two_hop_links


@contextmanager
def _partition_links(
    links: DataFrame, keys: list[str], shard_size: int, systems: int
) -> Iterator[_PushFunction]:
    """Partition and cache the links, sharding hubs, and yield a function that propagates one step.

    A large log can produce a small graph, so the partition count is based on the work per step.
    """
    # With a single partition, Spark would reshuffle the links for every join.
    num_tasks = max(math.ceil(links.count() * systems / FLOWS_PER_TASK), 2)
    num_shards = F.ceil(F.count("*") / shard_size).alias("shards")
    hubs = materialize(
        links.groupBy(F.col("src").alias("node")).agg(num_shards).filter("shards > 1")
    )
    join_keys = ["node"] if hubs.isEmpty() else ["node", "shard"]
    sharded_links = (
        links.withColumnRenamed("src", "node")
        .join(hubs, "node", "left")
        .withColumn("shard", zero_if_null(hash_bucket(F.col("shards"), "dst")))
        .select(*join_keys, "dst", "share")
        .repartition(
            min(num_tasks, get_shuffle_partitions(links.sparkSession)), *join_keys
        )
    )

    def push(values: DataFrame) -> DataFrame:
        if "shard" in join_keys:
            shard_ids = F.explode(
                F.sequence(F.lit(0), zero_if_null(F.col("shards") - 1))
            )
            values = values.join(hubs, "node", "left").withColumn("shard", shard_ids)
        messages = sharded_links.join(values.hint("shuffle_hash"), join_keys)
        flow = F.sum(F.col("share") * F.col("value")).alias("value")
        return messages.groupBy(F.col("dst").alias("node"), *keys[1:]).agg(flow)

    with cached(sharded_links):
        yield push
    release_materialized(hubs)


def _propagate_residuals(
    state: DataFrame,
    previous_steps: DataFrame,
    keys: list[str],
    push: _PushFunction,
    count: int,
) -> DataFrame:
    """Compute the residual after each of ``count`` steps, superseding ``previous_steps``."""

    def tag_step(step: int, values: DataFrame) -> DataFrame:
        return values.toDF(*keys, "value").withColumn("step", F.lit(step))

    tables = [
        tag_step(-1, state.select(*keys, "amount")),
        tag_step(0, state.select(*keys, "residual_0")),
    ]
    for start_step in range(0, count, _STEPS_PER_TABLE):
        values, step_dfs = tables[-1].filter(F.col("step") == start_step), []
        for step in range(start_step, min(start_step + _STEPS_PER_TABLE, count)):
            values = push(values)
            step_dfs.append(tag_step(step + 1, values))
        tables.append(materialize(functools.reduce(DataFrame.union, step_dfs)))
    names = enumerate(["amount", *_RESIDUAL_COLUMNS[: count + 1]], start=-1)
    columns = [
        F.expr(f"sum(if(step = {step}, value, 0)) AS {name}") for step, name in names
    ]
    pivoted = functools.reduce(DataFrame.union, tables).groupBy(keys).agg(*columns)
    steps = supersede(previous_steps, pivoted)
    release_materialized(*tables)
    return steps


def _build_two_hop_links(links: DataFrame, step_budget: int) -> DataFrame | None:
    """Return two-hop links, or None if they exceed the budget or are over twice as many."""
    num_links = links.count()
    endpoints = links.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    path_counts = endpoints.groupBy("node").agg(
        (F.sum("end") * F.sum(1.0 - F.col("end"))).alias("paths")
    )
    if (
        path_counts.agg(zero_if_null(F.sum("paths"))).first()[0]
        > step_budget * num_links
    ):
        return None
    paths = links.toDF("src", "via", "first").join(
        links.toDF("via", "dst", "second"), "via"
    )
    share = F.sum(F.col("first") * F.col("second")).alias("share")
    two_hop_links = materialize(paths.groupBy("src", "dst").agg(share))
    if two_hop_links.count() > 2 * num_links:
        release_materialized(two_hop_links)
        return None
    return two_hop_links


def _best_mix(steps: DataFrame) -> tuple[list[float], float]:
    """Run :func:`solve_step_weights` on the Gram matrix of the per-step residual columns."""
    num_residuals = len(_RESIDUAL_COLUMNS)
    pairs = itertools.combinations_with_replacement(_RESIDUAL_COLUMNS, 2)
    gram = np.zeros((num_residuals, num_residuals))
    gram[np.triu_indices(num_residuals)] = steps.selectExpr(
        *[f"sum({a} * {b})" for a, b in pairs]
    ).first()
    return solve_step_weights(gram + np.triu(gram, 1).T)


def solve_step_weights(gram: np.ndarray) -> tuple[list[float], float]:
    """Return the step weights that minimize the squared residual, and the fraction that remains.

    ``gram`` holds the inner products of a pass's residuals. If even the optimal weights barely
    reduce the residual, as on a chain, fall back to unit weights, which at least propagate it.
    """
    num_residuals = len(gram)
    # Adding a step to the amount subtracts that step from the residual and adds the next one.
    update_matrix = np.eye(num_residuals, num_residuals - 1) - np.eye(
        num_residuals, num_residuals - 1, k=-1
    )
    # Solve relative to unit weights, with normalized steps, so small late steps keep precision.
    normal_matrix = update_matrix.T @ gram @ update_matrix
    scales = 1 / np.sqrt(
        np.where(normal_matrix.diagonal() > 0, normal_matrix.diagonal(), np.inf)
    )
    scaled_system = normal_matrix * np.outer(scales, scales), scales * (
        update_matrix.T @ gram[-1]
    )
    weights = 1 + scales * np.linalg.lstsq(*scaled_system, rcond=1e-13)[0]
    residual_coeffs = np.eye(num_residuals)[0] - update_matrix @ weights
    residual_ratio = residual_coeffs @ gram @ residual_coeffs / gram[0, 0]
    return (
        weights.tolist() if residual_ratio < 0.5 else [1.0] * STEPS_PER_PASS
    ), residual_ratio


def _apply_step_weights(steps: DataFrame, weights: list[float]) -> DataFrame:
    """Add the weighted steps to the amount and return the updated state."""

    def build_weighted_sum(residual_cols: list[str]) -> str:
        return " + ".join(
            f"weights[{step}] * {name}" for step, name in enumerate(residual_cols)
        )

    correction = build_weighted_sum(_RESIDUAL_COLUMNS[:-1])
    propagated = build_weighted_sum(_RESIDUAL_COLUMNS[1:])
    updated_columns = {
        "amount": F.expr(f"amount + ({correction})"),
        "residual_0": F.expr(f"residual_0 - ({correction}) + ({propagated})"),
    }
    weighted = steps.withColumn("weights", array_literal(weights, "array<double>"))
    return weighted.withColumns(updated_columns).drop("weights", *_RESIDUAL_COLUMNS[1:])
