"""The :mod:`shoptrail.graph.flow` solver, block-partitioned for a single large damped system.

Nodes are hash-partitioned into blocks, and each block's links are packed into arrays once. A step
then shuffles one array per pair of linked blocks instead of one row per link. Each array element
is a *message*. Links from one block to the same node are pre-aggregated into one message. A hub's
links are stored in their destination blocks, and their message carries the hub's own value. This
prevents block skew regardless of a node's in-degree or out-degree.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_bucket
from shoptrail.graph.flow import MAX_LINKS_PER_SHARD, STEPS_PER_PASS, solve_step_weights
from shoptrail.runtime import cached, materialize, release_materialized, supersede

# Pickle the UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_LINKS_PER_BLOCK = 50_000
MAX_LINKS_PER_BLOCK = 1_000_000

# Each row holds one serialized array, keyed by block, kind and number.
_BLOCK_STATE_SCHEMA = "block int, kind string, number int, data binary"
_BLOCK_STATE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "kind": pa.string(),
        "number": pa.int32(),
        "data": pa.binary(),
    }
)
_SUPPLY, _OUT, _IN = range(3)


def solve_damped_flow(
    links: DataFrame,
    supply: DataFrame,
    tolerance: float,
    max_links_per_shard: int = MAX_LINKS_PER_SHARD,
) -> DataFrame:
    """Solve for ``amount`` per ``node``, where ``links`` send a ``share`` from ``src`` to ``dst``.

    ``supply`` has an integer ``node`` and a positive ``amount``. Each node's outgoing shares must
    sum to less than 1. Nodes with over ``max_links_per_shard`` outgoing links are hubs. Unreachable
    nodes are omitted. Iteration stops once no residual exceeds ``tolerance`` times its amount.
    """
    supply = materialize(supply.select("node", F.col("amount").cast("double")).dropna())
    if supply.isEmpty():
        return supply
    links = materialize(links.select("src", "dst", "share").dropna())
    hubs = materialize(
        links.groupBy("src").count().filter(F.col("count") > max_links_per_shard)
    )
    num_rows = links.count() + supply.count()
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(num_rows / MAX_LINKS_PER_BLOCK),
        min(num_rows // MIN_LINKS_PER_BLOCK, parallelism),
        1,
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks, "block")

    endpoints = partition_by_block(
        _build_block_endpoints(links, supply, hubs, num_blocks)
    )
    packed = materialize(
        endpoints.groupBy("block").applyInArrow(_pack_block, _BLOCK_STATE_SCHEMA)
    )
    release_materialized(links, supply, hubs)
    is_state = F.col("kind").isin("amount", "residual")
    state = packed.filter(is_state)
    weights = []
    unconverged = True
    with cached(
        partition_by_block(packed.filter(~is_state & (F.col("kind") != "nodes")))
    ) as routing:
        while unconverged:
            arrays = state
            for step in range(STEPS_PER_PASS + 1):
                # Re-alias the columns so that one plan can reuse the same DataFrame at every step.
                block_routing = routing.toDF(*routing.columns).groupBy("block")
                cogrouped = (
                    partition_by_block(arrays).groupBy("block").cogroup(block_routing)
                )
                arrays = cogrouped.applyInArrow(
                    _make_step_function(step, weights), _BLOCK_STATE_SCHEMA
                )
            state = supersede(state, arrays)
            block_grams = state.filter(F.col("kind") == "gram").collect()
            gram = sum(np.frombuffer(row.data) for row in block_grams)
            weights, _ = solve_step_weights(gram.reshape(STEPS_PER_PASS + 1, -1))
            state_with_nodes = partition_by_block(
                state.union(packed.filter(F.col("kind") == "nodes"))
            )
            solution = _unpack_state(state_with_nodes, weights)
            unconverged = solution.filter(
                F.abs("residual") > tolerance * F.abs("amount")
            ).count()
    amounts = materialize(solution.filter(F.col("amount") != 0).drop("residual"))
    release_materialized(packed, state)
    return amounts


def _build_block_endpoints(
    links: DataFrame, supply: DataFrame, hubs: DataFrame, num_blocks: int
) -> DataFrame:
    """Build the supply rows and message endpoints (``node`` and ``factor``) of each ``block``."""

    def get_block_id(node_col: str) -> Column:
        return hash_bucket(num_blocks, F.col(node_col).cast("long")).cast("int")

    def select_endpoints(
        df: DataFrame, side: int, node_col: str, peer_col: str, factor: Column
    ) -> DataFrame:
        return df.select(
            get_block_id(node_col).alias("block"),
            F.lit(side).alias("side"),
            get_block_id(peer_col).alias("peer"),
            "hub",
            F.col("wire").cast("long"),
            F.col(node_col).cast("long").alias("node"),
            factor.cast("double").alias("factor"),
        )

    def with_message_key(df: DataFrame, is_hub: bool, key_col: str) -> DataFrame:
        return df.withColumns({"hub": F.lit(is_hub), "wire": F.col(key_col)})

    regular_links = with_message_key(links.join(hubs, "src", "anti"), False, "dst")
    hub_links = with_message_key(links.join(hubs, "src", "semi"), True, "src")
    share, unit_factor = F.col("share"), F.lit(1)
    return (
        select_endpoints(
            with_message_key(supply, False, "node"),
            _SUPPLY,
            "node",
            "node",
            F.col("amount"),
        )
        .union(select_endpoints(regular_links, _OUT, "src", "dst", share))
        .union(
            select_endpoints(regular_links, _IN, "dst", "src", unit_factor).distinct()
        )
        .union(select_endpoints(hub_links, _OUT, "src", "dst", unit_factor).distinct())
        .union(select_endpoints(hub_links, _IN, "dst", "src", share))
    )


def _table(arrays: list[tuple[int, str, int, np.ndarray]]) -> pa.Table:
    *key_columns, values = zip(*arrays)
    return pa.table(
        [*map(list, key_columns), [array.tobytes() for array in values]],
        schema=_BLOCK_STATE_ARROW_SCHEMA,
    )


def _read_arrays(
    table: pa.Table, kind: str, dtype: type = np.float64
) -> list[np.ndarray]:
    """Deserialize a block's arrays of the given ``kind``, ordered by ``number``."""
    keys = zip(table["kind"].to_pylist(), table["number"].to_pylist())
    matches = sorted(
        (number, index)
        for index, (row_kind, number) in enumerate(keys)
        if row_kind == kind
    )
    return [np.frombuffer(table["data"][index].as_py(), dtype) for _, index in matches]


def _pack_block(ends: pa.Table) -> pa.Table:
    """Pack a block's endpoints into arrays. Senders and receivers use the same message order."""
    ends = ends.sort_by(
        [(name, "ascending") for name in ("peer", "hub", "wire", "node")]
    )
    block, side, peer, is_hub, message_key, node, factor = (
        column.to_numpy() for column in ends.columns
    )
    nodes, node_indices = np.unique(node, return_inverse=True)
    supply = _sum_by_index(
        node_indices[side == _SUPPLY], factor[side == _SUPPLY], len(nodes)
    )
    arrays = [
        ("nodes", 0, nodes),
        ("amount", 0, np.zeros(len(nodes))),
        ("residual", 0, supply),
    ]
    for direction, kind in ((_OUT, "out"), (_IN, "in")):
        mask = side == direction
        keys = np.stack([peer[mask], is_hub[mask], message_key[mask]])
        is_new_message = np.diff(keys, prepend=-1).any(axis=0)
        indices = (
            node_indices[mask],
            is_new_message.cumsum() - 1,
            np.bincount(peer[mask][is_new_message]),
        )
        arrays += [
            (kind, number, array.astype(np.int32))
            for number, array in enumerate(indices)
        ]
        arrays.append((f"{kind} factors", 0, factor[mask]))
    return _table([(block[0], *array) for array in arrays])


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray, length: int = 0
) -> np.ndarray:
    return np.bincount(indices, values, length).astype(np.float64, copy=False)


def _apply_step_weights(
    state: pa.Table, weights: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Add the weighted steps to a block's amounts and return the new amounts and residuals."""
    (amount,), residuals = _read_arrays(state, "amount"), _read_arrays(
        state, "residual"
    )
    correction, propagated = (
        sum(map(np.multiply, weights, vectors))
        for vectors in (residuals, residuals[1:])
    )
    return amount + correction, residuals[0] - correction + propagated


def _make_step_function(
    number: int, weights: list[float]
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block UDF for one step, which sums incoming residuals and propagates them.

    A pass first applies ``weights`` to the previous pass's steps, and ends with the Gram matrix.
    """

    def run_step(state: pa.Table, routing: pa.Table) -> pa.Table:
        block = routing["block"][0].as_py()
        if number == 0:
            (amount, residual), previous_residuals = (
                _apply_step_weights(state, weights),
                [],
            )
        else:
            (amount,), previous_residuals = _read_arrays(state, "amount"), _read_arrays(
                state, "residual"
            )
            node_indices, message_indices, _ = _read_arrays(routing, "in", np.int32)
            incoming = np.concatenate([np.empty(0), *_read_arrays(state, "sent")])[
                message_indices
            ]
            residual = _sum_by_index(
                node_indices,
                incoming * _read_arrays(routing, "in factors")[0],
                len(amount),
            )
        residuals = [*previous_residuals, residual]
        arrays = [(block, "residual", *entry) for entry in enumerate(residuals)]
        if number == STEPS_PER_PASS:
            arrays.append(
                (block, "gram", 0, np.einsum("ik,jk->ij", residuals, residuals))
            )
        else:
            node_indices, message_indices, messages_per_peer = _read_arrays(
                routing, "out", np.int32
            )
            outgoing = _sum_by_index(
                message_indices,
                residual[node_indices] * _read_arrays(routing, "out factors")[0],
            )
            batches = enumerate(np.split(outgoing, messages_per_peer.cumsum()))
            arrays += [
                (peer, "sent", block, batch) for peer, batch in batches if len(batch)
            ]
        return _table([(block, "amount", 0, amount), *arrays])

    return run_step


def _unpack_state(state: DataFrame, weights: list[float]) -> DataFrame:
    """Apply the step weights and return the ``amount`` and ``residual`` of each ``node``."""

    def unpack(block: pa.Table) -> pa.Table:
        columns = [
            *_read_arrays(block, "nodes", np.int64),
            *_apply_step_weights(block, weights),
        ]
        return pa.table(columns, names=["node", "amount", "residual"])

    return state.groupBy("block").applyInArrow(
        unpack, "node long, amount double, residual double"
    )
