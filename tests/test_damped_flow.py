"""Test PageRank over packed edge blocks against a direct solver."""

import random

import pytest

from shoptrail.graph import damped_flow
from shoptrail.graph.flow import STEPS_PER_PASS
from shoptrail.graph.pagerank import pagerank
from shoptrail.runtime import supersede
from tests.plans import iter_executed_nodes, get_metric
from tests.shops import make_df, collect_sorted
from tests.test_graphs import EDGE_SCHEMA, make_nodes_df, solve_pagerank


@pytest.mark.parametrize("shard", [50, 1000], ids=["split hub", "whole hub"])
def test_iterations_shuffle_arrays_per_block_instead_of_rows_per_edge(
    spark, monkeypatch, shard
):
    rng = random.Random(4)
    nodes = list(range(-200, 200))
    shuffle_record_counts = []
    edges = [
        (src, dst, rng.randint(1, 9))
        for src in nodes[20:]
        for dst in rng.sample(nodes, 6)
    ]
    edges += [edge for node in nodes[10:] for edge in ((-1, node, 1), (node, 7, 2))]

    def supersede_with_metrics(state, arrays_df):
        if not shuffle_record_counts:
            exchanges = [
                node
                for node in iter_executed_nodes(arrays_df)
                if node.nodeName() == "Exchange"
            ]
            shuffle_record_counts.extend(
                get_metric(node, "shuffleRecordsWritten") for node in exchanges
            )
        return supersede(state, arrays_df)

    monkeypatch.setattr(damped_flow, "supersede", supersede_with_metrics)
    monkeypatch.setattr(damped_flow, "MAX_LINKS_PER_BLOCK", 1000)
    result_df = pagerank(
        make_nodes_df(spark, nodes),
        make_df(spark, EDGE_SCHEMA, edges),
        max_links_per_shard=shard,
    )
    scores = [score for _, score in collect_sorted(result_df)]
    assert scores == pytest.approx(solve_pagerank(nodes, edges), rel=1e-8)
    assert len(shuffle_record_counts) == STEPS_PER_PASS + 1
    assert max(shuffle_record_counts) < 100


def test_supports_string_node_ids(spark):
    nodes = ["a", "b", "c"]
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1)]
    edges_df = make_df(spark, "src string, dst string, weight int", edges)
    result_df = pagerank(make_df(spark, "node string", nodes), edges_df)
    assert dict(collect_sorted(result_df)) == pytest.approx(
        dict(zip(nodes, solve_pagerank(nodes, edges)))
    )
