"""Tests for graph algorithms against reference solutions on pathological graphs."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail import filesystem
from shoptrail.graph import flow, markov
from shoptrail.graph.communities import find_communities
from shoptrail.graph.components import connected_components
from shoptrail.graph.distances import nearest_sources
from shoptrail.graph.pagerank import pagerank
from shoptrail.plans import patterns, sql
from shoptrail.runtime import get_scratch_root
from shoptrail.sources.tables import read_actions
from tests.comparison import connect
from tests.shops import (
    make_action,
    make_df,
    collect_sorted,
    write_edge_case_shop,
    write_shop,
)

EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"


def make_nodes_df(spark, nodes):
    return make_df(spark, "node bigint", [(node,) for node in nodes])


def solve_pagerank(nodes: list[int], edges: list[tuple]) -> np.ndarray:
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), 0.15 / len(nodes))
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_probs
    )


def test_connected_components_handles_long_randomly_ordered_chain(spark):
    chain = random.Random(1).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(200, 260)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*itertools.pairwise(chain), *star, (7, 7), star[0]],
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 500]
    ]
    assert collect_sorted(connected_components(edges_df)) == expected


@pytest.mark.parametrize("shard", [3, 20], ids=["split hub", "whole hub"])
def test_partitioned_pagerank_handles_hub_chain_cycle_and_dangling_nodes(spark, shard):
    edges = [(0, leaf, leaf) for leaf in range(1, 12)] + [(1, 0, 2), (2, 20, 1)]
    edges += [(20, 21, 1), (21, 20, 1), (3, 30, 1), (30, 31, 1), (31, 32, 1)]
    nodes = sorted({99, *[node for edge in edges for node in edge[:2]]})
    ranks_df = pagerank(
        make_nodes_df(spark, nodes),
        make_df(spark, EDGE_SCHEMA, edges),
        max_links_per_shard=shard,
    )
    scores = [score for _, score in collect_sorted(ranks_df)]
    assert scores == pytest.approx(solve_pagerank(nodes, edges), rel=1e-8)


def test_click_rank_converges_to_exact_solution(spark, tiny_shop):
    edges = connect(tiny_shop).sql(sql.build_statement("click_edges")).fetchall()
    actual = collect_sorted(patterns.product_click_rank(spark, tiny_shop))
    nodes = [row[0] for row in actual]
    in_degree = Counter(edge[1] for edge in edges)
    out_degree = Counter(edge[0] for edge in edges)
    assert [row[1:3] for row in actual] == [
        (in_degree[node], out_degree[node]) for node in nodes
    ]
    assert [row[3] for row in actual] == pytest.approx(
        solve_pagerank(nodes, edges), rel=1e-8
    )


def test_distances_have_no_depth_limit(spark):
    path = [1, *range(1000, 1300)]
    edges = [
        *itertools.pairwise(path),
        (2, 1000),
        (1299, 2),
        (2, 3),
        (3, 1200),
        (7, 8),
        (8, 7),
    ]
    distances_df = nearest_sources(
        make_nodes_df(spark, [1, 2]), make_df(spark, "src bigint, dst bigint", edges)
    )
    expected = [(1, 0, 1), (2, 0, 2), (3, 1, 2)]
    expected += [(node, node - 999, 1) for node in range(1000, 1200)]
    expected += [(node, node - 1198, 2) for node in range(1200, 1300)]
    assert collect_sorted(distances_df) == expected


def test_two_bridged_cliques_are_two_communities(spark):
    clique_edges = [
        pair
        for start in (0, 10)
        for pair in itertools.combinations(range(start, start + 4), 2)
    ]
    edges_df = make_df(
        spark, EDGE_SCHEMA, [(a, b, 3) for a, b in clique_edges] + [(3, 10, 1)]
    )
    communities_df = find_communities(
        make_nodes_df(spark, [0, 1, 2, 3, 10, 11, 12, 13, 99]), edges_df
    )
    assert collect_sorted(
        communities_df, "node", "strength", "community", "community_size"
    ) == [
        *[(node, 9 + (node == 3), 0, 4) for node in range(4)],
        *[(node, 9 + (node == 10), 10, 4) for node in range(10, 14)],
        (99, 0, 99, 1),
    ]


def test_product_communities_have_high_modularity(spark, small_shop):
    communities_df = patterns.product_communities(spark, small_shop)
    community_by_product = dict(
        collect_sorted(communities_df, "product_id", "community_id")
    )
    internal_weight, volumes = 0, Counter()
    for src, dst, weight in (
        connect(small_shop).sql(sql.build_statement("click_edges")).fetchall()
    ):
        internal_weight += (
            2 * weight * (community_by_product[src] == community_by_product[dst])
        )
        volumes[community_by_product[src]] += weight
        volumes[community_by_product[dst]] += weight
    total = volumes.total()
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        > 0.4
    )


def solve_absorption(source: str, removed_page: int | None = None) -> dict:
    """Solve directly for each state's payment probability and expected steps to absorption."""
    sessions = defaultdict(list)
    actions = connect(source).sql(sql.build_statement("session_rows"))
    for session_id, *view in actions.select(
        "session_id, action_time, page_id, is_payment"
    ).fetchall():
        sessions[session_id].append(view)
    transitions = Counter()
    for views in sessions.values():
        paid_at = min(
            (time for time, _, is_payment in views if is_payment), default=None
        )
        pages = [
            page for time, page, _ in sorted(views) if not paid_at or time <= paid_at
        ]
        transitions.update(
            itertools.pairwise(["start", *pages, "paid" if paid_at else "lost"])
        )
    states = list({src for src, _ in transitions})
    counts = np.array(
        [[transitions[a, b] for b in [*states, "paid", "lost"]] for a in states], float
    )
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    if removed_page is not None:
        transition_matrix[:, states.index(removed_page)] = 0
    fundamental_matrix = np.linalg.inv(np.eye(len(states)) - transition_matrix[:, :-2])
    return dict(
        zip(
            states,
            zip(
                fundamental_matrix @ transition_matrix[:, -2],
                fundamental_matrix.sum(axis=1),
            ),
        )
    )


def test_payment_probability_and_removal_effect_match_direct_solution(spark, tmp_path):
    source = write_edge_case_shop(tmp_path, seed=2)
    expected = solve_absorption(source)
    actual = collect_sorted(markov.payment_probability(read_actions(spark, source)))
    assert {row[0] for row in actual} == set(expected) - {"start"}
    for page, _, *metrics in actual:
        assert metrics == pytest.approx(expected[page])
    for page, *metrics in collect_sorted(
        markov.removal_effect(read_actions(spark, source))
    ):
        baseline_rate = expected["start"][0]
        rate_without_page = solve_absorption(source, page)["start"][0]
        assert metrics == pytest.approx(
            [baseline_rate, rate_without_page, rate_without_page / baseline_rate]
        )


def test_markov_chain_converges_with_many_pages_and_long_sessions(spark, tmp_path):
    rng = random.Random(3)
    log = [
        make_action("crawler", second, page_id=rng.randrange(600))
        for second in range(3000)
    ]
    log += [make_action("reloader", second, page_id=700) for second in range(500)]
    log += [
        make_action("buyer", second, page_id=second, pay_product_ids="1")
        for second in (0, 9)
    ]
    source = write_shop(tmp_path, user_visit_action=log)
    expected = solve_absorption(source)
    for page, _, *metrics in collect_sorted(
        markov.payment_probability(read_actions(spark, source))
    ):
        assert metrics == pytest.approx(expected[page], rel=1e-7, abs=1e-12)


def test_solve_flow_converges_quickly_on_long_cycle_with_slow_decay(spark, monkeypatch):
    num_nodes = 48
    retention = 0.9999
    original_best_mix = flow._best_mix
    calls = []
    monkeypatch.setattr(
        flow, "_best_mix", lambda steps: calls.append(1) or original_best_mix(steps)
    )
    cycle = [(node, (node + 1) % num_nodes, retention) for node in range(num_nodes)]
    edges_df = make_df(spark, "src bigint, dst bigint, share double", cycle)
    result_df = flow.solve_flow(
        edges_df, make_df(spark, "node bigint, amount double", [(0, 1.0)]), 1e-11
    )
    expected = [
        retention**node / (1 - retention**num_nodes) for node in range(num_nodes)
    ]
    assert [amount for _, amount in collect_sorted(result_df)] == pytest.approx(
        expected, rel=1e-6
    )
    assert len(calls) < 10


def test_scratch_space_does_not_grow_with_iteration_count(spark):
    def count_leftover_tables(chain_length: int) -> int:
        tables_before = set(filesystem.list_names(spark, get_scratch_root(spark)))
        chain_df = make_df(
            spark, "src bigint, dst bigint", itertools.pairwise(range(chain_length))
        )
        connected_components(chain_df)
        nearest_sources(make_nodes_df(spark, [0]), chain_df)
        return len(
            set(filesystem.list_names(spark, get_scratch_root(spark))) - tables_before
        )

    assert count_leftover_tables(2) == count_leftover_tables(7) == 2


def test_expected_visits_are_solved_in_blocks_within_components(spark, monkeypatch):
    rng = random.Random(1)
    component_size = 40
    transition_matrix = np.zeros((80, 80))
    state_counts = []
    for page in range(component_size):
        # Each page in the first half also links to a sink node in the second half.
        transition_matrix[
            [
                (page + 1) % component_size,
                component_size + page,
                *rng.sample(range(component_size), 4),
            ],
            page,
        ] = 0.02
    np.fill_diagonal(transition_matrix, 0)

    def solve_flow_spy(*args):
        solution_df = flow.solve_flow(*args)
        state_counts.append(solution_df.count())
        return solution_df

    monkeypatch.setattr(markov, "solve_flow", solve_flow_spy)
    edges = [
        (src, dst, transition_matrix[dst, src])
        for dst, src in np.argwhere(transition_matrix).tolist()
    ]
    edges = make_df(spark, "src long, dst long, share double", edges).coalesce(1)
    visits_df = markov.expected_visits(
        spark.range(2 * component_size).toDF("node"), edges, pages_per_block=20
    )
    expected = np.linalg.inv(np.eye(2 * component_size) - transition_matrix).diagonal()
    assert [value for _, value in collect_sorted(visits_df)] == pytest.approx(
        expected.tolist(), rel=1e-9
    )
    assert sum(state_counts) == component_size * component_size
    assert max(state_counts) <= 25 * component_size


def test_small_components_are_solved_without_iterating(spark, monkeypatch):
    monkeypatch.setattr(markov, "solve_flow", lambda *_: pytest.fail("It iterated."))
    edges = [
        (0, 1, 0.5),
        (1, 0, 0.999),
        (1, 2, 0.1),
        (2, 3, 0.9),
        (3, 4, 0.8),
        (4, 2, 0.7),
    ]
    edges += [(4, 3, 0.05), (4, 5, 0.2)]
    system_matrix = np.eye(6)
    for src, dst, probability in edges:
        system_matrix[dst, src] -= probability
    edges = make_df(spark, "src long, dst long, share double", edges)
    visits_df = markov.expected_visits(
        spark.range(6).toDF("node"), edges, pages_per_block=3
    )
    expected = np.linalg.inv(system_matrix).diagonal()
    assert [value for _, value in collect_sorted(visits_df)] == pytest.approx(
        expected.tolist(), rel=1e-12
    )


def test_small_graph_uses_few_partitions_despite_high_shuffle_setting(
    spark, monkeypatch
):
    original_cached = flow.cached
    partition_counts = []
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)

    def cached_spy(df):
        partition_counts.append(df.select("*").rdd.getNumPartitions())
        return original_cached(df)

    monkeypatch.setattr(flow, "cached", cached_spy)
    edges_df = make_df(
        session, "src long, dst long, share double", [(0, 1, 0.5), (1, 2, 0.5)]
    )
    result_df = flow.solve_flow(
        edges_df, make_df(session, "node long, amount double", [(0, 1.0)]), 1e-11
    )
    assert [amount for _, amount in collect_sorted(result_df)] == pytest.approx(
        [1, 0.5, 0.25]
    )
    assert partition_counts == [2]
