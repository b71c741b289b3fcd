"""Test strongly connected components against brute-force reachability and on deep graphs."""

import itertools
import random
from collections import defaultdict

from shoptrail.graph import strong_components as module
from shoptrail.graph.products import navigation_traps
from shoptrail.graph.strong_components import strongly_connected_components
from tests.shops import make_action, make_actions_df, make_df, collect_sorted


def brute_force_components(num_nodes: int, edges: list[tuple]) -> list[tuple]:
    successors = defaultdict(set)
    reachable = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        successors[src].add(dst)
    for visited in reachable:
        frontier = set(visited)
        while (
            frontier := set().union(*(successors[node] for node in frontier)) - visited
        ):
            visited |= frontier
    components = [
        [v for v in reachable[u] if u in reachable[v]] for u in range(num_nodes)
    ]
    return [
        (node, min(members), len(members)) for node, members in enumerate(components)
    ]


def collect_components(spark, num_nodes: int, edges: list[tuple]) -> list[tuple]:
    nodes_df = spark.range(0, num_nodes, 1, 1).toDF("node")
    return collect_sorted(
        strongly_connected_components(
            nodes_df, make_df(spark, "src long, dst long", edges).coalesce(1)
        )
    )


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    edges = [
        (offset + rng.randrange(10), offset + rng.randrange(10))
        for offset in range(0, 300, 10)
        for _ in range(rng.randrange(25))
    ]
    assert collect_components(spark, 300, edges) == brute_force_components(300, edges)


def test_long_cycle_and_bidirectional_path_converge_in_few_iterations(
    spark, monkeypatch
):
    path = list(itertools.pairwise(range(500, 1_000)))
    edges = (
        [(node, (node + 1) % 500) for node in range(500)]
        + path
        + [e[::-1] for e in path]
    )
    call_counter = itertools.count()
    original_propagate = module._passed_on

    def propagate_spy(*args):
        next(call_counter)
        return original_propagate(*args)

    monkeypatch.setattr(module, "_passed_on", propagate_spy)
    assert collect_components(spark, 1_000, edges) == [
        (n, n // 500 * 500, 500) for n in range(1_000)
    ]
    assert next(call_counter) < 25


def test_navigation_trap_has_incoming_but_no_outgoing_edges(spark):
    paths = {
        "a": [1, 2, 2, 1, 3, 4, 3],
        "b": [2, 4],
        "c": [1, 3],
        "d": [9],
        "e": [7, 1],
    }
    actions = [
        make_action(session, step, click_product_id=product)
        for session, path in paths.items()
        for step, product in enumerate(path)
    ]
    assert collect_sorted(navigation_traps(make_actions_df(spark, actions))) == [
        (1, 1, 2, 1, 2, False),
        (2, 1, 2, 1, 2, False),
        (3, 3, 2, 2, 0, True),
        (4, 3, 2, 2, 0, True),
        (7, 7, 1, 0, 1, False),
        (9, 9, 1, 0, 0, False),
    ]
