"""Test the fallbacks for wide sessions, oversized buckets and long paths against brute force."""

import itertools
import random

import numpy as np
import pytest

from shoptrail.operators import cooccurrence
from shoptrail.operators.mining import frequent_page_sequences
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.similarity import similar_shoppers
from tests.plans import iter_executed_nodes, get_metric
from tests.shops import make_action, make_actions_df, make_df, collect_sorted


def assert_finds_all_partners(spark, groups: list[tuple], k: int | None) -> None:
    members = [
        (n, item, weight) for n, (items, weight) in enumerate(groups) for item in items
    ]
    incidence = np.zeros((len(groups), 1 + max(item for _, item, _ in members)), int)
    for group, item, weight in members:
        incidence[group, item] = weight
    expected = []
    for item, counts in enumerate((incidence.T @ incidence.clip(max=1)).tolist()):
        candidates = [
            (-n, other) for other, n in enumerate(counts) if other != item and n >= 2
        ]
        expected += [
            (item, other, -neg_count) for neg_count, other in sorted(candidates)[:k]
        ]
    members_df = make_df(spark, "group int, item int, weight int", members)
    result_df = cooccurrence.find_cooccurring_items(members_df, 2, k, max_width=4)
    assert collect_sorted(result_df, "item", "other_item", "shared") == sorted(expected)


@pytest.mark.parametrize("k", [None, 3])
def test_wide_group_cooccurrence_matches_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(cooccurrence, "MAX_LISTED_GROUPS", 4)
    rng = random.Random(5)
    groups = [(range(30), 1), (range(5, 30), 1), (range(0, 30, 2), 2)]
    groups += [
        (rng.sample(range(35), rng.choice([1, 2, 3, 4, 12])), 1) for _ in range(25)
    ]
    assert_finds_all_partners(spark, groups, k)


def test_crawler_among_wide_sessions_does_not_cause_pair_explosion(spark, monkeypatch):
    num_products = 1_000
    rng = random.Random(6)
    row_counts = []

    def top_per_group_spy(df, *args):
        nodes = [
            node
            for node in iter_executed_nodes(df)
            if node.metrics().contains("numOutputRows")
        ]
        row_counts.extend(get_metric(node, "numOutputRows") for node in nodes)
        return top_per_group(df, *args)

    monkeypatch.setattr(cooccurrence, "top_per_group", top_per_group_spy)
    wide_groups = [
        (rng.sample(range(num_products), num_products // 2), 1) for _ in range(14)
    ]
    assert_finds_all_partners(spark, [(range(num_products), 1), *wide_groups], k=3)
    assert 0 < max(row_counts) < 30 * num_products


@pytest.mark.parametrize(("threshold", "max_bucket"), [(0.5, 3), (0.3, 1000), (0.7, 2)])
def test_finds_all_similar_pairs_in_oversized_buckets(spark, threshold, max_bucket):
    rng = random.Random(7)
    product_sets = [
        set(rng.sample(range(size + 4), size))
        for size in [4, 5, 5, 6, 7, 8, 10, 16, 20] * 6
    ]
    product_sets += [set(range(100, 105)), set(range(100, 110)), set(range(100, 110))]
    actions = [
        make_action(user_id=user, click_product_id=product)
        for user, products in enumerate(product_sets)
        for product in products
    ]
    expected = [
        (user, other_user, len(a & b))
        for (user, a), (other_user, b) in itertools.combinations(
            enumerate(product_sets), 2
        )
        if min(len(a), len(b)) >= 5 and len(a & b) / len(a | b) >= threshold
    ]
    result_df = similar_shoppers(
        make_actions_df(spark, actions), threshold, max_bucket=max_bucket
    )
    assert (
        collect_sorted(result_df, "user_id", "other_user_id", "shared_products")
        == expected
    )


def test_pruning_long_paths_preserves_sequences(spark):
    rng = random.Random(11)
    paths = [
        rng.choices([1, 2, 3, 4], [20, 20, 2, 1], k=length)
        for length in (1, 6, 40, 90, 90)
    ]
    paths.append([1] * 300 + [2, 3] * 50 + [4])
    actions = [
        make_action(f"s{session_index}", step * 5000, page_id=page)
        for session_index, path in enumerate(paths)
        for step, page in enumerate(path)
    ]

    def has_subsequence(path, pages) -> bool:
        remaining = iter(path)
        return all(page in remaining for page in pages)

    candidates = [
        pages for n in (2, 3, 4) for pages in itertools.product([1, 2, 3, 4], repeat=n)
    ]
    counts = [
        (list(pages), sum(has_subsequence(path, pages) for path in paths))
        for pages in candidates
    ]
    result_df = frequent_page_sequences(
        make_actions_df(spark, actions), 4, min_sessions=1, long_path=5
    )
    assert collect_sorted(result_df, "pages", "sessions") == sorted(
        pair for pair in counts if pair[1]
    )
