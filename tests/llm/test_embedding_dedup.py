"""Tests for NN-descent embedding deduplication against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import embedding_dedup, queries, sql
from shoptrail.llm.embedding_dedup import (
    NNDescentConfig,
    introductions,
    find_near_duplicate_vectors,
    build_neighbour_graph,
    refine_graph,
)
from tests.llm.corpus import assert_matches_sql, with_clashing_columns
from tests.shops import make_df, collect_sorted

SCHEMA = "vec_id long, embedding array<float>"


def sample_vectors_near(
    centre: np.ndarray, count: int, spread: float, rng: np.random.Generator
) -> list:
    noise = rng.normal(size=(count, len(centre))) * spread / math.sqrt(len(centre))
    return (centre / np.linalg.norm(centre) + noise).tolist()


def make_boundary_vector(member: list, centre: np.ndarray) -> list:
    """Rotate ``member`` away from the unit vector ``centre``, staying just within the similarity threshold."""
    unit_member = np.array(member) / np.linalg.norm(member)
    outward = unit_member * (unit_member @ centre) - centre
    return (
        unit_member * math.cos(0.31)
        + outward / np.linalg.norm(outward) * math.sin(0.31)
    ).tolist()


@pytest.mark.parametrize(
    "descent",
    [
        NNDescentConfig(),
        NNDescentConfig(neighbours=4, max_neighbours=16, window=60, block_size=80),
    ],
    ids=["default", "short lists and small tiles"],
)
def test_edges_and_components_match_brute_force(spark, tmp_path, descent):
    rng, axes = np.random.default_rng(1), np.eye(24)
    vectors = rng.normal(size=(400, 24)).tolist()
    for centre in rng.normal(size=(60, 24)):
        vectors += sample_vectors_near(centre, 2, 0.22, rng)
    # A dense cluster, an adjacent sparse one, one that only needs longer neighbour lists, and a chain.
    vectors += sample_vectors_near(axes[0], 150, 0.08, rng) + sample_vectors_near(
        axes[0] + 0.4 * axes[1], 120, 0.2, rng
    )
    vectors += sample_vectors_near(axes[2], 14, 0.05, rng)
    vectors += [
        (axes[3] * math.cos(n / 4) + axes[4] * math.sin(n / 4)).tolist()
        for n in range(9)
    ]
    vectors += [vectors[0], vectors[400], vectors[530], vectors[700]] * 3
    vectors += [
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, 2.0],
        [2.0, 4.0],
        [1.0, 2.0, 0.0],
    ]
    vectors += [
        [invalid, *vectors[0][1:]] for invalid in (None, math.nan, math.inf)
    ] * 2
    df = make_df(spark, SCHEMA, zip(rng.permutation(len(vectors)).tolist(), vectors))
    pq.write_table(df.toArrow(), path := str(tmp_path / "embeddings.parquet"))

    result_df = find_near_duplicate_vectors(
        with_clashing_columns(df, ["vector", "id", "kept"]), descent
    )
    assert_matches_sql(result_df, sql.EMBEDDING_DUPLICATES_SQL, "embeddings", path)


def test_links_boundary_vectors_of_clusters_far_larger_than_block_size(spark, tmp_path):
    rng, axes = np.random.default_rng(3), np.eye(32)
    vectors = []
    # The two clusters are close enough to share buckets, but too far apart to form one region.
    for centre, count in [(axes[0], 500), (0.8 * axes[0] + 0.6 * axes[1], 200)]:
        cluster = sample_vectors_near(centre, count, 0.08, rng)
        vectors += cluster + [
            make_boundary_vector(member, centre) for member in cluster[:20]
        ]
    df = make_df(spark, SCHEMA, enumerate(vectors))
    pq.write_table(df.toArrow(), path := str(tmp_path / "embeddings.parquet"))

    # As in a large table, the audit sample is too small to detect missed boundary vectors.
    config = NNDescentConfig(
        neighbours=4, max_neighbours=8, window=20, block_size=24, audit_size=5
    )
    result_df = find_near_duplicate_vectors(df, config)
    assert_matches_sql(result_df, sql.EMBEDDING_DUPLICATES_SQL, "embeddings", path)


def brute_force_similar_pairs(vectors: list) -> set[tuple]:
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return set(
        map(tuple, np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1)).tolist())
    )


def collect_edge_pairs(edges_df) -> set[tuple]:
    return {tuple(sorted(pair)) for pair in collect_sorted(edges_df, "node", "other")}


def test_nn_descent_has_high_recall_with_default_config(spark):
    rng = np.random.default_rng(2)
    vectors = [
        v
        for centre in rng.normal(size=(100, 32))
        for v in sample_vectors_near(centre, 20, 0.2, rng)
    ]
    vectors += rng.normal(size=(3_000, 32)).tolist()
    df = make_df(spark, "node long, vector array<double>", enumerate(vectors)).coalesce(
        2
    )
    seed_edges_df = introductions(
        df, range(NNDescentConfig().seed_orders), NNDescentConfig()
    )
    edges_df = refine_graph(None, seed_edges_df, df, NNDescentConfig()).filter(
        "cosine >= 0.95"
    )
    expected = brute_force_similar_pairs(vectors)
    actual = collect_edge_pairs(edges_df)
    assert actual <= expected
    assert len(collect_edge_pairs(seed_edges_df) & expected) < 0.5 * len(expected)
    assert len(actual) > 0.98 * len(expected)
    max_degree = edges_df.groupBy("node").count().agg({"count": "max"}).first()[0]
    assert max_degree == 19 > NNDescentConfig().neighbours


def test_audited_recall_is_null_without_edges(spark, tmp_path):
    df = make_df(spark, SCHEMA, enumerate(np.eye(8).tolist() * 2))
    pq.write_table(df.toArrow(), path := str(tmp_path / "embeddings.parquet"))
    result_df = find_near_duplicate_vectors(df)
    assert collect_sorted(result_df.select("audited_recall").distinct()) == [(None,)]
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert_matches_sql(result_df, sql.EMBEDDING_DUPLICATES_SQL, "embeddings", path)


def test_audit_scales_with_table_size_and_rejects_low_recall_graph(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1600, 48)).tolist()
    vectors += [
        v
        for centre in rng.normal(size=(200, 48))
        for v in sample_vectors_near(centre, 2, 0.18, rng)
    ]
    df = make_df(spark, "node long, vector array<double>", enumerate(vectors)).coalesce(
        2
    )
    empty_edges_df = make_df(
        spark, "node long, other long, cosine double, place int", []
    )
    monkeypatch.setattr(embedding_dedup, "introductions", lambda *_: empty_edges_df)
    monkeypatch.setattr(NNDescentConfig, "miss_chance", lambda *_: 1e-6)
    with pytest.raises(
        RuntimeError, match="After 3 orders, the audit still misses 100"
    ):
        build_neighbour_graph(df, NNDescentConfig(audit_size=2))


def test_duplicate_and_null_keys(spark):
    rows = [(1, [1, 0]), (1, [1, 0]), (1, None), (2, [9, 1]), (None, [1, 0]), (3, None)]
    assert collect_sorted(
        find_near_duplicate_vectors(make_df(spark, SCHEMA, rows)).drop("audited_recall")
    ) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_sql(spark, tiny_shop):
    result_df = queries.embedding_duplicates(spark, tiny_shop)
    path = f"{tiny_shop}/embeddings.parquet"
    assert_matches_sql(result_df, sql.EMBEDDING_DUPLICATES_SQL, "embeddings", path)
