"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import near_dedup, queries, sql
from shoptrail.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from shoptrail.llm.shingles import (
    compute_intersection_sizes,
    build_shingle_sets,
    sketch,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.shops import make_df, collect_sorted


def shingles_of(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(texts: list[str | None]) -> list[tuple]:
    shingle_sets, roots = list(map(shingles_of, texts)), list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 85 * len(left | right):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [(i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)]


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_hashed_intersection_sizes_match_raw_shingles():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["ONE", "É b", "é b", "a b c d", "a b c d e", "b a"]
    texts += [numbered(0, 9_000), numbered(3_000, 12_000), "x y " * 20]
    shingle_sets = list(map(shingles_of, texts))
    intersection_sizes = compute_intersection_sizes(
        build_shingle_sets(pa.array(["skipped", *texts])[1:], 5)
    )
    assert intersection_sizes.tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


def test_sketch_agreement_estimates_jaccard_similarity():
    texts = [
        numbered(start + n, start + n + 94)
        for start in range(0, 300_000, 1_000)
        for n in (0, 10)
    ]
    sketches = np.array(list(map(sketch, build_shingle_sets(pa.array(texts), 5))))
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


def test_higher_recall_needs_more_trees_and_lower_agreement_threshold():
    low_recall = ChosenPathConfig(recall=0.9)
    high_recall = ChosenPathConfig(recall=0.9999)
    assert low_recall.trees < high_recall.trees
    assert high_recall.min_agreement < low_recall.min_agreement < 0.85 * 128
    assert (
        ChosenPathConfig(percent=100).trees,
        ChosenPathConfig(percent=100).min_agreement,
    ) == (1, 128)


@pytest.mark.parametrize(
    "join",
    [ChosenPathConfig(), ChosenPathConfig(leaf_size=6, max_depth=3, chunk_documents=7)],
    ids=["small nodes", "crowded nodes and tiles"],
)
def test_components_match_brute_force(spark, join):
    rng = random.Random(4)
    template = generate_prose(1, 150)
    passage = generate_prose(2, 60)
    texts = [*EDGE_CASE_TEXTS, "ONE", *[generate_prose(3, 40)] * 30]
    texts += [
        apply_random_edits(template, rng, rng.choice([1, 1, 2, 2, 3]))
        for _ in range(60)
    ]
    texts += [apply_random_edits(text, rng, 1) for text in texts[-25:]]
    texts += [f"{passage} {generate_prose(seed, 30)}" for seed in range(10, 40)]
    texts += [
        f"{generate_prose(5, 160)} {generate_prose(100 + n_words, n_words)}"
        for n_words in range(5, 45)
    ]
    texts += [numbered(7 * step, 7 * step + 104) for step in range(12)]
    # One pair exactly at the Jaccard threshold, and one just below it.
    texts += [
        numbered(500, 604),
        numbered(500, 589),
        numbered(700, 804),
        numbered(700, 788),
    ]
    rng.shuffle(texts)
    df = with_clashing_columns(
        make_documents_df(spark, texts), ["root", "kept", "sketch", "group"]
    )
    assert collect_sorted(
        near_duplicate_components(df, join)
    ) == brute_force_near_dedup(texts)


def test_shuffle_volume_is_linear_for_pages_sharing_a_template(spark, monkeypatch):
    rng = random.Random(5)
    template = generate_prose(1, 160)
    shuffled_counts = []
    map_blocks = near_dedup.map_blocks

    def spy_map_blocks(df, *args):
        shuffled_counts.append(df.count() if "shingles" in df.columns else 0)
        return map_blocks(df, *args)

    texts = [
        f"{template} {generate_prose(seed, rng.choice([20, 40]))}"
        for seed in range(10, 410)
    ]
    texts += [apply_random_edits(text, rng, 2) for text in texts[:20]]
    monkeypatch.setattr(near_dedup, "map_blocks", spy_map_blocks)
    config = ChosenPathConfig(chunk_documents=20)
    assert collect_sorted(
        near_duplicate_components(make_documents_df(spark, texts), config)
    ) == brute_force_near_dedup(texts)
    # Comparing all 21 chunks pairwise would shuffle every page more than 20 times.
    assert sum(shuffled_counts) < 3 * len(texts)


def test_duplicate_and_null_keys(spark):
    text_a = generate_prose(1, 30)
    text_b = generate_prose(2, 30)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
        (5, None),
    ]
    df = with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows), ["kept", "row"]
    )
    assert collect_sorted(
        near_duplicate_components(df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        (4, 4, True),
        (5, 5, True),
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, text_a),
        (1, text_a),
        (4, None),
        (5, None),
    ]


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_components(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql(spark, small_shop):
    result_df = queries.near_duplicates(spark, small_shop)
    path = f"{small_shop}/documents.parquet"
    assert_matches_sql(result_df, sql.NEAR_DUPLICATES_SQL, "documents", path)
