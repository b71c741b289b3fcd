"""Tests for the helpers that bound the size of batches, groups and comparison tiles."""

import itertools
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from shoptrail.llm.batches import iter_slices, align_batches_to_groups
from shoptrail.llm.blocks import map_blocks, build_comparison_tiles, bloom_might_contain
from tests.shops import make_df


def test_slices_cover_every_value_once():
    texts = pa.array(["ab", "", "cd", "a very long one", "e", "f"])
    parts = [texts[part].to_pylist() for part in iter_slices(texts, 5)]
    assert parts == [["ab", "", "cd"], ["a very long one"], ["e", "f"]]
    assert list(iter_slices(texts[:0])) == []


def test_groups_are_not_split_across_batches():
    sorted_keys = [[1, 2], [], [2], [2, 3]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in sorted_keys
    ]
    aligned = align_batches_to_groups(batches, "key")
    actual = [
        batch["key"][group].to_pylist() for batch, groups in aligned for group in groups
    ]
    assert actual == [[1], [2, 2, 2], [3]]


def test_bounded_tiles_cover_each_pair_with_an_unsettled_member_exactly_once(spark):
    members = [(0, n, n % 5 > 0, 0.25) for n in range(60)] + [
        (1, n, True, 0.25) for n in range(9)
    ]
    schema = "group long, member long, settled boolean, weight double"
    tiles = defaultdict(list)
    for row in (
        build_comparison_tiles(make_df(spark, schema, members))
        .orderBy("member")
        .collect()
    ):
        tiles[row.block].append(row)
    pair_counts = Counter(
        (left.group, left.member, right.member)
        for rows in tiles.values()
        for left, right in itertools.combinations(rows, 2)
        if left.side == -right.side
    )
    assert pair_counts == {
        (0, a, b): 1 for a, b in itertools.combinations(range(60), 2) if a * b % 5 == 0
    }
    assert max(map(len, tiles.values())) <= 10


def test_small_blocks_are_not_split_in_large_partitions(spark):
    df = spark.range(100_000, numPartitions=6).selectExpr("id", "id % 4000 AS block")

    def get_block_sizes(batch, blocks):
        return [([len(batch[block])],) for block in blocks]

    actual = map_blocks(df, get_block_sizes, "size long", ["id"]).collect()
    assert [row.size for row in actual] == [25] * 4_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(0, 20_000, 20).selectExpr("id", "id + 10")
    matches = (
        spark.range(20_000).filter(bloom_might_contain(F.col("id"), ids_df)).collect()
    )
    assert {row.id for row in matches} >= set(range(0, 20_000, 10))
    assert len(matches) < 4_000
