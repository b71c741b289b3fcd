"""Pairwise row comparison within blocks of bounded size, without materializing all pairs."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.functions.columns import hash_bucket
from shoptrail.llm.batches import align_batches_to_groups
from shoptrail.operators.joins import join_aggregate
from shoptrail.runtime import get_shuffle_partitions

BlockFunction = Callable[[pa.RecordBatch, list[slice]], Iterable[Sequence[np.ndarray]]]

_MAX_FILTER_WORDS = 1 << 21


def map_blocks(
    rows: DataFrame, compare: BlockFunction, fields: str, order: Sequence[str]
) -> DataFrame:
    """Partition rows by ``block``, sort each block by ``order``, and apply ``compare``.

    ``compare`` receives a batch and its block slices, and yields one array per field per block.
    Blocks are never split, so the caller must bound their size.
    """
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, blocks in align_batches_to_groups(batches, "block"):
            if results := list(compare(batch, blocks)):
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*results))), arrow_schema
                )

    # Blocks are small but compute-intensive, so their partitions must not be coalesced.
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), "block")
    return partitioned.sortWithinPartitions("block", *order).mapInArrow(
        process_partition, schema
    )


def chunk_count(weight: Column) -> Column:
    """Return an aggregate for the number of chunks needed if each row fills ``weight`` of one."""
    # Integer sums are order-independent, so a retried task produces the same chunks.
    scaled_total = F.coalesce(F.sum(F.ceil(weight * 1_000_000)), F.lit(0))
    return F.ceil(scaled_total / 1_000_000)


def build_comparison_tiles(members: DataFrame) -> DataFrame:
    """Replicate group members into blocks to compare each pair once, unless both are ``settled``.

    Each ``group`` is split by the ``member`` hash into chunks with a total ``weight`` of about 1.
    A ``block`` is a pair of chunks, in which rows with ``side`` <= 0 should be compared to rows
    with ``side`` >= 0. The cost per group is its size times its number of unsettled members.
    """
    settled = F.col("settled")
    weight = F.col("weight")
    chunk_counts = members.groupBy("group").agg(
        chunk_count(F.when(~settled, weight)).alias("open"),
        chunk_count(F.when(settled, weight)).alias("closed"),
    )
    n_open, n_closed = F.col("open"), F.col("closed")
    chunk = F.when(settled, n_open + F.pmod("member", n_closed)).otherwise(
        F.pmod("member", n_open)
    )
    partner_chunks = F.sequence(
        F.lit(0), F.when(settled, n_open).otherwise(n_open + n_closed) - 1
    )
    paired = join_aggregate(members, chunk_counts.where(n_open > 0), "group").select(
        *members.columns,
        chunk.alias("chunk"),
        F.explode(partner_chunks).alias("partner"),
    )
    block = F.xxhash64(
        "group", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    side = F.signum(F.col("chunk") - F.col("partner")).cast("int")
    return paired.select(*members.columns, block.alias("block"), side.alias("side"))


def find_component_roots(
    size: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Map each row in a block to the lowest row index in its connected component.

    ``is_adjacent(row, candidates)`` returns a mask of the row's neighbors. Visited rows are never
    candidates again, so a block of duplicates needs only one call.
    """
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            neighbor_mask = is_adjacent(stack.pop(), unvisited)
            roots[unvisited[neighbor_mask]] = root
            stack += unvisited[neighbor_mask].tolist()
            unvisited = unvisited[~neighbor_mask]
    return roots


def roots_from_adjacency(adjacency: np.ndarray) -> np.ndarray:
    """Run :func:`find_component_roots` on a symmetric adjacency matrix."""
    return find_component_roots(
        len(adjacency), lambda row, candidates: adjacency[row, candidates]
    )


def group_members(components: DataFrame, id_col: str) -> DataFrame:
    """Return connected components as (``id_col``, ``group``) rows, including one for each root."""
    roots = components.select("root").distinct().select("root", "root")
    return components.select("node", "root").union(roots).toDF(id_col, "group")


def bloom_might_contain(key: Column, ids: DataFrame) -> Column:
    """Test whether the bigint ``key`` might be in any column of the materialized table ``ids``.

    This prefilter keeps most rows out of the shuffle. It has no false negatives but occasional
    false positives, so an exact join must follow. The Bloom filter uses one bit per key in a bitmap
    of at most 16 MB, so the false positive rate rises once it holds millions of ids.
    """
    num_words = min(_MAX_FILTER_WORDS, ids.count() // 2 + 1)

    def locate_bit(value: Column) -> tuple[Column, Column]:
        return hash_bucket(num_words, value).cast("int"), hash_bucket(
            64, value, value
        ).cast("int")

    positions = ids.select(F.explode(F.array("*")).alias("id")).select(
        *locate_bit(F.col("id"))
    )
    zero_words = ids.sparkSession.range(num_words).withColumn("bits", F.lit(0))
    bitmasks = zero_words.union(
        positions.toDF("id", "bit").selectExpr("id", "shiftleft(1L, bit)")
    )
    words = bitmasks.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bitmap = words.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    ).scalar()
    word_index, bit_index = locate_bit(key)
    return F.getbit(F.get(bitmap, word_index), bit_index) == 1
