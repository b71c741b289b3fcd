"""Near-duplicate detection with a chosen-path set similarity join (Christiani et al., 2018).

1. Compute a MinHash sketch per document and keep one representative per distinct shingle set.
2. Build several independent trees. Each node samples sketch tokens and recursively splits its
   documents by their values. Small nodes get an all-pairs sketch comparison.
3. Merge candidate pairs into groups and verify the edges within each group on the full sets. A set
   is therefore shuffled to its group once, no matter how many trees proposed it.
4. Prune groups too large for one task, such as pages sharing a template, with an exact prefix
   filter (Xiao et al., 2008): two sets can match only if they share one of their rarest shingles.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.graph.components import connected_components
from shoptrail.llm.batches import map_batches
from shoptrail.llm.blocks import (
    chunk_count,
    find_component_roots,
    group_members,
    map_blocks,
    build_comparison_tiles,
    bloom_might_contain,
    roots_from_adjacency,
)
from shoptrail.llm.columns import text_or_empty, with_struct_fields
from shoptrail.llm.shingles import (
    SKETCH_TOKENS,
    TOKEN_BYTES,
    compute_intersection_sizes,
    make_frequency_sorter,
    build_shingle_sets,
    sketch,
)
from shoptrail.operators.joins import join_aggregate
from shoptrail.runtime import materialize, release_materialized

# Bounds how far a path advances through the sketch per step, so it never samples a token twice.
_STRIDE = 6
_DRAWS = 1 << 20
_NO_ROOM = -1


@dataclass(frozen=True)
class ChosenPathConfig:
    """Parameters for the chosen-path similarity join.

    Documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. ``recall`` is the probability of finding a match in the worst case
    (at that threshold and at maximum depth) and determines the number of trees. Nodes with up to
    ``leaf_size`` documents get an all-pairs comparison. Nodes that are still larger at
    ``max_depth``, or barely shrink when split, go straight to exact verification. Verification
    holds two chunks at a time, each limited to about ``chunk_documents`` documents or
    ``chunk_shingles`` shingles.
    """

    percent: int = 85
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 1_000
    max_depth: int = 12
    chunk_documents: int = 500
    chunk_shingles: int = 500_000

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must be 1 to 100, recall below 1 and shingle_words positive."
            )

    @property
    def fan_out(self) -> float:
        """Mean tokens sampled per node, set so a matching pair is expected to agree on one."""
        return 100 / self.percent

    @property
    def trees(self) -> int:
        """Number of trees needed for ``recall``, given a pair's collision probability per tree."""
        min_tokens, extra_token_prob = divmod(self.fan_out, 1)
        collision_prob = 1.0
        for _ in range(self.max_depth):
            miss_prob = 1 - collision_prob / self.fan_out
            collision_prob = 1 - miss_prob**min_tokens * (
                1 - extra_token_prob + extra_token_prob * miss_prob
            )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(1 - self.recall, 1 - collision_prob))
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching sketch tokens, capping false negatives at 1% of ``1 - recall``."""
        similarity = self.percent / 100
        binomial_pmf = (
            math.comb(SKETCH_TOKENS, n)
            * similarity**n
            * (1 - similarity) ** (SKETCH_TOKENS - n)
            for n in range(SKETCH_TOKENS)
        )
        return sum(
            miss_prob <= (1 - self.recall) / 100
            for miss_prob in accumulate(binomial_pmf)
        )


def near_duplicate_components(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the smallest key in the connected component, and that document is kept.
    Runtime is linear in the number of exact duplicates, near-duplicates and templated pages. Only
    documents that share their rarest shingles but don't match need pairwise comparison, which is
    distributed across tiles.

    Null or blank texts have no shingles and never match; long texts are not truncated. Rows with
    the same key are all returned, and are treated as one document with the union of their matches.
    Rows with a null key never match, have a null component and are kept. Other columns are ignored.
    Empty input produces an empty result.
    """
    texts = documents.select(
        F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    profiles = materialize(_compute_set_profiles(texts, config))
    valid_profiles = profiles.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    exact_duplicates = materialize(_find_exact_duplicates(valid_profiles))
    representatives = valid_profiles.join(
        _hint_shuffle_hash(exact_duplicates), ["doc_id", "variant"], "left_anti"
    )
    candidates = _find_candidate_groups(
        representatives.select("doc_id", "variant", "sketch"), config
    )
    members = materialize(_build_candidate_shingles(texts, candidates, config))
    edges = _verify_candidates(members, config).union(
        exact_duplicates.select("doc_id", "root")
    )
    components = connected_components(edges).toDF("doc_id", "root")
    release_materialized(exact_duplicates, candidates, members)
    component_id = F.coalesce("root", "doc_id")
    return profiles.join(components, "doc_id", "left").select(
        F.col("doc_id").alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: ChosenPathConfig = ChosenPathConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Deduplicate ``documents`` to one representative row per component, preserving all columns.

    If several rows share a kept key, the one with the smallest text is retained. Rows with a null
    key are always retained.
    """
    components = near_duplicate_components(documents, config, text, key).filter(
        F.isnotnull(key)
    )
    key_stats = components.groupBy(key).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter(~F.col("kept") | (F.col("rows") > 1)))

    may_be_affected = bloom_might_contain(
        F.col(key).cast("long"), affected_keys.select(key)
    )

    def join_candidates(keys: DataFrame, how: str) -> DataFrame:
        candidates = documents.filter(may_be_affected)
        return candidates.join(
            _hint_shuffle_hash(keys), candidates[key] == keys[key], how
        )

    unaffected_rows = documents.filter(~may_be_affected).union(
        join_candidates(affected_keys, "left_anti")
    )
    repeated_keys = affected_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unaffected_rows
    min_text_row = F.min_by(F.struct("*"), text_or_empty(text))
    deduplicated_rows = (
        join_candidates(repeated_keys, "left_semi")
        .groupBy(key)
        .agg(min_text_row)
        .toDF("key", "row")
    )
    return unaffected_rows.union(deduplicated_rows.select("row.*"))


def _hint_shuffle_hash(keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for keys that grow with the corpus, to avoid sorting the wide side."""
    return keys.hint("shuffle_hash")


def _compute_set_profiles(texts: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compute each shingle set's size, digest and sketch.

    ``variant`` distinguishes different sets that share a key.
    """

    def profile_batch(batch: pa.Array) -> list[list]:
        shingle_sets = build_shingle_sets(batch, config.shingle_words)
        sketches = [sketch(shingles).tobytes() for shingles in shingle_sets]
        return [
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            sketches,
        ]

    schema = "n_shingles long, digest binary, sketch binary"
    profiles = with_struct_fields(
        texts, map_batches(F.col("text"), schema, lambda: profile_batch)
    )
    return profiles.drop("text").withColumn("variant", F.hash("digest"))


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Map each duplicate document to its ``root``, the smallest key with the same shingle set."""
    profiles = profiles.select("doc_id", "variant", "digest")
    digest_stats = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("size")
    )
    duplicates = join_aggregate(
        profiles, digest_stats.filter(F.col("size") > 1), "digest"
    )
    return duplicates.filter(F.col("doc_id") != F.col("root")).select(
        "doc_id", "variant", "root"
    )


def _find_candidate_groups(sketches: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Build all trees breadth-first and group the candidate pairs into connected components."""
    tree_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(config.trees - 1)))
    roots = sketches.withColumn("node", tree_ids).withColumns(
        {
            "position": F.floor(F.col("node") * SKETCH_TOKENS / config.trees),
            "size": F.lit(None).cast("long"),
        }
    )
    # Most documents are singletons after one split, so join sketches back only to the rest.
    first_level = _drop_singleton_nodes(_expand_nodes(roots, config).drop("sketch"))
    levels = [materialize(first_level.join(sketches, ["doc_id", "variant"]))]

    is_leaf = F.col("size") <= config.leaf_size
    is_shrinking = F.coalesce(
        F.col("size") * config.fan_out < F.col("parent_size"), F.lit(True)
    )
    while (
        len(levels) < config.max_depth
        and not levels[-1].filter(~is_leaf & is_shrinking).isEmpty()
    ):
        children = _expand_nodes(levels[-1].filter(~is_leaf & is_shrinking), config)
        levels.append(materialize(_drop_singleton_nodes(children)))

    nodes = functools.reduce(DataFrame.unionByName, levels)
    dense_nodes = (
        nodes.filter(~is_shrinking)
        .unionByName(levels[-1].filter(is_shrinking))
        .filter(~is_leaf)
    )
    candidate_edges = _compare_sketches(nodes.filter(is_leaf), config).union(
        dense_nodes.select("doc_id", "first")
    )
    groups = connected_components(candidate_edges)
    release_materialized(*levels)
    return groups


def _expand_nodes(nodes: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Assign each document to one child node per token sampled by its current node."""
    node_hash = F.pmod(F.xxhash64("node"), F.lit(_DRAWS))
    token_offsets = F.explode(
        F.sequence(F.lit(1), F.floor(config.fan_out + node_hash / _DRAWS))
    )
    position = (
        F.col("position") + node_hash % _STRIDE + F.col("selected")
    ) % SKETCH_TOKENS
    token = F.substring("sketch", (position * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES)
    return nodes.withColumn("selected", token_offsets).select(
        "doc_id",
        "variant",
        "sketch",
        F.xxhash64("node", position, token).alias("node"),
        position.alias("position"),
        F.col("size").alias("parent_size"),
    )


def _drop_singleton_nodes(nodes: DataFrame) -> DataFrame:
    """Drop single-document nodes, and add each node's ``size`` and smallest key, ``first``."""
    node_stats = nodes.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first")
    )
    return join_aggregate(nodes, node_stats.filter(F.col("size") > 1), "node")


def _compare_sketches(leaves: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Cluster each leaf by sketch similarity and return edges from documents to their roots."""
    min_agreement = config.min_agreement

    def compare_leaves(batch: pa.RecordBatch, nodes: list[slice]) -> Iterator[tuple]:
        all_ids = batch["doc_id"].to_numpy()
        tokens = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint32)
        tokens = tokens.reshape(-1, SKETCH_TOKENS)
        for node in nodes:
            ids = all_ids[node]
            roots = ids[_find_sketch_roots(tokens[node], min_agreement)]
            yield ids[ids != roots], roots[ids != roots]

    rows = leaves.select(F.col("node").alias("block"), "doc_id", "sketch")
    return map_blocks(rows, compare_leaves, "doc_id long, root long", ["doc_id"])


def _find_sketch_roots(sketches: np.ndarray, min_agreement: int) -> np.ndarray:
    def is_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
        return (sketches[other_rows] == sketches[row]).sum(
            axis=1, dtype=np.uint8
        ) >= min_agreement

    return find_component_roots(len(sketches), is_similar)


def _build_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return each candidate's shingles, ``group`` and ``weight`` (its fraction of a chunk)."""

    def shingle_batch(batch: pa.Array) -> list[list]:
        shingle_sets = build_shingle_sets(batch, config.shingle_words)
        weights = np.array(list(map(len, shingle_sets))) / config.chunk_shingles
        return [
            [shingles.tobytes() for shingles in shingle_sets],
            weights.clip(1 / config.chunk_documents, 1),
        ]

    prefiltered_texts = texts.filter(bloom_might_contain(F.col("doc_id"), candidates))
    members = prefiltered_texts.join(
        _hint_shuffle_hash(group_members(candidates, "doc_id")), "doc_id"
    ).distinct()
    shingle_struct = map_batches(
        F.col("text"), "shingles binary, weight double", lambda: shingle_batch
    )
    hashed_members = members.withColumn("member", F.xxhash64("doc_id", "text"))
    return with_struct_fields(hashed_members, shingle_struct).drop("text")


def _verify_candidates(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return edges that give each group the same components as an exact all-pairs comparison.

    Each chunk of a group is compared with itself and with the first chunk, the reference chunk.
    Members connected to the reference chunk's largest component are resolved (``settled``): any
    edge between two of them is redundant. A second pass across the other chunks checks only pairs
    that include an unresolved member and share a rare shingle.
    """
    first_pass = materialize(_compare_with_reference_chunk(members, config))
    edges = first_pass.filter(F.col("room") == _NO_ROOM).select("doc_id", "root")
    candidates = materialize(
        _group_by_rare_shingles(first_pass.filter(F.col("room") != _NO_ROOM))
    )
    if candidates.filter(~F.col("settled")).isEmpty():
        return edges
    return edges.union(_compare_unresolved(candidates, members, config))


def _compare_with_reference_chunk(
    members: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare each chunk with the reference chunk to get every member's ``root`` and ``settled``.

    In groups with more than two chunks, members outside the reference chunk also get one row per
    prefix ``shingle``. All tiles of a group contain the same reference chunk, so they rank
    shingles by the same frequencies.
    """

    def compare_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[tuple]:
        ids, member_hashes, weights, groups, chunk_counts, in_panel = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", "member", "weight", "group", "chunks", "in_panel")
        )
        for tile in tiles:
            shingle_sets = _unpack_shingle_sets(batch["shingles"][tile])
            adjacency = _build_adjacency_matrix(shingle_sets, config)
            sizes = np.array(list(map(len, shingle_sets)))
            roots = roots_from_adjacency(adjacency)
            reference_rows = np.flatnonzero(in_panel[tile])
            reference_root = -1
            if 0 < len(reference_rows) < len(adjacency):
                largest_component = np.bincount(
                    roots_from_adjacency(
                        adjacency[np.ix_(reference_rows, reference_rows)]
                    )
                ).argmax()
                reference_root = roots[reference_rows[largest_component]]
            columns = (
                ids[tile],
                ids[tile][roots],
                member_hashes[tile],
                weights[tile],
                roots == reference_root,
                sizes,
            )
            yield *columns, np.zeros_like(sizes), np.full_like(sizes, _NO_ROOM)
            if chunk_counts[tile.start] > 2 and len(reference_rows) < len(shingle_sets):
                set_indices, shingles, size_bounds = _build_prefix_entries(
                    shingle_sets, in_panel[tile], config
                )
                yield *(column[set_indices] for column in columns), shingles ^ groups[
                    tile.start
                ], size_bounds

    chunks_per_group = members.groupBy("group").agg(
        chunk_count(F.col("weight")).alias("chunks")
    )
    # A group's first document is often the original, so always put it in the reference chunk.
    chunk_id = F.when(F.col("doc_id") == F.col("group"), 0).otherwise(
        F.pmod("member", "chunks")
    )
    other_chunk_ids = F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("chunks") - 1))
    tile_ids = F.explode(
        F.when(chunk_id == 0, other_chunk_ids).otherwise(F.array(chunk_id))
    )
    tiled_members = join_aggregate(members, chunks_per_group, "group").withColumn(
        "tile", tile_ids
    )
    tiled_members = tiled_members.withColumns(
        {"block": F.xxhash64("group", "tile"), "in_panel": chunk_id == 0}
    )
    schema = (
        "doc_id long, root long, member long, weight double, settled boolean, size long, "
        "shingle long, room long"
    )
    return map_blocks(tiled_members, compare_tiles, schema, ["doc_id", "member"])


def _build_prefix_entries(
    shingle_sets: list[np.ndarray], in_panel: np.ndarray, config: ChosenPathConfig
) -> list[np.ndarray]:
    """Return the set index, shingle and size bound of each prefix entry outside the reference chunk.

    The intersection of two sets is limited to their rarest shared shingle and those ranked after
    it. The size bound (``room``) is the size of the largest set that could still match with that
    overlap. A prefix ends where no set could reach the threshold.
    """
    sort_by_frequency = make_frequency_sorter(
        [shingle_sets[index] for index in np.flatnonzero(in_panel)]
    )
    entries = []
    for set_index in np.flatnonzero(~in_panel):
        size = len(shingle_sets[set_index])
        max_overlaps = np.arange(size, (size * config.percent - 1) // 100, -1)
        size_bounds = max_overlaps * (100 + config.percent) // config.percent - size
        shingles = sort_by_frequency(shingle_sets[set_index])[: len(max_overlaps)].view(
            np.int64
        )
        entries.append((np.full(len(max_overlaps), set_index), shingles, size_bounds))
    return list(map(np.concatenate, zip(*entries)))


def _group_by_rare_shingles(prefixes: DataFrame) -> DataFrame:
    """Split members into smaller groups that cover every pair that could still add an edge.

    At such a pair's rarest shared shingle, the size bounds (``room``) of both sets are at least
    the size of the smaller set. Shingles with the same minimum ``member`` form one ``group``.
    Within a group, a member is marked ``settled`` unless it needs to probe for matches.
    """
    size = F.col("size")
    size_bound = F.col("room")
    is_resolved = F.col("settled")
    may_be_smaller = size_bound >= size
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("member").alias("group"),
        F.min(F.when(may_be_smaller, size)).alias("smallest"),
        F.min(F.when(may_be_smaller & is_resolved, size)).alias("smallest_settled"),
        F.max(F.when(~is_resolved, size_bound)).alias("unsettled_room"),
    )
    shared_shingles = shingle_stats.filter(
        (F.col("holders") > 1) & (F.col("unsettled_room") >= F.col("smallest"))
    )
    needs_probe = ~is_resolved & (size_bound >= F.least(size, "smallest_settled"))
    return (
        join_aggregate(prefixes, shared_shingles, "shingle")
        .filter(
            (size_bound >= F.col("smallest"))
            & (~is_resolved | (size <= F.col("unsettled_room")))
        )
        .groupBy("group", "member", "weight")
        .agg(F.bool_and(~needs_probe).alias("settled"))
    )


def _compare_unresolved(
    candidates: DataFrame, members: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return each candidate's ``root`` in every tile that compares it with unresolved members."""

    def compare_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[tuple]:
        ids = batch["doc_id"].to_numpy()
        for tile in tiles:
            adjacency = _build_adjacency_matrix(
                _unpack_shingle_sets(batch["shingles"][tile]), config
            )
            yield ids[tile], ids[tile][roots_from_adjacency(adjacency)]

    tiled_members = members.join(
        _hint_shuffle_hash(
            build_comparison_tiles(candidates).select("block", "member")
        ),
        "member",
    )
    rows = tiled_members.select("block", "doc_id", "shingles")
    return map_blocks(rows, compare_tiles, "doc_id long, root long", ["doc_id"])


def _unpack_shingle_sets(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(buffer, np.uint64) for buffer in packed.to_pylist()]


def _build_adjacency_matrix(
    shingle_sets: list[np.ndarray], config: ChosenPathConfig
) -> np.ndarray:
    intersection_sizes = compute_intersection_sizes(shingle_sets)
    sizes = intersection_sizes.diagonal()
    return 100 * intersection_sizes >= config.percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
