"""Near-duplicate vector detection using NN-descent (Dong, Charikar and Li, 2011).

Each vector is seeded with a few candidate neighbours by sorting on random-hyperplane LSH codes.
Each iteration then runs a local join for every vector with a new neighbour and keeps the top
matches. All cosine similarities are computed in those joins. Neighbour lists grow as they fill with
links, and regions too dense for the largest list fall back to exact counting. A recall audit
against exact search determines whether to reseed and repeat the descent. Finally, edges at or above
the similarity threshold are retained.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import (
    hash_bucket,
    hash_fraction,
    zero_if_null,
    sum_each,
)
from shoptrail.graph.components import connected_components
from shoptrail.llm.batches import map_batches
from shoptrail.llm.blocks import (
    group_members,
    map_blocks,
    build_comparison_tiles,
    roots_from_adjacency,
)
from shoptrail.llm.columns import let, with_struct_fields
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.ranking import top_per_group
from shoptrail.runtime import (
    materialize,
    materialize_step,
    release_materialized,
    supersede,
)

_CODE_BITS = 40
_SIGNATURE_BITS = 256
_AUDIT_TILE_SIZE = 10_000
_QUERY_BATCH_SIZE = 256
_COSINE_SENTINEL = -2.0
_ROUNDING_TOLERANCE = 1e-9
_NEGLIGIBLE_PROBABILITY = 1e-15


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for the NN-descent search.

    Two vectors are linked if their cosine similarity is at least ``threshold``. A neighbour list
    only holds vectors within twice the threshold angle, since vectors further apart cannot link to
    a common neighbour. Its capacity is ``neighbours`` or twice its link count, whichever is larger,
    capped at ``max_neighbours``. Denser regions are counted exactly, in tiles of ``block_size``
    vectors. The search is seeded from ``seed_orders`` random orderings, in which each vector is
    compared with the preceding ``window`` vectors. The audit runs an exact search for a sample of
    ``audit_share`` of the table, with a minimum of about ``audit_size`` vectors. A result is only
    returned if it meets the target ``recall`` on that sample.
    """

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 64
    recall: float = 0.999
    seed_orders: int = 2
    window: int = 200
    block_size: int = 1_000
    audit_size: int = 1_000
    audit_share: float = 0.01

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1.")
        if not 0 < self.audit_share <= 1:
            raise ValueError("audit_share must be above 0 and at most 1.")

    def cosine_at(self, multiplier: float) -> float:
        """Return the cosine of ``multiplier`` times the threshold angle."""
        return math.cos(multiplier * math.acos(self.threshold))

    def miss_chance(self, n_vectors: int) -> float:
        """Estimate the probability that one ordering misses a pair right at the threshold."""
        n_planes = max(1, math.log2(max(n_vectors, 1) / self.window))
        return 1 - (1 - math.acos(self.threshold) / math.pi) ** n_planes


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    vector: str = "embedding",
    key: str = "vec_id",
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per integer ``key``.

    ``n_links`` counts the other directly linked vectors, using double-precision cosine similarity.
    ``component_id`` is the smallest key in the connected component, and that key's vector is kept.
    ``audited_recall`` is the mean fraction of links found per audited vector. It is null if no
    audited vector links to anything but its exact duplicates, since recall cannot then be measured.
    There is no iteration limit. Raises an error if audit failures cannot be explained by chance.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions never link. Rows with the same key are deduplicated to the
    smallest valid vector. A null key has no links or component and is kept. Other columns,
    including labels, are ignored. Similarity ties are broken by key, and empty input produces an
    empty result.
    """
    valid_vector = F.when(
        F.isnotnull(key) & _is_valid_vector(F.col(vector)), F.col(vector)
    )
    by_key = embeddings.groupBy(F.col(key).cast("long").alias("id"))
    keyed_vectors = materialize(by_key.agg(F.min(valid_vector).alias("vector")))
    salt = hash_bucket(64, "id").cast("int")
    vectors = materialize(
        keyed_vectors.filter(F.isnotnull("vector"))
        .groupBy("vector")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt)).alias(
                "salts"
            ),
        )
    )
    graph, links, recall = _run_nn_descent(vectors.drop("salts"), descent)
    release_materialized(graph)
    components = connected_components(links.select("node", "other"))

    # Join exact duplicates back to their vector on a 128-bit digest. Salt the join key to avoid
    # skew: a frequent vector is spread over as many tasks as it has salts.
    digest = F.struct(
        *[F.xxhash64(F.lit(half), "vector").alias(half) for half in ("high", "low")]
    )
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("salts", bit) == 1
    )
    node_stats = (
        vectors.select(
            "node", "copies", digest.alias("digest"), F.explode(salts).alias("salt")
        )
        .join(_count_links(links), "node", "left")
        .join(components, "node", "left")
    )
    row_salt = F.when(F.isnotnull("vector"), salt).otherwise(F.hash("id"))
    salted_rows = keyed_vectors.select(
        "id", digest.alias("digest"), row_salt.alias("salt")
    )
    component_id = F.coalesce("root", "node", "id")
    return salted_rows.join(node_stats, ["digest", "salt"], "left").select(
        F.col("id").alias(key),
        F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def build_neighbour_graph(
    vectors: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return the neighbour graph of distinct, valid ``vectors`` and its audited recall.

    Each row is an edge from ``node`` to ``other`` with their ``cosine``. Rows flagged ``ties`` are
    connectivity edges: they connect nodes among which links were found, even if those links did not
    fit in a neighbour list, and may have a null cosine. The recall is ``None`` if no audited vector
    has a link.
    """
    graph, links, recall = _run_nn_descent(
        vectors.withColumn("copies", F.lit(1).cast("long")), descent
    )
    release_materialized(links)
    return graph, recall


def _run_nn_descent(
    vectors: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return the refined graph, its links from :func:`_build_final_links` and their audited recall.

    Descent alone cannot find a pair with no third vector nearby. ``est_miss_rate`` estimates the
    fraction of links still missing, assuming one extra audited vector was missed. It determines how
    many more orderings to try.
    """
    n_vectors = vectors.count()
    exact_counts = materialize(_count_exact_links(vectors, n_vectors, descent))
    miss_prob = descent.miss_chance(n_vectors)
    max_miss_rate = 1 - descent.recall
    graph = None
    orderings = range(descent.seed_orders)
    est_miss_rate = 1.0
    while miss_prob**orderings.start > _NEGLIGIBLE_PROBABILITY:
        graph = refine_graph(
            graph, introductions(vectors, orderings, descent), vectors, descent
        )
        est_miss_rate *= miss_prob ** len(orderings)
        if est_miss_rate > max_miss_rate:
            graph_links = graph.filter(F.col("cosine") >= descent.threshold)
            capped_count = F.least("n_nodes", F.lit(descent.max_neighbours))
            n_audited, missed = _audit_recall(
                graph_links.withColumn("n_links", F.lit(1)), exact_counts, capped_count
            )
            est_miss_rate = min(est_miss_rate, (missed + 1) / (n_audited + 1))
        if est_miss_rate <= max_miss_rate:
            links = materialize_step(_build_final_links, graph, vectors, descent)
            n_audited, missed = _audit_recall(links, exact_counts, F.col("n_links"))
            if missed <= max_miss_rate * n_audited:
                release_materialized(exact_counts)
                return graph, links, 1 - missed / n_audited if n_audited else None
            release_materialized(links)
            est_miss_rate = (missed + 1) / (n_audited + 1)
        orderings = range(
            orderings.stop,
            orderings.stop
            + math.ceil(math.log(max_miss_rate / est_miss_rate, miss_prob)),
        )
    raise RuntimeError(
        f"After {orderings.start} orders, the audit still misses {est_miss_rate:.1%} of links."
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda x: x != 0)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalized rows, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _group_by_dimension(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its vectors' indices and their :func:`_normalize_vectors` matrix."""
    dims = pc.list_value_length(vectors).to_numpy()
    indices_by_dim = {int(dim): np.flatnonzero(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (indices, _normalize_vectors(vectors.take(indices)))
        for dim, indices in indices_by_dim.items()
    }


def introductions(
    vectors: DataFrame, orderings: range, descent: NNDescentConfig
) -> DataFrame:
    """Generate up to three candidates per ``node`` and ordering, with an estimated ``cosine``.

    Only the LSH signatures are sorted, never the vectors. Range partitioning can split an ordering
    at any point, so identical codes don't create a hot key.
    """

    def hash_vectors(batch: pa.Array) -> list[list]:
        codes = np.zeros((len(batch), len(orderings)), np.int64)
        signatures = np.zeros((len(batch), _SIGNATURE_BITS // 8), np.uint8)
        for dim, (indices, matrix) in _group_by_dimension(batch).items():
            sample_normals = np.random.RandomState(orderings.start).standard_normal
            signatures[indices] = np.packbits(
                matrix @ sample_normals((dim, _SIGNATURE_BITS)) > 0, axis=1
            )
            for column in range(len(orderings)):
                sign_bits = matrix @ sample_normals((dim, _CODE_BITS)) > 0
                codes[indices, column] = sign_bits @ (1 << np.arange(_CODE_BITS))
        return [list(codes), list(map(bytes, signatures))]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*overlap, batch])
            yield _find_window_neighbours(rows, len(rows) - len(batch), descent)
            overlap = [rows[-descent.window :]]

    lsh_fields = map_batches(
        F.col("vector"), "codes array<long>, signature binary", lambda: hash_vectors
    )
    hashed = with_struct_fields(vectors, lsh_fields).select(
        F.size("vector").alias("length"),
        F.posexplode("codes").alias("order", "code"),
        "node",
        "signature",
    )
    sort_keys = "length", "order", "code", F.xxhash64("order", "node")
    ordered = hashed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.mapInArrow(
        scan_partition, "node long, other long, cosine double, place int"
    )


def _find_window_neighbours(
    rows: pa.RecordBatch, first: int, descent: NNDescentConfig
) -> pa.RecordBatch:
    """Select the two nearest candidates and the one with the smallest key in each row's window.

    Only candidates within the Hamming distance cutoff qualify. Many rows select the same smallest
    key, which makes them two-hop neighbours.
    """
    nodes, dims, orderings = (
        rows[name].to_numpy() for name in ("node", "length", "order")
    )
    words = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64)
    words = words.reshape(len(rows), -1).T.copy()
    distances = np.full((descent.window, len(rows)), _SIGNATURE_BITS, np.int16)
    for lag in range(1, min(descent.window + 1, len(rows))):
        hamming = np.bitwise_count(words[:, lag:] ^ words[:, :-lag]).sum(0, np.int16)
        comparable = (dims[lag:] == dims[:-lag]) & (orderings[lag:] == orderings[:-lag])
        np.copyto(distances[lag - 1, lag:], hamming, where=comparable)

    cutoff = _SIGNATURE_BITS * 2 * math.acos(descent.threshold) / math.pi
    indices = first + np.flatnonzero((distances[:, first:] < cutoff).any(axis=0))
    distances = distances[:, indices]
    candidates = nodes[(indices - 1 - np.arange(descent.window)[:, None]).clip(0)]
    min_key_offsets = np.where(
        distances < cutoff, candidates, np.iinfo(np.int64).max
    ).argmin(axis=0)
    offsets = np.vstack(
        [np.argsort(distances, axis=0, kind="stable")[:2], min_key_offsets]
    )
    rank, row = np.nonzero(np.take_along_axis(distances, offsets, axis=0) < cutoff)
    selected = offsets[rank, row], row
    return pa.record_batch(
        {
            "node": nodes[indices[row]],
            "other": candidates[selected],
            "cosine": np.cos(distances[selected] * (math.pi / _SIGNATURE_BITS)),
            "place": (len(offsets) * orderings[indices[row]] + rank + 1).astype(
                np.int32
            ),
        }
    )


def refine_graph(
    graph: DataFrame | None,
    candidates: DataFrame,
    vectors: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame:
    """Run NN-descent from new ``candidates`` until convergence, superseding ``graph``."""
    in_unsaturated_list = F.isnotnull("cosine") & ~F.col("saturated")
    neighbours = candidates.withColumn("is_new", F.lit(True))
    if graph is not None:
        neighbours = neighbours.union(
            graph.filter(in_unsaturated_list).select(neighbours.columns)
        )
    while True:
        edges = _local_join(neighbours, vectors, descent)
        edges = edges.withColumn("is_new", F.lit(True))
        if graph is None:
            graph = materialize(_prune_neighbour_lists(edges, descent))
        else:
            existing_edges = graph.withColumn("is_new", F.lit(False)).select(
                edges.columns
            )
            graph = supersede(
                graph, _prune_neighbour_lists(edges.union(existing_edges), descent)
            )
        neighbours = graph.filter(in_unsaturated_list)
        n_edges, n_new = neighbours.agg(F.count("*"), F.count_if("is_new")).first()
        if n_new <= (1 - descent.recall) * n_edges:
            return graph


def _local_join(
    neighbours: DataFrame, vectors: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compare each vector's forward and reverse neighbours pairwise, unless neither is new.

    Linked vectors have nearly the same neighbours, so each vector's join is assigned to the block
    of the smallest node that has it among its top links, and vectors are deduplicated per block.
    A hub's join includes only its nearest reverse neighbours; the rest are compared with the hub in
    their own joins.
    """

    def compare_blocks(batch: pa.RecordBatch, blocks: list[slice]) -> Iterator[tuple]:
        nodes = batch["node"].to_numpy()
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)
        for block in blocks:
            matrix = _normalize_vectors(batch["vector"][block])
            cosines = np.where(
                is_new[block, None] | is_new[block], matrix @ matrix.T, _COSINE_SENTINEL
            )
            np.fill_diagonal(cosines, _COSINE_SENTINEL)
            yield from _select_neighbour_entries(nodes[block], cosines, descent)

    endpoints = F.stack(
        F.lit(2), "node", "other", F.lit(False), "other", "node", F.lit(True)
    )
    symmetric_edges = neighbours.select(
        "cosine", "place", "is_new", endpoints.alias("pivot", "member", "is_lister")
    )
    sort_keys = ["is_lister", F.desc("cosine"), "member", "is_new", "place"]
    is_top_reverse = F.col("is_lister") & (F.col("place") <= descent.neighbours)
    block_owner = F.min(
        F.when(is_top_reverse & (F.col("cosine") >= descent.threshold), F.col("member"))
    )
    pivot_window = Window.partitionBy("pivot")
    members = (
        top_per_group(symmetric_edges, ["pivot"], sort_keys, 2 * descent.max_neighbours)
        .withColumns(
            {
                "host": block_owner.over(pivot_window),
                "has_news": F.bool_or("is_new").over(pivot_window),
            }
        )
        .filter("has_news")
        .withColumn("node", F.explode(F.array("pivot", "member")))
        .groupBy(F.least("pivot", "host").alias("block"), "node")
        .agg(F.bool_or("is_new").alias("is_new"))
        .join(vectors.select("node", "vector"), "node")
    )
    schema = "node long, other long, cosine double, ties boolean"
    edges = map_blocks(members, compare_blocks, schema, ["node"])
    return edges.withColumn("cosine", F.nullif("cosine", F.lit(_COSINE_SENTINEL)))


def _select_neighbour_entries(
    nodes: np.ndarray, cosines: np.ndarray, descent: NNDescentConfig
) -> Iterator[tuple]:
    """Yield each node's top links, next-nearest neighbours in range, and connectivity edges."""
    linked = cosines >= descent.threshold
    n_links = linked.sum(axis=1, keepdims=True)
    top_indices = np.argsort(-cosines, axis=1)[:, : descent.max_neighbours]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    within_capacity = np.arange(top_indices.shape[1]) < n_links + descent.neighbours
    row, rank = np.nonzero(within_capacity & (top_cosines >= descent.cosine_at(2)))
    yield nodes[row], nodes[top_indices[row, rank]], top_cosines[row, rank], np.zeros(
        len(row), bool
    )
    if n_links.any():
        # Also connect nearby dense clusters, since full neighbour lists could hide a link.
        linked_idx = np.flatnonzero(n_links)
        is_dense = n_links >= descent.neighbours
        adjacency = (
            linked | (cosines >= descent.cosine_at(1.5)) & is_dense & is_dense.T
        )[np.ix_(linked_idx, linked_idx)]
        roots = nodes[linked_idx][roots_from_adjacency(adjacency)]
        yield nodes[linked_idx], roots, np.full(
            len(linked_idx), _COSINE_SENTINEL
        ), np.ones(len(linked_idx), bool)


def _prune_neighbour_lists(edges: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Truncate each neighbour list to capacity. ``is_new`` flags edges not already in the list."""
    merged = edges.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"),
        F.bool_or("ties").alias("ties"),
        F.bool_and(F.col("is_new") | F.isnull("cosine")).alias("is_new"),
    )
    node_window = Window.partitionBy("node")
    ranked = merged.select(
        "*",
        F.row_number()
        .over(node_window.orderBy(F.desc("cosine"), "other"))
        .alias("place"),
        F.count_if(F.col("cosine") >= descent.threshold)
        .over(node_window)
        .alias("links"),
    )
    capacity = F.greatest(F.lit(descent.neighbours), 2 * F.col("links"))
    within_capacity = F.col("place") <= F.least(capacity, F.lit(descent.max_neighbours))
    return ranked.filter(within_capacity | F.col("ties")).select(
        "node",
        "other",
        F.when(within_capacity, F.col("cosine")).alias("cosine"),
        "ties",
        "is_new",
        "place",
        (F.col("links") >= descent.max_neighbours).alias("saturated"),
    )


def _links_above_threshold(graph: DataFrame, descent: NNDescentConfig) -> DataFrame:
    both_directions = F.stack(F.lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    return (
        graph.filter(F.col("cosine") >= descent.threshold)
        .select(both_directions)
        .distinct()
    )


def _count_links(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _count_exact_links(
    vectors: DataFrame, n_vectors: int, descent: NNDescentConfig
) -> DataFrame:
    """Count links for the audit sample by brute-force search, omitting vectors with no links.

    ``n_nodes`` counts distinct linked vectors, and ``n_links`` includes their exact duplicates. The
    sample and the full table are each split into blocks, and each pair of blocks forms a tile.
    """

    def search_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[tuple]:
        for tile in tiles:
            tile_batch = batch[tile]
            nodes = tile_batch["node"].to_numpy()
            copies = tile_batch["copies"].to_numpy()
            matrix = _normalize_vectors(tile_batch["vector"])
            n_corpus = tile_batch["is_query"].false_count
            for start in range(n_corpus, len(tile_batch), _QUERY_BATCH_SIZE):
                query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                # Exclude links within rounding error of the threshold; they may never be confirmed.
                linked = (
                    matrix[query_slice] @ matrix[:n_corpus].T
                    >= descent.threshold + _ROUNDING_TOLERANCE
                )
                linked &= nodes[query_slice, None] != nodes[:n_corpus]
                has_links = linked.any(axis=1)
                yield nodes[query_slice][has_links], linked[has_links].sum(
                    axis=1
                ), linked[has_links] @ copies[:n_corpus]

    sample_fraction = min(
        1, max(descent.audit_share, descent.audit_size / max(n_vectors, 1))
    )
    block_counts = [
        math.floor(size / _AUDIT_TILE_SIZE) + 1
        for size in (n_vectors, sample_fraction * n_vectors)
    ]
    block_ids = [hash_bucket(count, "node") for count in block_counts]
    all_block_ids = [
        F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in block_counts
    ]
    corpus = vectors.select("node", "copies", "vector")
    queries = corpus.filter(hash_fraction("node") < sample_fraction).select(
        "*", F.lit(True), all_block_ids[0], block_ids[1]
    )
    replicated = corpus.select("*", F.lit(False), block_ids[0], all_block_ids[1]).union(
        queries
    )
    replicated = replicated.toDF(*corpus.columns, "is_query", "down", "across")
    tiles = replicated.withColumn(
        "block", F.xxhash64("down", "across", F.size("vector"))
    )
    partial_counts = map_blocks(
        tiles, search_tiles, "node long, n_nodes long, n_links long", ["is_query"]
    )
    return partial_counts.groupBy("node").agg(*sum_each("n_nodes", "n_links"))


def _audit_recall(
    links: DataFrame, exact_counts: DataFrame, expected_count: Column
) -> tuple[int, float]:
    """Return the number of audited vectors with links and the sum of their miss rates."""
    found_counts = _count_links(links).withColumnRenamed("n_links", "found")
    miss_rate = 1 - F.least(zero_if_null("found") / expected_count, F.lit(1.0))
    return (
        exact_counts.join(found_counts, "node", "left")
        .agg(F.count("*"), zero_if_null(F.sum(miss_rate)))
        .first()
    )


def _find_dense_regions(graph: DataFrame) -> DataFrame:
    """Return each ``node`` connected to a saturated node, with its region ID as ``group``.

    Regions are formed from connectivity edges and edges from unsaturated to saturated nodes.
    """
    saturated = graph.filter(F.col("saturated") & (F.col("place") == 1)).select("node")
    boundary_edges = graph.filter(~F.col("saturated")).join(
        saturated.toDF("other"), "other", "left_semi"
    )
    edges = graph.filter("ties").unionByName(boundary_edges).select("node", "other")
    regions = group_members(connected_components(edges), "node")
    dense_groups = (
        regions.join(saturated, "node", "left_semi").select("group").distinct()
    )
    return join_aggregate(regions, dense_groups, "group")


def _build_final_links(
    graph: DataFrame, vectors: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Build enough links from ``node`` to ``other`` to keep every component connected.

    Summing ``n_links`` per node gives its total link count, including its neighbours' duplicates.
    """
    copy_counts = vectors.select(
        F.col("node").alias("other"), F.col("copies").alias("n_links")
    )
    links = (
        _links_above_threshold(graph, descent)
        .join(copy_counts, "other")
        .select("node", "other", "n_links")
    )
    if graph.filter("saturated").isEmpty():
        return links
    dense_vectors = materialize_step(
        lambda: _find_dense_regions(graph).join(vectors, "node")
    )
    exact_links = _count_dense_region_links(dense_vectors, descent)
    return links.join(exact_links, "node", "left_anti").union(
        exact_links.select("node", "root", "n_links")
    )


def _count_dense_region_links(
    dense_vectors: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compute exact partial ``n_links`` and a ``root`` for every node in each dense ``group``.

    Vectors within half the threshold angle of their group's centroid all link to one another, so
    they are counted without pairwise comparison. The rest are compared with the whole group in
    tiles.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    def normalize(vector: Column) -> Column:
        def divide(values: Column, divisor: Column) -> Column:
            return let(
                divisor,
                lambda bound: F.transform(values, lambda x: F.try_divide(x, bound)),
            )

        scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
        return let(scaled, lambda bound: divide(bound, F.sqrt(dot(bound, bound))))

    def compare_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[tuple]:
        nodes, copies, sides = (
            batch[name].to_numpy() for name in ("node", "copies", "side")
        )
        for tile in tiles:
            matrix = _normalize_vectors(batch["vector"][tile])
            linked = (matrix @ matrix.T >= descent.threshold) & (
                sides[tile, None] == -sides[tile]
            )
            np.fill_diagonal(linked, False)
            yield nodes[tile], nodes[tile][
                roots_from_adjacency(linked)
            ], linked @ copies[tile]

    unit_vector = normalize(F.col("vector").cast("array<double>"))
    coordinates = dense_vectors.select(
        "group", F.posexplode(unit_vector).alias("axis", "value")
    )
    axis_sums = coordinates.groupBy("group", "axis").agg(F.sum("value").alias("value"))
    centroid = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    centroids = axis_sums.groupBy("group").agg(centroid.alias("centre"))
    centroids = centroids.withColumn("centre", normalize(F.col("centre")))
    is_core = (
        dot(unit_vector, F.col("centre"))
        >= descent.cosine_at(0.5) + _ROUNDING_TOLERANCE
    )
    flagged = join_aggregate(dense_vectors, centroids, "group").select(
        *dense_vectors.columns,
        F.coalesce(is_core, F.lit(False)).alias("settled"),
        F.xxhash64("node").alias("member"),
        F.lit(2 / descent.block_size).alias("weight"),
    )
    members = supersede(dense_vectors, flagged)
    core = members.filter("settled")
    core_totals = core.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    core_links = join_aggregate(core, core_totals, "group").select(
        "node", "root", (F.col("total") - F.col("copies")).alias("n_links")
    )
    tiles = build_comparison_tiles(members).select(
        "block", "side", "node", "copies", "vector"
    )
    non_core_links = map_blocks(
        tiles, compare_tiles, "node long, root long, n_links long", ["node"]
    )
    return supersede(members, core_links.union(non_core_links))
