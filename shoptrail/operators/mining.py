"""Frequent pattern mining: category itemsets in orders and page sequences in sessions."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null, sum_each
from shoptrail.functions.times import DAY, HOUR, WEEK, period_index
from shoptrail.operators.actions import has_session, session_rows
from shoptrail.operators.affinity import order_baskets
from shoptrail.operators.paths import page_views
from shoptrail.runtime import (
    materialize,
    estimate_num_partitions,
    release_materialized,
    get_shuffle_partitions,
)

LONG_PATH = 256

_PATH_ORDER = ("action_time", "page_id", "copy")

# Prune long paths over progressively larger intervals so that no task gets many unpruned views.
_PRUNING_INTERVALS = (HOUR, DAY, WEEK)


def _min_support_count(total: int, min_count: int, min_share: float) -> int:
    """Return the minimum support count for ``total`` rows, avoiding floating-point error."""
    return max(min_count, math.ceil(Fraction(str(min_share)) * total), 1)


def _mine_patterns(
    rows: DataFrame, min_count: int, miner: Callable[[float], DataFrame]
) -> DataFrame:
    """Run an MLlib ``miner`` with a minimum support equivalent to exactly ``min_count`` rows."""
    row_count = rows.count()
    if min_count > row_count:
        return rows.withColumn("freq", F.lit(0).cast("long")).limit(0)
    return miner((min_count - 0.5) / row_count)


def frequent_category_sets(
    actions: DataFrame, min_baskets: int = 5, min_share: float = 0.005
) -> DataFrame:
    """Find the category itemsets in at least ``min_baskets`` and ``min_share`` of all baskets."""
    baskets = materialize(order_baskets(actions))
    total = baskets.count()
    fp_growth = FPGrowth(numPartitions=get_shuffle_partitions(actions.sparkSession))
    itemsets = _mine_patterns(
        baskets,
        _min_support_count(total, min_baskets, min_share),
        lambda support: fp_growth.setMinSupport(support).fit(baskets).freqItemsets,
    )
    return itemsets.select(
        F.sort_array("items").alias("category_ids"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(total)).alias("support"),
    )


def _prune_views_per_interval(
    views: DataFrame, keys: Sequence[str], max_length: int
) -> DataFrame:
    """Prune the views in each ``keys`` group, preserving all subsequences up to ``max_length``.

    A subsequence can always be matched greedily, using the earliest occurrence of each page. A view
    is therefore needed only if it is its page's first occurrence, either overall or after a view
    needed one step earlier. The output size depends on the number of pages, not the path length.
    """
    path_window = Window.partitionBy(*keys).orderBy(*_PATH_ORDER)
    page_window = Window.partitionBy(*keys, "page_id").orderBy(*_PATH_ORDER)
    preceding_window = path_window.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (
        views.withColumn("place", F.row_number().over(path_window))
        .withColumn("seen_at", F.lag("place").over(page_window))
        .withColumn("needed", F.isnull("seen_at"))
    )
    last_needed = F.max(F.when(F.col("needed"), F.col("place"))).over(preceding_window)
    for _ in range(max_length - 1):
        flagged = flagged.withColumn(
            "needed", F.col("needed") | (last_needed >= F.col("seen_at"))
        )
    return flagged.filter("needed").select(*views.columns)


def _paths(views: DataFrame) -> DataFrame:
    """Collect each session's pages into an ordered ``path`` array."""
    sorted_views = F.sort_array(F.collect_list(F.struct("action_time", "page_id")))
    paths = views.groupBy("session_id").agg(
        F.array_compact(sorted_views["page_id"]).alias("path")
    )
    return paths.select("path")


def _prune_views(views: DataFrame, max_length: int, num_partitions: int) -> DataFrame:
    """Prune :func:`page_views` rows, preserving all subsequences of up to ``max_length`` pages."""
    copy_index = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(max_length))))
    pruned = views.select(
        "session_id", "action_time", "page_id", copy_index.alias("copy")
    )
    keys = ["session_id", "stretch"]
    for seconds in _PRUNING_INTERVALS:
        bucketed = pruned.withColumn("stretch", period_index("action_time", seconds))
        pruned = _prune_views_per_interval(
            bucketed.repartition(num_partitions, *keys), keys, max_length
        )
    return _prune_views_per_interval(
        pruned.repartition(num_partitions, "session_id"), ["session_id"], max_length
    )


def _count_extensions(
    paths: DataFrame, frequent_sequences: list[tuple[int, ...]]
) -> DataFrame:
    """Count the ``sessions`` containing each one-page extension of ``frequent_sequences``.

    By the Apriori property, a candidate can be frequent only if it is frequent both without its
    first page and without its last. Each task matches the candidates against one batch of paths at
    a time, so only the counts are shuffled.
    """
    length = len(frequent_sequences[0])
    next_pages = defaultdict(set)
    for pages in frequent_sequences:
        for index, page in enumerate(pages):
            next_pages[pages[:index]].add(page)

    def count_candidates(batch: pa.ListArray) -> Iterator[dict]:
        views = batch.flatten().to_numpy()
        path_lengths = batch.value_lengths().to_numpy()
        sort_indices = np.argsort(views, kind="stable")
        unique_pages, group_starts = np.unique(views[sort_indices], return_index=True)
        groups = zip(unique_pages.tolist(), np.split(sort_indices, group_starts[1:]))
        positions = {page: np.append(indices, len(views)) for page, indices in groups}
        # Each entry is a prefix plus the bounds of each path's suffix after its earliest match.
        stack = [((), path_lengths.cumsum() - path_lengths, path_lengths.cumsum())]
        while stack:
            prefix, starts, ends = stack.pop()
            is_complete = len(prefix) == length
            for page in positions.keys() & next_pages.get(
                prefix[1:] if is_complete else prefix, ()
            ):
                matches = positions[page][np.searchsorted(positions[page], starts)]
                has_match = matches < ends
                if is_complete:
                    yield {"pages": [*prefix, page], "sessions": int(has_match.sum())}
                elif has_match.any():
                    stack.append(
                        ((*prefix, page), matches[has_match] + 1, ends[has_match])
                    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if counts := list(count_candidates(batch["path"])):
                yield pa.RecordBatch.from_pylist(counts)

    eligible_paths = paths.filter(F.size("path") > length)
    batch_counts = eligible_paths.mapInArrow(
        count_batches, "pages array<bigint>, sessions bigint"
    )
    return batch_counts.groupBy("pages").agg(*sum_each("sessions"))


def _grow_sequences(
    paths: DataFrame, pages: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Find sequences of ``pages`` in at least ``min_count`` paths, one pass per length from 2."""
    level = pages.select(F.array("page_id").alias("pages"), "sessions")
    sequences = level.limit(0)
    for _ in range(max_length - 1):
        if not (frequent := [tuple(row.pages) for row in level.collect()]):
            break
        level = materialize(
            _count_extensions(paths, frequent).filter(F.col("sessions") >= min_count)
        )
        sequences = sequences.union(level)
    return sequences


def frequent_page_sequences(
    actions: DataFrame,
    max_length: int = 5,
    min_sessions: int = 5,
    min_share: float = 0.05,
    long_path: int = LONG_PATH,
) -> DataFrame:
    """Find sequences of 2 to ``max_length`` pages, gaps allowed, that meet the minimum support.

    Paths are never truncated. A path with more than ``long_path`` views is first pruned to a
    shorter one that contains exactly the same sequences.
    """
    if max_length < 1:
        raise ValueError(f"The greatest length must be at least 1, not {max_length}.")
    session_sizes = materialize(
        actions.filter(has_session()).groupBy("session_id").count()
    )
    num_partitions = estimate_num_partitions(
        actions.sparkSession, session_sizes.agg(zero_if_null(F.sum("count"))).first()[0]
    )
    long_sessions = materialize(session_sizes.filter(F.col("count") > long_path))
    long_views = materialize(
        page_views(actions.join(long_sessions, "session_id", "left_semi"))
    )
    short_views = session_rows(actions.join(long_sessions, "session_id", "left_anti"))
    short_paths = materialize(
        _paths(short_views.repartition(num_partitions, "session_id"))
    )
    total = short_paths.count() + long_views.select("session_id").distinct().count()
    min_count = _min_support_count(total, min_sessions, min_share)
    page_support = (
        short_paths.select(F.explode(F.array_distinct("path")).alias("page_id"))
        .union(
            long_views.select("session_id", "page_id")
            .dropna()
            .distinct()
            .select("page_id")
        )
        .groupBy("page_id")
        .agg(F.count("*").alias("sessions"))
    )
    frequent_pages = materialize(page_support.filter(F.col("sessions") >= min_count))
    candidate_views = long_views.join(frequent_pages, "page_id", "left_semi")
    pruning_partitions = estimate_num_partitions(
        actions.sparkSession, long_views.count()
    )
    long_paths = materialize(
        _paths(_prune_views(candidate_views, max_length, pruning_partitions))
    )
    sequences = _grow_sequences(
        short_paths.union(long_paths), frequent_pages, min_count, max_length
    )
    release_materialized(
        session_sizes, long_sessions, long_views, short_paths, long_paths
    )
    return sequences.withColumn("support", F.try_divide("sessions", F.lit(total)))
