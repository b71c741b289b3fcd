"""Exact item co-occurrence counts across groups (sessions, baskets).

Generating pairs is quadratic in a group's width (its item count), and a crawler session can span
the whole catalogue. Only narrow groups are therefore paired directly, with map-side aggregation.
Wide groups are never paired item by item: items that belong to exactly the same wide groups form
an equivalence class, or *cohort*, and overlaps are counted between cohorts. A crawler that viewed
every product adds a single cohort pair.

A dozen wide groups can be enough to give every item its own cohort. Top-k queries therefore keep a
running top-k per cohort and prune the pairs that don't outrank its lowest entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_fraction, zero_if_null
from shoptrail.operators.joins import join_aggregate, tiled_self_join
from shoptrail.operators.ranking import top_per_group
from shoptrail.runtime import (
    materialize,
    release_materialized,
    get_shuffle_partitions,
    supersede,
)

MAX_NARROW_WIDTH = 256
MAX_LISTED_GROUPS = 128

_GROWTH_PER_ROUND = 4


def find_cooccurring_items(
    members: DataFrame,
    min_support: int,
    k: int | None = None,
    max_width: int = MAX_NARROW_WIDTH,
) -> DataFrame:
    """Find the item pairs whose shared groups have a total weight of at least ``min_support``.

    ``members`` has one row per ``group`` and ``item``, with the group's ``weight``. The result has
    ``item``, ``other_item``, their ``shared`` weight and each item's total group weight as
    ``total`` and ``other_total``. If ``k`` is set, each item keeps its top ``k`` pairs by shared
    weight, then id, with their ``rank``. ``max_width`` affects the strategy, never the result.
    """
    members = materialize(members)
    totals = materialize(
        members.groupBy("item")
        .agg(F.sum("weight").alias("total"))
        .filter(F.col("total") >= min_support)
    )
    frequent = members.join(totals, "item", "left_semi")
    wide_groups = materialize(
        frequent.groupBy("group").count().filter(F.col("count") > max_width)
    )
    if wide_groups.isEmpty():
        pairs = _count_narrow_pairs(frequent)
    else:
        narrow_pairs = _count_narrow_pairs(
            frequent.join(wide_groups, "group", "left_anti")
        )
        wide_members = frequent.join(
            wide_groups.withColumnRenamed("count", "width"), "group"
        )
        pairs = _add_wide_groups(narrow_pairs, wide_members, min_support, k)
    pairs = pairs.filter(F.col("shared") >= min_support)
    if k is not None:
        pairs = top_per_group(pairs, ["item"], [F.desc("shared"), "other_item"], k)
    other_totals = totals.toDF("other_item", "other_total")
    return pairs.join(totals, "item").join(other_totals, "other_item")


def _count_narrow_pairs(members: DataFrame) -> DataFrame:
    """Sum the ``shared`` weight of each ``item`` and ``other_item`` pair, in both directions."""
    groups = (
        members.repartition(get_shuffle_partitions(members.sparkSession), "group")
        .groupBy("group", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    preceding_items = F.slice("items", F.lit(1), F.col("position"))
    symmetric_pairs = F.array(
        F.struct("item", "other_item"),
        F.struct(F.col("other_item").alias("item"), F.col("item").alias("other_item")),
    )
    return (
        groups.select(
            "weight", "items", F.posexplode("items").alias("position", "item")
        )
        .select("weight", "item", F.explode(preceding_items).alias("other_item"))
        .groupBy("item", "other_item")
        .agg(F.sum("weight").alias("shared"))
        .select(F.inline(symmetric_pairs), "shared")
    )


def _add_wide_groups(
    narrow_pairs: DataFrame, wide_members: DataFrame, min_support: int, k: int | None
) -> DataFrame:
    """Add wide-group weights to ``narrow_pairs``, plus the pairs found only in wide groups."""
    fingerprint = F.concat_ws(
        ":", *[F.bit_xor(F.xxhash64(F.lit(n), "group")) for n in range(2)]
    )
    cohorts = materialize(
        wide_members.groupBy("item").agg(
            fingerprint.alias("cohort"), F.count("*").alias("degree")
        )
    )
    other_cohorts = cohorts.toDF("other_item", "other_cohort", "other_degree")
    memberships = materialize(
        wide_members.join(cohorts, "item")
        .groupBy("cohort", "degree", "group", "width", "weight")
        .agg(F.min("item").alias("first"))
    )
    pairs = materialize(
        narrow_pairs.join(cohorts, "item", "left").join(
            other_cohorts, "other_item", "left"
        )
    )
    combined = pairs.join(
        _look_up_overlaps(pairs, memberships), ["cohort", "other_cohort"], "left"
    ).select(
        "item",
        "other_item",
        (F.col("shared") + zero_if_null("overlap")).alias("shared"),
    )

    # The few cohorts with too many groups to collect into one row are counted group by group.
    max_degree = 0 if k is None else MAX_LISTED_GROUPS
    overlaps = _count_overlaps(memberships, max_degree).filter(
        F.col("overlap") >= min_support
    )
    if k is None:
        matches = overlaps.join(other_cohorts, "other_cohort")
    else:
        # Narrow groups only increase counts, so a pair without any must rank in the top k on wide
        # groups alone. Keep k + 1, since an item can appear among its own cohort's matches.
        low_degree = memberships.filter(F.col("degree") <= max_degree)
        overlaps = overlaps.union(_find_top_overlaps(low_degree, min_support, k + 1))
        top_items = top_per_group(
            other_cohorts, ["other_cohort"], ["other_item"], k + 1
        )
        candidates = overlaps.join(top_items.drop("rank"), "other_cohort")
        matches = top_per_group(
            candidates, ["cohort"], [F.desc("overlap"), "other_item"], k + 1
        )
    wide_only = cohorts.join(materialize(matches), "cohort").select(
        "item", "other_item", "overlap"
    )
    return (
        combined.union(wide_only.filter(F.col("item") != F.col("other_item")))
        .groupBy("item", "other_item")
        .agg(F.max("shared").alias("shared"))
    )


def _look_up_overlaps(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute each cohort pair's ``overlap`` by scanning the groups of its lower-degree cohort."""
    cohort = F.col("cohort")
    other_cohort = F.col("other_cohort")
    has_lower_degree = F.col("degree") <= F.col("other_degree")
    lookup_pairs = pairs.dropna(subset=["cohort", "other_cohort"]).select(
        cohort,
        other_cohort,
        F.when(has_lower_degree, cohort).otherwise(other_cohort).alias("walked"),
        F.when(has_lower_degree, other_cohort).otherwise(cohort).alias("probed"),
    )
    return (
        lookup_pairs.distinct()
        .join(memberships.select(cohort.alias("walked"), "group", "weight"), "walked")
        .join(
            memberships.select(cohort.alias("probed"), "group"),
            ["probed", "group"],
            "left_semi",
        )
        .groupBy(cohort, other_cohort)
        .agg(F.sum("weight").alias("overlap"))
    )


def _count_overlaps(memberships: DataFrame, max_degree: int) -> DataFrame:
    """Compute ``overlap`` for pairs where either cohort is in more than ``max_degree`` groups."""
    relevant_groups = (
        memberships.filter(F.col("degree") > max_degree).select("group").distinct()
    )
    members = join_aggregate(
        memberships.drop("width", "first"), relevant_groups, "group"
    )
    return (
        tiled_self_join(members, ["group"], "cohort")
        .filter(F.greatest("degree", "other_degree") > max_degree)
        .groupBy("cohort", "other_cohort")
        .agg(F.sum("weight").alias("overlap"))
    )


def _find_top_overlaps(memberships: DataFrame, min_support: int, k: int) -> DataFrame:
    """Find each cohort's top ``k`` matches by ``overlap``, breaking ties by smallest item id.

    Candidates are processed in random order, in batches of growing size. A pair must beat the
    cohort's current k-th score, so only a few pairs per rank pass, whatever the batch size. Prefix
    filtering also skips a cohort's widest groups if their weight alone can't reach that threshold.
    """

    def sum_weights(groups: Column) -> Column:
        weights = F.col("weights")
        return F.aggregate(
            groups, F.lit(0).cast("long"), lambda acc, key: acc + weights[key]
        )

    entries = F.sort_array(F.collect_list(F.struct("width", "group", "weight")))
    cohort_groups = materialize(
        memberships.groupBy("cohort", "first").agg(
            entries["group"].alias("groups"),
            F.map_from_arrays(entries["group"], entries["weight"]).alias("weights"),
        )
    )
    shared = F.array_intersect("groups", "other_groups")
    batch_key = hash_fraction("other_cohort")
    score = F.struct(
        sum_weights(shared).alias("overlap"), F.negative("other_first").alias("tie")
    )
    num_cohorts = cohort_groups.count()
    top_k = None
    lower = 0.0
    while lower < 1:
        upper = max(lower, k / max(num_cohorts, 1)) * _GROWTH_PER_ROUND
        if top_k is None:
            null_threshold = F.lit(None).cast("struct<overlap: long, tie: long>")
            with_threshold = cohort_groups.withColumn("bar", null_threshold)
        else:
            thresholds = top_k.filter(F.col("rank") == k).select("cohort", "standing")
            with_threshold = cohort_groups.join(
                thresholds.toDF("cohort", "bar"), "cohort", "left"
            )
        min_overlap = F.greatest("bar.overlap", F.lit(min_support))
        suffix_weight = sum_weights(
            F.slice("groups", F.col("at") + 1, F.size("groups"))
        )
        exploded = with_threshold.select(
            "*", F.posexplode("groups").alias("at", "group")
        )
        # The join emits a pair once per shared group; deduplicate by keeping only the narrowest.
        new_pairs = (
            tiled_self_join(exploded, ["group"], "cohort")
            .filter(
                (suffix_weight >= min_overlap)
                & (batch_key >= lower)
                & (batch_key < upper)
            )
            .filter(F.get(shared, 0) == F.col("group"))
            .filter(
                F.coalesce(F.col("bar") < score, sum_weights(shared) >= min_support)
            )
            .select("cohort", "other_cohort", score.alias("standing"))
        )
        candidates = new_pairs if top_k is None else new_pairs.union(top_k.drop("rank"))
        ranked = top_per_group(candidates, ["cohort"], [F.desc("standing")], k)
        top_k = materialize(ranked) if top_k is None else supersede(top_k, ranked)
        lower = upper
    release_materialized(cohort_groups)
    return top_k.select("cohort", "other_cohort", "standing.overlap")
