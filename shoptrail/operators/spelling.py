"""Spelling suggestions using an edit-distance join on deletion neighbourhoods.

Two terms within edit distance d can be made equal by deleting at most d characters from each. The
same holds for substring windows taken at the same positions in both. Terms are therefore indexed by
the deletion variants of their windows, so the key count is linear in term length. Any one window
finds all of a term's matches, so each term probes with its most selective window. This avoids
comparing terms that share only a long prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import zero_if_null
from shoptrail.operators.actions import has_session
from shoptrail.operators.joins import join_aggregate
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.search import filter_searches
from shoptrail.runtime import materialize, get_shuffle_partitions

MIN_RATIO = 3
# Minimum term lengths for allowing an edit distance of one and two, respectively.
ONE_EDIT_FROM, TWO_EDITS_FROM = 3, 6

_MAX_EDITS = 2
_STRIDE = 8
_WINDOW = 2 * _STRIDE


def find_misspelt_terms(actions: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Run :func:`suggest_corrections` on all search terms, weighted by distinct session count."""
    searches_by_term = filter_searches(actions.filter(has_session())).groupBy("term")
    return suggest_corrections(
        searches_by_term.agg(F.count_distinct("session_id").alias("sessions")),
        min_ratio,
    )


def suggest_corrections(terms: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Match each ``term`` to a similar term with at least ``min_ratio`` times its ``sessions``.

    Both must contain the same digits, so one model number is never suggested for another.
    Candidates are ranked by edit distance, then descending session count, then lexicographically.
    Unmatched terms are omitted, and suggestions aren't applied transitively.
    """
    distance = F.levenshtein("term", "suggestion", _MAX_EDITS)
    matches = (
        generate_candidate_pairs(terms, min_ratio)
        .filter(_extract_digits("term") == _extract_digits("suggestion"))
        .withColumn("distance", distance)
        .filter(F.col("distance").between(1, _allowed_edits()))
    )
    order_by = ["distance", F.desc("suggestion_sessions"), "suggestion"]
    return top_per_group(matches, ["term"], order_by, 1).drop("rank")


def generate_candidate_pairs(terms: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Pair each ``term`` with every potentially similar ``suggestion`` that meets ``min_ratio``."""
    terms = materialize(
        terms.select(F.xxhash64("term").alias("id"), "term", "sessions")
    )
    session_count = F.col("sessions")
    probe_df = _build_deletion_neighbourhoods(terms, 0)
    index_df = _build_deletion_neighbourhoods(
        terms.filter(session_count >= min_ratio), _MAX_EDITS
    )
    index_df = materialize(
        index_df.select(
            "key", F.col("id").alias("other"), session_count.alias("weight")
        )
    )
    selected_probes = materialize(
        join_aggregate(probe_df, index_df.groupBy("key").count(), "key", "left")
        .groupBy("id", "sessions", "start")
        .agg(
            zero_if_null(F.sum("count")).alias("found"),
            F.collect_set(F.when(F.isnotnull("count"), F.col("key"))).alias("keys"),
        )
        .groupBy("id", "sessions")
        .agg(F.min_by("keys", "found").alias("keys"))
        .select("id", "sessions", F.explode("keys").alias("key"))
    )
    pairs = selected_probes.join(index_df, "key").filter(
        F.col("weight") >= min_ratio * session_count
    )
    return (
        pairs.select("id", "other")
        .distinct()
        .join(terms, "id")
        .join(terms.toDF("other", "suggestion", "suggestion_sessions"), "other")
        .filter(F.col("suggestion_sessions") >= min_ratio * session_count)
        .drop("id", "other")
    )


def _allowed_edits() -> Column:
    length = F.length("term")
    return (
        F.when(length >= TWO_EDITS_FROM, 2)
        .when(length >= ONE_EDIT_FROM, 1)
        .otherwise(0)
    )


def _extract_digits(column: str) -> Column:
    return F.regexp_replace(column, "[^0-9]+", "")


def _build_deletion_neighbourhoods(terms: DataFrame, extra_length: int) -> DataFrame:
    """Generate a hash ``key`` for every deletion variant of the window at each ``start`` position.

    Window positions are generated as if each term were ``extra_length`` characters longer.
    """
    last_start = F.greatest(F.length("term") + extra_length - _STRIDE, F.lit(1))
    variant, delete_pos = F.col("piece"), F.col("cut")
    variants_df = (
        terms.withColumns(
            {"digits": F.xxhash64(_extract_digits("term")), "edits": _allowed_edits()}
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), last_start, F.lit(_STRIDE)))
        )
        .withColumn("piece", F.substring("term", F.col("start"), _WINDOW))
        .drop("term")
        .repartition(get_shuffle_partitions(terms.sparkSession), "id", "start")
        .withColumn("cut", F.length(variant) + 1)
    )
    # Delete right to left so each set of positions is generated only once. Position 0 is a no-op.
    for edit_index in range(_MAX_EDITS):
        max_pos = F.when(
            F.col("edits") > edit_index, F.greatest(delete_pos - 1, F.lit(0))
        ).otherwise(0)
        next_variant = F.when(
            delete_pos > 0, F.overlay(variant, F.lit(""), delete_pos, 1)
        ).otherwise(variant)
        variants_df = variants_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), max_pos))
        )
        variants_df = variants_df.withColumn("piece", next_variant)
    join_key = F.xxhash64("digits", "start", variant)
    return variants_df.select("id", "sessions", "start", join_key.alias("key"))
