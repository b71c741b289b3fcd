"""Measure vocabulary divergence between sources of the same language.

The counting follows the stripes pattern with in-mapper combining (Lin and Dyer, 2010).

1. Each partition aggregates its documents into one *stripe* per language and term: the term's
   document frequency and its count in each source. A buffer that grows too large is flushed.
2. Stripes are merged by key. Even a very common term contributes only one stripe per flush.
3. A merged stripe holds its term's full contribution to every divergence, so tiles of stripes emit
   partial sums and top terms directly, without materializing a row per term and source pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.functions.columns import hash_bucket, sum_if, sum_each
from shoptrail.llm.batches import iter_slices
from shoptrail.llm.columns import text_or_empty
from shoptrail.llm.words import Words
from shoptrail.operators.joins import join_aggregate
from shoptrail.runtime import materialize, get_shuffle_partitions

_LETTERS = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
# Real terms are never empty, so this sentinel's stripe can list every source that has a document.
_SENTINEL_TERM = ""
_CELL = ["lang", "term", "source"]
_TILE_KEYS = ["lang", "block", "low", "high"]
_STRIPE_SCHEMA = "lang string, term string, documents long, sources array<string>, counts array<long>"
_DIVERGENCE_SCHEMA = "lang string, source string, part string, item string, value long"


@dataclass(frozen=True)
class AuditConfig:
    """Configuration for the source divergence audit.

    A term is retained if it appears in at least ``min_documents`` documents of a language.
    ``smoothing`` is added to each count, and up to ``top_terms`` terms are reported per source.
    The remaining settings bound task memory and never affect results: a task flushes its buffer at
    ``max_cells`` counts, and a tile covers about ``tile_terms`` terms and two panels (hash buckets)
    of about ``panel_sources`` sources each.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    max_cells: int = 1_000_000
    tile_terms: int = 2_000
    panel_sources: int = 200

    def __post_init__(self):
        if min(vars(self).values()) < 1:
            raise ValueError("All parameters of the audit must be positive.")


def audit_sources(
    documents: DataFrame,
    config: AuditConfig = AuditConfig(),
    text_col: str = "text",
    language_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Compute each source's pairwise divergences and most overrepresented terms.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters, after ASCII lowercasing. Each retained
    term has a smoothed relative frequency p per source, scaled by :func:`to_billionths`. The
    chi-square distance between two frequencies is (p - q)^2 / (p + q), rounded down. All arithmetic
    uses integers. Rows with part 'pair' hold that distance, summed over terms, to each other source
    of the language. Rows with part 'term' hold the terms most overrepresented in the source
    relative to the whole language. Rows are ranked by descending value, with ties broken by item.

    A null text, language or source is treated as an empty string, and long text is counted in full.
    Sources with no terms are still compared. Duplicate rows are each counted. Other columns are
    ignored. Empty input produces an empty result.
    """
    inputs = documents.select(*map(text_or_empty, (language_col, source_col, text_col)))
    stripes = materialize(
        build_term_stripes(inputs.toDF("lang", "source", "text"), config)
    )
    partial_sums = _compute_partial_divergences(stripes, config)
    divergences = partial_sums.groupBy("lang", "source", "part", "item").agg(
        *sum_each("value")
    )
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"
    )
    ranked = divergences.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= config.top_terms))


def build_term_stripes(
    documents: DataFrame, config: AuditConfig = AuditConfig()
) -> DataFrame:
    """Return one row per ``lang`` and retained ``term``, with per-source counts in ``cells``."""

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for batch_slice in iter_slices(batch["text"]):
                buffer.append(_count_terms(batch[batch_slice]))
                if sum(map(len, buffer)) > config.max_cells:
                    buffer = [_merge_term_counts(buffer)]
                    if 2 * len(buffer[0]) > config.max_cells:
                        yield from _to_stripe_batches(buffer.pop())
        if buffer:
            yield from _to_stripe_batches(_merge_term_counts(buffer))

    partials = documents.mapInArrow(combine_partition, _STRIPE_SCHEMA)
    shuffled = partials.repartition(
        get_shuffle_partitions(documents.sparkSession), "lang", "term"
    )
    pos = F.col("at")
    return (
        shuffled.select("*", F.posexplode("sources").alias("at", "source"))
        .groupBy(*_CELL)
        .agg(
            F.sum(F.get("counts", pos)).alias("count"),
            sum_if(pos == 0, "documents").alias("seen"),
        )
        .groupBy("lang", "term")
        .agg(
            *sum_each("seen"),
            F.collect_list(F.struct("source", "count")).alias("cells"),
        )
        .where(
            (F.col("seen") >= config.min_documents) | (F.col("term") == _SENTINEL_TERM)
        )
        .drop("seen")
    )


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Count occurrences and documents per language, term and source in a batch."""
    words = Words(pc.ascii_lower(batch["text"]), _LETTERS)
    vocabulary, term_ids = words.numbered()
    terms = pa.concat_arrays([vocabulary.cast(pa.string()), pa.array([_SENTINEL_TERM])])
    num_docs = len(batch)
    term_ids = np.append(term_ids, np.full(num_docs, len(terms) - 1))
    doc_indices = np.append(words.owners, np.arange(num_docs))
    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices for name in ("lang", "source")
    )
    group_keys = lang_ids.to_numpy().astype(np.int64) * num_docs + source_ids.to_numpy()
    _, first_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )

    # Sorting the packed keys groups occurrences by language, source and term, then by document.
    keys = np.sort(
        (group_ids[doc_indices] * len(terms) + term_ids) * num_docs + doc_indices
    )
    run_starts = np.flatnonzero(np.diff(keys // num_docs, prepend=-1))
    run_group_ids, run_term_ids = np.divmod(keys[run_starts] // num_docs, len(terms))
    return pa.table(
        {
            "lang": batch["lang"].take(first_rows[run_group_ids]),
            "term": terms.take(run_term_ids),
            "source": batch["source"].take(first_rows[run_group_ids]),
            "count": np.diff(run_starts, append=len(keys)),
            "documents": np.add.reduceat(
                np.diff(keys, prepend=-1) > 0, run_starts, dtype=np.int64
            ),
        }
    )


def _merge_term_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(_CELL, use_threads=False)
    totals = grouped.aggregate([("count", "sum"), ("documents", "sum")])
    return totals.rename_columns({"count_sum": "count", "documents_sum": "documents"})


def _to_stripe_batches(term_counts: pa.Table) -> list[pa.RecordBatch]:
    aggregations = [("documents", "sum"), ("source", "list"), ("count", "list")]
    stripes = term_counts.group_by(["lang", "term"], use_threads=False).aggregate(
        aggregations
    )
    return stripes.rename_columns(
        ["lang", "term", "documents", "sources", "counts"]
    ).to_batches()


def _compute_partial_divergences(stripes: DataFrame, config: AuditConfig) -> DataFrame:
    """Compute partial divergences and candidate terms per tile (term block, two source panels)."""
    is_term = F.col("term") != _SENTINEL_TERM
    cells = stripes.select("*", F.posexplode("cells").alias("at", "cell"))
    source_stats = materialize(
        cells.groupBy("lang", "cell.source").agg(
            sum_if(is_term, "cell.count").alias("total"),
            F.count_if(is_term & (F.col("at") == 0)).alias("terms"),
        )
    )
    lang_stats = source_stats.groupBy("lang").agg(
        *sum_each("terms"),
        F.sum("total").alias("lang_total"),
        (F.floor(F.sum("terms") / config.tile_terms) + 1).alias("blocks"),
        F.ceil(F.count("*") / config.panel_sources).alias("panels"),
    )
    num_panels = F.col("panels")
    low = F.col("low")
    high = F.col("high")
    panel = hash_bucket(num_panels, "source")
    tiled_sources = (
        join_aggregate(source_stats.drop("terms"), lang_stats, "lang")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_panels - 1)))
        .withColumns(
            {"low": F.least(panel, "partner"), "high": F.greatest(panel, "partner")}
        )
        .select(
            *_TILE_KEYS,
            "source",
            panel.alias("panel"),
            "partner",
            "total",
            "terms",
            "lang_total",
        )
    )
    tile_cells = F.filter(
        "cells", lambda cell: hash_bucket(num_panels, cell["source"]).isin(low, high)
    )
    term_total = F.aggregate(
        "cells.count", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    tiled_stripes = (
        join_aggregate(
            stripes.where(is_term).withColumn("overall", term_total), lang_stats, "lang"
        )
        .withColumn("block", hash_bucket(F.col("blocks"), "term"))
        .withColumn("low", F.explode(F.sequence(F.lit(0), num_panels - 1)))
        .withColumn("high", F.explode(F.sequence(low, num_panels - 1)))
        .select(*_TILE_KEYS, "term", "overall", tile_cells.alias("cells"))
    )
    empty_result = to_arrow_schema(StructType.fromDDL(_DIVERGENCE_SCHEMA)).empty_table()

    def process_tile(tile_sources: pa.Table, tile_stripes: pa.Table) -> pa.Table:
        if len(tile_sources) == 0:
            return empty_result
        return pa.concat_tables(
            _compute_tile_divergences(
                tile_sources, tile_stripes.sort_by("term"), config
            )
        )

    num_partitions = get_shuffle_partitions(stripes.sparkSession)
    tiled_sources, tiled_stripes = (
        df.repartition(num_partitions, *_TILE_KEYS).groupBy(_TILE_KEYS)
        for df in (tiled_sources, tiled_stripes)
    )
    return tiled_sources.cogroup(tiled_stripes).applyInArrow(
        process_tile, _DIVERGENCE_SCHEMA
    )


def _compute_tile_divergences(
    sources: pa.Table, stripes: pa.Table, config: AuditConfig
) -> Iterator[pa.Table]:
    """Yield a tile's partial pairwise divergences, plus top terms if it is a diagonal tile."""
    (tile,), names = sources.slice(0, 1).to_pylist(), sources["source"].combine_chunks()
    totals, panels, partners = (
        sources[name].to_numpy() for name in ("total", "panel", "partner")
    )
    cells = stripes["cells"].combine_chunks()
    cell_sources, cell_counts = cells.flatten().flatten()
    counts = np.zeros((len(sources), len(stripes)), np.int64)
    indices = (
        pc.index_in(cell_sources, names).to_numpy(),
        pc.list_parent_indices(cells).to_numpy(),
    )
    counts[indices] = cell_counts.to_numpy()

    pseudocounts = config.smoothing * tile["terms"]
    source_freqs = to_billionths(
        counts + config.smoothing, totals[:, None] + pseudocounts
    )
    lang_freqs = to_billionths(
        stripes["overall"].to_numpy() + config.smoothing,
        tile["lang_total"] + pseudocounts,
    )

    def build_rows(
        source_idx: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        labels = {"lang": tile["lang"], "source": names[source_idx], "part": part}
        label_columns = {
            name: pa.repeat(label, len(values)) for name, label in labels.items()
        }
        return pa.table({**label_columns, "item": items, "value": values})

    for source_idx, freqs in enumerate(source_freqs):
        others = np.setdiff1d(
            np.flatnonzero(panels == partners[source_idx]), source_idx
        )
        yield build_rows(
            source_idx,
            "pair",
            names.take(others),
            _chi_square_term(freqs, source_freqs[others]).sum(axis=1),
        )
        if tile["low"] == tile["high"]:
            overrepresented = np.flatnonzero(
                (counts[source_idx] > 0) & (freqs > lang_freqs)
            )
            values = _chi_square_term(
                freqs[overrepresented], lang_freqs[overrepresented]
            )
            top_k = np.argsort(-values, kind="stable")[: config.top_terms]
            yield build_rows(
                source_idx,
                "term",
                stripes["term"].take(overrepresented[top_k]),
                values[top_k],
            )


def to_billionths(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Return 1 + floor(10^9 * counts / total). Long division is exact for totals up to 9e15."""
    quotient, remainder = 0, counts
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1_000, total)
        quotient = quotient * 1_000 + digits
    return quotient + 1


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
