"""Test the source divergence audit against a Python reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail.llm import queries, sql
from shoptrail.llm.source_divergence import (
    AuditConfig,
    audit_sources,
    to_billionths,
    build_term_stripes,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, with_clashing_columns
from tests.plans import iter_executed_nodes, get_metric
from tests.shops import make_df, collect_sorted

SCHEMA = "lang string, source string, text string"


def compute_language_audit(documents: list[tuple[str, str]]) -> list[tuple]:
    counts_by_source = defaultdict(Counter)
    doc_freq = Counter()
    for source, text in documents:
        terms = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        counts_by_source[source].update(terms)
        doc_freq.update(set(terms))
    vocabulary = [term for term in doc_freq if doc_freq[term] >= 10]

    def to_distribution(counts: Counter) -> dict:
        smoothed_total = sum(counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + 2) // smoothed_total
            for term in vocabulary
        }

    def score_terms(p: dict, q: dict) -> dict:
        return {
            term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in vocabulary
        }

    def rank_items(source: str, part: str, scores: dict) -> list[tuple]:
        items = enumerate(
            sorted(scores, key=lambda item: (-scores[item], item)), start=1
        )
        return [
            (source, part, item.decode(), scores[item], rank) for rank, item in items
        ]

    rows = []
    baseline = to_distribution(sum(counts_by_source.values(), Counter()))
    for source, counts in counts_by_source.items():
        dist, others = to_distribution(counts), counts_by_source.keys() - {source}
        pairs = {
            b.encode(): sum(
                score_terms(dist, to_distribution(counts_by_source[b])).values()
            )
            for b in others
        }
        terms = {
            t: score
            for t, score in score_terms(dist, baseline).items()
            if counts[t] and dist[t] > baseline[t]
        }
        rows += (
            rank_items(source, "pair", pairs) + rank_items(source, "term", terms)[:10]
        )
    return rows


def compute_expected_audit(rows: list[tuple]) -> list[tuple]:
    docs_by_lang = defaultdict(list)
    for lang, source, text in rows:
        docs_by_lang[lang or ""].append((source or "", text or ""))
    return sorted(
        (lang, *row)
        for lang in docs_by_lang
        for row in compute_language_audit(docs_by_lang[lang])
    )


@pytest.mark.parametrize(
    "audit",
    [AuditConfig(), AuditConfig(max_cells=50, tile_terms=7, panel_sources=3)],
    ids=["default", "spills and small tiles"],
)
def test_divergences_match_python_reference(spark, audit):
    rng = random.Random(1)
    terms = ["The", "the", "É", "é", "😀", "ｚ", "a_b", "x1y", " ", *"cdfghijklmnopq"]
    sources = [None, "", "Web", "web", "😀", "ｚ", *"abcd"]
    rows = [
        (rng.choice(["en", "de", None, ""]), rng.choice(sources), " ".join(words))
        for words in (rng.choices(terms, k=rng.randrange(12)) for _ in range(300))
    ]
    # Cover tied terms and sources, a language with an empty vocabulary, and both sides of
    # the document frequency threshold.
    rows += [("fr", source, " ".join(terms)) for source in "ab" for _ in range(5)]
    rows += [("fr", "c", "the " * 600_000), ("fr", "mute", None), ("fr", "still", "42")]
    rows += (
        [("es", "a", "nine")] * 9 + [("es", "b", "")] + [("it", "alone", "ten")] * 10
    )
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(
        make_df(spark, SCHEMA, rows).coalesce(2), ["term", "count", "rank"]
    )
    assert collect_sorted(audit_sources(docs_df, audit)) == compute_expected_audit(rows)


def test_to_billionths_is_exact_for_large_counts():
    total = 8_999_999_999_999_999
    counts = [2, total // 3, total // 10**9 * 7, total - 1, total]
    assert to_billionths(np.array(counts), total).tolist() == [
        1 + 10**9 * n // total for n in counts
    ]


def test_hot_term_is_shuffled_once_per_partition(spark):
    docs_df = make_df(
        spark, SCHEMA, [("en", f"s{i % 5}", "the the") for i in range(5_000)]
    )
    nodes = iter_executed_nodes(build_term_stripes(docs_df.coalesce(2)))
    (exchange,) = [node for node in nodes if node.nodeName() == "Exchange"]
    assert get_metric(exchange, "shuffleRecordsWritten") <= 4


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_df(spark, SCHEMA, [])).collect() == []


def test_source_divergences_match_sql(spark, small_shop):
    result_df = queries.source_divergences(spark, small_shop)
    path = f"{small_shop}/documents.parquet"
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_matches_sql(result_df, sql.SOURCE_DIVERGENCES_SQL, "documents", path)
