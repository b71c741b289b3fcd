"""Test substring deduplication against a brute-force sliding-window implementation."""

import random
import re

import pytest

from shoptrail.llm import queries, sql
from shoptrail.llm.substring_dedup import DifferenceCover, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.plans import iter_executed_nodes, get_metric
from tests.shops import make_df, collect_sorted


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_substring_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        duplicate_starts = [i for i, window in enumerate(windows) if window in seen]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                kept_words,
            )
        )
        seen.update(windows)
    return results


def collect_expanded_rows(result_df) -> list[tuple]:
    return [
        (
            *row[:3],
            [start + n for start, size in row[3] for n in range(size)],
            words_of(row[4]),
        )
        for row in collect_sorted(result_df)
    ]


def test_detects_single_duplicate_window_at_every_offset_pair(spark):
    texts = []
    for seed in range(49):
        full_window = generate_prose(seed, 13)
        partial_window = generate_prose(100 + seed, 12)
        for copy, offset in enumerate(divmod(seed, 7)):
            texts.append(
                f"{f'own{seed}-{copy} ' * offset}{full_window} only{seed}-{copy} {partial_window}"
            )
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), DifferenceCover(shard_bytes=4_000)
    )
    assert collect_expanded_rows(result_df) == brute_force_substring_dedup(texts, 13)
    assert [row[2] for row in brute_force_substring_dedup(texts, 13)] == [0, 13] * 49


@pytest.mark.parametrize(
    "cover",
    [
        DifferenceCover(),
        DifferenceCover(
            window=13, period=13, residues=(0, 1, 3, 9), shard_bytes=20_000
        ),
        DifferenceCover(window=1, period=1, residues=(0,), shard_bytes=200_000),
    ],
    ids=["default", "one-word anchors in tiny shards", "every word"],
)
def test_removed_words_match_brute_force(spark, cover):
    rng = random.Random(1)
    passage = generate_prose(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose(2, 40)] * 20,
        "loop " * 200,
        "loop " * 13,
        generate_prose(3, 30) * 3,
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(150)]
    texts += [
        f"{generate_prose(seed, seed % 9)}\n{passage}\t{generate_prose(-seed, 5)}"
        for seed in range(10, 40)
    ]
    texts += [
        generate_prose(4, 50_000),
        f"new {generate_prose(4, 50_000)}",
        passage.upper(),
    ]
    rng.shuffle(texts)
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts), ["shard", "bucket", "n_words", "removed"]
    )
    assert collect_expanded_rows(
        remove_repeated_passages(docs_df, cover)
    ) == brute_force_substring_dedup(texts, cover.window)


def test_kept_text_preserves_whitespace(spark):
    texts = [
        generate_prose(1, 20),
        f" Title\n\n{generate_prose(1, 20)}\nthe\tend \n",
        generate_prose(1, 20),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, texts))
    assert collect_sorted(result_df, "doc_id", "removed", "kept_text") == [
        (0, [], texts[0]),
        (1, [(1, 20)], " Title\n\nthe\tend \n"),
        (2, [(0, 20)], ""),
    ]


def test_handles_duplicate_and_null_keys(spark):
    text = generate_prose(1, 20)
    docs_df = make_df(
        spark, "id long, body string", [(key, text) for key in (None, -5, -5, 2**62)]
    )
    result_df = remove_repeated_passages(docs_df, text="body", key="id")
    assert collect_sorted(result_df, "id", "n_removed") == [
        (None, 0),
        (-5, 0),
        (-5, 0),
        (2**62, 20),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"residues": (0, 1, 2)}, {"residues": (7, 8, 3)}, {"window": 6}]
)
def test_rejects_parameters_that_could_miss_duplicates(wrong):
    with pytest.raises(ValueError):
        DifferenceCover(**wrong)


def test_texts_are_shuffled_once_and_lookups_are_deduplicated_per_shard(spark):
    docs_df = make_documents_df(spark, [generate_prose(1, 100)] * 2_000)
    cover = DifferenceCover(shard_bytes=100_000)
    result_df = remove_repeated_passages(docs_df, cover).drop("kept_text")
    exchanges = [
        node for node in iter_executed_nodes(result_df) if node.nodeName() == "Exchange"
    ]
    *other_shuffle_sizes, text_shuffle_size = sorted(
        get_metric(node, "dataSize") for node in exchanges
    )
    assert sum(other_shuffle_sizes) < text_shuffle_size / 10


def test_repeated_passages_match_sql(spark, small_shop):
    result_df = queries.repeated_passages(spark, small_shop)
    path = f"{small_shop}/documents.parquet"
    assert_matches_sql(result_df, sql.REPEATED_PASSAGES_SQL, "documents", path)
