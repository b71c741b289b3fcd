"""Test unigram token counts against brute-force segmentation and the tokenizers library."""

import itertools
import math
import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models

from shoptrail.llm import queries
from shoptrail.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from shoptrail.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.shops import collect_sorted

# Synthetic model for which greedy longest-match segmentation is often suboptimal.
TOY_MODEL = UnigramModel(
    {"a": -3.0, "b": -3.1, "c": -7.3, "ab": -2.2, "bc": -2.45, "abca": -5.17}
)


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_sentencepiece(
        resolve_vocabulary_path(queries.COUNTING_VOCABULARY)
    )


@pytest.fixture(scope="module")
def library_count(model):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    pieces = [("<unk>", 0.0), *byte_pieces, *model.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    return lambda text: len(tokenizer.encode(f" {text}").ids) if text else 0


def iter_segmentations(word: str):
    if not word:
        yield []
    for piece in TOY_MODEL.scores:
        if word.startswith(piece):
            yield from (
                [piece, *rest] for rest in iter_segmentations(word[len(piece) :])
            )


def test_trie_finds_optimal_segmentation():
    trie = PrefixTrie(TOY_MODEL)
    for word in (
        "".join(chars)
        for n in (6, 2, 5)
        for chars in itertools.product("abc", repeat=n)
    ):
        best = max(
            iter_segmentations(word),
            key=lambda pieces: sum(map(TOY_MODEL.scores.get, pieces)),
        )
        assert trie.segment(word) == (
            len(best),
            pytest.approx(sum(map(TOY_MODEL.scores.get, best))),
        )


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie(TOY_MODEL)
    for word in ["abca", "abcb", "ab", "abca"]:
        trie.segment(word)
    assert len(trie) == len(["", "a", "ab", "abc", "abca", "abcb"])


def test_unknown_character_uses_byte_fallback():
    assert PrefixTrie(TOY_MODEL).segment("ab😀") == (5, pytest.approx(-2.2 - 17.3))


def test_ranks_are_normalized_to_log_probabilities(model):
    assert sum(map(math.exp, model.scores.values())) == pytest.approx(1)


@pytest.mark.parametrize("max_nodes", [3, 100_000])
def test_edge_case_counts_match_tokenizers_library(
    spark, model, library_count, max_nodes
):
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_TEXTS), model, max_nodes=max_nodes
    )
    for row in counts_df.collect():
        assert row.n_tokens == library_count(row.text)
        assert row.n_pretokens == (
            len(re.findall(" +|\n", f" {row.text}")) if row.text else 0
        )


def test_token_counts_query_matches_tokenizers_library(spark, tiny_shop, library_count):
    rows = pq.read_table(f"{tiny_shop}/documents.parquet").to_pylist()
    expected = sorted((row["doc_id"], library_count(row["text"])) for row in rows)
    assert (
        collect_sorted(queries.token_counts(spark, tiny_shop), "doc_id", "n_tokens")
        == expected
    )
