"""Tests for byte-level BPE: parity with tiktoken and tokenizers, and encode/decode round trips."""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import byte_bpe, queries
from shoptrail.llm.byte_bpe import BatchEncoder, Vocabulary, decode_ids, encode_texts
from shoptrail.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.shops import make_df, collect_sorted

TRICKY_TEXT_STRATEGY = st.text(
    st.sampled_from([*"   \n\n\t\rast'12.,é漢😀—", *" \u0085 　\x1c\x7f"])
)


@pytest.fixture(scope="module")
def multilingual() -> Vocabulary:
    return Vocabulary.from_ranks(
        resolve_vocabulary_path(queries.MULTILINGUAL_VOCABULARY)
    )


@pytest.fixture(scope="module")
def by_rank() -> tiktoken.Encoding:
    lines = (
        resolve_vocabulary_path(queries.MULTILINGUAL_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_lists(encoder: BatchEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_batch_encoding_matches_tiktoken(multilingual, by_rank):
    encoder = BatchEncoder(multilingual)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(st.lists(TRICKY_TEXT_STRATEGY, min_size=1, max_size=4))
    def check(texts):
        assert encode_to_lists(encoder, texts) == list(
            map(by_rank.encode_ordinary, texts)
        )

    check()


def test_encoding_matches_tiktoken_for_every_vocabulary_token(multilingual, by_rank):
    texts = [token.decode(errors="ignore") * 2 for token in by_rank.token_byte_values()]
    assert encode_to_lists(BatchEncoder(multilingual), texts) == list(
        map(by_rank.encode_ordinary, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(
    multilingual, by_rank, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "MAX_REMEMBERED_WORDS", 30)
    encoder = BatchEncoder(multilingual)
    for text in [generate_prose(seed % 3, 25) for seed in range(7)]:
        assert encode_to_lists(encoder, [text]) == [by_rank.encode_ordinary(text)]


def test_offsets_match_tokenizers_and_ids_round_trip(spark, multilingual):
    tokenizer = Tokenizer.from_str(multilingual.definition)
    decoded_df = decode_ids(
        encode_texts(make_documents_df(spark, EDGE_CASE_TEXTS), multilingual),
        multilingual,
    )
    for row in decoded_df.collect():
        expected = tokenizer.encode(row.text or "")
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )
        assert row.decoded_text == row.decoded_bytes.decode() == (row.text or "")


def test_decode_handles_duplicates_column_collisions_and_empty_input(
    spark, multilingual, by_rank
):
    ids_df = make_df(
        spark, "ids array<int>", [(by_rank.encode_ordinary("again"),)] * 2
    ).coalesce(1)
    input_df = with_clashing_columns(ids_df, ["decoded_text", "DECODED_BYTES"])
    decoded_df = decode_ids(input_df, multilingual)
    actual = collect_sorted(decoded_df, "key", "decoded_bytes", "decoded_text")
    assert actual == [("clash", b"again", "again")] * 2
    empty_df = decode_ids(input_df.limit(0), multilingual)
    assert (empty_df.columns, empty_df.collect()) == (decoded_df.columns, [])


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, multilingual, by_rank):
    emoji_ids = [by_rank.encode_single_token(bytes([byte])) for byte in "😀".encode()]
    id_lists = [emoji_ids, emoji_ids[:2], [None, -1, 10**6], None]
    decoded_df = decode_ids(
        make_df(spark, "n int, ids array<int>", enumerate(id_lists)), multilingual
    )
    assert collect_sorted(decoded_df, "n", "decoded_bytes", "decoded_text") == [
        (0, "😀".encode(), "😀"),
        (1, "😀".encode()[:2], "�"),
        (2, "�".encode() * 3, "�" * 3),
        (3, b"", ""),
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(resolve_vocabulary_path("word_bpe_49k.json"))


def test_round_trip_query_returns_expected_digests(spark, tiny_shop, by_rank):
    expected = []
    for row in pq.read_table(f"{tiny_shop}/documents.parquet").to_pylist():
        ids = np.array(by_rank.encode_ordinary(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"])))
    assert collect_sorted(queries.byte_bpe_round_trip(spark, tiny_shop)) == sorted(
        expected
    )
