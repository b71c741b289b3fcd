"""Tests that sequence packing places each token once, with no gaps, low padding and balanced costs."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.packing import PackingConfig, assign_pieces, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    with_clashing_columns,
)
from tests.shops import make_df, collect_sorted


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    config = PackingConfig(capacity=10, attention_span=1, slack=0)
    # The 2-token document goes to the fuller sequence because lengths 4 and 3 together cost less than 6.
    assert assign_pieces([6, 4, 3, 2, 1], config) == [
        (0, 0, 6, 0, 0),
        (1, 0, 4, 1, 0),
        (2, 0, 3, 1, 4),
        (3, 0, 2, 1, 7),
        (4, 0, 1, 1, 9),
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    assert sorted(assign_pieces([17, 7, 6], PackingConfig(capacity=10, slack=0))) == [
        (0, 0, 10, 0, 0),
        (0, 10, 7, 1, 0),
        (1, 0, 7, 2, 0),
        (2, 0, 3, 1, 7),
        (2, 3, 3, 2, 7),
    ]


def test_costs_are_more_balanced_than_sequential_packing():
    rng, config = random.Random(1), PackingConfig()
    lengths = [min(500, round(rng.lognormvariate(4.5, 1)) + 1) for _ in range(3_000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for _, _, length, sequence_id, _ in assign_pieces(lengths, config):
        balanced_costs[sequence_id] += config.cost(length)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 1024))
    for start, length in zip(boundaries, np.diff(boundaries)):
        sequential_costs[start // 1024] += config.cost(length)
    assert max(balanced_costs.values()) < max(sequential_costs.values())
    assert len(balanced_costs) <= 1.005 * len(sequential_costs)


def test_pieces_reconstruct_documents_across_pools_and_tasks(spark, vocabulary, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, seed * 7 % 90) for seed in range(60)),
    ]
    df = with_clashing_columns(
        make_documents_df(spark, texts), ["ids", "length", "sequence_id"]
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        packed_df = pack_documents(
            df, vocabulary, PackingConfig(capacity=64, pool_tokens=900)
        )
        pieces = packed_df.collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == dict(enumerate(map(ids_of, texts)))
    assert all(piece.doc_tokens == len(ids_by_doc[piece.doc_id]) for piece in pieces)
    assert max(sequence_lengths(pieces)) == 64
    assert "Exchange" not in get_executed_plan(packed_df)


def test_packing_is_independent_of_row_order_within_partition(spark, vocabulary):
    rows = [(None, "no key"), (1, "twice"), (1, "twice")]
    rows += [(n % 5, generate_prose(n, 9)) for n in range(20)]

    def pack_rows(input_rows: list) -> list:
        df = make_df(spark, "doc_id long, text string", input_rows).coalesce(1)
        return collect_sorted(
            pack_documents(df, vocabulary, PackingConfig(capacity=50))
        )

    pieces = pack_rows(rows)
    assert pieces == pack_rows(rows[::-1])
    assert Counter(key for key, start, *_ in pieces if start == 0) == Counter(
        k for k, _ in rows
    )
    assert pack_rows([]) == []


def test_query_has_correct_checksums_and_low_padding(spark, tiny_shop, ids_of):
    rows = pq.read_table(f"{tiny_shop}/documents.parquet").to_pylist()
    ids_by_doc = {row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in rows}
    pieces = queries.packed_pieces(spark, tiny_shop).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.99 * 1024 * len(lengths)
    )
    assert max(lengths) == 1024


def test_piece_assignment_matches_brute_force():
    rng = random.Random(1)
    config = PackingConfig(capacity=32, attention_span=16, slack=0.25)
    for n_documents in range(1, 100):
        lengths = [
            rng.choice([1, 8, 8, 32, rng.randint(1, 90)]) for _ in range(n_documents)
        ]
        n_sequences = -(-sum(lengths) * 5 // (4 * config.capacity))
        used, costs, expected = [0] * n_sequences, [0.0] * n_sequences, []
        pending = [(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
        while pending:
            pending.sort(key=lambda piece: (piece[0], -piece[1]))
            length, doc_index, start = pending.pop()
            piece_length = min(length, config.capacity - min(used))
            candidates = [
                i
                for i in range(n_sequences)
                if used[i] + piece_length <= config.capacity
            ]
            sequence_id = min(candidates, key=costs.__getitem__)
            expected.append(
                (doc_index, start, piece_length, sequence_id, used[sequence_id])
            )
            used[sequence_id] += piece_length
            costs[sequence_id] += config.cost(piece_length)
            pending += [(length - piece_length, doc_index, start + piece_length)] * (
                piece_length < length
            )
        assert assign_pieces(lengths, config) == expected
