"""Per-stage and end-to-end tests for the corpus pipeline. All credentials here are fake."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_prose, with_clashing_columns
from tests.shops import make_df, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = generate_prose(1, 200)
LONG = generate_prose(2, 30_000)
LEAKING, REDACTED = (
    f"{generate_prose(3, 40)} {suffix}"
    for suffix in ("api_key=Zx81kqPw72ndQ", "[REDACTED]")
)
ROWS = [
    (1, CLEAN, "en", "web", len(CLEAN)),
    (1, CLEAN, "en", "web", len(CLEAN)),
    (2, f"{CLEAN} and more", "en", "web", 0),
    (3, LEAKING, "en", "code", len(LEAKING)),
    (4, LONG, None, None, None),
    (None, generate_prose(4, 20), "en", "web", 7),
    (5, "too short", "en", "web", 9),
    (6, "### ".join(CLEAN.split()), "en", "web", 0),
    (7, None, None, None, None),
    (8, "", "en", "web", 0),
]


def test_pipeline_filters_redacts_and_packs_documents(spark, vocabulary, tmp_path):
    make_df(spark, SCHEMA, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    ids_by_doc = {}
    for doc_id, _, packed_ids in collect_sorted(chunks_df, "doc_id", "start", "ids"):
        ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(packed_ids, "<u4").tolist()
        )
    decode = Tokenizer.from_str(vocabulary.definition).decode
    texts = {doc_id: decode(token_ids[:-1]) for doc_id, token_ids in ids_by_doc.items()}
    assert texts == {1: CLEAN, 3: REDACTED, 4: LONG, None: generate_prose(4, 20)}


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("quality_rules", ROWS[:6]),
        ("near_dedup", [ROWS[0], *ROWS[3:]]),
        (
            "secret_scan",
            [*ROWS[:3], (3, REDACTED, "en", "code", len(REDACTED)), *ROWS[4:]],
        ),
    ],
)
def test_stage_handles_edge_cases_and_returns_document_schema(spark, name, wanted):
    docs_df = with_clashing_columns(
        make_df(spark, SCHEMA, ROWS), ["kept", "spans", "redacted", "root"]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert result_df.dtypes == make_df(spark, SCHEMA, []).dtypes
    assert collect_sorted(result_df) == collect_sorted(make_df(spark, SCHEMA, wanted))


def test_packing_preserves_token_counts_of_edge_case_rows(spark, vocabulary):
    docs_df = with_clashing_columns(
        make_df(spark, SCHEMA, ROWS).coalesce(2), ["ids", "start", "cost"]
    )
    chunks = corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    encode = Tokenizer.from_str(vocabulary.definition).encode
    expected_sizes = [
        (doc_id, len(encode(text or "", add_special_tokens=False)) + 1)
        for doc_id, text, *_ in ROWS
    ]
    actual_sizes = [(row.doc_id, row.doc_tokens) for row in chunks if row.start == 0]
    assert Counter(actual_sizes) == Counter(expected_sizes)
    assert sum(row.length for row in chunks) == sum(size for _, size in expected_sizes)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
