"""Contract tests for how all row-wise operators handle edge-case rows and DataFrames."""

import pytest

from shoptrail.llm.byte_bpe import encode_texts
from shoptrail.llm.html_extraction import extract_main_text
from shoptrail.llm.periodic_runs import find_periodic_runs
from shoptrail.llm.pii import scan_personal_data
from shoptrail.llm.quality import evaluate_quality
from shoptrail.llm.secret_scan import scan_secrets
from shoptrail.llm.token_counts import UnigramModel, count_tokens
from tests.llm.corpus import get_executed_plan, generate_prose, with_clashing_columns
from tests.shops import make_df

# Each entry is (operator, output column, expected value for null or empty text).
OPERATORS = {
    "quality": (lambda df, _: evaluate_quality(df, text="body"), "n_words", 0),
    "tokens": (
        lambda df, _: count_tokens(df, UnigramModel({"e": -1}), "body"),
        "n_tokens",
        0,
    ),
    "secrets": (lambda df, _: scan_secrets(df, "body"), "spans", []),
    "encoding": (
        lambda df, vocabulary: encode_texts(df, vocabulary, "body"),
        "ids",
        [],
    ),
    "pages": (lambda df, _: extract_main_text(df, html="body"), "text", ""),
    "personal data": (lambda df, _: scan_personal_data(df, text="body"), "spans", []),
    "runs": (lambda df, _: find_periodic_runs(df, text="body"), "collapsed_text", ""),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, vocabulary, name):
    operator, column, default_value = OPERATORS[name]
    # The credential and the email address are fake.
    text = f"{generate_prose(1, 60)} password=Zx81kqPw72nd ann@example.org"
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text)]
    rows.append((4, f"{generate_prose(2, 60_000)} {text}"))
    df = with_clashing_columns(
        make_df(spark, "id long, body string", rows), [column.upper()]
    )
    result_df = operator(df.coalesce(1), vocabulary)

    assert "Exchange" not in get_executed_plan(result_df)
    assert [name for name in result_df.columns if name.lower() == column] == [column]
    actual = result_df.toArrow().to_pydict()
    assert list(zip(actual["id"], actual["body"])) == rows
    assert actual["_fields"] == actual["a.b"] == ["clash"] * len(rows)
    null, empty, first, duplicate, without_id, long = actual[column]
    assert null == empty == default_value
    assert first == duplicate == without_id != default_value
    assert long not in (default_value, first)

    empty_df = operator(df.filter("id < 0"), vocabulary)
    assert empty_df.columns == result_df.columns
    assert empty_df.collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_character(spark, vocabulary, name):
    operator, column, _ = OPERATORS[name]
    # The first text is deliberately invalid UTF-8.
    binary_df = make_df(
        spark, "body binary", [(b"a \xff b",), ("a \ufffd b".encode(),)]
    )
    text_df = binary_df.coalesce(1).selectExpr("string(body) AS body")
    invalid_row, replacement_row = (
        operator(text_df, vocabulary).select(column).collect()
    )
    assert invalid_row == replacement_row
