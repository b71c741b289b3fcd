"""Test quality rules against a Python reference implementation, SQL and corpus labels."""

import random
import re
from collections import Counter

import pytest

from shoptrail.llm import queries, sql
from shoptrail.llm.quality import QualityRule, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    get_executed_plan,
    generate_prose,
)
from tests.shops import make_df, collect_sorted

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(3)
    tokens = ["a ", "a ", "b ", "b\n", "<😀>\t", "\n", " \n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x " * 50_000,
        "l\n \nl\n \nl\r\nl",
    ]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(200)]
    actual = collect_sorted(
        evaluate_quality(make_documents_df(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_expected_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_violating_documents(spark):
    words = generate_prose(1, 200).split()
    text_at_repeat_limit = (
        f"{generate_prose(2, 5)} {generate_prose(3, 40)} {generate_prose(2, 5)}"
    )
    cases = {
        " ".join(words): (True, []),
        " ".join(words[:10]): (True, []),
        " ".join(words[:9]): (False, []),
        text_at_repeat_limit: (True, []),
        text_at_repeat_limit.replace(generate_prose(3, 40), generate_prose(3, 39)): (
            False,
            [],
        ),
        "### ".join(words): (False, ["symbol_ratio", "stop_word_ratio"]),
        " ".join(word * 5 for word in words[:20]): (False, ["mean_word_length"]),
        " ".join(words) + "\nad" * 4: (False, ["duplicate_line_ratio"]),
        "\n".join(f"- {generate_prose(line, 8)}" for line in range(9)): (
            False,
            ["bullet_line_ratio"],
        ),
        "\n".join(f"{generate_prose(line, 8)}…" for line in range(9)): (
            False,
            ["ellipsis_line_ratio"],
        ),
    }
    actual = collect_sorted(
        evaluate_quality(make_documents_df(spark, cases)),
        "doc_id",
        "kept",
        "failed_rules",
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_custom_rules_replace_defaults(spark):
    docs_df = make_documents_df(spark, [generate_prose(1, 20), generate_prose(2, 40)])
    assert collect_sorted(
        evaluate_quality(docs_df, [QualityRule("n_words", high=30)]), "kept"
    ) == [(False,), (True,)]
    assert (
        collect_sorted(evaluate_quality(docs_df, []), "kept", "failed_rules")
        == [(True, [])] * 2
    )
    with pytest.raises(ValueError, match="n_vowels"):
        evaluate_quality(docs_df, [QualityRule("n_vowels", low=1)])


def test_stop_word_rule_is_skipped_for_languages_without_stop_words(spark):
    text = " ".join(f"sana{i}" for i in range(60))
    docs_df = make_df(
        spark, "lang string, text string", [(None, text), ("en", text), ("fi", text)]
    )
    actual = collect_sorted(evaluate_quality(docs_df, language="lang"), "lang", "kept")
    assert actual == [(None, False), ("en", False), ("fi", True)]


def test_quality_filter_runs_in_jvm_and_computes_counts_once(spark, tiny_shop):
    plan = get_executed_plan(queries.quality_verdicts(spark, tiny_shop).where("kept"))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("xxhash64") == 1


def test_quality_verdicts_match_sql_and_labels(spark, small_shop):
    verdicts_df = queries.quality_verdicts(spark, small_shop)
    path = f"{small_shop}/documents.parquet"
    assert_matches_sql(verdicts_df, sql.QUALITY_VERDICTS_SQL, "documents", path)
    labelled_df = verdicts_df.join(
        queries.read_corpus(spark, small_shop, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted(labelled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
