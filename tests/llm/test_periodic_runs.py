"""Tests for Lyndon arrays and periodic runs against brute-force reference implementations."""

import itertools
import random
import re
import time

import pytest

from shoptrail.llm.periodic_runs import (
    RunThresholds,
    find_periodic_runs,
    lyndon_array,
    find_sequence_runs,
)
from shoptrail.llm.queries import build_periodic_run_report
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.llm.runs import remove_run_repeats, build_expected_report, brute_force_runs
from tests.shops import collect_sorted

SQUARE_RUN_LIMITS = RunThresholds(min_words=2, min_repeats=2)


def longest_lyndon_words(symbols: list[int]) -> list[int]:
    def is_lyndon(word: list[int]) -> bool:
        return all(word < word[i:] for i in range(1, len(word)))

    return [
        max(
            size
            for size in range(1, len(symbols) - start + 1)
            if is_lyndon(symbols[start : start + size])
        )
        for start in range(len(symbols))
    ]


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[int]:
    if depth == 0:
        return [rng.randrange(3)]
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 7)[: rng.randint(len(unit), 7 * len(unit))]


def test_lyndon_array_and_runs_match_brute_force_for_all_short_sequences():
    sequences = [itertools.product(range(3), repeat=size) for size in range(8)]
    for symbols in map(
        list, itertools.chain(*sequences, itertools.product(range(2), repeat=12))
    ):
        assert lyndon_array(symbols) == longest_lyndon_words(symbols)
        assert find_sequence_runs(symbols, SQUARE_RUN_LIMITS) == brute_force_runs(
            symbols, 2, 2
        )


@pytest.mark.parametrize(
    "limits", [RunThresholds(), SQUARE_RUN_LIMITS], ids=["default", "squares"]
)
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rng = random.Random(1)
    texts = [
        " ".join(f"w{symbol}" for symbol in generate_nested_repeats(rng))
        for _ in range(150)
    ]
    texts += [
        f"{generate_prose(seed, 30)} {text}\n{generate_prose(seed, 9)}"
        for seed, text in enumerate(texts[:50])
    ]
    # Runs at and just below both thresholds, and runs that must not extend into the next document.
    texts += [
        "x " * 6,
        "x " * 5,
        "x " * 3,
        "a b c " * 4,
        "a b c " * 3 + "a b",
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_periodic_runs(make_documents_df(spark, texts), limits)
    for _, text, n_words, runs, n_dropped, collapsed_text in collect_sorted(result_df):
        words = re.findall(r"[^ \t-\r]+", text or "")
        assert runs == brute_force_runs(words, limits.min_words, limits.min_repeats)
        assert re.findall(r"[^ \t-\r]+", collapsed_text) == remove_run_repeats(
            words, runs
        )
        assert (n_words, n_words - n_dropped) == (
            len(words),
            len(remove_run_repeats(words, runs)),
        )


def test_collapsed_text_preserves_line_breaks(spark):
    text = "Offer:\n" + "Buy it now!\n" * 50 + "\nThe end."
    (row,) = find_periodic_runs(make_documents_df(spark, [text])).collect()
    assert (row.runs, row.collapsed_text) == (
        [(1, 150, 3)],
        "Offer:\nBuy it now!\nThe end.",
    )


def test_report_breaks_length_ties_by_earliest_run(spark):
    texts = [
        None,
        "one",
        "x " * 8 + "a b " * 4,
        "a b " * 4 + "x " * 8,
        ("x " * 6 + "y ") * 4 + "x",
    ]
    expected = [
        (doc_id, *build_expected_report((text or "").split()))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(
            build_periodic_run_report(make_documents_df(spark, texts)).drop("n_dropped")
        )
        == expected
    )


@pytest.mark.parametrize("shape", ["constant", "ascending", "fibonacci", "long period"])
def test_adversarial_sequences_take_near_linear_time(shape):
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 100_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    symbols = {
        "constant": [0] * 100_000,
        "ascending": list(range(100_000)),
        "fibonacci": fibonacci,
        "long period": list(range(20_000)) * 5,
    }[shape]
    start_time = time.process_time()
    find_sequence_runs(symbols)
    assert time.process_time() - start_time < 10


def test_rejects_min_repeats_of_one():
    with pytest.raises(ValueError):
        RunThresholds(min_repeats=1)
