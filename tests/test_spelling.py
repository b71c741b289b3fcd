"""Tests for spelling suggestions against an all-pairs reference. All terms are synthetic."""

import random
import re
import string

from shoptrail.operators.spelling import generate_candidate_pairs, suggest_corrections
from tests.shops import make_df, collect_sorted

SCHEMA = "term string, sessions bigint"


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_index is None:
        return abs(len(left) - len(right)) <= max_edits
    suffix_pairs = [
        (left[mismatch_index + a :], right[mismatch_index + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    ]
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def brute_force_suggestions(term_counts: dict[str, int]) -> list[tuple]:
    rows = []
    digits = {term: re.findall("[0-9]", term) for term in term_counts}
    for term, session_count in term_counts.items():
        candidates = [
            (distance, -term_counts[candidate], candidate)
            for candidate in term_counts
            if term_counts[candidate] >= 3 * session_count
            and digits[candidate] == digits[term]
            for distance in range(1, min(len(term) // 3, 2) + 1)
            if is_within_edit_distance(term, candidate, distance)
        ]
        if candidates:
            distance, _, suggestion = min(candidates)
            rows.append(
                (term, session_count, suggestion, term_counts[suggestion], distance)
            )
    return sorted(rows)


def add_typos(term: str, rng: random.Random, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(term))
        char = rng.choice("abz😀é7")
        inserted, num_deleted = rng.choice([(char, 0), (char, 1), ("", 1)])
        term = term[:position] + inserted + term[position + num_deleted :]
    return term


def test_suggestions_match_brute_force(spark):
    rng, term_counts = random.Random(1), {}
    for length in [*range(1, 36), *range(1, 8), *range(1, 8), 300, 2_100]:
        term = "".join(rng.choices("abcde😀é", k=length))
        term_counts[term] = rng.choice([3, 9, 9, 30])
        for num_edits in [1, 2, 2, 2, 2, 3] if length < 1_000 else [2]:
            term_counts.setdefault(
                add_typos(term, rng, num_edits) or "a", rng.choice([1, 1, 1, 3, 4])
            )
        if length < 1_000:
            # Two edits at the start of a term shift every window by the maximum possible offset.
            term_counts = dict.fromkeys([f"zz{term}", term[2:] or "a"], 1) | term_counts
    term_counts |= {
        "phone 12": 90,
        "phone 13": 1,
        "fone 12": 1,
        "form": 50,
        "from": 1,
        "ab": 1,
        "abc": 9,
    }
    expected = brute_force_suggestions(term_counts)
    assert len(expected) > 150
    assert (
        collect_sorted(suggest_corrections(make_df(spark, SCHEMA, term_counts.items())))
        == expected
    )


def test_long_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(2)
    suffixes = ("".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(600))
    rows = [
        (f"spare part for the {suffix}", 1 + 9 * (i % 2))
        for i, suffix in enumerate(suffixes)
    ]
    assert generate_candidate_pairs(make_df(spark, SCHEMA, rows)).count() < 10
