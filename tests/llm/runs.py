"""Brute-force reference implementation of periodic run detection."""

import hashlib
import itertools
from collections.abc import Sequence


def brute_force_runs(
    words: Sequence, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) for every run, keeping the smallest period of each span."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in itertools.groupby(
            a == b for a, b in zip(words, words[period:])
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, size + period), period)
            start += size
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: run[::2])


def remove_run_repeats(words: Sequence, runs: list[tuple]) -> list:
    drop_indices = {
        start + i for start, length, period in runs for i in range(period, length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]


def build_expected_report(words: list[str]) -> tuple:
    """Return the run count, longest run and its exponent, and hashes of runs and cleaned text."""
    runs = brute_force_runs(words)
    longest = (None,) * 4
    if runs:
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
        longest = start, length, period, 1000 * length // period
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        remove_run_repeats(words, runs)
    )
    return (
        len(runs),
        *longest,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )
