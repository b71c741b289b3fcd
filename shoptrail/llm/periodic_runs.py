"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Every run has a root that is the longest Lyndon word at its position, under either an ordering of
the words or its reverse (Bannai et al., 2017). The first phase of Baier's suffix sorting algorithm
(2016) computes the Lyndon array, and longest common extensions expand each root into its run.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.batches import map_batches
from shoptrail.llm.columns import text_or_empty, with_struct_fields
from shoptrail.llm.words import Words

_RESULT_SCHEMA = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "n_dropped long, collapsed_text string"
)


class Run(NamedTuple):
    """A span of ``length`` words from index ``start`` that repeats every ``period`` words."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a reported run: ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run needs at least two repeats.")


def find_periodic_runs(
    documents: DataFrame,
    thresholds: RunThresholds = RunThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``runs``, ``n_dropped`` and ``collapsed_text`` columns.

    A run is maximal: it cannot be extended in either direction with the same smallest period.
    Runs are sorted by start, then period, and may overlap or nest. Collapsing drops the words of
    every run after its first period and preserves the whitespace of the remaining words.

    Null or empty text has no runs and collapses to an empty string. Long texts are not truncated.
    Rows are processed independently, including duplicates. Other columns pass through unless an
    output column has the same name. Empty input returns an empty result.
    """

    def process_batch(batch: pa.Array) -> list:
        words = Words(batch)
        runs = [[] for _ in range(len(batch))]
        (_, ids), drop_mask = words.numbered(), np.zeros(len(words), bool)
        for lo, hi in _find_candidate_segments(ids, words.owners, thresholds):
            doc_idx = words.owners[lo]
            for start, length, period in find_sequence_runs(
                ids[lo:hi].tolist(), thresholds
            ):
                drop_mask[lo + start + period : lo + start + length] = True
                runs[doc_idx].append(
                    Run(lo + start - words.offsets[doc_idx], length, period)
                )
        collapsed = words.texts_without(drop_mask)
        return [
            np.diff(words.offsets),
            runs,
            words.count_per_text(drop_mask),
            collapsed,
        ]

    return with_struct_fields(
        documents,
        map_batches(text_or_empty(text), _RESULT_SCHEMA, lambda: process_batch),
    )


def _find_candidate_segments(
    ids: np.ndarray, doc_indices: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[int, int]]:
    """Split texts at boundaries no run can cross and return the segments long enough for a run.

    A bigram inside a run occurs in all of its periods except possibly one, so no run can cross a
    bigram that occurs fewer than ``min_repeats - 1`` times in its text.
    """
    vocab_size = ids.max(initial=0) + 1
    bigram_keys = (doc_indices[:-1] * vocab_size + ids[:-1]) * vocab_size + ids[1:]
    _, inverse, counts = np.unique(bigram_keys, return_inverse=True, return_counts=True)
    crossable = (counts[inverse] >= thresholds.min_repeats - 1) & (
        np.diff(doc_indices) == 0
    )
    boundaries = np.concatenate([[0], np.flatnonzero(~crossable) + 1, [len(ids)]])
    idx = np.flatnonzero(
        np.diff(boundaries) >= max(thresholds.min_words, thresholds.min_repeats)
    )
    return zip(boundaries[idx].tolist(), boundaries[idx + 1].tolist())


def find_sequence_runs(
    symbols: list[int], thresholds: RunThresholds = RunThresholds()
) -> list[Run]:
    """Return the periodic runs in a sequence, sorted by start, then period."""
    n = len(symbols)
    reversed_symbols = symbols[::-1]
    runs = set()
    for ranks in (symbols, [-symbol for symbol in symbols]):
        # End of the last extension for each period. Roots within it are redundant and skipped.
        end_by_period = {}
        for root, period in enumerate(lyndon_array(ranks)):
            root_end = root + period
            if period * thresholds.min_repeats <= n and root_end > end_by_period.get(
                period, 0
            ):
                end_by_period[period] = end = root_end + _longest_common_extension(
                    symbols, root, root_end
                )
                start = root - _longest_common_extension(
                    reversed_symbols, n - root_end, n - root
                )
                if end - start >= max(
                    thresholds.min_words, thresholds.min_repeats * period
                ):
                    runs.add(Run(start, end - start, period))
    return sorted(runs, key=lambda run: (run.start, run.period))


def lyndon_array(symbols: list[int]) -> list[int]:
    """Compute the length of the longest Lyndon word at each position using Baier's grouping.

    Positions in a group share the same Lyndon prefix, initially a single symbol. Groups are
    processed in descending lexicographic order. At that point the group's prefix is maximal, and it
    is appended to the smaller prefix that ends just before it. Positions whose prefix was extended
    move to a new group ranked immediately above their old one.
    """
    lengths = [1] * len(symbols)
    previous = list(range(-1, len(symbols)))
    ranks = {symbol: rank for rank, symbol in enumerate(sorted(set(symbols)))}
    group_ids = [ranks[symbol] for symbol in symbols]
    members = {rank: [] for rank in ranks.values()}
    for pos, group in enumerate(group_ids):
        members[group].append(pos)
    pending = list(members)
    subgroups = {}
    n_groups = len(members)

    while pending:
        # Groups split from this one rank above it, with the earliest split ranked highest.
        if higher_groups := subgroups.pop(pending[-1], None):
            pending += reversed(higher_groups)
            continue
        group, new_lengths = pending.pop(), {}
        for pos in members.pop(group):
            if group_ids[pos] == group:
                end = pos + lengths[pos]
                previous[end] = parent = previous[pos]
                new_lengths[parent] = end - parent
        new_lengths.pop(-1, None)
        new_groups = {}
        for pos in sorted(new_lengths, key=new_lengths.get, reverse=True):
            split_key = group_ids[pos], new_lengths[pos]
            if split_key not in new_groups:
                new_groups[split_key], members[n_groups] = n_groups, []
                subgroups.setdefault(group_ids[pos], []).append(n_groups)
                n_groups += 1
            group_ids[pos], lengths[pos] = new_groups[split_key], new_lengths[pos]
            members[new_groups[split_key]].append(pos)
    return lengths


def _longest_common_extension(symbols: list[int], left: int, right: int) -> int:
    """Return the common prefix length of the suffixes at two positions, using galloping search."""
    pos, step, shift = left, 1, right - left
    while step:
        chunk = symbols[pos + shift : pos + shift + step]
        if len(chunk) == step and chunk == symbols[pos : pos + step]:
            pos, step = pos + step, 2 * step
        else:
            step //= 2
    return pos - left
