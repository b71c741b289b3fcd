"""Remove passages duplicated across documents, using difference-cover anchors.

A difference cover is a set of residues in which every difference modulo the period occurs
(Burkhardt and Kärkkäinen, 2003). Whatever the offset between two copies of a passage,
each period contains a position that has a cover residue in both. So only the short *anchors* that
start at cover positions are hashed, and every duplicate window contains a shared anchor.

1. Hash-partition the documents into shards and look up which anchors occur in multiple shards.
2. Expand each shared anchor into all candidate windows that contain it, and look up which of those
   occur in an earlier document of another shard.
3. Remove the words covered by duplicate windows.

Each shard looks up a distinct fingerprint once, so even a passage in a third of all documents costs
one lookup per shard and generates no pairs. The texts are shuffled once and reused by all steps.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoptrail.functions.columns import hash_bucket
from shoptrail.llm.batches import SLICE_SIZE
from shoptrail.llm.columns import text_or_empty
from shoptrail.llm.shingles import mix64
from shoptrail.llm.words import Words
from shoptrail.runtime import get_shuffle_partitions

_ROUTING_SCHEMA = "shard long, bucket long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, length: long>>, kept_text string"
)


@dataclass(frozen=True)
class DifferenceCover:
    """Parameters for the duplicate passage search.

    Duplicates of at least ``window`` words are detected. Anchors start at word positions whose
    remainder modulo ``period`` is in ``residues``. A longer period needs fewer anchors, but they
    are shorter and match by chance more often. A task holds about ``shard_bytes`` of text.
    """

    window: int = 13
    period: int = 7
    residues: tuple[int, ...] = (0, 1, 3)
    shard_bytes: int = SLICE_SIZE

    def __post_init__(self):
        if not 0 < self.period <= self.window:
            raise ValueError(
                "The period must be positive and no longer than the window."
            )
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period or not set(self.residues) <= differences:
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}."
            )

    @property
    def anchor(self) -> int:
        """Anchor length in words: the longest that fits in a window at the worst-case offset."""
        return self.window - self.period + 1


def remove_repeated_passages(
    documents: DataFrame,
    cover: DifferenceCover = DifferenceCover(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller key.

    Returns each row's integer ``key``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.
    A word is removed if any window containing it occurs in a document with a smaller key. Windows
    come from the original input and are compared by 128-bit fingerprint, so the first document
    keeps a passage and repeats within a single document are retained. ``removed`` lists the spans
    as zero-based word positions. The remaining text keeps its original whitespace.

    Null or empty texts have no words, and long texts are not truncated. Rows with the same key are
    all returned and are not deduplicated against each other. Rows with a null key are excluded from
    matching. Other columns are ignored. Empty input produces an empty result.
    """
    texts = documents.select(
        F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    num_shards = total_bytes // cover.shard_bytes + 1

    def partition_and_group(rows: DataFrame, column: str) -> GroupedData:
        return rows.repartition(num_partitions, column).groupBy(column)

    def build_anchor_lookups(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, cover)
        return shard.anchors.questions(shard.number, num_shards, ["high"])

    def build_window_lookups(rows: pa.Table, matches: pa.Table) -> pa.Table:
        shard = _Shard(rows, cover)
        return shard.extended(matches).questions(
            shard.number, num_shards, ["high", "low", "first"]
        )

    def deduplicate_shard(rows: pa.Table, matches: pa.Table) -> pa.Table:
        return _Shard(rows, cover).without_repeats(matches)

    sharded = partition_and_group(
        texts.withColumn("shard", hash_bucket(num_shards, "doc_id", "text")), "shard"
    )
    anchors = sharded.applyInArrow(
        build_anchor_lookups, f"{_ROUTING_SCHEMA}, high array<long>"
    )
    anchor_matches = _evaluate_buckets(
        partition_and_group(anchors, "bucket"), _occurs_in_multiple_shards, "shared"
    )
    anchor_matches = anchor_matches.repartition(num_partitions, "shard")
    windows = sharded.cogroup(anchor_matches.groupBy("shard")).applyInArrow(
        build_window_lookups,
        f"{_ROUTING_SCHEMA}, high array<long>, low array<long>, first array<long>",
    )
    window_matches = _evaluate_buckets(
        partition_and_group(windows, "bucket"), _has_earlier_occurrence, "repeated"
    )
    matches = anchor_matches.unionByName(window_matches, allowMissingColumns=True)
    result = sharded.cogroup(partition_and_group(matches, "shard")).applyInArrow(
        deduplicate_shard, _RESULT_SCHEMA
    )
    return result.withColumnRenamed("doc_id", key)


class _FingerprintIndex:
    """A shard's word spans beginning at ``starts``, grouped by fingerprint in ascending order."""

    def __init__(
        self, starts: np.ndarray, keys: np.ndarray, hash_parts: dict[str, np.ndarray]
    ):
        self.starts, self.keys = starts, keys
        self.classes, representatives = _group_fingerprints(*hash_parts.values())
        self.first = _min_per_group(keys, self.classes, representatives)
        self._facts = {name: part[representatives] for name, part in hash_parts.items()}
        self._facts["first"] = self.first

    def questions(self, shard_id: int, num_buckets: int, fields: list[str]) -> pa.Table:
        """Build one lookup row per hash range, with the ``fields`` of its distinct fingerprints."""
        hash_prefixes = (self._facts["high"] >> 32) + 2**31
        buckets, bucket_starts = np.unique(
            hash_prefixes * num_buckets >> 32, return_index=True
        )
        offsets = np.append(bucket_starts, len(hash_prefixes))
        columns = {
            name: pa.ListArray.from_arrays(offsets, self._facts[name])
            for name in fields
        }
        return pa.table(
            {"shard": np.full(len(buckets), shard_id), "bucket": buckets, **columns}
        )

    def after_first(self) -> np.ndarray:
        """Return a mask of the spans that also occur in an earlier document of the same shard."""
        return self.keys > self.first[self.classes]


class _Shard:
    """The documents that a task processes at one time, with an index of their ``anchors``."""

    def __init__(self, rows: pa.Table, cover: DifferenceCover):
        self.number = rows["shard"][0].as_py()
        self._ids = rows["doc_id"]
        self._cover = cover
        self._words = words = Words(rows["text"].combine_chunks())
        positions = np.arange(len(words)) - words.offsets[words.owners]
        in_cover = np.isin(np.arange(cover.period), cover.residues)[
            positions % cover.period
        ]
        has_key = self._ids.is_valid().to_numpy()[words.owners]
        starts, keys = self._with_room(in_cover & has_key, cover.anchor)
        # An anchor collision only adds candidate windows, so a weak hash is sufficient.
        hashes = mix64(words.rough_hashes())
        fingerprints = np.zeros(len(starts), np.uint64)
        for offset in range(cover.anchor):
            fingerprints = mix64(fingerprints + hashes[offset:][starts])
        self.anchors = _FingerprintIndex(
            starts, keys, {"high": fingerprints.view(np.int64)}
        )

    def extended(self, matches: pa.Table) -> _FingerprintIndex:
        """Index the candidate windows around anchors that are shared with another document."""
        anchors = self.anchors
        is_shared = _unpack_lookup_results(matches, "shared")
        is_shared[anchors.classes[anchors.after_first()]] = True
        shared_starts = anchors.starts[is_shared[anchors.classes]]
        text_starts = self._words.offsets[self._words.owners[shared_starts]]
        leftmost = np.maximum(shared_starts - self._cover.period + 1, text_starts)
        is_candidate = self._words.covered_by(leftmost, shared_starts + 1)
        starts, keys = self._with_room(is_candidate, self._cover.window)
        high, low = self._words.digests(starts, self._cover.window).T
        return _FingerprintIndex(starts, keys, {"high": high, "low": low})

    def without_repeats(self, matches: pa.Table) -> pa.Table:
        """Remove duplicate windows and return one result row per document in the shard."""
        words = self._words
        windows = self.extended(matches)
        is_duplicate = (
            windows.after_first()
            | _unpack_lookup_results(matches, "repeated")[windows.classes]
        )
        starts = windows.starts[is_duplicate]
        is_removed = words.covered_by(starts, starts + self._cover.window)
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": np.diff(words.offsets),
                "n_removed": words.count_per_text(is_removed),
                "removed": _mask_to_spans(words, is_removed),
                "kept_text": words.texts_without(is_removed),
            }
        )

    def _with_room(
        self, mask: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected starts where ``length`` words fit in the text, and their doc keys."""
        starts = np.flatnonzero(mask)
        text_indices = self._words.owners[starts]
        in_bounds = starts + length <= self._words.offsets[1:][text_indices]
        return (
            starts[in_bounds],
            self._ids.fill_null(0).to_numpy()[text_indices[in_bounds]],
        )


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's group ID (its dense rank) and a representative index per group."""
    order = np.argsort(high)
    is_new = np.ones(len(order), bool)
    is_new[1:] = np.diff(high[order]) != 0
    if low is not None and np.diff(low[order])[~is_new[1:]].any():
        order = np.lexsort((low, high))
        is_new[1:] |= np.diff(low[order]) != 0
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_new) - 1
    return group_ids, order[is_new]


def _min_per_group(
    values: np.ndarray, group_ids: np.ndarray, representatives: np.ndarray
) -> np.ndarray:
    minimums = values[representatives]
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _occurs_in_multiple_shards(high: np.ndarray) -> np.ndarray:
    group_ids, _ = _group_fingerprints(high)
    return np.bincount(group_ids)[group_ids] > 1


def _has_earlier_occurrence(
    high: np.ndarray, low: np.ndarray, first: np.ndarray
) -> np.ndarray:
    group_ids, representatives = _group_fingerprints(high, low)
    return _min_per_group(first, group_ids, representatives)[group_ids] < first


def _evaluate_buckets(
    buckets: GroupedData, predicate: Callable[..., np.ndarray], output_col: str
) -> DataFrame:
    """Apply ``predicate`` per bucket, storing each row's results in order in ``output_col``."""

    def evaluate_bucket(lookups: pa.Table) -> pa.Table:
        fields = lookups.drop_columns(["shard", "bucket"])
        is_match = predicate(
            *(pc.list_flatten(field).to_numpy() for field in fields.columns)
        )
        results = pa.ListArray.from_arrays(
            fields["high"].combine_chunks().offsets, is_match
        )
        return lookups.select(["shard", "bucket"]).append_column(output_col, results)

    return buckets.applyInArrow(
        evaluate_bucket, f"{_ROUTING_SCHEMA}, {output_col} array<boolean>"
    )


def _unpack_lookup_results(matches: pa.Table, column: str) -> np.ndarray:
    """Flatten a lookup result column into a mask aligned with the shard's distinct fingerprints."""
    return pc.list_flatten(matches.sort_by("bucket")[column]).to_numpy().astype(bool)


def _mask_to_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Return the ``start`` and ``length`` of each contiguous run of selected words, per text."""
    indices = np.flatnonzero(mask)
    run_starts = np.flatnonzero(
        np.diff(indices + words.owners[indices], prepend=-2) != 1
    )
    starts = indices[run_starts]
    lengths = np.diff(run_starts, append=len(indices))
    relative_starts = starts - words.offsets[words.owners[starts]]
    spans = pa.StructArray.from_arrays([relative_starts, lengths], ["start", "length"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), spans)
