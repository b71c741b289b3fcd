"""Word shingle sets as sorted 64-bit hashes, with MinHash sketches and intersection sizes."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoptrail.llm.batches import lengths_to_offsets

SKETCH_TOKENS = 128
TOKEN_BYTES = 4

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1_024
_COLUMN_BATCH_SIZE = 4_096


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fixed, bijective bit-mixing function to 64-bit integers."""
    values = values * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


# Multiplying by an odd number permutes the 64-bit hashes; each sketch token has one permutation.
_MINHASH_MULTIPLIERS = mix64(
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64))
) | np.uint64(1)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle; a text with no words has none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    doc_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    encoded = words.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so sliding windows never cross a document boundary.
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(doc_indices)) + doc_indices * width] = hashes[
        encoded.indices.to_numpy()
    ]
    shingles = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        shingles = mix64(shingles + padded[step : step + len(shingles)])
    sizes = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    return [
        _deduplicate(shingles[start : start + size])
        for start, size in zip(offsets, sizes)
    ]


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    duplicate_indices = np.flatnonzero(values[1:] == values[:-1])
    return np.delete(values, duplicate_indices) if len(duplicate_indices) else values


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash sketch. The rate of matching tokens estimates Jaccard similarity."""
    min_hashes = np.full(SKETCH_TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = (
            _MINHASH_MULTIPLIERS[:, None]
            * shingles[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(np.uint32)


def make_frequency_sorter(
    sample: list[np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sorts a shingle set by document frequency in ``sample``, then hash."""
    sampled = np.sort(np.concatenate([np.empty(0, np.uint64), *sample]))

    def sort_by_frequency(shingles: np.ndarray) -> np.ndarray:
        doc_freqs = np.searchsorted(sampled, shingles, "right") - np.searchsorted(
            sampled, shingles
        )
        return shingles[np.argsort(doc_freqs, kind="stable")]

    return sort_by_frequency


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes."""
    sizes = [len(members) for members in sets]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    batch_starts = np.flatnonzero(np.diff(columns // _COLUMN_BATCH_SIZE, prepend=-1))
    for start, end in pairwise([*batch_starts, len(columns)]):
        batch_columns = columns[start:end] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[start:end], batch_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes
