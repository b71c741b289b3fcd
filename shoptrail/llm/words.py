"""Vectorized word splitting, hashing and removal for batches of texts, using flat arrays."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.llm.batches import binary_array, lengths_to_offsets, utf8_bytes

NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


class Words:
    """Words (maximal runs of bytes flagged in ``alphabet``), indexed across a batch of texts.

    ``owners`` maps each word to the index of its text. ``offsets`` holds the index of each text's
    first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NOT_WHITE_SPACE):
        self._data, self._text_starts = utf8_bytes(texts)
        self._inside = in_word = np.frombuffer(
            self._data.tobytes().translate(alphabet), bool
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self._text_starts] = False
        self._starts = np.flatnonzero(in_word > continues_word[:-1])
        self._ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    def __len__(self) -> int:
        return len(self._starts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        bounds = np.append(
            np.stack([self._starts, self._ends], axis=1), len(self._data)
        )
        words = binary_array(self._data, bounds).take(np.arange(0, 2 * len(self), 2))
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def rough_hashes(self) -> np.ndarray:
        """Return a fast, weak hash of each word's length and first and last eight bytes."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        lengths = self._ends - self._starts
        int64_view = np.ndarray(len(self._data), "<i8", padded, strides=1)
        first = int64_view[self._starts]
        last = int64_view[np.maximum(self._starts, self._ends - 8)]
        return (((first + 2 * last) << (64 - 8 * lengths.clip(max=8))) + lengths).view(
            np.uint64
        )

    def digests(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the ``length`` words at each of ``starts`` to two longs, normalizing separators."""
        keep_mask = np.append(self._inside, False)
        keep_mask[self._ends] = True
        normalized = np.where(self._inside, self._data, ord(" "))[
            keep_mask[:-1]
        ].tobytes()
        dropped = np.flatnonzero(~keep_mask)
        bounds = self._starts[starts], self._ends[starts + length - 1]
        slices = map(
            slice, *((pos - np.searchsorted(dropped, pos)).tolist() for pos in bounds)
        )
        hashed = b"".join(
            map(xxhash.xxh3_128_digest, map(normalized.__getitem__, slices))
        )
        return np.frombuffer(hashed, np.int64).reshape(-1, 2)

    def covered_by(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words in any ``[start, end)`` span. Both arrays must be sorted."""
        bounds = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(self)]]
        )
        lengths = np.diff(np.maximum.accumulate(bounds))
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def texts_without(self, mask: np.ndarray) -> pa.Array:
        """Return the texts without the words selected by ``mask`` and their trailing separators."""
        indices = np.flatnonzero(mask)
        next_starts = np.append(self._starts, len(self._data))[indices + 1]
        starts = self._starts[indices]
        ends = next_starts.clip(max=self._text_starts[self.owners[indices] + 1])
        deltas = np.zeros(len(self._data) + 1, np.int8)
        deltas[starts] = 1
        deltas[ends] -= 1
        keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(indices, self.offsets)
        ]
        return binary_array(
            self._data[keep_mask], self._text_starts - removed_before
        ).cast(pa.string())


def normalize_whitespace(text: str) -> Column:
    """Collapse each run of whitespace in a text column to a single space and trim the ends."""
    return F.trim(F.regexp_replace(text, r"[\t-\r][ \t-\r]*+| [ \t-\r]++", " "))
