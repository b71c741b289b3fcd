"""Cost-balanced packing of documents into training sequences.

With attention restricted to each piece, a sequence's cost is the sum of its pieces' costs, each
with a linear and a quadratic term in the piece length. Balancing cost across sequences avoids
stragglers among the devices in a training step.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import binary_array, lengths_to_offsets, iter_slices
from shoptrail.llm.byte_bpe import BatchEncoder, Vocabulary
from shoptrail.llm.columns import text_or_empty

_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``attention_span`` is the piece length at which attention costs as much as the rest of the
    pass: about six times the model's hidden size. ``slack`` is the fraction of capacity allowed as
    padding, which avoids fragmenting documents to fill the last gaps. A task balances about
    ``pool_tokens`` tokens or ``pool_documents`` documents at a time, which bounds its memory use.
    """

    capacity: int = 1024
    separator_id: int = 0
    attention_span: float = 4608
    slack: float = 0.002
    pool_tokens: int = 4_000_000
    pool_documents: int = 100_000

    def __post_init__(self):
        if self.capacity < 1 or self.attention_span <= 0 or self.slack < 0:
            raise ValueError(
                "capacity and attention_span must be positive, and slack at least 0."
            )

    def cost(self, length):
        """Estimate the cost of a piece of this length, in units of one token's linear cost."""
        return length + length * length / self.attention_span


def assign_pieces(
    lengths: Sequence[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to sequences as ``(document, start, length, sequence, offset)`` pieces.

    Greedily assigns the longest remaining piece to the lowest-cost sequence that can fit it. If
    none can, the piece is split to fill the sequence with the most free space and the remainder is
    requeued. Ties are broken by lowest index.
    """
    n_sequences = math.ceil(sum(lengths) * (1 + config.slack) / config.capacity)
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Piece lengths never increase, so a sequence that fits this piece also fits any later one.
    space_heap = [(-config.capacity, seq_idx, 0.0) for seq_idx in range(n_sequences)]
    cost_heap, pieces = [], []
    while pending:
        neg_size, doc_idx, start = heapq.heappop(pending)
        remaining = -neg_size
        while space_heap and (-space_heap[0][0] >= remaining or not cost_heap):
            neg_size, seq_idx, cost = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, -neg_size))
        cost, seq_idx, free_space = heapq.heappop(cost_heap)
        length = min(remaining, free_space)
        pieces.append((doc_idx, start, length, seq_idx, config.capacity - free_space))
        if length < free_space:
            heapq.heappush(
                space_heap, (length - free_space, seq_idx, cost + config.cost(length))
            )
        if length < remaining:
            heapq.heappush(pending, (length - remaining, doc_idx, start + length))
    return pieces


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Pack documents into sequences without a shuffle, returning one row per document piece.

    Each document is encoded as its token ids plus the separator, ``doc_tokens`` in total. A piece
    is ``length`` tokens from ``start``, stored in ``ids`` as little-endian uint32 values. It is
    placed at ``offset`` in sequence ``sequence_id`` and adds ``cost`` to it. Sequence ids are
    unique but not consecutive. Rows are sorted within partitions so task retries are deterministic.

    Documents of equal length are placed in key and text order. Among sequences of equal cost, the
    lowest id is chosen.

    Null text is treated as empty and yields only the separator. Long texts are not truncated. Every
    row is packed, including duplicates and rows with a null ``key``. Other columns are ignored, and
    empty input returns an empty result.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_seq_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for keys, ids, lengths in _iter_encoded_pools(
            batches, BatchEncoder(vocabulary), config
        ):
            pieces = np.array(sorted(assign_pieces(lengths.tolist(), config)), np.int64)
            doc_idx, start, length, seq_idx, offset = pieces.T
            numeric_arrays = (
                start,
                length,
                lengths[doc_idx],
                base_seq_id + seq_idx,
                offset,
            )
            packed_ids = binary_array(ids, lengths_to_offsets(length)).cast(pa.binary())
            columns = [
                keys.take(doc_idx),
                *numeric_arrays,
                config.cost(length),
                packed_ids,
            ]
            yield pa.record_batch(
                columns, names=["key", *_NUMERIC_COLUMNS, "cost", "ids"]
            )
            base_seq_id += int(seq_idx.max()) + 1

    texts_df = documents.select(
        F.col(key).alias("key"), text_or_empty(text).alias("text")
    )
    numeric_fields = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS)
    schema = f"key {texts_df.dtypes[0][1]}, {numeric_fields}, cost double, ids binary"
    pieces_df = texts_df.sortWithinPartitions("key", "text").mapInArrow(
        pack_partition, schema
    )
    return pieces_df.withColumnRenamed("key", key)


def _iter_encoded_pools(
    batches: Iterable[pa.RecordBatch], encoder: BatchEncoder, config: PackingConfig
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode documents and yield each pool's keys, concatenated token ids and document lengths."""
    keys, ids, lengths = [], [], []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            keys.append(pa.concat_arrays([batch["key"][row_slice]]))
            ids.append(
                np.insert(token_ids, offsets[1:], config.separator_id).astype("<u4")
            )
            lengths.append(np.diff(offsets) + 1)
            n_tokens = sum(map(len, ids))
            n_documents = sum(map(len, keys))
            if n_tokens >= config.pool_tokens or n_documents >= config.pool_documents:
                yield pa.concat_arrays(keys), np.concatenate(ids), np.concatenate(
                    lengths
                )
                keys, ids, lengths = [], [], []
    if keys:
        yield pa.concat_arrays(keys), np.concatenate(ids), np.concatenate(lengths)
