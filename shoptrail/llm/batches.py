"""Helpers for applying Python functions to Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_SIZE = 2 << 20

BatchFunction = Callable[[pa.Array], Sequence]


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return slices of about ``size`` string bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(cumulative_sizes // size, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def map_batches(
    values: Column, fields: str, make_batch_fn: Callable[[], BatchFunction]
) -> Column:
    """Compute a struct with DDL schema ``fields`` from a non-null string or array column.

    Each task calls ``make_batch_fn`` once. The returned function receives one slice of values at a
    time and returns one sequence per field.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for batch_slice in iter_slices(batch):
                results = zip(batch_fn(batch[batch_slice]), arrow_fields, strict=True)
                columns = [pa.array(column, field.type) for column, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return F.arrow_udf(compute, schema)(values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_distinct_pieces(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts, as returned by :func:`utf8_bytes`, before each byte flagged in ``split_mask``.

    Return the distinct pieces, each piece's dictionary index, and the text offsets in pieces.
    """
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = binary_array(data, bounds).dictionary_encode()
    distinct = (
        encoded.dictionary.cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return distinct, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_runs(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the segments of ``values`` at ``indices`` and return them with new offsets."""
    selected = pa.LargeListArray.from_arrays(offsets, values).take(indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rechunk batches sorted by the integer column ``key`` so that no group spans two batches.

    Yield each batch with one slice per group.
    """
    carryover = None
    for batch in filter(len, batches):
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
        carryover = batch.slice(starts[-1])
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), [
                slice(*bounds) for bounds in pairwise(starts)
            ]
    if carryover is not None:
        yield carryover, [slice(0, len(carryover))]
