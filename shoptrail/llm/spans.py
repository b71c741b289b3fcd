"""Text spans detected by scanners, and helpers for redacting them."""

from collections.abc import Callable, Iterable, Sequence
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches
from shoptrail.llm.columns import text_or_empty, with_struct_fields

MASK = "[REDACTED]"


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``base`` is true for fixed-pattern matches."""

    kind: str
    start: int
    end: int
    base: bool = True
    score: float = 1.0


def redact(text: str, spans: Iterable[Span], mask: str = MASK) -> str:
    """Replace spans that have a nonzero score with ``mask``, merging overlaps.

    ``spans`` must be sorted by start offset.
    """
    parts, position = [], 0
    for span in filter(attrgetter("score"), spans):
        if span.start >= position:
            parts += [text[position : span.start], mask]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def with_spans(
    documents: DataFrame,
    text_col: str,
    find_spans: Callable[[list[str]], Iterable[list[Span]]],
    kinds: Sequence[str],
    mask: str,
) -> DataFrame:
    """Add the ``spans`` from ``find_spans``, sorted by start and kind, and ``redacted`` text."""

    def sort_key(span: Span) -> tuple:
        return span.start, kinds.index(span.kind), span.end

    def scan_batch(batch: pa.Array) -> list[list]:
        texts = batch.to_pylist()
        span_lists = [sorted(spans, key=sort_key) for spans in find_spans(texts)]
        # Return None for texts without spans to avoid serializing them back to the JVM.
        changed = [
            redact(text, spans, mask) if spans else None
            for text, spans in zip(texts, span_lists)
        ]
        return [span_lists, changed]

    span_schema = (
        "struct<kind: string, start: long, end: long, base: boolean, score: double>"
    )
    result = map_batches(
        text_or_empty(text_col),
        f"spans array<{span_schema}>, changed string",
        lambda: scan_batch,
    )
    redacted = F.coalesce(result["changed"], F.col(text_col)).alias("redacted")
    return with_struct_fields(
        documents, F.struct(result["spans"].alias("spans"), redacted)
    )
