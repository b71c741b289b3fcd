"""PII detection using boosted trees to classify high-recall candidate spans."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.pii_candidates import (
    KINDS,
    find_base_spans,
    generate_candidates,
    extract_span_features,
)
from shoptrail.llm.pii_examples import generate_labelled_texts
from shoptrail.llm.spans import MASK, Span, with_spans
from shoptrail.llm.trees import BoostedTrees

MAX_TRAINING_TEXTS = 10_000
TARGET_PRECISION = 0.97

_THRESHOLDS = np.linspace(0.5, 0.99, 50)
_CANDIDATE_BATCH_SIZE = 20_000

Example = tuple[str, Sequence[tuple[str, int, int]]]


@dataclass(frozen=True)
class Detector:
    """A calibrated boosted-tree classifier with a decision threshold for each PII kind."""

    model: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[Example], target_precision: float = TARGET_PRECISION
    ) -> "Detector":
        """Train on 75% of the examples, holding out the rest for calibration and threshold tuning.

        Each kind uses the lowest threshold, starting at 0.5, that reaches ``target_precision``.
        """
        _, features, labels = _build_training_data(
            [example for i, example in enumerate(examples) if i % 4]
        )
        model = BoostedTrees.fit(features, labels, rounds=40, depth=6, rate=0.4)
        kinds, features, labels = _build_training_data(examples[::4])
        model = model.calibrated(features, labels)
        scores = model.probabilities(features)

        def select_threshold(kind: str) -> float:
            for threshold in _THRESHOLDS:
                selected = labels[(kinds == kind) & (scores >= threshold)]
                if selected.sum() >= target_precision * len(selected):
                    break
            return float(threshold)

        return cls(model, {kind: select_threshold(kind) for kind in KINDS})

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's base spans plus accepted candidates that cover additional text."""
        accepted = [[] for _ in texts]
        candidates = (
            (i, span)
            for i, text in enumerate(texts)
            for span in generate_candidates(text)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_span_features(texts[i], *span) for i, span in batch], float
            )
            for (i, span), score in zip(
                batch, self.model.probabilities(features).tolist()
            ):
                if score >= self.thresholds[span[0]]:
                    accepted[i].append(Span(*span, base=False, score=score))
        return [_resolve_overlaps(text, spans) for text, spans in zip(texts, accepted)]


def _build_training_data(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate kinds, features and labels. Only exact span matches are positive."""
    kinds, features, labels = [], [], []
    for text, spans in examples:
        true_spans = set(map(tuple, spans))
        for span in generate_candidates(text):
            kinds.append(span[0])
            features.append(extract_span_features(text, *span))
            labels.append(span in true_spans)
    return np.array(kinds), np.array(features, float), np.array(labels, bool)


def _resolve_overlaps(text: str, accepted: list[Span]) -> list[Span]:
    """Keep all base spans and resolve candidate overlaps by highest rounded score, then length."""
    spans = find_base_spans(text)
    if accepted:
        base_mask = bytearray(len(text))
        selected_mask = bytearray(len(text))
        for _, start, end, *_ in spans:
            base_mask[start:end] = b"\1" * (end - start)
        for span in sorted(
            accepted, key=lambda s: (-round(s.score, 1), s.start - s.end, s.start)
        ):
            if selected_mask.find(1, span.start, span.end) < 0:
                selected_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                if base_mask.find(0, span.start, span.end) >= 0:
                    spans.append(span)
    return spans


def train_detector(
    labelled_df: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    target_precision: float = TARGET_PRECISION,
) -> Detector:
    """Train a detector on at most ``max_texts`` rows with ``text`` and ``spans`` columns.

    Each span is a struct of kind, start and end. Rows with a null in either column are skipped.
    """
    sample_df = (
        labelled_df.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .limit(max_texts)
    )
    return Detector.fit(sample_df.collect(), target_precision)


@functools.cache
def default_detector() -> Detector:
    """Return the cached detector trained on the built-in synthetic examples."""
    return Detector.fit(generate_labelled_texts())


def scan_personal_data(
    documents: DataFrame,
    detector: Detector | None = None,
    text: str = "text",
    mask: str = MASK,
) -> DataFrame:
    """Append each text's ``spans`` of personal data, and the text ``redacted`` of them.

    Base spans all stay. Of proposals that overlap the likeliest wins, and ties go to the longest,
    then to the first.

    Spans are ordered by start, then as in ``KINDS``, and may overlap. A null or empty text has none
    and stays as it is; a long one is scanned whole. Every row is scanned by itself, repeated or
    not. Other columns pass through, unless a result has their name. An empty table gives an empty
    result.
    """
    return with_spans(
        documents, text, (detector or default_detector()).find, KINDS, mask
    )
