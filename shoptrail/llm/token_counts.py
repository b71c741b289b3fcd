"""Count unigram tokens by dynamic programming over a trie of the distinct pre-tokens."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.batches import (
    BatchFunction,
    split_distinct_pieces,
    map_batches,
    utf8_bytes,
)
from shoptrail.llm.columns import text_or_empty, with_struct_fields

MAX_TRIE_NODES = 600_000

_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class UnigramModel:
    """Log probabilities of the vocabulary pieces. Spaces in pieces are stored as plain spaces."""

    scores: Mapping[str, float]

    @property
    def fallback_score(self) -> float:
        """Score of an out-of-vocabulary character, which falls back to one token per byte."""
        return min(self.scores.values()) - _UNKNOWN_PENALTY

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramModel":
        """Load the vocabulary of a SentencePiece model file, without any training.

        Unigram models store log probabilities. BPE models store integer ranks instead, which are
        converted using Zipf's law: the probability of the r-th piece is proportional to 1 / r.
        """
        model = SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            total = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)
            }
        return cls(scores)


class PrefixTrie:
    """Character trie of pre-tokens in which each node caches its prefix's best segmentation.

    The result depends only on the node's ancestors, so pre-tokens with a common prefix reuse it.
    """

    def __init__(self, model: UnigramModel):
        self._fallback = model.fallback_score
        # Index every suffix of every piece so the backward search can stop at the first miss.
        suffixes = (
            piece[start:] for piece in model.scores for start in range(len(piece))
        )
        self._endings = {**dict.fromkeys(suffixes, -math.inf), **model.scores}
        self.clear()

    def __len__(self) -> int:
        return len(self._scores)

    def clear(self) -> None:
        """Drop all nodes but the root."""
        self._children: dict[int, int] = {}
        self._terminals: dict[str, int] = {}
        self._scores, self._counts = [0.0], [0]

    def segment(self, pretoken: str) -> tuple[int, float]:
        """Return the token count and log probability of a pre-token's best segmentation."""
        node = self._terminals.get(pretoken) or self._insert(pretoken)
        return self._counts[node], self._scores[node]

    def _insert(self, pretoken: str) -> int:
        path = [0]
        for character in pretoken:
            edge = path[-1] << _CODE_POINT_BITS | ord(character)
            node = self._children.get(edge)
            if node is None:
                node = self._children[edge] = self._add_node(pretoken, path)
            path.append(node)
        self._terminals[pretoken] = path[-1]
        return path[-1]

    def _add_node(self, pretoken: str, ancestors: list[int]) -> int:
        """Add and score the node below ``ancestors``, breaking ties by longest final piece."""
        end = len(ancestors)
        scores = self._scores
        counts = self._counts
        best_score = scores[ancestors[-1]] + self._fallback
        count = counts[ancestors[-1]] + len(pretoken[end - 1].encode())
        for start in range(end - 1, -1, -1):
            score = self._endings.get(pretoken[start:end])
            if score is None:
                break
            score += scores[ancestors[start]]
            if score >= best_score:
                best_score = score
                count = counts[ancestors[start]] + 1
        scores.append(best_score)
        counts.append(count)
        return len(scores) - 1


def count_tokens(
    documents: DataFrame,
    model: UnigramModel,
    text: str = "text",
    max_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Append ``n_pretokens`` and the best segmentation's ``n_tokens`` and ``log_probability``.

    As in SentencePiece, a space is prepended to each text; nothing else is normalized. A pre-token
    starts at each run of spaces and at each line break, and tokens never cross these boundaries.
    Each task keeps its own trie, so no shuffle is needed. The trie is cleared when it exceeds
    ``max_nodes``, which costs time but does not affect results. Ties between equally likely
    segmentations are broken by longest final piece.

    Null or empty texts have no tokens, and long texts are not truncated. Rows are counted
    independently, including duplicates. Other columns pass through unless an output column has the
    same name. Empty input produces an empty result.
    """

    def make_batch_counter() -> BatchFunction:
        trie = PrefixTrie(model)

        def segment(pretoken: str) -> tuple[int, float]:
            if len(trie) > max_nodes:
                trie.clear()
            return trie.segment(pretoken)

        def count_batch(texts: pa.Array) -> list[np.ndarray]:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            data, offsets = utf8_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
            is_boundary = data == 0x0A
            is_boundary[1:] |= (data[1:] == 0x20) & (data[:-1] != 0x20)
            pretokens, pretoken_ids, bounds = split_distinct_pieces(
                data, offsets, is_boundary
            )
            counts, scores = np.array(list(map(segment, pretokens))).reshape(-1, 2).T
            text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
            n_tokens = np.bincount(
                text_indices, counts[pretoken_ids], len(texts)
            ).astype(np.int64)
            return [
                np.diff(bounds),
                n_tokens,
                np.bincount(text_indices, scores[pretoken_ids], len(texts)),
            ]

        return count_batch

    schema = "n_pretokens long, n_tokens long, log_probability double"
    return with_struct_fields(
        documents, map_batches(text_or_empty(text), schema, make_batch_counter)
    )
