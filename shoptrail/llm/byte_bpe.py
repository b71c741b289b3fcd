"""Byte-level BPE: encode text to token ids and offsets with ``tokenizers``, and decode it back."""

import base64
import codecs
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from shoptrail.llm.batches import (
    BatchFunction,
    binary_array,
    split_distinct_pieces,
    gather_runs,
    map_batches,
    lengths_to_offsets,
    utf8_bytes,
)
from shoptrail.llm.columns import text_or_empty, with_struct_fields

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MAX_REMEMBERED_WORDS = 400_000
MAX_CACHED_IDS = 4_000_000

_WORDS_PER_CALL = 2_000
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def _build_byte_characters() -> str:
    """Map each byte to its own character if visible, otherwise to the next unused from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallbacks = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in visible else next(fallbacks)) for byte in range(256)
    )


BYTE_CHARACTERS = _build_byte_characters()


def spelled(token: bytes) -> str:
    """Convert a token's bytes to a string in the tokenizer's byte-level alphabet."""
    return codecs.charmap_decode(token, "strict", BYTE_CHARACTERS)[0]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its token bytes, concatenated in id order."""

    definition: str
    token_bytes: np.ndarray
    token_offsets: np.ndarray

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE file in the ``tokenizers`` JSON format."""
        tokenizer = Tokenizer.from_file(str(path))
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and not pre_tokenizer.add_prefix_space
        )
        if (
            not is_plain_byte_level
            or not pre_tokenizer.use_regex
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                f"{path} must be byte-level, with the usual split and no normalizer."
            )
        return cls._of(tokenizer)

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its id per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        last_merges = (
            _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            tuple(map(spelled, parts)) for parts in last_merges if len(parts) == 2
        ]
        token_to_id = {spelled(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls._of(tokenizer)

    @classmethod
    def _of(cls, tokenizer: Tokenizer) -> "Vocabulary":
        tokenizer.no_truncation()
        tokenizer.no_padding()
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            tokens[token_id] = added_token.content.encode()
        # An extra entry after the last id is the fallback for out-of-vocabulary ids.
        table = [
            tokens.get(token_id, _REPLACEMENT_CHAR_BYTES)
            for token_id in range(max(tokens) + 2)
        ]
        offsets = lengths_to_offsets([len(token) for token in table])
        return cls(
            tokenizer.to_str(), np.frombuffer(b"".join(table), np.uint8), offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self.token_offsets) - 2
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, bounds = gather_runs(self.token_bytes, self.token_offsets, ids)
        return binary_array(
            data, bounds[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())]
        )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the two parts of a token's final BPE merge, or more parts if merges can't produce it.

    A token's bytes merge in the same order in every context, so one merge per token is enough.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = (parts[i] + parts[i + 1] for i in range(len(parts) - 1))
        candidates = [
            (ranks[pair], i, pair) for i, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            break
        _, i, pair = min(candidates)
        parts[i : i + 2] = [pair]
    return parts


class BatchEncoder:
    """Encodes Arrow string arrays, calling the tokenizer only for words that are not cached.

    Special token strings are encoded as ordinary text, so a document can't inject control ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.token_lengths = np.diff(vocabulary.token_offsets)
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = utf8_bytes(texts)
        split_mask = _find_safe_split_points(data, offsets)
        words, word_indices, word_offsets = split_distinct_pieces(
            data, offsets, split_mask
        )
        if len(self._slots) > MAX_REMEMBERED_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        self._learn([word for word in words if word not in self._slots])
        slots = np.fromiter(map(self._slots.get, words), np.int64, len(words))
        ids, id_offsets = gather_runs(self._ids, self._offsets, slots[word_indices])
        return ids, id_offsets[word_offsets]

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        # An alphabetic word is a single match of the split pattern, so it skips pre-tokenization.
        alpha_words, mixed_words = [], []
        for word in words:
            (alpha_words if word.removeprefix(" ").isalpha() else mixed_words).append(
                word
            )
        tokenize = self._tokenizer.model.tokenize
        ids = [
            token.id
            for word in alpha_words
            for token in tokenize(spelled(word.encode()))
        ]
        for i in range(0, len(mixed_words), _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [mixed_words[i : i + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        words = alpha_words + mixed_words
        ids = np.array(ids, np.int32)
        word_ends = np.cumsum([len(word.encode()) for word in words])
        ends = np.searchsorted(
            np.cumsum(self.token_lengths[ids]), word_ends, side="right"
        )
        self._slots.update(
            zip(words, range(len(self._slots), len(self._slots) + len(words)))
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a split pattern match regardless of the wider context.

    These are a space before a visible character in the same text, a newline after a visible
    character, and punctuation after a letter.
    """
    starts_visible = np.arange(256) > 0x20
    starts_visible[_UNICODE_SPACE_LEAD_BYTES] = False
    split_mask = np.zeros(len(data), bool)
    split_mask[:-1] = (data[:-1] == 0x20) & starts_visible[data[1:]]
    split_mask[offsets[offsets > 0] - 1] = False
    split_mask[1:] |= (data[1:] == 0x0A) & (data[:-1] > 0x20) & (data[:-1] < 0x80)
    is_letter, is_punctuation = (
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (string.ascii_letters, string.punctuation)
    )
    split_mask[1:] |= is_letter[data[:-1]] & is_punctuation[data[1:]]
    return split_mask


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Append each text's token ``ids`` and their ``starts`` and ``ends`` offsets in code points.

    If a character is split across tokens, each token's span includes it. ``packed_ids`` holds the
    ids in the training file format: little-endian unsigned 32-bit integers. With ``round_trip``,
    the ids are also decoded into ``decoded_bytes`` in the same pass.

    Null text is treated as empty and has no tokens, and long text is not truncated. Rows are
    encoded independently, without deduplication. Input columns are preserved unless an output
    column has the same name. Empty input produces an empty result.
    """

    def make_batch_fn() -> BatchFunction:
        encoder = BatchEncoder(vocabulary)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids, id_offsets = encoder.encode(texts)
            data, byte_offsets = utf8_bytes(texts)
            char_counts = np.cumsum(
                np.append(False, (data & 0xC0) != 0x80), dtype=np.int32
            )
            bounds = lengths_to_offsets(encoder.token_lengths[ids])
            text_starts = np.repeat(char_counts[byte_offsets[:-1]], np.diff(id_offsets))
            starts = char_counts[bounds[:-1] + 1] - 1 - text_starts
            ends = char_counts[bounds[1:]] - text_starts
            list_offsets = id_offsets.astype(np.int32)
            columns = [
                pa.ListArray.from_arrays(list_offsets, values)
                for values in (ids, starts, ends)
            ]
            decoded = [vocabulary.decode(columns[0])] if round_trip else []
            return [*columns, binary_array(ids.astype("<u4"), id_offsets), *decoded]

        return encode

    fields = "ids array<int>, starts array<int>, ends array<int>, packed_ids binary"
    fields += ", decoded_bytes binary" if round_trip else ""
    return with_struct_fields(
        documents, map_batches(text_or_empty(text), fields, make_batch_fn)
    )


def decode_ids(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Decode each list of token ids, appending ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    A truncated character keeps its bytes and becomes U+FFFD in the text. Null or unknown ids decode
    to U+FFFD, and a null list is treated as empty. Rows are decoded independently, without
    truncation or deduplication. Input columns are preserved unless an output column has the same
    name. Empty input produces an empty result.
    """

    def decode(id_lists: pa.Array) -> list:
        decoded = vocabulary.decode(id_lists)
        return [decoded, [raw.decode(errors="replace") for raw in decoded.to_pylist()]]

    id_lists = F.coalesce(ids, F.array().cast("array<int>"))
    fields = "decoded_bytes binary, decoded_text string"
    return with_struct_fields(rows, map_batches(id_lists, fields, lambda: decode))
