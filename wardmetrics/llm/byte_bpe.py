"""Byte-level BPE with a pretrained vocabulary, using SentencePiece to apply the merges.

No training is performed. The vocabulary is serialized as a SentencePiece model in which each byte is
one character and each piece's score is its negated rank. SentencePiece merges the highest-scoring,
leftmost pair first, which matches the merge order defined by the ranks.
"""

import base64
import os
import struct
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from wardmetrics.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    sanitize_utf8,
)
from wardmetrics.llm.columns import with_struct_fields
from wardmetrics.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from wardmetrics.llm.sharing import BroadcastObject

MAX_REMEMBERED_PRETOKENS = 300_000
MAX_CACHED_LENGTH = 64
BYTES_PER_ID = 4

_PACKED_ID_DTYPE = f"<i{BYTES_PER_ID}"

# Map bytes to the characters starting at U+0100, none of which SentencePiece treats as whitespace.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
_BYTE_TO_UTF8 = np.frombuffer("".join(map(chr, _CHAR_TO_BYTE)).encode(), np.uint16)

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes.

    This is several times faster than ``to_pylist``, which creates an Arrow scalar for every value.
    """
    return values.to_numpy(zero_copy_only=False).tolist()


def _encode_varint(number: int) -> bytes:
    if number < 0x80:
        return bytes([number])
    return bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one protobuf field, choosing the wire type from the value's type."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized SentencePiece model, the rank of each of its pieces, and the split pattern."""

    model: bytes
    ranks: tuple[int, ...]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from token ranks, which must include all 256 single-byte tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = sorted(filter(None, ranks), key=ranks.get)
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _token_to_piece(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, float(-ranks[token]))
            for token in tokens
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN_PIECE)
        )
        normalizer = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
            _encode_protobuf_field(option, 0)
            for option in (_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
        )
        model = (
            b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
            + _encode_protobuf_field(
                _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _BPE_MODEL)
            )
            + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer)
        )
        return cls(model, tuple(ranks[token] for token in tokens), pattern)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a vocabulary file with a base64 token and its rank on each line.

        ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. Only the driver reads it.
        """
        content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        entries = (line.rpartition(b" ") for line in content.splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}
        )


class _Codec:
    """Executor-side BPE encoder and decoder that loads the model lazily."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.model = vocabulary.model
        self.ranks = np.array(vocabulary.ranks, _PACKED_ID_DTYPE)
        self.splitter = PreTokenizer(vocabulary.pattern)
        self.remembered: dict[bytes, bytes] = {}

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for ids missing from the vocabulary."""
        pieces = self.processor.id_to_piece(list(range(len(self.ranks))))
        tokens_by_id = dict(zip(self.ranks.tolist(), map(_piece_to_token, pieces)))
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def whole_tokens(self) -> dict[bytes, bytes]:
        """Mapping from each vocabulary token to its packed id.

        A pre-token in the vocabulary encodes to a single token, even if no merges produce it.
        """
        packed_ids = (rank.tobytes() for rank in self.ranks)
        return dict(zip(self.tokens.take(self.ranks).to_pylist(), packed_ids))

    def merge(self, pretokens: pa.Array) -> pa.Array:
        """Apply BPE merges and return each pre-token's ids as packed integers."""
        data, offsets = to_bytes_and_offsets(pretokens)
        pieces = _to_bytes_list(to_binary_array(_BYTE_TO_UTF8[data], offsets))
        piece_ids = pa.array(
            self.processor.encode(pieces, num_threads=1), pa.list_(pa.int32())
        )
        return to_binary_array(
            self.ranks[piece_ids.values.to_numpy()], piece_ids.offsets.to_numpy()
        )

    def look_up(self, pretokens: pa.Array) -> pa.Array:
        """Return packed ids, calling ``merge`` on cache misses and caching short pre-tokens."""
        if not 0 < len(self.remembered) <= len(self.ranks) + MAX_REMEMBERED_PRETOKENS:
            self.remembered = self.whole_tokens.copy()
        cached_ids = pa.array(
            list(map(self.remembered.get, _to_bytes_list(pretokens))), pa.binary()
        )
        cache_misses = pretokens.filter(cached_ids.is_null())
        merged_ids = self.merge(cache_misses)
        is_cacheable = pc.less_equal(pc.binary_length(cache_misses), MAX_CACHED_LENGTH)
        self.remembered.update(
            zip(
                _to_bytes_list(cache_misses.filter(is_cacheable)),
                _to_bytes_list(merged_ids.filter(is_cacheable)),
            )
        )
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), merged_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens = self.splitter.split(texts)
        dict_encoded = pretokens.values.dictionary_encode()
        packed_ids, byte_offsets = to_bytes_and_offsets(
            self.look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        text_offsets = byte_offsets[pretokens.offsets.to_numpy()] // BYTES_PER_ID
        return pa.ListArray.from_arrays(text_offsets, packed_ids.view(_PACKED_ID_DTYPE))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def round_trip(self, texts: pa.Array, packed: bool) -> pa.Array:
        ids = self.encode(texts)
        decoded = self.decode(ids)
        if packed:
            ids = to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, without a shuffle.

    Each match of the split pattern is encoded independently, and there are no special tokens. Null
    or empty text yields an empty array. Invalid UTF-8 bytes are encoded as U+FFFD.
    """
    codec = BroadcastObject(docs.sparkSession, _Codec(vocabulary))
    ids = map_batches(
        lambda texts: codec.value.encode(texts), sanitize_utf8("text"), "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``ids``.

    Null or empty ``ids`` yield empty bytes. An array containing a null or unknown id yields null.
    """
    codec = BroadcastObject(df.sparkSession, _Codec(vocabulary))
    decoded = map_batches(
        lambda id_lists: codec.value.decode(id_lists), col("ids"), "binary"
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one UDF, so that a task needs only one Python worker.

    If ``packed`` is set, ``ids`` is binary: little-endian 32-bit integers, as in a token file.
    """
    codec = BroadcastObject(docs.sparkSession, _Codec(vocabulary))
    schema = f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        return codec.value.round_trip(texts, packed)

    return with_struct_fields(
        docs, map_batches(encode_and_decode, sanitize_utf8("text"), schema)
    )
