"""Byte-level BPE tokenization from a ranks file, backed by sentencepiece.

Rank-based BPE and sentencepiece both merge the highest-priority adjacent pair, breaking ties to the left. A
sentencepiece model therefore reproduces the merges if its pieces are the tokens, with each byte mapped to one
character, and its scores are the negated ranks. The model is serialised from the vocabulary without training.
"""

import base64
import struct
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kerbline.llm.batches import (
    make_list_array,
    share,
    get_sizes,
    sliced_udf,
    make_struct_array,
)
from kerbline.llm.corpus import read_texts, tokenizer_path
from kerbline.llm.tokenizing import TEXT_SLICE_BYTES, PieceCache

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the 50k byte-level vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b, which avoids whitespace and control characters.
_BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a sentencepiece BPE model with identity normalisation, using ranks as token ids."""
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"a byte-level vocabulary needs every single byte, but lacks {missing[0]}"
        )
    # Field numbers and enum values come from sentencepiece_model.proto.
    normal, unknown, control, bpe = 1, 2, 3, 2
    tokens = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            (_bytes_to_unicode(tokens[rank]), -rank, normal)
            if rank in tokens
            else (f"<free {rank}>", 0, control)
        )
        for rank in range(max(tokens) + 1)
    ]
    fields = [
        _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, piece.encode())
            + _encode_protobuf_field(2, float(score))
            + _encode_protobuf_field(3, piece_type),
        )
        for piece, score, piece_type in [*pieces, ("<unk>", 0, unknown)]
    ]
    trainer_spec = _encode_protobuf_field(3, bpe)
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return b"".join(
        [
            *fields,
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normalizer_spec),
        ]
    )


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _unicode_to_bytes(piece: str) -> bytes:
    return piece.translate(_UNICODE_TO_BYTE).encode("latin-1")


class ByteBpe:
    """Byte-level BPE encoder and decoder for Arrow arrays. Special tokens are treated as ordinary text.

    The pattern's letter and number classes depend on the Unicode version of the regex package.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.model = serialise_model(ranks)
        self.pattern = regex.compile(pattern)

    def __getstate__(self) -> dict:
        return {"model": self.model, "pattern": self.pattern}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids without truncation. Null is treated as empty."""
        texts = texts.fill_null("").cast(pa.string())
        if self.pattern.pattern == SPLIT_PATTERN:
            return self._stretches.encode(_split_before_words(texts))
        pre_tokens = pa.array(
            map(self.pattern.findall, texts.to_pylist()), pa.list_(pa.string())
        )
        return self._pre_tokens.encode(pre_tokens)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes. A null list is treated as empty; a null or unknown id makes the result null."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._token_bytes))
        )
        tokens = self._token_bytes.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(make_list_array(get_sizes(ids), tokens), b"")

    def _merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each pre-token. An exact vocabulary match maps to one id, even if no merges produce it."""
        pieces = [_bytes_to_unicode(pre_token.encode()) for pre_token in pre_tokens]
        merged = self._processor.encode(pieces, num_threads=1)
        vocab = self._piece_ids
        return [
            [vocab[piece]] if piece in vocab else ids
            for piece, ids in zip(pieces, merged)
        ]

    def _split_and_merge(self, segments: list[str]) -> list[list[int]]:
        pre_tokenized = [self.pattern.findall(segment) for segment in segments]
        merged = iter(
            self._merge(
                [pre_token for pre_tokens in pre_tokenized for pre_token in pre_tokens]
            )
        )
        return [
            [token_id for _ in pre_tokens for token_id in next(merged)]
            for pre_tokens in pre_tokenized
        ]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        return {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if ord(piece[0]) in _UNICODE_TO_BYTE
        }

    @cached_property
    def _token_bytes(self) -> pa.Array:
        tokens = {
            token_id: _unicode_to_bytes(piece)
            for piece, token_id in self._piece_ids.items()
        }
        return pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )

    @cached_property
    def _pre_tokens(self) -> PieceCache:
        return PieceCache(self._merge)

    @cached_property
    def _stretches(self) -> PieceCache:
        return PieceCache(self._split_and_merge)


def _split_before_words(texts: pa.StringArray) -> pa.ListArray:
    """Split texts before each space whose next byte cannot start a whitespace character.

    :data:`SPLIT_PATTERN` always starts a new match at such a space, and its earlier matches don't depend
    on what follows, so it only needs to run once per distinct segment.
    """
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # Covers the UTF-8 leading byte of every whitespace character.
    may_start_space = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = True
    is_boundary[
        spaces[~is_boundary[spaces + 1] & ~may_start_space[data[spaces + 1]]]
    ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return make_list_array(np.diff(np.searchsorted(boundaries, offsets)), segments)


def load_default_codec() -> ByteBpe:
    return ByteBpe(read_ranks(tokenizer_path(DEFAULT_RANKS)))


def with_token_ids(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation or a shuffle.

    Null or empty text gives an empty array. All rows are kept, including duplicates; an existing column is replaced.
    """
    codec_bc = share(docs.sparkSession, codec)
    encode_udf = sliced_udf(
        lambda texts: codec_bc.value.encode(texts), "array<int>", TEXT_SLICE_BYTES
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def with_decoded_bytes(df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Add or replace ``decoded`` from ``token_ids``. Null gives empty bytes; a null or unknown id gives null."""
    codec_bc = share(df.sparkSession, codec)
    return df.withColumn(
        "decoded",
        sliced_udf(lambda ids: codec_bc.value.decode(ids), "binary")("token_ids"),
    )


def with_round_trip(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_bytes` in one UDF to avoid resending ids to Python."""
    codec_bc = share(docs.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec_bc.value.encode(texts)
        return make_struct_array(token_ids=ids, decoded=codec_bc.value.decode(ids))

    result = sliced_udf(
        encode_and_decode, "token_ids array<int>, decoded binary", TEXT_SLICE_BYTES
    )("text")
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document and return its token count and SHA-256 digests of the ids and decoded bytes."""
    return with_round_trip(read_texts(spark, data_dir), load_default_codec()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
