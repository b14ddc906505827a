"""Text tokenization with caching, so each distinct word is encoded once per worker."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbline.llm.batches import sizes_to_offsets, get_sizes

TOKEN_IDS_TYPE = pa.list_(pa.int32())
TEXT_SLICE_BYTES = 4 * 2**20
_PIECES_PER_CALL = 4096
_CACHE_BYTES = 64 * 2**20
_MAX_CHUNKS = 256

# Normalizer and pre-tokenizer for vocabularies with an end-of-word suffix. They drop whitespace and never
# match across it, so encoding a text word by word gives the same ids.
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class TextEncoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray: ...


class PieceCache:
    """Arrow-backed LRU cache mapping text pieces to token ids, limited to ``max_bytes``.

    When the limit is exceeded, the least recently used half of the entries is evicted.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._known = pa.table(
            {"piece": pa.array([], pa.string()), "ids": pa.array([], TOKEN_IDS_TYPE)}
        )
        self._idle = np.zeros(0, np.int32)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Encode each text, given as a list of pieces, by concatenating the token ids of its pieces."""
        pieces = texts.flatten().cast(pa.string()).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(sizes_to_offsets(get_sizes(texts))), ids.values
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.ListArray:
        piece_indices = pc.index_in(self._known["piece"], unique_pieces)
        is_hit = piece_indices.is_valid()
        hits = piece_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(unique_pieces)) == 0)
        new_pieces = unique_pieces.take(misses)
        batches = (
            new_pieces[start : start + _PIECES_PER_CALL].to_pylist()
            for start in range(0, len(new_pieces), _PIECES_PER_CALL)
        )
        encoded = [pa.array(self._encode(batch), TOKEN_IDS_TYPE) for batch in batches]
        new_ids = pa.chunked_array(encoded, TOKEN_IDS_TYPE).combine_chunks()
        ids = pa.concat_arrays([*self._known["ids"].filter(is_hit).chunks, new_ids])

        self._idle = np.pad(np.where(is_hit, -1, self._idle + 1), (0, len(new_pieces)))
        self._known = pa.concat_tables(
            [self._known, pa.table({"piece": new_pieces, "ids": new_ids})]
        )
        self._tidy()
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _tidy(self) -> None:
        while self._known.nbytes > self._max_bytes and len(self._idle):
            keep_mask = np.zeros(len(self._idle), dtype=bool)
            keep_mask[np.argsort(self._idle, kind="stable")[: len(keep_mask) // 2]] = (
                True
            )
            self._known, self._idle = (
                self._known.filter(keep_mask),
                self._idle[keep_mask],
            )
        if self._known["ids"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()


class JsonTokenizer:
    """Tokenizer loaded from a ``tokenizers`` JSON file. Does not add special tokens, pad or truncate."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        added_tokens = config["added_tokens"]
        self._works_by_word = (
            config["normalizer"] == _WORD_NORMALIZER
            and config["pre_tokenizer"] == _WORD_PRE_TOKENIZER
            and all(
                re.fullmatch(r"<\S+", token["content"]) and not token["single_word"]
                for token in added_tokens
            )
        )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_works_by_word": self._works_by_word}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without truncation. Null text is treated as empty."""
        texts = texts.fill_null("")
        if self._works_by_word:
            return self._words.encode(pc.ascii_split_whitespace(texts))
        return pa.array(
            [self._encode_each([text])[0] for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode words, passing leading Latin letters directly to the model where possible.

        This fast path takes a third of the time of the full pipeline. It applies when the remaining suffix is
        all ASCII (such as a comma), because the leading letters then form their own pre-token.
        """
        suffixes = [
            suffix if (suffix := word.lstrip(_LATIN_LETTERS)).isascii() else word
            for word in words
        ]
        unique_suffixes = list(set(suffixes))
        suffix_ids = dict(zip(unique_suffixes, self._encode_each(unique_suffixes)))
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        return [
            [
                token.id
                for token in tokenize(
                    word.removesuffix(suffix).translate(translation_table)
                )
            ]
            + suffix_ids[suffix]
            for word, suffix in zip(words, suffixes)
        ]

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table mapping each Latin letter to its normalized, pre-tokenized form."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in _LATIN_LETTERS
        }

    @cached_property
    def _words(self) -> PieceCache:
        return PieceCache(self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer
