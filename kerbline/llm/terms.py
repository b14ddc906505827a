"""Vectorized, case-insensitive feature hashing of words and character n-grams in any Unicode script."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbline.llm.batches import sizes_to_offsets, run_start_mask, get_sizes

SLICE_BYTES = 2**17

_CHUNK_PATTERN = re.compile(rf".{{1,{SLICE_BYTES}}}\w*", re.DOTALL)
_HASH_BASE = 0x9E3779B97F4A7C15
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class TermCounts(NamedTuple):
    """Term frequencies in CSR layout, sorted by text and term. Text ``t`` spans ``offsets[t]:offsets[t + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class TermOccurrences(NamedTuple):
    """Terms, their character offsets in the concatenated texts, and the number of characters each text spans."""

    terms: np.ndarray
    places: np.ndarray
    text_sizes: np.ndarray

    def texts(self) -> np.ndarray:
        return (
            np.searchsorted(sizes_to_offsets(self.text_sizes), self.places, "right") - 1
        )


def count_terms(
    text_indices: np.ndarray, terms: np.ndarray, text_count: int, term_bits: int
) -> TermCounts:
    """Count the occurrences of each (text index, term) pair. Terms must fit in ``term_bits`` bits."""
    key_type = np.uint32 if text_count << term_bits < 2**32 else np.uint64
    keys = text_indices.astype(key_type, copy=False) << term_bits | terms.astype(
        key_type, copy=False
    )
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts]
    offsets = np.searchsorted(
        unique_keys, np.arange(text_count + 1, dtype=key_type) << term_bits
    )
    return TermCounts(
        offsets,
        (unique_keys & (2**term_bits - 1)).astype(np.int64),
        np.diff(run_starts, append=len(keys)),
    )


def is_single_long_text(texts: pa.Array) -> bool:
    return len(texts) == 1 and get_sizes(texts)[0] > SLICE_BYTES


def chunk_text(text: pa.StringScalar) -> Iterator[pa.Array]:
    """Split a long text at word boundaries to avoid materializing all its per-character arrays at once."""
    return (pa.array([match[0]]) for match in _CHUNK_PATTERN.finditer(text.as_py()))


def count_char_ngrams(texts: pa.Array, hash_bits: int) -> tuple[TermCounts, np.ndarray]:
    """Return each text's hashed character 1-, 2- and 3-gram counts, and its letter count.

    N-grams do not span words, and a word boundary counts as a character.
    """
    if not is_single_long_text(texts):
        return _count_char_ngrams_batch(texts, hash_bits)
    totals = np.zeros(2**hash_bits, np.int64)
    letter_counts = np.zeros(1, np.int64)
    for chunk in chunk_text(texts[0]):
        term_counts, chunk_letter_counts = _count_char_ngrams_batch(chunk, hash_bits)
        totals[term_counts.terms] += term_counts.counts
        letter_counts += chunk_letter_counts
    terms = np.flatnonzero(totals)
    return TermCounts(np.array([0, len(terms)]), terms, totals[terms]), letter_counts


def _count_char_ngrams_batch(
    texts: pa.Array, hash_bits: int
) -> tuple[TermCounts, np.ndarray]:
    ngrams, letter_counts, word_counts = _hash_ngrams(texts)
    ngrams >>= 32 - hash_bits
    ngrams_per_text = [letter_counts, letter_counts, letter_counts, word_counts]
    text_indices = np.tile(np.arange(len(texts), dtype=np.uint32), len(ngrams_per_text))
    return (
        count_terms(
            np.repeat(text_indices, np.concatenate(ngrams_per_text)),
            ngrams,
            len(texts),
            hash_bits,
        ),
        letter_counts,
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return 32-bit hashes of all 1-, 2-, 3-grams and word ends, in that order, and per-text letter and word counts."""
    code_points, sizes = _lowercase_code_points(texts, str.isalpha)
    # Select letters by index, since a boolean mask that flips at every word is much slower to apply.
    positions = np.flatnonzero(code_points[1:] != 0)
    unigrams = _mix_hash(code_points[1:].take(positions))
    bigrams = _mix_hash(unigrams + code_points.take(positions))
    next_chars = code_points[2:].take(positions)
    word_ends = np.flatnonzero(next_chars == 0)
    hashes = np.concatenate(
        [
            unigrams,
            bigrams,
            _mix_hash(bigrams + next_chars),
            _mix_hash(~unigrams.take(word_ends)),
        ]
    )
    letter_offsets = np.searchsorted(positions, sizes_to_offsets(sizes))
    return (
        hashes,
        np.diff(letter_offsets),
        np.diff(np.searchsorted(word_ends, letter_offsets)),
    )


def hash_words_and_stems(texts: pa.Array, stem_length: int) -> TermOccurrences:
    """Return 32-bit hashes of all alphanumeric words and, for those long enough, their ``stem_length`` prefixes."""
    code_points, sizes = _lowercase_code_points(texts, str.isalnum)
    starts, ends = (np.flatnonzero(np.diff(code_points != 0)) + 1).reshape(-1, 2).T
    stem_starts = starts[ends - starts >= stem_length]
    is_stem = np.repeat(np.array([0, 1], np.uint64), [len(starts), len(stem_starts)])
    starts = np.concatenate([starts, stem_starts])
    ends = np.concatenate([ends, stem_starts + stem_length])
    # A substring's polynomial hash is the difference of two prefix sums, rescaled to be position-independent.
    powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(code_points * powers)
    inverse_power = np.uint64(pow(_HASH_BASE, -len(code_points), 2**64))
    hashes = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers[::-1][
        starts
    ] * inverse_power + is_stem
    hashes = (hashes ^ hashes >> 29) * np.uint64(_HASH_BASE) >> 32
    return TermOccurrences(hashes.astype(np.int64), starts, sizes)


def _lowercase_code_points(
    texts: pa.Array, is_word_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts, and the number of entries per text.

    Characters that fail ``is_word_char`` map to zero. Each text is prefixed with a zero, and the array is
    padded with two trailing zeros.
    """
    padded_texts = [f" {text or ''}" for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join([*padded_texts, "  "]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        ord(char.lower()[0]) if is_word_char(char) else 0
        for char in map(chr, unique_code_points)
    ]
    return lookup[code_points], np.fromiter(
        map(len, padded_texts), np.int64, len(padded_texts)
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 15) * _NGRAM_HASH_MULTIPLIER
