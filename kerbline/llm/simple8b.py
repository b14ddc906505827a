"""Simple-8b integer compression, which packs as many ids as possible into each 64-bit word.

The top 4 bits of a word are a selector that defines the layout of the 60-bit payload, with the first id in the
least significant bits. An id that is negative or at least ``2**60 - 1`` is *escaped*: its word is all ones and
the id is stored in a separate array. Words never span block boundaries, so packing is vectorized across blocks
and each block can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from kerbline.llm.batches import sizes_to_offsets

IDS_PER_BLOCK = 1024

# Ids per word and bits per id, indexed by selector. Selectors 0 and 1 encode runs of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_PAYLOAD_BITS = 60
_ESCAPE_ID = 2**_PAYLOAD_BITS - 1
_ESCAPE_WORD = 2**64 - 1
_NO_FIT_SENTINEL = 255


class PackedBlocks(NamedTuple):
    words: np.ndarray
    escapes: np.ndarray
    block_words: np.ndarray
    block_escapes: np.ndarray


def pack(ids: np.ndarray, block_size: int = IDS_PER_BLOCK) -> PackedBlocks:
    """Pack signed integers greedily, and count the words and escapes of each block."""
    values = np.minimum(ids.astype(np.int64).view(np.uint64), _ESCAPE_ID)
    block_starts = np.arange(0, len(ids), block_size)
    best_selectors = _best_selectors(values, block_size)

    is_word_start = np.zeros(len(ids), dtype=bool)
    positions = block_starts
    block_ends = np.minimum(block_starts + block_size, len(ids))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[best_selectors[positions]]
        in_bounds = positions < block_ends
        positions = positions[in_bounds]
        block_ends = block_ends[in_bounds]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in _nonzero_width_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = words[word_indices]
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= values[slot:][starts] << slot * SELECTOR_BIT_WIDTHS[selector]
        words[word_indices] = payload

    escape_positions = np.flatnonzero(values == _ESCAPE_ID)
    block_bounds = np.append(block_starts, len(ids))
    counts_per_block = (
        np.diff(np.searchsorted(indices, block_bounds))
        for indices in (word_starts, escape_positions)
    )
    return PackedBlocks(
        words, ids[escape_positions].astype(np.int64), *counts_per_block
    )


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of complete blocks from their packed words and escaped values."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = sizes_to_offsets(SELECTOR_COUNTS[selectors])
    ids = np.zeros(word_starts[-1], np.int64)
    for selector in _nonzero_width_selectors(selectors):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = words[word_indices].view(np.int64)
        width = SELECTOR_BIT_WIDTHS[selector]
        for slot in range(SELECTOR_COUNTS[selector]):
            ids[slot:][starts] = (payload >> slot * width) & (2**width - 1)
    ids[word_starts[:-1][words == _ESCAPE_WORD]] = escapes
    return ids


def _best_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    widths = np.frexp(values)[1].clip(max=_PAYLOAD_BITS).astype(np.uint8)
    widths = np.pad(
        widths, (0, -len(values) % block_size), constant_values=_NO_FIT_SENTINEL
    ).reshape(-1, block_size)
    max_widths = np.pad(
        widths, ((0, 0), (0, SELECTOR_COUNTS[0])), constant_values=_NO_FIT_SENTINEL
    )
    selectors = np.full(widths.shape, len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        # Sliding-window maximum: each count is at most twice the next smaller one, so two overlapping windows cover it.
        shift = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-shift], max_widths[:, shift:])
        fits = max_widths[:, :block_size] <= SELECTOR_BIT_WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()


def _nonzero_width_selectors(selectors: np.ndarray) -> list[int]:
    return [
        selector
        for selector in np.flatnonzero(np.bincount(selectors))
        if SELECTOR_BIT_WIDTHS[selector]
    ]
