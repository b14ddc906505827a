"""Suffix array over a shard of word codes, with vectorized search for all suffixes of a test sequence.

Word codes are positive. Both sequences start and end with a separator. Separators never match, because they
are zero in the shard and negative in the test sequence.
"""

from typing import NamedTuple

import numpy as np

from kerbline.llm.batches import concat_ranges, run_start_mask


class SearchResult(NamedTuple):
    """Match length in words and the matching suffix array range for each test suffix."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Matches(NamedTuple):
    test_start: np.ndarray
    shard_start: np.ndarray
    length: np.ndarray


class SuffixArray:
    """A shard's word positions, sorted lexicographically by their suffix up to the next separator."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = _sort_suffixes(codes)

    def search(
        self, test_codes: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> SearchResult:
        """Binary search for the longest matching prefix of each test suffix, up to ``max_lengths`` words."""
        length, low = np.zeros((2, len(starts)), np.int64)
        high = np.full(len(starts), len(self.order))
        active = np.arange(len(starts))
        depth = 0
        while len(active := active[max_lengths[active] > depth]):
            targets = test_codes[starts[active] + depth]
            lower_bound = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            upper_bound = self._first_at_least(
                targets + 1, depth, lower_bound, high[active]
            )
            has_match = lower_bound < upper_bound
            active, depth = active[has_match], depth + 1
            length[active], low[active], high[active] = (
                depth,
                lower_bound[has_match],
                upper_bound[has_match],
            )
        return SearchResult(length, low, high)

    def maximal_matches(
        self, test_codes: np.ndarray, starts: np.ndarray, window_sizes: np.ndarray
    ) -> Matches:
        """Find all maximal exact matches that contain at least one full window.

        ``starts`` must list every window, and windows between the same two separators must have equal size.
        A match starts where the words preceding a window differ between test sequence and shard, and ends where
        the following words differ. Enumerating only these boundaries keeps the work linear even if both
        sequences consist of one repeated word.
        """
        result = self.search(test_codes, starts, window_sizes)
        is_full_match = result.length == window_sizes
        starts, result = starts[is_full_match], SearchResult(
            *(column[is_full_match] for column in result)
        )
        test_start, shard_start, _ = self._match_ends(
            test_codes, starts, result, np.full(len(starts), -1)
        )
        last_start, _, window_size = self._match_ends(
            test_codes, starts, result, result.length
        )
        return Matches(test_start, shard_start, last_start + window_size - test_start)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.codes[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _match_ends(
        self,
        test_codes: np.ndarray,
        starts: np.ndarray,
        result: SearchResult,
        neighbour_offsets: np.ndarray,
    ) -> Matches:
        """Return window occurrences that differ from the test sequence at ``neighbour_offsets``, sorted by diagonal."""
        # Deduplicate windows so that identical ones share an occurrence list.
        window_keys = result.low * (len(test_codes) + 1) + result.length
        _, unique_indices, group_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        counts = (result.high - result.low)[unique_indices]
        positions = self.order[concat_ranges(result.low[unique_indices], counts)]
        base = int(max(test_codes.max(), self.codes.max())) + 2
        neighbours = self.codes[
            positions + np.repeat(neighbour_offsets[unique_indices], counts)
        ]
        keys = np.repeat(np.arange(len(unique_indices)), counts) * base + neighbours
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        positions = positions[sort_order]

        # Each window's occurrences are now sorted by neighbouring word, so those matching the test are contiguous.
        match_keys = group_ids * base + test_codes[starts + neighbour_offsets]
        range_starts = np.searchsorted(
            keys, np.concatenate([group_ids * base, match_keys + 1])
        )
        range_sizes = (
            np.searchsorted(keys, np.concatenate([match_keys, (group_ids + 1) * base]))
            - range_starts
        )
        window_ids = np.repeat(np.tile(np.arange(len(starts)), 2), range_sizes)
        positions = positions[concat_ranges(range_starts, range_sizes)]
        diagonal_order = np.lexsort((positions, positions - starts[window_ids]))
        return Matches(
            starts[window_ids[diagonal_order]],
            positions[diagonal_order],
            result.length[window_ids[diagonal_order]],
        )


def _sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied in each iteration."""
    size = len(codes)
    order = np.flatnonzero(codes)
    keys, order = np.divmod(np.sort(codes[order].astype(np.int64) * size + order), size)
    # Separators have unique ranks below all words, so ties never extend past a separator.
    rank = np.arange(size)
    tied = np.arange(len(order))
    prefix_length = 1
    while len(tied):
        is_run_start = run_start_mask(keys)
        rank[order[tied]] = size + np.maximum.accumulate(
            np.where(is_run_start, tied, 0)
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        positions = order[tied]
        keys = rank[positions] * (2 * size) + rank[positions + prefix_length]
        sort_order = np.argsort(keys)
        order[tied], keys = positions[sort_order], keys[sort_order]
        prefix_length *= 2
    return order
