"""Per-shard suffix array with longest common prefix (LCP) computation and binary search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cartlens.llm.arrays import changes, ranges, stable_argsort

_LANE_LENGTH = 64
_SEARCH_STRIDE = 24


class SortedSuffixes(NamedTuple):
    """Start offsets and prefixes in suffix order, and the indices whose suffix may duplicate its predecessor."""

    order: np.ndarray
    prefixes: np.ndarray
    tied: np.ndarray


def sort_suffixes(prefixes: np.ndarray, depth: int, width: int = 0) -> SortedSuffixes:
    """Sort all suffixes, given the first ``depth`` symbols of each packed into an integer.

    Uses prefix doubling (Larsson and Sadakane, 2007): a suffix's rank is the first index of its group of ties. Each
    round sorts only the groups that still have multiple members, by the rank ``depth`` symbols ahead, and doubles the
    depth. Adjacent suffixes are ``tied`` unless a round distinguished them within ``width`` symbols.
    """
    size = len(prefixes)
    order = stable_argsort(prefixes)
    rank = np.empty(size, np.int32)
    indices = np.arange(size, dtype=np.int32)
    suffixes = order
    keys = prefixes = prefixes.take(order)
    tied = indices if width < depth else indices[:0]
    while len(indices):
        is_group_start = changes(keys)
        if depth <= width < 2 * depth:
            tied = indices[~is_group_start]
        rank[suffixes] = group_rank = np.maximum.accumulate(indices * is_group_start)
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        indices = indices.take(unsorted)
        next_pos = suffixes.take(unsorted) + depth
        keys = group_rank.take(unsorted) * np.int64(size + depth) + depth
        keys += np.where(
            next_pos < size, rank.take(next_pos, mode="clip"), size - 1 - next_pos
        )
        keys, suffixes = _sort_by_key(keys, next_pos - depth, size.bit_length())
        order[indices] = suffixes
        depth *= 2
    return SortedSuffixes(order, prefixes, tied)


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and values by key. Pairs are packed into one integer when they fit, which sorts twice as fast."""
    if keys.max(initial=0) >> (63 - value_bits):
        order = stable_argsort(keys)
        return keys.take(order), values.take(order)
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1


class SuffixArray:
    """Suffix array over a byte buffer, for finding matching substrings of ``width`` bytes."""

    def __init__(self, data: np.ndarray, width: int):
        self._width, self._size = width, len(data)
        self._octets = _octets(data, width)
        prefixes = self._octets[: len(data)].view(">u8").astype(np.uint64)
        self.order, self._prefixes, self._tied = sort_suffixes(prefixes, 8, width)

    def common_prefixes(self, indices: np.ndarray | None = None) -> np.ndarray:
        """Return the LCP length of each suffix (or each in ``indices``) and its predecessor, capped at ``width`` bytes.

        Follows Kasai et al. (2001): in text order, the LCP shrinks by at most one byte per position, so each comparison
        resumes from that lower bound. The scan is vectorized across many lanes of the text.
        """
        indices = np.arange(self._size) if indices is None else indices
        text_order = stable_argsort(self.order[indices])
        pos = self.order[indices][text_order]
        prev_pos = np.where(indices > 0, self.order[indices - 1], self._size)[
            text_order
        ]
        limit = np.minimum(self._size - np.maximum(pos, prev_pos), self._width)
        gaps = np.diff(pos, prepend=0)
        lcp = np.zeros(len(indices), np.int64)
        for step in range(_LANE_LENGTH):
            idx = np.arange(step, len(indices), _LANE_LENGTH)
            min_lcp = np.maximum(lcp[text_order[idx - 1]] - gaps[idx], 0)
            lcp[text_order[idx]] = _common_prefix_lengths(
                self._octets, pos[idx], self._octets, prev_pos[idx], min_lcp, limit[idx]
            )
        return lcp

    def repeats(self) -> np.ndarray:
        """Return the ascending suffix array indices whose suffix shares ``width`` bytes with its predecessor."""
        return self._tied[self.common_prefixes(self._tied) == self._width]

    def find(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the offset of a matching suffix for each ``width``-byte substring of ``data`` at ``starts``, or -1.

        Extending a match usually resolves the following substrings too, so the first pass only searches a subset.
        """
        octets = _octets(data, self._width)
        matches = np.full(len(data), -1)
        text_pos = self._search(octets, starts[::_SEARCH_STRIDE])
        text_pos, query_pos = (
            text_pos[text_pos >= 0],
            starts[::_SEARCH_STRIDE][text_pos >= 0],
        )
        limit = np.minimum(self._size - text_pos, len(data) - query_pos).clip(
            max=self._width + _SEARCH_STRIDE
        )
        n_windows = (
            _common_prefix_lengths(
                self._octets,
                text_pos,
                octets,
                query_pos,
                np.full_like(text_pos, self._width),
                limit,
            )
            - self._width
            + 1
        )
        matches[ranges(query_pos, query_pos + n_windows)] = ranges(
            text_pos, text_pos + n_windows
        )
        unmatched = starts[matches[starts] < 0]
        matches[unmatched] = self._search(octets, unmatched)
        return matches[starts]

    def _search(self, octets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefixes = octets[starts].byteswap()
        padding_mask = np.uint64(2**64 - 1 >> 8 * self._width)
        matches = np.full(len(starts), -1)
        pending = stable_argsort(prefixes)
        low = np.searchsorted(self._prefixes, prefixes[pending] & ~padding_mask, "left")
        high = np.searchsorted(
            self._prefixes, prefixes[pending] | padding_mask, "right"
        )
        while len(active := np.flatnonzero(low < high)):
            pending = pending[active]
            low = low[active]
            high = high[active]
            middle = (low + high) // 2
            text_pos = self.order[middle]
            query_pos = starts[pending]
            limit = np.minimum(self._size - text_pos, self._width)
            lcp = _common_prefix_lengths(
                self._octets,
                text_pos,
                octets,
                query_pos,
                np.zeros_like(text_pos),
                limit,
            )
            is_match = lcp == self._width
            matches[pending[is_match]] = text_pos[is_match]
            is_less = (lcp == limit) | (
                self._octets[text_pos + lcp] % 256 < octets[query_pos + lcp] % 256
            )
            low = np.where(is_less, middle + 1, low)
            high = np.where(is_less & ~is_match, high, middle)
        return matches


def _octets(data: np.ndarray, padding: int) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian integer, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=(1,))


def _common_prefix_lengths(
    left: np.ndarray,
    left_pos: np.ndarray,
    right: np.ndarray,
    right_pos: np.ndarray,
    lcp: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Return each pair's LCP length, up to ``limit``, given that the first ``lcp`` bytes are known to match."""
    active = np.flatnonzero(lcp < limit)
    while len(active):
        lengths = lcp[active]
        diff_bits = (
            left[left_pos[active] + lengths] ^ right[right_pos[active] + lengths]
        )
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lcp[active] = lengths = lengths + matched_bytes
        active = active[(matched_bytes == 8) & (lengths < limit[active])]
    return np.minimum(lcp, limit)
