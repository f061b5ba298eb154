"""Compressed FM-index for a single shard (Ferragina and Manzini, 2000), over any alphabet of small integers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cartlens.llm.arrays import RaggedArray, unique_index_inverse, lengths_to_offsets
from cartlens.llm.suffix_array import sort_suffixes

_RANK_BATCH_SIZE = 1 << 13


class _BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self.counts = lengths_to_offsets(np.bitwise_count(self.words)).astype(np.int32)
        self.zeros = len(bits) - int(self.counts[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        return self.counts[1:].take(word) - np.bitwise_count(
            self.words.take(word) >> (positions & 63).view(np.uint64)
        )


class WaveletTree:
    """Answers rank queries over a sequence, stored in space close to its zero-order entropy.

    Frequent symbols get short codes. All nodes of a level share one bit vector, using the wavelet matrix layout
    (Claude, Navarro and Ordonez, 2015), and the leaves of each level are placed after its internal nodes.
    """

    def __init__(self, sequence: np.ndarray, alphabet_size: int):
        counts = np.maximum(np.bincount(sequence, minlength=alphabet_size), 1)
        self._depths = np.maximum(np.ceil(np.log2(counts.sum() / counts)), 1).astype(
            np.int8
        )
        self._paths = np.zeros(alphabet_size, np.int64)
        nodes = np.zeros(1, np.int64)
        for level in range(self._depths.max()):
            leaves = np.flatnonzero(self._depths == level + 1)
            nodes = np.concatenate([nodes, nodes | 1 << level])
            nodes, self._paths[leaves] = np.split(nodes, [len(nodes) - len(leaves)])

        self.levels = []
        codes = self._paths[sequence]
        depth_counts = np.bincount(
            self._depths[sequence], minlength=self._depths.max() + 1
        )
        for level in range(self._depths.max()):
            bits = codes & 1 << level != 0
            self.levels.append(_BitVector(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                : len(codes) - depth_counts[level + 1]
            ]
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros((1, alphabet_size), np.int64)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        result = np.empty_like(positions)
        # Batch queries by code length, keeping each batch small enough to stay in the CPU cache during traversal.
        for batch in np.array_split(order, len(order) // _RANK_BATCH_SIZE + 1):
            codes = self._paths[symbols[batch]]
            batch_positions = positions.take(batch, axis=1)
            for level, n_finished in enumerate(
                np.cumsum(np.bincount(depths[batch]))[:-1]
            ):
                bits = self.levels[level]
                active_positions = batch_positions[:, n_finished:]
                ones = bits.ones_before(active_positions).astype(np.int64)
                active_positions -= ones
                active_positions += (codes[n_finished:] >> level & 1) * (
                    bits.zeros + ones - active_positions
                )
            result[:, batch] = batch_positions
        return result


class Matches(NamedTuple):
    """The length and suffix array interval of the longest match ending at each position."""

    lengths: np.ndarray
    intervals: np.ndarray


class FMIndex:
    """Stores the Burrows-Wheeler transform of texts in a wavelet tree, without retaining the texts or suffix array.

    Symbols range from 1 to ``alphabet_size``. A 0 sentinel terminates each text so that matches cannot span texts.
    """

    def __init__(self, texts: RaggedArray, ids: np.ndarray, alphabet_size: int):
        symbols = np.insert(texts.values.astype(np.int64), texts.offsets[1:], 0)
        suffix_array = sort_suffixes(
            symbols * (alphabet_size + 1) + np.append(symbols[1:], 0), 2
        ).order
        self._first_rows = lengths_to_offsets(
            np.bincount(symbols, minlength=alphabet_size + 1)
        )
        self.transform = WaveletTree(symbols[suffix_array - 1], alphabet_size + 1)
        self._ids, id_ranks = np.unique(ids, return_inverse=True)
        self._owners = np.repeat(
            id_ranks.astype(np.min_scalar_type(len(ids))), texts.lengths + 1
        )[suffix_array]

    def matching_statistics(
        self, texts: RaggedArray, max_length: int, occurrences: int = 1
    ) -> Matches:
        """Find the longest substring ending at each position that occurs at least ``occurrences`` times in the index.

        All backward searches extend by one symbol at a time, up to ``max_length`` symbols. A search continues only if
        the search at the previous position reached the same length, since that match is the extended substring minus
        its last symbol. Searches for identical substrings share their rank queries.
        """
        symbols = texts.values
        ends = np.arange(len(texts.values))
        prefix_lengths = ends + 1 - np.repeat(texts.offsets[:-1], texts.lengths)
        matches = Matches(
            np.zeros(len(symbols), np.int64), np.zeros((2, len(symbols)), np.int64)
        )
        # ``pattern_ids`` maps each search to a distinct substring, and each substring has one suffix array interval.
        pattern_ids = symbols
        intervals = np.stack([self._first_rows[:-1], self._first_rows[1:]])
        for length in range(1, max_length + 1):
            active = np.flatnonzero(
                (intervals[1] - intervals[0] >= occurrences).take(pattern_ids)
            )
            ends = ends.take(active)
            pattern_ids = pattern_ids.take(active)
            matches.lengths[ends], matches.intervals[:, ends] = length, intervals.take(
                pattern_ids, axis=1
            )
            can_extend = (np.diff(ends, prepend=-2) == 1) & (
                prefix_lengths.take(ends) > length
            )
            if length == max_length or not can_extend.any():
                break
            ends = ends[can_extend]
            suffix_ids = pattern_ids[can_extend]
            prev_symbols = symbols.take(ends - length)
            first_indices, pattern_ids = unique_index_inverse(
                prev_symbols * intervals.shape[1] + suffix_ids
            )
            prev_symbols = prev_symbols.take(first_indices)
            intervals = intervals.take(suffix_ids.take(first_indices), axis=1)
            intervals = self._first_rows.take(prev_symbols) + self.transform.rank(
                prev_symbols, intervals
            )
        return matches

    def earliest_ids(self, intervals: np.ndarray) -> np.ndarray:
        """Return the smallest text id in each interval. The intervals must come from matches of equal length."""
        _, first_indices, inverse = np.unique(
            intervals[0], return_index=True, return_inverse=True
        )
        min_id_ranks = np.minimum.reduceat(
            np.append(self._owners, 0), intervals[:, first_indices].T.ravel()
        )[::2]
        return self._ids[min_id_ranks[inverse]]
