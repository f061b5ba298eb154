"""NumPy building blocks for working on many texts at once inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class RaggedArray(NamedTuple):
    """Rows of different lengths laid end to end: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """The bytes of a string or binary column, read as ``dtype``. Null is empty."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        if len(column) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """The given stretches of ``values``, each as a row."""
        return RaggedArray(
            self.values[ranges(starts, ends)], lengths_to_offsets(ends - starts)
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the values that ``keep`` marks."""
        return RaggedArray(
            self.values[keep], lengths_to_offsets(row_sums(keep, self.offsets))
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of every position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The rows of some positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's sum, which is 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype.kind == "b" else values.dtype
    )
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one range after the other."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Marks the first position, and each one that differs from its predecessor in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """The positions of integers in ascending order, equal ones as they stand.

    NumPy sorts numbers several times faster than it sorts positions by them. So this is a radix sort of one or two
    passes, each of which sorts as many bits as fit into one number beside the position.
    """
    if len(values) == 0:
        return np.empty(0, np.int64)
    bits = len(values).bit_length()
    positions = np.arange(len(values), dtype=np.uint64)
    keys = values.astype(np.uint64)
    keys -= values.min().astype(np.uint64)

    def by_low_bits(digits: np.ndarray) -> np.ndarray:
        packed = digits << bits
        packed |= positions
        packed.sort()
        packed &= (1 << bits) - 1
        return packed.view(np.int64)

    order = by_low_bits(keys)
    for shift in range(64 - bits, int(keys.max()).bit_length(), 64 - bits):
        order = order.take(by_low_bits(keys.take(order) >> shift))
    return order


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``sort_order`` of 64-bit hashes, which their high bits nearly always settle, and the hashes in that order."""
    bits = len(hashes).bit_length()
    packed = hashes >> bits
    packed <<= bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= (1 << bits) - 1
    order = packed.view(np.int64)
    ascending = hashes.take(order)
    if (ascending[1:] < ascending[:-1]).any():
        order = stable_argsort(hashes)
        ascending = hashes.take(order)
    return order, ascending


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    return np.unique(values, return_counts=True)


def unique_index_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position of each distinct value, in ascending order of values, and which of these each value is."""
    order = stable_argsort(values)
    which = np.empty(len(values), np.int64)
    opens = changes(values.take(order))
    which[order] = np.cumsum(opens) - 1
    return order[opens], which


def distinct_mask(values: np.ndarray) -> np.ndarray:
    """Marks one position, not always the first, of each distinct value."""
    order = np.argsort(values)
    marked = np.empty(len(values), bool)
    marked[order] = changes(values[order])
    return marked


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted key among the sorted ``keys``, or -1."""
    if len(keys) == 0:
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def merge_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join ranges, sorted by start, that share a position. Ranges that merely touch stay apart."""
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] >= reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the positions below ``size`` that lie in any of the ranges."""
    order = stable_argsort(starts)
    borders = np.stack(merge_overlaps(starts[order], ends[order]), axis=1).ravel()
    return np.repeat(
        np.arange(len(borders) + 1) % 2 == 1, np.diff(borders, prepend=0, append=size)
    )


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Marks the positions from which ``width`` values remain in the same row."""
    return range_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - width + 1)
    )


class Runs(NamedTuple):
    """Stretches of a ``Ragged``; those of its row ``i`` are numbers ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_runs(kinds: np.ndarray, offsets: np.ndarray) -> Runs:
    """The longest stretches of one kind, other than 0, inside a row."""
    borders = np.append(changes(kinds), True)
    borders[offsets] = True
    borders = np.flatnonzero(borders)
    wanted = np.flatnonzero(kinds[borders[:-1]])
    starts = borders[wanted]
    return Runs(starts, borders[wanted + 1], np.searchsorted(starts, offsets))


def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """An Arrow column with a list of structs for each row."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def mask_to_spans(marked: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row's marked stretches as ``start`` and ``end``, counted from the beginning of the row."""
    spans = find_runs(marked, offsets)
    origin = offsets[offsets_to_row_indices(spans.offsets)]
    return build_struct_lists(
        spans.offsets, start=spans.starts - origin, end=spans.ends - origin
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values; the constants are those of the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


class RangeHashes:
    """64-bit polynomial hashes of any stretch of a sequence of random-looking codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        self._sums = _powers(_HASH_BASE, len(codes) + 1)
        self._sums[1:] *= codes
        np.cumsum(self._sums, out=self._sums)
        self._shifts = _powers(_HASH_BASE_INVERSE, len(codes) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every ``width`` consecutive codes; unlike ``between``, not scrambled for use as a code."""
        return (self._sums[width:] - self._sums[:-width]) * self._shifts[:-width]


def _powers(base: int, count: int) -> np.ndarray:
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.cumprod(np.full(count // 1024 + 1, low[-1]))
    return np.outer(high, low).ravel()[:count]
