"""Tests for matrix encoding and hash sorting."""

import numpy as np
import pytest

from cartlens.llm.arrays import sort_hashes
from cartlens.llm.parcels import decode_matrix, encode_matrix


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("columns", [0, 1, 50, 40_000])
@pytest.mark.parametrize("largest", [254, 255, 256, 2**16, 2**32, -1])
def test_matrix_encoding_round_trips(compress, columns, largest):
    matrix = np.random.default_rng(0).choice([0, 1, 254, largest], (3, columns))
    assert np.array_equal(decode_matrix(encode_matrix(matrix, compress)), matrix)


@pytest.mark.parametrize(
    "values", [[], [3, 2, 3, 1, 0, 2], [2**64 - 1, 2**40, 2**63, 2**40]]
)
def test_sort_hashes_is_stable_even_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    order, sorted_hashes = sort_hashes(hashes)
    assert order.tolist() == np.argsort(
        hashes, kind="stable"
    ).tolist() and sorted_hashes.tolist() == sorted(values)
