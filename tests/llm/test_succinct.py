"""Tests for bit vectors, perfect hashes and wavelet matrices against plain NumPy arrays."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm.succinct import BitVector, PerfectHash, WaveletMatrix


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 1000])
@pytest.mark.parametrize("density", [0, 0.02, 0.5, 1])
def test_rank_and_select(size, density):
    bits = np.random.default_rng(size).random(size) < density
    vector = BitVector(BitVector.of(bits).packed)
    assert vector.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(bits)]
    for bit in (False, True):
        positions = np.flatnonzero(bits == bit)
        assert (
            vector.select(bit, np.arange(len(positions))).tolist() == positions.tolist()
        )


@pytest.mark.parametrize("size", [0, 1, 2, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = np.zeros((size, 4), np.uint64)
    keys[:, 3] = np.arange(size)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits.packed) <= 3.5 * size + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.zeros((2, 4), np.uint64))


@settings(deadline=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 3), st.integers(0, 70_000)), min_size=1, max_size=300
    )
)
def test_wavelet_matrix_queries_match_source_array(values):
    values = np.array(values)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(len(values))).tolist()
        == values.tolist()
    )
    for value in (*values[:3], 2, 70_001):
        assert matrix.rank(value, np.arange(len(values) + 1)).tolist() == [
            0,
            *np.cumsum(values == value),
        ]
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )


@pytest.mark.parametrize("alphabet", [256, 257, 65_536, 65_537])
def test_wavelet_matrix_round_trips_at_dtype_boundaries(alphabet):
    values = np.random.default_rng(0).permutation(alphabet)
    assert np.array_equal(WaveletMatrix.of(values).values(), values)
