"""Succinct data structures for shards: a rank/select bit vector, a minimal perfect hash and a wavelet matrix."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from casemart.llm.arrays import lengths_to_offsets, splitmix64, hash_to_range


class BitVector:
    """Bits packed into 64-bit words. The cumulative counts used by rank and select are computed lazily."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"))

    def unpacked(self, size: int) -> np.ndarray:
        return np.unpackbits(
            self._words.view(np.uint8), count=size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        cumulative_counts = (
            self._ones if bit else 64 * np.arange(len(self._ones)) - self._ones
        )
        word_idx = np.searchsorted(cumulative_counts, ranks, "right") - 1
        words = self._words[word_idx] if bit else ~self._words[word_idx]
        local_ranks = ranks - cumulative_counts[word_idx]
        offsets = np.zeros(len(ranks), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            mid = offsets + step
            offsets = np.where(
                np.bitwise_count(words & (np.uint64(1) << mid) - 1) <= local_ranks,
                mid,
                offsets,
            )
        return 64 * word_idx + offsets.astype(np.int64)

    @property
    def ones(self) -> int:
        return int(self._ones[-1])

    @cached_property
    def _ones(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))


class PerfectHash:
    """A minimal perfect hash that maps n distinct keys to slots 0 to n - 1, using about 3.3 bits per key.

    A key is a row of 64-bit words. Each level is a bit vector marking the positions that exactly one key
    hashes to; colliding keys are rehashed at the next level. The slot is the rank of a key's bit. See Limasset
    et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
    """

    def __init__(self, level_sizes: Sequence[int], bits: BitVector):
        self.level_sizes, self.bits = level_sizes, bits

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = 2 * len(keys)
            positions = cls._places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            BitVector.of(np.concatenate([np.zeros(0, bool), *levels])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to another key's slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + self._places(keys[pending], level, size)
            found = self.bits.get(positions)
            slots[pending[found]] = self.bits.rank(positions[found])
            pending = pending[~found]
            level_offset = level_offset + size
        return slots

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        hashes = splitmix64(np.full(len(keys), level + 1, np.uint64))
        for word in keys.T:
            hashes = splitmix64(hashes + word)
        return hash_to_range(hashes, size)


class WaveletMatrix:
    """An integer sequence stored as bit planes, supporting access, rank and search without decoding.

    Values are dictionary-encoded as their ranks in the sequence's alphabet. Each plane holds one bit of the
    codes, most significant first, after a stable partition on the previous plane's bit (zeros first). See Claude,
    Navarro and Ordóñez, "The Wavelet Matrix" (2015).
    """

    def __init__(self, size: int, alphabet: np.ndarray, planes: Sequence[BitVector]):
        self.size = size
        self.alphabet = alphabet
        self.planes = planes

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        is_present = np.bincount(values) > 0
        alphabet = np.flatnonzero(is_present)
        codes = (
            (np.cumsum(is_present) - is_present)
            .astype(np.min_scalar_type(len(alphabet)))
            .take(values)
        )
        planes = []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitVector.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(values), alphabet, planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partition, least significant bit first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked(self.size)
            n_zeros = self.size - plane.ones
            restored = np.empty_like(codes)
            restored[np.flatnonzero(~bits)] = codes[:n_zeros]
            restored[np.flatnonzero(bits)] = codes[n_zeros:] | (1 << shift)
            codes = restored
        return self.alphabet.astype("<u4").take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = self._down(plane, positions, bits)
        return self.alphabet[codes]

    def rank(self, value: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``value`` before each position."""
        leaf_positions = self._descend(value, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._descend(value, np.array([0, self.size])))
        for plane, bit in reversed(self._path(value)):
            positions = plane.select(bit, positions - bit * (self.size - plane.ones))
        return positions

    def _path(self, value: int) -> list[tuple[BitVector, bool]]:
        code = int(np.searchsorted(self.alphabet, value))
        depth = len(self.planes)
        return [
            (plane, bool(code >> (depth - 1 - level) & 1))
            for level, plane in enumerate(self.planes)
        ]

    def _descend(self, value: int, positions: np.ndarray) -> np.ndarray:
        if value not in self.alphabet:
            return np.zeros_like(positions)
        for plane, bit in self._path(value):
            positions = self._down(plane, positions, bit)
        return positions

    def _down(
        self, plane: BitVector, positions: np.ndarray, bits: np.ndarray | bool
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self.size - plane.ones + ones, positions - ones)
