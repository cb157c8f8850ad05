"""Flat views of a batch of texts as bytes, words or code points.

A word is a run of bytes other than ASCII whitespace. Every view indexes its units across the whole
batch, and ``bounds`` holds the offset of each text's first unit.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm.arrays import lengths_to_offsets, expand_ranges, splitmix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The base must be odd to have an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary column and the offsets of its values."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into a binary column holding the raw bytes of each slice."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Group ``values`` into one list per row. ``row_indices`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def _octets(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _polynomial(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix sums and inverse base powers of a polynomial rolling hash."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    return prefix_sums, np.cumprod(np.full(len(values), _HASH_BASE_INVERSE, np.uint64))


class Bytes:
    """A byte-level view of a batch of texts."""

    separator = b""
    usual_size = 1

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.bounds = flat_bytes(texts)
        self._octets = _octets(self.data)

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the window of ``width`` units at each start offset."""
        hashes = np.full(len(starts), _HASH_BASE, np.uint64)
        for offset in range(0, width, 8):
            hashes = splitmix64(
                hashes
                + (
                    self._octets[starts + offset]
                    & _LOW_BYTE_MASKS[min(8, width - offset)]
                )
            )
        return hashes

    def rough_hashes(self, start: int, stop: int, width: int) -> np.ndarray:
        """Return a fast hash of up to eight units at each position in a range. Only the high bits are well mixed."""
        return ((self._octets[start:stop] & _LOW_BYTE_MASKS[width]) + 1) * _HASH_BASE

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _slice_bytes(self.data, starts, ends)


class Words:
    """A word-level view of a batch of texts, with the same interface as ``Bytes``."""

    separator = b" "
    usual_size = 5

    def __init__(self, texts: pa.Array | pa.ChunkedArray, *, fold_case: bool = False):
        data, text_offsets = flat_bytes(texts)
        is_word_byte = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.bounds = np.searchsorted(starts, text_offsets)
        self._offsets = lengths_to_offsets(
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        )
        self._letters = data[is_word_byte]
        if fold_case:
            self._letters += (self._letters - ord("A") < 26).view(np.uint8) * (
                ord("a") - ord("A")
            )

    def column(self) -> pa.Array:
        """Return all words, in order, as a binary column."""
        return binary_column(self._letters, self._offsets)

    def fingerprints(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        prefix_sums, inverses = self._polynomial
        return splitmix64(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]
        )

    def rough_hashes(self, start: int, stop: int, width: int) -> np.ndarray:
        prefix_sums, inverses = self._polynomial
        return (
            prefix_sums[start + width : stop + width] - prefix_sums[start:stop]
        ) * inverses[start:stop]

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range joined by single spaces. Ranges must not be empty."""
        offsets = self._offsets + np.arange(len(self._offsets))
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        joined = np.full(offsets[-1], ord(" "), np.uint8)
        joined[is_word_byte] = self._letters
        return _slice_bytes(joined, offsets[starts], offsets[ends] - 1)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        return _polynomial(self._word_hashes())

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in eight-byte chunks. Most words fit in the first chunk."""
        chunks = _octets(self._letters)
        starts = self._offsets[:-1]
        lengths = np.diff(self._offsets)
        hashes = splitmix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * expand_ranges(1, tail_counts)
        tails = (
            chunks[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64(splitmix64(tails) + offsets.view(np.uint64) * _HASH_BASE),
        )
        return splitmix64(hashes + lengths.view(np.uint64))


class CodePoints:
    """A code-point view of a batch of texts. Each text must have at least two code points."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data = np.frombuffer(
            flat_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.bounds = lengths_to_offsets(self.lengths)

    def fingerprints_without(
        self, text_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Hash each text with the code point at the given position deleted.

        A position equal to the text's length deletes nothing.
        """
        sums, inverses = self._polynomial
        starts = self.bounds[text_idx]
        ends = self.bounds[text_idx + 1]
        prefix = (sums[starts + positions] - sums[starts]) * inverses[starts]
        return splitmix64(
            prefix
            + (sums[ends] - sums[np.minimum(starts + positions + 1, ends)])
            * inverses[starts + 1]
        )

    def spelled_without(
        self, text_idx: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Concatenate the texts with the code points at ``positions`` deleted, given the resulting ``lengths``."""
        offsets = expand_ranges(0, lengths)
        return self.data[
            np.repeat(self.bounds[text_idx], lengths)
            + offsets
            + (offsets >= np.repeat(positions, lengths))
        ]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        return _polynomial(self.data.astype(np.uint64) + 1)


Units = Bytes | Words


def window_starts(units: Units, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every window of ``length`` units within a text, and the window count per text."""
    counts = np.maximum(np.diff(units.bounds) - length + 1, 0)
    return expand_ranges(units.bounds[:-1], counts), counts
