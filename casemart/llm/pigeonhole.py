"""Pigeonhole signatures that any two similar shingle sets are guaranteed to share.

Sets that meet a Jaccard threshold differ in at most some number H of elements. The universe of shingles
is hash-partitioned into more than H segments. Each set allocates a budget of H + 1 units to its segments:
one unit probes for an exact segment match, and two also allow a one-element difference. A similar set must
have fewer differences than units in some segment, so any allocation finds it, and the units can be placed
to minimise the number of candidates. See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for
Exact Set Similarity Joins" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casemart.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    expand_ranges,
    splitmix64,
    segment_ids,
    hash_to_range,
)
from casemart.llm.units import Words

# Use 20% more segments than the minimum, plus a fixed margin, so that allocation can skip frequent segments.
_SPARE_SHARE, _SPARE_SEGMENTS = 5, 8


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of a batch of texts, sorted within each text, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity ``threshold`` over sets of shingles of ``shingle_words`` words."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashed(self, texts: pa.ChunkedArray) -> ShingleSets:
        words = Words(texts, fold_case=True)
        lengths = np.diff(words.bounds)
        widths = np.minimum(lengths, self.shingle_words)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        hashes = words.fingerprints(
            expand_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        offsets = lengths_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        texts = segment_ids(counts)
        is_distinct = mark_run_starts(texts, hashes)
        return ShingleSets(
            hashes[is_distinct], np.bincount(texts[is_distinct], minlength=len(counts))
        )

    def reached(self, overlap, size, other_size):
        """Return whether sets of these sizes, with ``overlap`` elements in common, meet the threshold."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def most_differences(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (sizes + other_sizes) * ratio.numerator // ratio.denominator


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)


class Segments:
    """The shingle sets of a batch of texts, hash-partitioned into segments.

    Sets are banded by the bit length of their size, and each band partitions the universe differently. A
    pair is compared in the band of the smaller set, so a set has an *entry* in its own band and in each lower
    one that could contain a match. A segment's fingerprint is the sum of its elements plus a hash of its
    band and index, so removing an element is a subtraction.
    """

    def __init__(self, similarity: Similarity, rows: pa.Table):
        self._similarity = similarity
        self.sets = sets = similarity.hashed(rows["text"])
        min_bands = _size_band(similarity.smallest_partner(sets.sizes))
        own_bands = _size_band(sets.sizes)
        band_counts = np.where(sets.sizes > 0, own_bands - min_bands + 1, 0)
        bands = expand_ranges(min_bands, band_counts)

        self._entry_texts = segment_ids(band_counts)
        self._sizes = sets.sizes[self._entry_texts]
        self._band_tops = (1 << bands) - 1
        min_segments = (
            similarity.most_differences(
                self._band_tops, similarity.largest_partner(self._band_tops)
            )
            + 1
        )
        self._counts = min_segments + min_segments // _SPARE_SHARE + _SPARE_SEGMENTS
        self._entries = segment_ids(self._counts)
        self.texts = self._entry_texts[self._entries]

        self._elements = sets.hashes[
            expand_ranges(
                lengths_to_offsets(sets.sizes)[self._entry_texts], self._sizes
            )
        ]
        segment_indices = hash_to_range(
            self._elements, np.repeat(self._counts, self._sizes)
        )
        self.holders = (
            np.repeat(lengths_to_offsets(self._counts)[:-1], self._sizes)
            + segment_indices
        )
        self.fingerprints = splitmix64(
            expand_ranges(bands << 48, self._counts).view(np.uint64)
        )
        np.add.at(self.fingerprints, self.holders, self._elements)

    def deletions(self) -> np.ndarray:
        """Return the fingerprint of each element's segment (see ``holders``) with that element removed."""
        return self.fingerprints[self.holders] - self._elements

    def may_link(self, unique_segments: np.ndarray) -> np.ndarray:
        """Return whether each text could have a match, given the segments that no other text shares."""
        in_own_band = self._sizes <= self._band_tops
        max_match_sizes = np.where(
            in_own_band, self._similarity.largest_partner(self._sizes), self._band_tops
        )
        min_differences = np.bincount(
            self._entries[unique_segments], minlength=len(self._sizes)
        )
        can_match = min_differences <= self._similarity.most_differences(
            self._sizes, max_match_sizes
        )
        return (
            np.bincount(self._entry_texts[can_match], minlength=len(self.sets.sizes))
            > 0
        )

    def allocate(
        self, exact_costs: np.ndarray, near_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Allocate each entry's budget greedily and return masks of the segments given a first and a second unit.

        The costs are the number of candidates each unit would generate. The budget is enough to find every
        similar set of equal or smaller size; larger sets find this one through their own probes.
        """
        budgets = (
            self._similarity.most_differences(
                self._sizes, np.minimum(self._sizes, self._band_tops)
            )
            + 1
        )
        # Ensure that a segment's second unit never sorts before its first.
        costs = np.concatenate(
            [2 * exact_costs, 2 * np.maximum(exact_costs, near_costs) + 1]
        )
        cost_order = np.lexsort((costs, np.tile(self._entries, 2)))
        is_selected = np.zeros(len(costs), bool)
        is_selected[
            cost_order[
                expand_ranges(2 * lengths_to_offsets(self._counts)[:-1], budgets)
            ]
        ] = True
        return is_selected[: len(exact_costs)], is_selected[len(exact_costs) :]
