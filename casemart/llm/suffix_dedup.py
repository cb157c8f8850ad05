"""Exact substring deduplication using a suffix array and the Burrows-Wheeler transform (BWT).

The ``repeats`` module partitions the corpus so that all occurrences of a substring are in the same shard. Each
shard sorts its suffixes and computes the longest common prefix (LCP) array from the BWT. The algorithm is
breadth-first, in order of increasing prefix length (Beller, Gog, Ohlebusch and Schnattinger, 2013), so it can
stop at the minimum length: adjacent suffixes that still match at that point are duplicates, and a duplicated
book costs no more per byte than a duplicated line.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from casemart.llm.arrays import mark_run_starts, expand_ranges, segment_ids, run_bounds
from casemart.llm.repeats import MAX_DOC_ID, RepeatedRanges, remove_repeats
from casemart.llm.units import Bytes, window_starts


def remove_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the ``start`` and
    exclusive ``end`` of each maximal range, as zero-based UTF-8 byte offsets) and ``kept``. ``kept`` is binary
    because a removal may split a character. Matches never span documents and are computed on the original
    input. Duplicates within a single document are retained.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated
    against each other, and a null id is treated as the largest. Empty input gives an empty result.
    """
    return remove_repeats(docs, Bytes, min_length, _search).withColumnRenamed(
        "n_units", "n_bytes"
    )


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of a cyclic text's suffixes, sorted by their first ``depth`` bytes.

    Uses prefix doubling. Keys are replaced by their ranks only when a key and a position would no longer
    pack into one integer, since NumPy sorts packed integers much faster than it runs ``argsort``.
    """
    positions = np.arange(len(text))
    position_bits = len(text).bit_length()
    keys = text.astype(np.int64)
    key_bits = 8
    prefix_length = 1
    while True:
        if prefix_length == depth or 2 * key_bits + position_bits > 63:
            if key_bits + position_bits > 63:
                order = np.argsort(keys)
            else:
                order = (
                    np.sort(keys << position_bits | positions)
                    & (1 << position_bits) - 1
                )
            if prefix_length == depth:
                return order
            keys[order], key_bits = (
                np.cumsum(mark_run_starts(keys[order])),
                position_bits,
            )
        step = min(prefix_length, depth - prefix_length)
        keys = keys << key_bits | np.roll(keys, -step)
        key_bits = 2 * key_bits
        prefix_length = prefix_length + step


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``limit`` bytes.

    An interval holds the suffixes that share a prefix. Prepending each byte that the BWT contains in that
    interval gives the intervals for prefixes one byte longer. If a new interval ends at an unvisited
    position, the LCP there is the previous prefix length. Only those intervals need to be extended
    further.
    """
    size = len(bwt)
    by_byte = np.argsort(bwt, kind="stable").astype(np.int32)
    is_run_start = mark_run_starts(bwt[by_byte])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_byte] = np.arange(size)
    prev_occurrence[by_byte] = np.where(is_run_start, -1, np.roll(by_byte, 1))
    next_occurrence[by_byte] = np.roll(np.where(is_run_start, size, by_byte), -1)

    lcp = np.full(size + 1, limit, np.int16)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        # The first and last occurrences of a byte in an interval map to the bounds of its new interval.
        starts = np.sort(
            lf_mapping.take(
                rows.compress(prev_occurrence.take(rows) < np.repeat(starts, widths))
            )
        )
        ends = (
            np.sort(
                lf_mapping.take(
                    rows.compress(next_occurrence.take(rows) >= np.repeat(ends, widths))
                )
            )
            + 1
        )
        is_unvisited = lcp.take(ends) == limit
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        lcp[ends] = length
    return lcp[:size]


def _search(
    text: Bytes, first_ids: np.ndarray, _: np.ndarray, length: int
) -> RepeatedRanges:
    """Find the smallest document id containing each window, and merge adjacent windows with the same id."""
    starts, counts = window_starts(text, length)
    segment_idx = segment_ids(counts)
    suffixes = suffix_array(text.data, length)
    first_idx, last_idx = run_bounds(
        lcp_array(text.data[suffixes - 1], length) < length
    )

    ids = np.full(len(suffixes), MAX_DOC_ID)
    ids[starts] = first_ids[segment_idx]
    ids[suffixes] = np.repeat(
        np.minimum.reduceat(ids[suffixes], first_idx), last_idx + 1 - first_idx
    )
    min_ids = ids[starts]
    first_idx, last_idx = run_bounds(mark_run_starts(segment_idx, min_ids))
    return RepeatedRanges(
        starts[first_idx], starts[last_idx] + length, min_ids[first_idx]
    )
