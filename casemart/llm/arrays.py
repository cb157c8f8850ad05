"""Small NumPy idioms that the tasks of several operators share."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_to_range(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes evenly to ``range(size)``, keeping their order."""
    return ((hashes >> 32) * np.asarray(size, np.uint64) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All the indices of some ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and every row that differs from the one before it."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def run_bounds(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last index of each run, given a mark on every row that begins one."""
    firsts = np.flatnonzero(begins)
    return firsts, np.append(firsts, len(begins))[1:] - 1


def equi_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The index in each array of every pair of equal values."""
    left_order = np.argsort(left)
    right_order = np.argsort(right)
    left, right = left[left_order], right[right_order]
    firsts = np.searchsorted(right, left)
    counts = np.searchsorted(right, left, "right") - firsts
    return np.repeat(left_order, counts), right_order[expand_ranges(firsts, counts)]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets at the two ends of each link. ``roots`` names the least member of each element's set."""
    while True:
        left, right = roots[left], roots[right]
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(onward := roots[roots], roots):
            roots[:] = onward
