"""Tests comparing the vector range join with brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from casemart.llm.vector_dedup import find_near_duplicate_vectors
from tests.llm.corpora import id_order, read_sample_rows, with_clashing_columns
from tests.support import create_df, collect_row_counts


def reference_groups(rows: list[tuple], threshold: float = 0.95) -> Counter:
    valid_indices = [
        index
        for index, (_, vector) in enumerate(rows)
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    ]
    adjacency = np.eye(len(rows), dtype=bool)
    for dim in {len(rows[index][1]) for index in valid_indices}:
        indices = [index for index in valid_indices if len(rows[index][1]) == dim]
        vectors = np.array([rows[index][1] for index in indices], np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        adjacency[np.ix_(indices, indices)] |= (
            vectors @ vectors.T / np.outer(norms, norms) >= threshold
        )
    ids = sorted({vec_id for vec_id, _ in rows}, key=id_order)
    labels = np.array([ids.index(vec_id) for vec_id, _ in rows])
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(ids)).min(axis=1), labels
    ):
        labels = next_labels
    return Counter(
        (vec_id, count - 1, ids[label], vec_id == ids[label])
        for (vec_id, _), count, label in zip(
            rows, adjacency.sum(axis=1).tolist(), labels
        )
    )


def grouped(
    spark, rows: list[tuple], element_type: str = "double", **options
) -> Counter:
    embeddings_df = with_clashing_columns(
        create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )
    return collect_row_counts(find_near_duplicate_vectors(embeddings_df, **options))


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.997), (8, 0.9)])
def test_finds_near_duplicates_across_cell_boundaries(spark, length, threshold):
    vectors = (
        np.random.default_rng(length).normal(size=(1500, length)).astype(np.float32)
    )
    rows = list(enumerate(vectors.tolist()))
    expected = reference_groups(rows, threshold)
    assert grouped(spark, rows, "float", threshold=threshold, cell_rows=40) == expected
    assert sum(degree for _, degree, _, _ in expected) > 500


def test_handles_large_clusters_of_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(3)
    centroid, duplicate_vector = rng.normal(size=(2, 32))
    batches = [
        centroid + rng.normal(size=(400, 32)) * 0.25,
        np.tile(duplicate_vector, (300, 1)),
        # Vectors that differ only in magnitude fall into one oversized cell, whichever pivots are sampled.
        duplicate_vector * 2.0 ** np.arange(1, 301)[:, None],
        rng.normal(size=(200, 32)),
    ]
    rows = list(enumerate(rng.permutation(np.vstack(batches)).tolist()))
    assert grouped(spark, rows, cell_rows=30) == reference_groups(rows)


def test_handles_edge_case_vectors_and_ids(spark):
    unit_x = [1.0, 0.0, 0.0, 0.0, 0.0]
    rows = [
        *[
            (1, unit_x),
            (2, [19.0, 5.0, 3.0, 2.0, 1.0]),
            (3, [19.0, -5.0, 3.0, 2.0, 1.001]),
            (3, unit_x),
            (3, unit_x),
        ],
        *[
            (4, None),
            (5, []),
            (6, [0.0] * 5),
            (7, [0.0] * 5),
            (8, [1.0, None, 0.0, 0.0, 0.0]),
            (None, None),
        ],
        *[
            (9, [math.nan, *unit_x[1:]]),
            (10, [math.inf, *unit_x[1:]]),
            (11, [1.0, -math.inf, *unit_x[2:]]),
        ],
        *[
            (None, [1.0, 0.0]),
            (2**62, [3.0, 0.1]),
            (-7, [-3.0, 0.0]),
            (12, [2.0] * 50_000),
            (13, [2.5] * 50_000),
        ],
    ]
    expected = reference_groups(rows)
    assert grouped(spark, rows, cell_rows=1) == expected
    assert (2, 3, 1, False) in expected


def test_extreme_magnitudes_do_not_overflow(spark):
    assert grouped(spark, [(1, [1e300, 1e299]), (2, [1e-300, 1e-301])]) == Counter(
        [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not grouped(spark, [])


def test_job_matches_reference_on_sample_data(results, sample):
    expected = reference_groups(
        read_sample_rows(sample, "embeddings", "vec_id", "embedding")
    )
    assert collect_row_counts(results["embedding_duplicates"]) == expected
