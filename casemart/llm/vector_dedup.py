"""Exact near-duplicate detection for embeddings, using a range join partitioned into Voronoi cells.

A cosine threshold is equivalent to a distance between unit vectors. Each vector's home cell is that of its
nearest pivot. The segment between two close vectors in different cells crosses the hyperplane bisecting the two
pivots, so by the triangle inequality one of them is within half that distance of the hyperplane. Each vector is
therefore replicated to every cell whose hyperplane is that close, and each cell independently compares these
replicas (``visitors``) with its own vectors (``residents``). The choice of pivots affects only cost, never the
result.

Matching pairs (links) are not materialized. Each cell emits a link count per vector, and only enough edges to
preserve its connected components. Identical vectors are deduplicated first.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.llm.arrays import union_sets
from casemart.llm.tasks import (
    TILE_COLUMNS,
    Columns,
    map_batches,
    map_cogroups,
    tile_skewed_keys,
)
from casemart.llm.units import binary_column, flat_bytes, list_column
from casemart.operators.graph import connected_components
from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join
from casemart.storage.store import create_empty_df
from casemart.storage.workspace import ScratchSpace, materialize

# Maximum number of elements in the pivot matrix that is broadcast to every task (32 MB).
_MAX_PIVOT_ELEMENTS = 1 << 22
# Number of cosine similarities computed per batch.
_COSINES_PER_BATCH = 1 << 21
# Unit vectors are quantised to multiples of 1 / scale for cell assignment, which makes their dot products exact.
_QUANTISATION_SCALE = 1 << 20
# Cells are joined in passes that each shuffle about this many copies of the vectors, to bound disk usage.
_REPLICAS_PER_PASS = 3
_JOIN_RESULT_SCHEMA = "node long, links long, root long"


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, *, cell_rows: int = 8192
) -> DataFrame:
    """Link all pairs of rows whose ``embedding`` cosine similarity is at least ``threshold``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has that id).
    ``cell_rows`` is the mean number of distinct vectors per pivot: lower means less computation but more replication.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Duplicate rows link to each other and get the same result.
    Null ids sort last. No other columns are read, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = embeddings.sparkSession
    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(field), "embedding").alias(field)
            for field in ("high", "low")
        )
    )
    rows = rows.withColumn(
        "digest", F.when(_is_valid_vector(F.col("embedding")), digest)
    )
    aggs = (
        F.min("vec_id").alias("least_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    distinct = rows.dropna(subset="digest").groupBy("digest").agg(*aggs)
    distinct = distinct.withColumns(
        {"node": F.monotonically_increasing_id(), "length": F.size("embedding")}
    )

    with ScratchSpace(spark, "vectors") as scratch:
        distinct = scratch.materialize(distinct, "distinct")
        join_results = [
            _range_join(
                distinct.where(F.col("length") == dim),
                vector_count,
                dim,
                threshold,
                cell_rows,
                scratch,
            )
            for dim, vector_count in distinct.groupBy("length")
            .count()
            .where("count > 1")
            .collect()
        ]
        matches = union_all(
            [
                create_empty_df(spark, StructType.fromDDL(_JOIN_RESULT_SCHEMA)),
                *join_results,
            ]
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(matches.select("node", "root"))
        nodes = distinct.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        nodes = nodes.selectExpr(
            "digest",
            "least_id",
            "component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        min_ids = (
            nodes.dropna(subset="component")
            .groupBy("component")
            .agg(F.min("least_id").alias("leader"))
        )
        labelled_nodes = splittable_join(nodes, min_ids, "component", "left")
        result = splittable_join(
            rows.drop("embedding"), labelled_nodes, "digest", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, least_id, vec_id) AS component_id",
        )
        return materialize(
            result.withColumn("kept", F.expr("vec_id <=> component_id")),
            "vector-groups",
        )


def _is_valid_vector(vector: Column) -> Column:
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # A null element makes array_contains return null instead of false, which also fails the check.
    return (
        ~F.array_contains(vector, F.lit(math.nan).cast("float"))
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _range_join(
    vectors: DataFrame,
    vector_count: int,
    dim: int,
    threshold: float,
    cell_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Self-join distinct vectors of equal dimension, returning each node's ``links`` count and ``root`` per cell."""
    cell_count = max(
        min(math.ceil(vector_count / cell_rows), _MAX_PIVOT_ELEMENTS // dim), 1
    )
    pivots = vectors.sparkSession.sparkContext.broadcast(
        _choose_pivots(vectors, vector_count, cell_count)
    )
    dtype = np.dtype(
        "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    )
    assignments = map_batches(
        vectors.select("node", "copies", "embedding"),
        partial(_assign_cells, pivots, threshold),
        "node long, copies long, vector binary, home int, cells array<int>",
        max(_COSINES_PER_BATCH // max(cell_count, dim), 1),
    )
    with ScratchSpace(vectors.sparkSession, "cells") as cell_scratch:
        assignments = cell_scratch.materialize(assignments, "routed")
        residents = assignments.withColumn("cell", F.col("home")).drop("cells")
        visitors = assignments.withColumn("cell", F.explode("cells")).drop("cells")
        limits = [2 * cell_rows, 8 * cell_rows]
        sides = tile_skewed_keys(
            residents,
            visitors,
            "cell",
            cell_scratch,
            size=F.lit(1),
            limits=limits,
            salt="node",
        )
        pass_count = min(
            math.ceil(
                (assignments.agg(F.avg(F.size("cells"))).first()[0] + 1)
                / _REPLICAS_PER_PASS
            ),
            cell_count,
        )

        def join_pass(pass_idx: int) -> DataFrame:
            inputs = (
                side.where(F.col("cell") % pass_count == pass_idx) for side in sides
            )
            return map_cogroups(
                *inputs,
                ["cell", *TILE_COLUMNS],
                partial(_join_cell, pivots, threshold, dtype),
                _JOIN_RESULT_SCHEMA,
            )

        return union_all(
            [
                scratch.materialize(join_pass(pass_idx), "found")
                for pass_idx in range(pass_count)
            ]
        )


def _choose_pivots(
    vectors: DataFrame, vector_count: int, cell_count: int
) -> np.ndarray:
    """Sample the vectors with the smallest digests, which is deterministic, and return their quantised unit vectors."""
    fraction = min((2 * cell_count + 64) / vector_count, 1)
    sample = vectors.where(F.col("digest.high") <= int(fraction * 2**64) - 2**63 - 1)
    return _quantise_unit_vectors(
        _to_matrix(
            sample.orderBy("digest")
            .limit(cell_count)
            .select("embedding")
            .toArrow()["embedding"]
        )
    )


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return embeddings.combine_chunks().flatten().to_numpy().reshape(len(embeddings), -1)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Scaling by a power of two is exact and prevents overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _quantise_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise and quantise vectors to integer values, so their dot products are identical on every machine."""
    scaled, norms = _rescale_vectors(vectors)
    return np.rint(scaled / norms * _QUANTISATION_SCALE)


def _assign_cells(pivots: Broadcast, threshold: float, rows: pa.Table) -> Columns:
    """Assign each vector its ``home`` cell and the ``cells`` it is replicated to, including the home cell."""
    vectors = _to_matrix(rows["embedding"])
    centres = pivots.value
    similarity = _quantise_unit_vectors(vectors) @ centres.T
    home_cells = similarity.argmax(axis=1)
    squared_norms = (centres**2).sum(axis=1)
    pivot_distances = np.sqrt(
        squared_norms[home_cells, None]
        + squared_norms
        - 2 * centres[home_cells] @ centres.T
    )
    # Half the threshold distance, plus a margin that exceeds the quantisation error.
    radius = math.sqrt(2 - 2 * threshold) / 2 * _QUANTISATION_SCALE + math.sqrt(
        vectors.shape[1]
    )
    row_indices, cells = np.nonzero(
        similarity.max(axis=1, keepdims=True) - similarity <= radius * pivot_distances
    )
    return {
        "node": rows["node"],
        "copies": rows["copies"],
        "vector": binary_column(
            vectors.ravel(), np.arange(len(rows) + 1) * vectors.shape[1]
        ),
        "home": home_cells,
        "cells": list_column(cells, row_indices, len(rows)),
    }


def _join_cell(
    pivots: Broadcast,
    threshold: float,
    dtype: np.dtype,
    residents: pa.Table,
    visitors: pa.Table,
) -> Columns:
    """Count the links between a cell's residents and visitors, and give each linked node its union-find ``root``."""
    if not len(residents) or not len(visitors):
        return {"node": [], "links": [], "root": []}
    rows = pa.concat_tables([residents, visitors], promote_options="default")
    nodes, copies, home_cells = (
        rows[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = flat_bytes(rows["vector"])[0].view(dtype).reshape(len(rows), -1)
    resident_vectors = _quantise_unit_vectors(vectors[: len(residents)]).astype(
        np.float32
    )
    # A float32 prefilter prunes most pairs. The margin exceeds the combined float32 and quantisation error.
    min_score = (
        threshold - (vectors.shape[1] + 8) * 2 / _QUANTISATION_SCALE
    ) * _QUANTISATION_SCALE**2

    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    batch_size = max(_COSINES_PER_BATCH // max(len(residents), vectors.shape[1]), 1)
    for start in range(len(residents), len(rows), batch_size):
        approx_scores = (
            _quantise_unit_vectors(vectors[start : start + batch_size]).astype(
                np.float32
            )
            @ resident_vectors.T
        )
        left_idx = np.flatnonzero(approx_scores.max(axis=1) >= min_score)
        if not len(left_idx):
            continue
        left_idx, right_idx = start + left_idx, np.flatnonzero(
            approx_scores[left_idx].max(axis=0) >= min_score
        )
        (left, left_norms), (right, right_norms) = _rescale_vectors(
            vectors[left_idx]
        ), _rescale_vectors(vectors[right_idx])
        adjacency = left @ right.T / (left_norms * right_norms.T) >= threshold
        # A pair may appear in both home cells. Count it only in the one whose pivot is nearer to its midpoint.
        pivot_diff = pivots.value[home_cells[0]] - pivots.value[home_cells[left_idx]]
        projection = (pivot_diff * _quantise_unit_vectors(vectors[left_idx])).sum(
            axis=1
        )[:, None] + pivot_diff @ _quantise_unit_vectors(vectors[right_idx]).T
        adjacency &= np.where(
            projection == 0, nodes[left_idx, None] < nodes[right_idx], projection > 0
        )
        link_counts[left_idx] += adjacency @ copies[right_idx]
        link_counts[right_idx] += copies[left_idx] @ adjacency
        _union_linked_sets(roots, left_idx, right_idx, adjacency)
    matched_idx = np.flatnonzero(link_counts)
    return {
        "node": nodes[matched_idx],
        "links": link_counts[matched_idx],
        "root": nodes[roots[matched_idx]],
    }


def _union_linked_sets(
    roots: np.ndarray, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> None:
    """Union the sets connected by an adjacency matrix, taking one edge per row and column in each iteration."""
    while (adjacency := adjacency & (roots[rows, None] != roots[columns])).any():
        row_mask = adjacency.any(axis=1)
        column_mask = adjacency.any(axis=0)
        union_sets(roots, rows[row_mask], columns[adjacency.argmax(axis=1)[row_mask]])
        union_sets(
            roots, columns[column_mask], rows[adjacency.argmax(axis=0)[column_mask]]
        )
