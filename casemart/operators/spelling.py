"""Fuzzy string joins by edit distance, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import splittable_join


def fuzzy_join(
    input_df: DataFrame,
    reference_df: DataFrame,
    blocking_key: str,
    input_column: str,
    reference_column: str,
    max_edits: int,
) -> DataFrame:
    """Join rows that share ``blocking_key`` and whose strings are at most ``max_edits`` edits apart.

    The result has the columns of both sides and the Levenshtein ``distance``. Every matching pair
    is returned, possibly more than once.

    Each reference string is split into ``max_edits + 1`` segments. The edits cannot affect them all, so
    any match contains one segment unchanged and near its original position. Only rows that share such a
    segment are compared (Li et al., "Pass-Join: A Partition-based Method for Similarity Joins", 2011).
    The cost per string is at most linear in its length.
    """
    num_segments = max_edits + 1
    length = F.col("_length")
    segment = F.col("_piece")
    shift = F.col("_shift")

    def get_segment_start(segment_index: Column) -> Column:
        return F.floor(length * segment_index / num_segments).cast("int")

    def extract_segment(column: str, offset: Column) -> Column:
        start = get_segment_start(segment)
        return F.substring(
            column, start + offset + 1, get_segment_start(segment + 1) - start
        )

    def explode_range(low: Column | int, high: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(low), F.lit(high)))

    index_df = (
        reference_df.withColumn("_length", F.length(reference_column))
        .withColumn("_piece", explode_range(0, max_edits))
        .withColumn("_text", extract_segment(reference_column, F.lit(0)))
    )
    # At least one unchanged segment has, on each side, no more edits than there are segments on that side.
    length_diff = F.length(input_column) - length
    is_valid_shift = (F.abs(shift) <= segment) & (
        F.abs(length_diff - shift) <= max_edits - segment
    )
    probes_df = (
        input_df.withColumn(
            "_length",
            explode_range(
                F.length(input_column) - max_edits, F.length(input_column) + max_edits
            ),
        )
        .withColumn("_piece", explode_range(0, max_edits))
        .withColumn("_shift", explode_range(-max_edits, max_edits))
        .where(
            is_valid_shift & (length >= 0) & (get_segment_start(segment) + shift >= 0)
        )
        .withColumn("_text", extract_segment(input_column, shift))
    )
    return (
        splittable_join(
            probes_df, index_df, [blocking_key, "_length", "_piece", "_text"]
        )
        .drop("_length", "_piece", "_shift", "_text")
        .withColumn(
            "distance", F.levenshtein(input_column, reference_column, max_edits)
        )
        .where("distance >= 0")
    )
