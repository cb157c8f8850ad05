"""Detect heavy hitters: skewed keys that account for a large share of a table's rows."""

from __future__ import annotations

import math
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.joins import with_totals

# A heavy hitter accounts for at least 1/N of the rows, so there are at most N of them.
_MAX_HEAVY_KEYS = 100
# Keys with fewer rows are not worth salting, regardless of their share.
_MIN_HOT_KEY_ROWS = 2000
# Limit each hot key slice to a quarter of an average partition so that slices distribute evenly.
_SLICES_PER_PARTITION = 4


class HeavyKey(NamedTuple):
    key: Any
    n_rows: int
    share: float


def find_heavy_hitters(df: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``n_rows`` and ``share`` for each key in at least 1% of the rows with a non-null key."""
    counts_df = (
        df.select(F.col(key).alias("key"))
        .dropna()
        .groupBy("key")
        .agg(F.count("*").alias("n_rows"))
    )
    with_total_df = with_totals(
        counts_df, counts_df.agg(F.sum("n_rows").alias("total"))
    )
    heavy_hitters_df = with_total_df.where(f"n_rows * {_MAX_HEAVY_KEYS} >= total")
    return heavy_hitters_df.selectExpr("key", "n_rows", "n_rows / total AS share")


def heavy_keys(df: DataFrame, key: str) -> list[HeavyKey]:
    """Collect the result of ``find_heavy_hitters`` to the driver. This triggers a Spark job."""
    return [HeavyKey(*row) for row in find_heavy_hitters(df, key).collect()]


def salt_slices(spark: SparkSession, heavy_hitters: list[HeavyKey]) -> dict[Any, int]:
    """Return the slice count per hot key for ``salted_join``, based on the number of shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slice_counts = {
        key: math.ceil(share * num_partitions * _SLICES_PER_PARTITION)
        for key, n_rows, share in heavy_hitters
        if n_rows >= _MIN_HOT_KEY_ROWS
    }
    return {key: count for key, count in slice_counts.items() if count > 1}
