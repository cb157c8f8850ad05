"""Change detection between two snapshots of a table with no row ids or update timestamps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Iterable[str], seed: str = "") -> Column:
    """Return a null-aware 64-bit hash. Spark's hash skips nulls, so it would miss a value shifting between columns."""
    return F.expr(
        f"xxhash64('{seed}', "
        + ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
        + ")"
    )


def compute_group_digests(
    df: DataFrame, keys: Sequence[str | Column], *agg_exprs: Column
) -> DataFrame:
    """Compute ``n_rows``, an order-independent ``digest`` and any extra ``agg_exprs`` for each key.

    Summing the hashes lets hot keys be aggregated map-side and keeps duplicate rows from cancelling out.
    The high and low 32 bits are summed separately to avoid overflow.
    """
    hashed_df = df.withColumn("_hash", row_hash(df.columns))
    digest_sql = "xxhash64(count(*), sum(shiftright(_hash, 32)), sum(shiftright(shiftleft(_hash, 32), 32)))"
    return hashed_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.expr(digest_sql).alias("digest"), *agg_exprs
    )


def find_changed_keys(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys whose ``digest`` differs, or is null or missing on either side. Expects one digest per key."""
    digests_df = before_df.select(*keys, "digest").unionByName(
        after_df.select(*keys, "digest")
    )
    is_changed = F.expr("count(digest) < 2 OR min(digest) != max(digest)").alias(
        "_differs"
    )
    return digests_df.groupBy(*keys).agg(is_changed).where("_differs").select(*keys)


def count_changes(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Count ``rows_removed`` and ``rows_added`` per changed key, comparing full rows and counting duplicates."""
    signed_df = before_df.withColumn("_gain", F.lit(-1)).unionByName(
        after_df.withColumn("_gain", F.lit(1))
    )
    net_changes_df = (
        signed_df.groupBy(*before_df.columns)
        .agg(F.sum("_gain").alias("_gain"))
        .where("_gain != 0")
    )
    return net_changes_df.groupBy(key).agg(
        F.expr("sum(greatest(-_gain, 0))").alias("rows_removed"),
        F.expr("sum(greatest(_gain, 0))").alias("rows_added"),
    )
