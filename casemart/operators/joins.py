"""Join helpers that handle data skew.

Spark broadcasts a side whose estimated or measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. This module adds a broadcast hint only
when the row count is known.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hash table of this many rows with a few numeric columns takes about 32 MB.
_MAX_BROADCAST_ROWS = 400_000


def broadcast_if_few(keys_df: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it is within the row limit.

    Broadcasting avoids shuffling the other side of a join. Larger tables are returned unchanged.
    """
    return F.broadcast(keys_df) if keys_df.count() <= _MAX_BROADCAST_ROWS else keys_df


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialised table is within the auto-broadcast threshold, without running a job."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def splittable_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join in a form that lets adaptive query execution (AQE) split a hot key across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A side that was just grouped by the join
    key, as most lookups are, silently disables this. Also joining on an opaque copy of a key forces
    dedicated shuffles whose partitioning no other operator can reuse. The original keys stay in the
    condition, so filters on them are still pushed down to the scans of both sides.

    Use a plain join when the left side is unique on the key, since it cannot be skewed.
    ``how`` is "inner", "left", "left_semi" or "left_anti". Join keys appear once in the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how!r} join cannot be split by its left side")
    join_keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    key_pairs = {**right_aliases, "_left_copy": "_right_copy"}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"`{left_key}` {equality_op} `{right_key}`"
        for left_key, right_key in key_pairs.items()
    )
    left_keyed_df = left_df.selectExpr(
        "*", _opaque_key_expr(join_keys[0], "_left_copy")
    )
    right_keyed_df = right_df.selectExpr(
        "*", _opaque_key_expr(join_keys[0], "_right_copy")
    ).withColumnsRenamed(right_aliases)
    return left_keyed_df.join(right_keyed_df, F.expr(condition), how).drop(
        "_left_copy", *key_pairs.values()
    )


def add_lookup_columns(
    df: DataFrame, lookup_df: DataFrame, lookup_keys: Mapping[str, Column]
) -> DataFrame:
    """Add one column per entry in ``lookup_keys`` by looking up its expression in a ``(key, value)`` table.

    Keys in ``lookup_df`` must be unique. The lookups are left joins that support AQE skew splitting and
    reuse a single broadcast or shuffle of the lookup table.
    """
    entries_df = lookup_df.toDF("key", "value").selectExpr(
        _opaque_key_expr("key", "key"), "value"
    )
    df = df.withColumns({f"_left_{name}": key for name, key in lookup_keys.items()})
    for name in lookup_keys:
        condition = F.expr(f"`_left_{name}` = `_right_{name}`")
        df = df.join(entries_df.toDF(f"_right_{name}", name), condition, "left")
    return df.drop(
        *(f"_{side}_{name}" for side in ("left", "right") for name in lookup_keys)
    )


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row global aggregate to every row using a broadcast cross join.

    A scalar subquery would give the same result, but it starts late and reuses the main query's
    completed shuffles. Spark then skips re-planning it, so its skewed joins are not split.
    """
    return df.crossJoin(F.broadcast(totals_df))


def _opaque_key_expr(key: str, alias: str) -> str:
    """Return a SQL expression that equals ``key`` but that the optimiser does not treat as an alias of it."""
    return f"greatest(`{key}`, `{key}`) AS `{alias}`"


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, slice_counts: Mapping[Any, int]
) -> DataFrame:
    """Inner join with the hot keys of ``df`` salted before the shuffle.

    ``slice_counts`` comes from ``salt_slices``. Only the lookup rows for hot keys are replicated,
    whereas AQE would re-read a whole lookup partition for every split. The salt is a hash of the
    row, so a retried task sends every row to the same partition. Exact duplicates share a salt
    and are left to AQE skew splitting.
    """
    if not slice_counts:
        return splittable_join(df, lookup_df, key)
    return splittable_join(
        *_add_salt(df, lookup_df, key, slice_counts), [key, "_salt"]
    ).drop("_salt")


def compute_hot_key_slices(keys_df: DataFrame, target_rows: float) -> dict[Any, int]:
    """Return slice counts for values of a single column that exceed one slice of ``target_rows / 2`` rows."""
    counts_df = (
        keys_df.dropna()
        .groupBy(*keys_df.columns)
        .count()
        .where(F.col("count") > target_rows / 2)
    )
    return {
        key: math.ceil(2 * count / target_rows) for key, count in counts_df.collect()
    }


def bucketed_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    slice_counts: Mapping[Any, int],
    num_buckets: int,
) -> DataFrame:
    """Perform a salted join on an integer key, hash-partitioned by the key cast to a string.

    The result can be written to matching buckets without another shuffle. Only the additional slices of
    hot keys land in other buckets. AQE skew splitting does not apply, so ``slice_counts`` should include
    every key that would overfill a bucket. The salt includes the source partition ID to spread exact duplicates.
    """
    bucket_key = F.concat_ws(
        "#",
        F.col(key).cast("string"),
        F.nullif(F.col("_salt"), F.lit(0)).cast("string"),
    )
    left_df, right_df = (
        side_df.where(F.col(key).isNotNull())
        .withColumn("_place", bucket_key)
        .drop("_salt")
        .repartition(num_buckets, "_place")
        for side_df in _add_salt(
            df, lookup_df, key, slice_counts, F.spark_partition_id()
        )
    )
    return left_df.drop(key).join(right_df, "_place").drop("_place")


def _add_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    slice_counts: Mapping[Any, int],
    *seeds: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides, replicating each lookup row once per salt value of its key."""
    if not slice_counts:
        return df.withColumn("_salt", F.lit(0)), lookup_df.withColumn("_salt", F.lit(0))
    key_type = df.schema[key].dataType
    map_entries = [
        (F.lit(value).cast(key_type), F.lit(count))
        for value, count in slice_counts.items()
    ]
    slice_count = F.try_element_at(
        F.create_map(*(c for entry in map_entries for c in entry)), F.col(key)
    )
    salt = F.coalesce(F.pmod(F.hash(*df.columns, *seeds), slice_count), F.lit(0))
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(slice_count, F.lit(1)) - 1)
    )
    return df.withColumn("_salt", salt), lookup_df.withColumn("_salt", exploded_salts)
