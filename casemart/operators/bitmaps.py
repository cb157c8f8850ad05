"""Exact, mergeable distinct counts using bitmaps.

Distinct counts are not additive across cube cells, but bitmaps can be merged. Once each cell's members are
encoded as bitmaps, any subtotal can be computed from the bitmaps alone.

Each bitmap is a single 64-bit integer, which Spark merges in a hash aggregate. Bitmaps from
``bitmap_construct_agg`` take 4 kB regardless of cardinality and require a sort to merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_member_bitmaps(
    df: DataFrame,
    keys: Sequence[str],
    member_columns: Sequence[str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Build a member ``bitmap`` and the ``sums`` for each combination of ``keys`` and ``bucket``.

    ``member_columns`` may have any type, and null counts as a value. Each bitmap covers 64 consecutive ids, so
    members are assigned dense ids, with members of the same cells adjacent. This keeps the bitmaps dense even
    when the source ids are sparse. The ids are only consistent within one evaluation, so materialize the
    result before reusing it.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    member_cells_df = df.groupBy(*dict.fromkeys([*keys, *member_columns])).agg(
        F.struct(*keys, *sum_exprs).alias("cell")
    )
    members_df = member_cells_df.groupBy(*member_columns).agg(
        F.sort_array(F.collect_list("cell")).alias("cells")
    )
    indexed_df = members_df.sortWithinPartitions("cells", *member_columns).withColumn(
        "number", F.monotonically_increasing_id()
    )
    return (
        indexed_df.select("number", F.inline("cells"))
        .groupBy(*keys, F.expr("number DIV 64").alias("bucket"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bitmap"),
            *sum_exprs,
        )
    )


def count_distinct_members(
    bitmaps_df: DataFrame,
    keys: Sequence[str],
    fixed_keys: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute the distinct ``members`` count and ``sums`` for every subset of ``keys``, within ``fixed_keys``.

    ``level`` is a bitmask of the rolled-up keys, with the first key as the most significant bit.
    """
    common_keys = [*fixed_keys, "bucket"]
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    grouping_sets = [
        [*subset, *common_keys]
        for size in range(len(keys) + 1)
        for subset in combinations(keys, size)
    ]
    level = F.shiftright(F.grouping_id(), len(common_keys)).cast("int").alias("level")
    return (
        bitmaps_df.groupingSets(grouping_sets, *keys, *common_keys)
        .agg(level, F.bit_count(F.bit_or("bitmap")).alias("members"), *sum_exprs)
        .groupBy("level", *keys, *fixed_keys)
        .agg(F.sum("members").alias("members"), *sum_exprs)
    )
