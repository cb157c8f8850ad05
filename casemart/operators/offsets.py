"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.joins import splittable_join


def with_offsets(
    rows: DataFrame,
    name: str,
    size: str,
    *,
    by: Sequence[str] = (),
    section: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a column ``name`` containing the exclusive prefix sum of ``size`` within each ``by`` group.

    Rows are ordered by ``section`` and then by ``order``. Sections are summed independently, so a task
    processes one section's rows or one total per section, never a whole group. ``rows`` is read twice.
    """

    def sum_preceding(window: Window) -> Column:
        return F.coalesce(
            F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    section_keys = [*by, "_section"]
    rows = rows.withColumn("_section", section)
    totals_df = rows.groupBy(*section_keys).agg(F.sum(size).alias(size))
    base_offsets_df = totals_df.select(
        *section_keys,
        sum_preceding(Window.partitionBy(*by).orderBy("_section")).alias("_base"),
    )
    local_offsets_df = rows.withColumn(
        name, sum_preceding(Window.partitionBy(*section_keys).orderBy(*order))
    )
    joined_df = splittable_join(
        local_offsets_df, base_offsets_df, section_keys, nulls_match=True
    )
    return joined_df.withColumn(name, F.col(name) + F.col("_base")).drop(
        "_section", "_base"
    )
