"""Pair consecutive rows in groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pair_consecutive_rows(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str],
    section: Column,
    order: Sequence[str],
) -> DataFrame:
    """Return consecutive row pairs per ``by`` group, with ``columns`` in ``earlier`` and ``later`` structs.

    Rows are ordered by ``section`` and then by ``order``. They are paired within each section first, then
    across section boundaries, so a task processes one section or only the first and last row of each.
    """
    section_window = Window.partitionBy(*by, "_section").orderBy(*order)
    rows = rows.select(
        *by, *order, section.alias("_section"), F.struct(*columns).alias("later")
    )
    pairs_df = rows.withColumns(
        {
            "earlier": F.lag("later").over(section_window),
            "_next": F.lead("later").over(section_window),
        }
    )
    group_window = Window.partitionBy(*by).orderBy("_section", *order)
    boundary_pairs_df = pairs_df.where("earlier IS NULL OR _next IS NULL").withColumn(
        "earlier", F.when(F.isnull("earlier"), F.lag("later").over(group_window))
    )
    return (
        pairs_df.unionByName(boundary_pairs_df)
        .where("earlier IS NOT NULL")
        .select(*by, "earlier", "later")
    )
