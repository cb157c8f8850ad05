"""Per-key reductions and reshaping.

Reductions use aggregations rather than window functions: an aggregation reduces a hot key map-side
before the shuffle, while a window would send all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.ratios import safe_ratio


def max_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the maximum row per key, comparing the ``order_by`` columns in order. Nulls sort lowest.

    The result contains only the key and ordering columns, so it is deterministic even with ties.
    """
    max_row = F.max(F.struct(*order_by)).alias("best")
    return df.groupBy(key).agg(max_row).select(key, "best.*")


def concat_sorted(
    df: DataFrame, key: str, text_column: str, separator: str
) -> DataFrame:
    """Concatenate each key's non-null strings in ascending order, keeping duplicates. Null if there are none.

    Duplicates are shuffled as counts and expanded only in the result.
    """
    counts_df = df.groupBy(key, text_column).agg(
        F.count("*").cast("int").alias("times")
    )
    runs = F.sort_array(
        F.collect_list(
            F.when(F.col(text_column).isNotNull(), F.struct(text_column, "times"))
        )
    )

    def expand_run(run: Column) -> Column:
        repeats = F.repeat(
            F.concat(F.lit(separator), run[text_column]), run["times"] - 1
        )
        return F.concat(run[text_column], repeats)

    concatenated = F.array_join(F.transform(runs, expand_run), separator)
    return counts_df.groupBy(key).agg(
        F.when(F.size(runs) > 0, concatenated).alias(text_column)
    )


def share_within(amount_column: str, *keys: str) -> Column:
    """Return each row's fraction of the ``amount_column`` total, partitioned by ``keys``.

    This uses a window function and is intended for pre-aggregated, non-overlapping rows.
    """
    return safe_ratio(
        amount_column, F.sum(amount_column).over(Window.partitionBy(*keys))
    )


def unpivot_column_groups(
    df: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    names: Sequence[str],
    column_groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Unpivot column groups into one row per group, renaming each group's columns to ``names``."""
    structs = [
        F.struct(
            F.lit(group).alias(label_column),
            *(
                F.col(column).alias(name)
                for column, name in zip(columns, names, strict=True)
            ),
        )
        for group, columns in column_groups.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
