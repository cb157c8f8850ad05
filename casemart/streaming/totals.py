"""Merge a batch into stored running aggregates, reading and writing only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.grouping import union_all
from casemart.storage.layout import Layout
from casemart.storage.store import Transaction


def upsert(
    txn: Transaction,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    layout: Layout,
) -> None:
    """Upsert ``updates`` (one row per key), using ``combine`` to merge each key's existing and new rows."""
    if not txn.has(table):
        txn.replace(table, updates, layout)
        return
    with _cached(updates):
        updated_keys = updates.select(*keys)
        existing_rows = _null_safe_filter_join(
            txn.read_near(table, updated_keys), updated_keys, "left_semi"
        )
        txn.merge(table, combine(existing_rows.unionByName(updates)), updated_keys)


def update_aggregates(
    txn: Transaction,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    distinct: Mapping[str, str],
) -> None:
    """Add a batch to per-key ``sums`` and exact ``distinct`` counts (both map output name to input column).

    A second table stores the values already counted for each key, one per row. Distinct counts are
    incremented only for values missing from that table, so a key's values are never collected in one place.
    Both tables are partitioned by the first key.
    """
    counted_table = f"{table}_counted"
    layout = Layout((keys[0],))

    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in (*sums, *distinct)
        )
        return df.groupBy(*keys).agg(*sum_exprs)

    with _cached(rows):
        distinct_columns = [
            F.col(column).alias(name) for name, column in distinct.items()
        ]
        unseen_values = rows.unpivot(
            list(keys), distinct_columns, "counter", "value"
        ).distinct()
        if txn.has(counted_table):
            # Semi join first to avoid shuffling the stored values when the batch is small.
            seen_values = _null_safe_filter_join(
                txn.read_near(counted_table, rows), unseen_values, "left_semi"
            )
            unseen_values = _null_safe_filter_join(
                unseen_values, seen_values, "left_anti"
            )
        appended_values = txn.append(counted_table, unseen_values, layout)
        increments = [
            (F.col("counter") == name).cast("long").alias(name) for name in distinct
        ]
        sum_columns = [F.col(column).alias(name) for name, column in sums.items()]
        deltas = union_all(
            [
                rows.select(*keys, *sum_columns),
                appended_values.select(*keys, *increments),
            ]
        )
        upsert(txn, table, sum_by_key(deltas), keys, sum_by_key, layout)


def _null_safe_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join. Keys are unique in ``rows``, so no skew handling is needed."""
    key_aliases = {name: f"_key_{name}" for name in keys.columns}
    conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in key_aliases.items()
    ]
    return rows.join(keys.withColumnsRenamed(key_aliases), conditions, how)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for reuse. Materialising the cache also gives the optimiser accurate size statistics."""
    rows.persist()
    try:
        rows.count()
        yield
    finally:
        rows.unpersist()
