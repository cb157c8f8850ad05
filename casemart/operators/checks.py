"""Data quality checks that fail a job before it publishes invalid data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """Raised when a table violates a constraint that the jobs depend on."""


def require_unique_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``DataCheckError`` with a sample value if ``key`` contains nulls or duplicates."""
    violations_df = (
        df.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    )
    for value, count in violations_df.take(1):
        reason = "is null" if value is None else f"repeats the value {value!r}"
        raise DataCheckError(f"{table_name}.{key} {reason} in {count} row(s)")


def require_referential_integrity(
    df: DataFrame, reference_df: DataFrame, key: str, table_name: str
) -> None:
    """Raise ``DataCheckError`` with a sample value if any ``key`` has no match in ``reference_df``."""
    for (value,) in (
        df.select(key).distinct().join(reference_df, key, "left_anti").take(1)
    ):
        raise DataCheckError(
            f"{table_name}.{key} holds {value!r}, which refers to nothing"
        )


def require_row_count(actual: int, expected: int, table_name: str) -> None:
    """Raise ``DataCheckError`` on a row count mismatch, which indicates dropped or duplicated rows."""
    if actual != expected:
        raise DataCheckError(
            f"{table_name} has {actual} rows where {expected} are expected"
        )
