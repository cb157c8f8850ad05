"""Ingestion jobs for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.grouping import union_all
from casemart.operators.heavy_hitters import find_heavy_hitters
from casemart.sources.extracts import Extracts, count_live_rows, load_validated
from casemart.sources.schemas import DATABASE_TABLES, NUMBER


def load_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every extract's columns and key, cache its heavy keys, and count its live and deleted rows."""
    return count_live_rows(load_validated(spark, source_dir))


def find_hot_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign key values in at least 1% of a table's live rows, such as catch-all cases, clients or households."""
    extracts = Extracts.from_folder(spark, source_dir)
    return union_all(
        find_heavy_hitters(extracts.live_rows(table.name), column).select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "*",
        )
        for table in DATABASE_TABLES
        for column, data_type in table.columns.items()
        if data_type == NUMBER and column.endswith("_id") and column != table.key
    )
