"""Partitioning and bucketing of stored tables."""

from __future__ import annotations

import hashlib
import math
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's partition directory value for nulls and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Bounds the number of directories in a manifest. Past this limit, buckets grow in size instead.
_MAX_BUCKETS = 4096
_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class Buckets:
    """A Spark hash bucketing spec for one column. The bucket count depends on row count, not key values.

    Attributes:
        rows_each: Target number of rows per bucket.
        count: Number of buckets, a power of two.
        crowded: Skewed keys, as strings, that would each exceed a bucket's target size. A bucketed join reads
            each bucket in one task, so these keys go to separate partitions that can be read in parallel.
    """

    column: str
    rows_each: int
    count: int = 1
    crowded: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.column}_bucket"

    def number(self) -> Column:
        """Return each row's bucket ID, or its bitwise complement for a skewed key."""
        bucket_id = F.pmod(F.hash(self.column), F.lit(self.count))
        return F.when(
            F.col(self.column).cast("string").isin(*self.crowded), -1 - bucket_id
        ).otherwise(bucket_id)

    def sized_for(self, row_count: int) -> Buckets:
        """Return a spec with enough buckets for ``row_count`` rows."""
        min_buckets = max(math.ceil(row_count / self.rows_each), 1)
        return Buckets(
            self.column,
            self.rows_each,
            min(1 << (min_buckets - 1).bit_length(), _MAX_BUCKETS),
        )

    def fitted_to(self, df: DataFrame, row_count: int) -> Buckets:
        """Return a spec sized for ``row_count`` stored rows, with the skewed keys detected in ``df``.

        There are always fewer skewed keys than buckets.
        """
        spec = self.sized_for(row_count)
        if spec.count == 1:
            return spec
        key_counts_df = df.groupBy(F.col(self.column).cast("string")).count().dropna()
        skewed_keys_df = key_counts_df.where(
            F.col("count") > max(self.rows_each, row_count / spec.count)
        )
        return replace(
            spec, crowded=tuple(sorted(key for key, _ in skewed_keys_df.collect()))
        )

    def are_outgrown_by(self, row_count: int) -> bool:
        return self.sized_for(row_count).count > 2 * self.count


@dataclass(frozen=True)
class Layout:
    """A table's directory layout: partitioned by ``columns``, then by bucket ID if ``buckets`` is set."""

    columns: tuple[str, ...] = ()
    buckets: Buckets | None = None

    @classmethod
    def from_json(cls, columns: Sequence[str], buckets: dict | None) -> Layout:
        return cls(
            tuple(columns),
            buckets and Buckets(**buckets | {"crowded": tuple(buckets["crowded"])}),
        )

    @property
    def levels(self) -> list[str]:
        return [*self.columns, *([self.buckets.name] if self.buckets else [])]

    def folders(self, available_columns: Sequence[str]) -> dict[str, Column]:
        """Return the directory value expression for each partition column derivable from ``available_columns``."""
        partition_exprs = {
            column: F.col(column)
            for column in self.columns
            if column in available_columns
        }
        if self.buckets and self.buckets.column in available_columns:
            partition_exprs[self.buckets.name] = self.buckets.number()
        return {
            column: F.coalesce(
                F.nullif(expr.cast("string"), F.lit("")), F.lit(_NULL_PARTITION)
            )
            for column, expr in partition_exprs.items()
        }

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the bucket ID partition column if the layout is bucketed."""
        return (
            df.withColumn(self.buckets.name, self.buckets.number())
            if self.buckets
            else df
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for evenly sized files, keeping small partitions together and splitting large ones."""
        return self.labelled(df).hint("rebalance", *self.levels) if self.levels else df

    def write(self, rebalanced_df: DataFrame, folder: str) -> None:
        writer = (
            rebalanced_df.write.partitionBy(*self.levels)
            if self.levels
            else rebalanced_df.write
        )
        if not self.buckets:
            writer.parquet(folder)
            return
        # Bucketed writes require a catalog table. This one is external, so dropping it keeps the files.
        table_name = f"casemart_{uuid.uuid4().hex}"
        key = self.buckets.column
        writer = (
            writer.bucketBy(self.buckets.count, key)
            .sortBy(key)
            .option("__globPaths__", False)
        )
        writer.saveAsTable(table_name, format="parquet", path=folder)
        rebalanced_df.sparkSession.sql(f"DROP TABLE {table_name}")

    def read_buckets(
        self,
        spark: SparkSession,
        schema: StructType,
        base_path: str,
        paths: Sequence[str],
    ) -> DataFrame:
        """Read partitions under ``base_path`` through an external catalog table so Spark can use their bucketing."""
        table_name = f"casemart_{hashlib.sha256(repr([base_path, *paths]).encode()).hexdigest()[:32]}"
        partition_columns = list(parse_partition_values(paths[0]))
        key = self.buckets.column
        extra_column_ddl = [
            f"`{column}` STRING"
            for column in partition_columns
            if column not in schema.names
        ]
        partition_specs = (
            ", ".join(
                f"`{column}` = {_quote_sql_string(value)}"
                for column, value in parse_partition_values(path).items()
            )
            for path in paths
        )
        with _CATALOG_LOCK:
            spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {table_name} ({", ".join([schema.toNullable().toDDL(), *extra_column_ddl])}) USING parquet
                PARTITIONED BY ({", ".join(f"`{column}`" for column in partition_columns)})
                CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {self.buckets.count} BUCKETS LOCATION {_quote_sql_string(base_path)}"""
            )
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS "
                + " ".join(f"PARTITION ({spec})" for spec in partition_specs)
            )
            return spark.table(table_name).select(*schema.names)


UNPARTITIONED = Layout()


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse partition columns and values from a path such as ``fy=2024/enquiry_reference_bucket=7``."""
    return {
        column: unquote(value)
        for column, value in (part.split("=", 1) for part in path.split("/"))
    }


def is_skewed_bucket(path: str) -> bool:
    """Return whether a bucket directory holds skewed keys."""
    return int(path.rpartition("=")[2]) < 0


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
