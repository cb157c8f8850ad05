"""Load and validate the source tables for a run."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.checks import require_unique_key
from casemart.operators.grouping import union_all
from casemart.operators.heavy_hitters import HeavyKey, heavy_keys, salt_slices
from casemart.operators.selection import KeySet
from casemart.parallel import parallel_map
from casemart.sources.schemas import SKEWED_TABLES, SOURCE_TABLES, SourceTable
from casemart.storage.files import Folder, escape_glob_path
from casemart.storage.workspace import get_checkpoint_dir


class Extracts:
    """Source tables by name, each loaded lazily on first access.

    ``load_heavy_keys`` returns a table's heavy keys. If omitted, they are computed on first use.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        load_heavy_keys: Callable[[str], list[HeavyKey]] | None = None,
    ):
        self._all_rows = cache(load_table)
        self._live_rows = cache(
            lambda name: self.all_rows(name).where(SOURCE_TABLES[name].is_live())
        )
        self._heavy_keys = cache(load_heavy_keys or self._count_heavy_keys)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Extracts:
        """Read ``<folder>/<table>.parquet`` using the declared schemas.

        A table's columns are validated on load. A declared schema alone would read a missing column
        as null, so a missing soft-delete marker would make every deleted row appear live.

        Heavy keys are computed once per version of a table's files and cached in the shared checkpoint directory.
        """

        def load_table(name: str) -> DataFrame:
            SOURCE_TABLES[name].require_columns(spark.read.parquet(_path(folder, name)))
            return spark.read.schema(SOURCE_TABLES[name].ddl).parquet(
                _path(folder, name)
            )

        def load_heavy_keys(name: str) -> list[HeavyKey]:
            cache_dir = Folder(
                spark, f"{get_checkpoint_dir(spark)}/casemart/heavy-keys"
            )
            cache_file = (
                hashlib.sha256(
                    Folder(spark, folder).stamp(f"{name}.parquet").encode()
                ).hexdigest()
                + ".json"
            )
            if cache_dir.has(cache_file):
                return [
                    HeavyKey(*entry)
                    for entry in json.loads(cache_dir.read_text(cache_file))
                ]
            computed_keys = extracts._count_heavy_keys(name)
            with suppress(FileExistsError):
                cache_dir.create_text(cache_file, json.dumps(sorted(computed_keys)))
            return computed_keys

        extracts = cls(load_table, load_heavy_keys)
        return extracts

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> Extracts:
        """Create extracts from existing DataFrames. Only the tables that the jobs read are required."""

        def load_table(name: str) -> DataFrame:
            if name not in frames:
                raise KeyError(f"this job needs the source table {name!r}")
            SOURCE_TABLES[name].require_columns(frames[name])
            return frames[name].select(*SOURCE_TABLES[name].columns)

        return cls(load_table)

    def replacing(self, **frames: DataFrame) -> Extracts:
        """Return a copy with the named tables overridden by the given DataFrames."""
        overrides = Extracts.from_frames(frames)

        def get_source(name: str) -> Extracts:
            return overrides if name in frames else self

        return Extracts(
            lambda name: get_source(name).all_rows(name),
            lambda name: get_source(name).heavy_keys(name),
        )

    def narrowed_to(self, **frames: DataFrame) -> Extracts:
        """Like ``replacing``, but for subsets of these tables. Reuses the original tables' heavy keys."""
        return Extracts(self.replacing(**frames).all_rows, self.heavy_keys)

    def referring_to(self, columns: Mapping[str, str], ids: DataFrame) -> Extracts:
        """Return a copy with each table in ``columns`` filtered to rows whose given column matches one of ``ids``."""
        key_set = KeySet(ids.toDF("_id").dropna())
        filtered_tables = {
            name: key_set.matching(
                self.all_rows(name).withColumnRenamed(column, "_id")
            ).withColumnRenamed("_id", column)
            for name, column in columns.items()
        }
        return self.narrowed_to(**filtered_tables)

    def all_rows(self, name: str) -> DataFrame:
        """Return a table including its soft-deleted rows."""
        return self._all_rows(name)

    def live_rows(self, name: str) -> DataFrame:
        """Return a table excluding its soft-deleted rows."""
        return self._live_rows(name)

    def heavy_keys(self, name: str) -> list[HeavyKey]:
        """Return the values of a table's skewed column that each account for at least 1% of its live rows."""
        return self._heavy_keys(name)

    def salt_slices(self, name: str) -> dict[Any, int]:
        """Return the salt bucket counts per key for ``salted_join``. These affect performance only, not results."""
        return salt_slices(self.all_rows(name).sparkSession, self.heavy_keys(name))

    def _count_heavy_keys(self, name: str) -> list[HeavyKey]:
        return heavy_keys(self.live_rows(name), SOURCE_TABLES[name].crowds_on)


def _path(folder: str, name: str) -> str:
    return escape_glob_path(f"{folder}/{name}.parquet")


def load_with_heavy_keys(spark: SparkSession, folder: str) -> Extracts:
    """Load a folder of extracts and precompute its heavy keys, so join planning does not have to scan for them."""
    extracts = Extracts.from_folder(spark, folder)
    parallel_map(spark, extracts.heavy_keys, (table.name for table in SKEWED_TABLES))
    return extracts


def load_validated(spark: SparkSession, folder: str) -> Extracts:
    """Like ``load_with_heavy_keys``, but also validate every table's columns and key uniqueness."""
    extracts = Extracts.from_folder(spark, folder)

    def validate(table: SourceTable) -> None:
        df = extracts.all_rows(table.name)
        if table.key:
            require_unique_key(df, table.key, table.name)
        if table.crowds_on:
            extracts.heavy_keys(table.name)

    parallel_map(spark, validate, SOURCE_TABLES.values())
    return extracts


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when any extract file is added, removed or rewritten. Reads only metadata."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([_path(folder, name) for name in SOURCE_TABLES])
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files_df.agg(F.count("*"), digest).first())


def count_live_rows(
    extracts: Extracts, names: Iterable[str] = SOURCE_TABLES
) -> DataFrame:
    """Return total, live and deleted row counts for each source table, including empty tables."""
    counts_df = union_all(
        extracts.all_rows(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(SOURCE_TABLES[name].is_live()).alias("live_rows"),
        )
        for name in names
    )
    return counts_df.withColumn("deleted_rows", F.col("row_count") - F.col("live_rows"))
