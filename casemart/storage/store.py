"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory, and a small manifest file then lists the directories that make up
each table::

    <folder>/tables/<table>/write=<id>/[<partition>/][<bucket>/]...parquet
    <folder>/manifests/0000000007.json

Readers use the latest manifest. A job that fails before writing its manifest leaves no visible
changes, so it is safe to retry. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.operators.selection import KeySet
from casemart.storage.files import Folder, escape_glob_path
from casemart.storage.layout import (
    UNPARTITIONED,
    Buckets,
    Layout,
    parse_partition_values,
    is_skewed_bucket,
)
from casemart.storage.workspace import make_unique_path

_WRITE_PREFIX = "write="
# A partition is compacted once it spans more than this many writes.
_MAX_WRITES = 8


class Snapshot:
    """A view of a store's tables as of one manifest, isolated from later changes.

    Attributes:
        version: Number of commits as of this snapshot; 0 for an empty store.
        notes: Metadata that jobs committed with the tables, such as their progress.
    """

    def __init__(self, spark: SparkSession, folder: str, manifest: dict[str, Any]):
        self._spark = spark
        self._folder = folder
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def has(self, table: str) -> bool:
        return table in self._tables

    def paths(self, table: str) -> list[str]:
        """Return the table's data directories, for readers other than Spark."""
        return [
            f"{self._table_folder(table)}/{path}"
            for path in self._entry(table)["paths"]
        ]

    def read(self, table: str) -> DataFrame:
        return self._read(table, self._entry(table)["paths"])

    def read_near(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read a table, pruning partitions that cannot contain the keys in ``keys_df``."""
        entry = self._entry(table)
        schema = self._schema(table)
        partition_exprs = self.layout(table).folders(keys_df.columns)
        if (
            len(
                {
                    _get_partition_values(path, partition_exprs)
                    for path in entry["paths"]
                }
            )
            < 2
        ):
            return self.read(table)
        typed_keys_df = keys_df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in schema
                if field.name in keys_df.columns
            )
        )
        target_partitions = set(
            map(
                tuple,
                typed_keys_df.select(*partition_exprs.values()).distinct().collect(),
            )
        )
        return self._read(
            table,
            [
                path
                for path in entry["paths"]
                if _get_partition_values(path, partition_exprs) in target_partitions
            ],
        )

    def read_bucketed(self, table: str) -> DataFrame:
        """Read a table without its skewed keys. Joins and aggregations on the bucket column need no shuffle."""
        paths = [
            path for path in self._entry(table)["paths"] if not is_skewed_bucket(path)
        ]
        if not paths:
            return self._read(table, paths)
        return self.layout(table).read_buckets(
            self._spark, self._schema(table), self._table_folder(table), paths
        )

    def read_crowded(self, table: str) -> DataFrame:
        """Read the rows with skewed keys, which ``read_bucketed`` excludes."""
        return self._read(
            table,
            [path for path in self._entry(table)["paths"] if is_skewed_bucket(path)],
        )

    def layout(self, table: str) -> Layout:
        return Layout.from_json(**self._entry(table)["layout"])

    def row_count(self, table: str) -> int:
        """Return the table's row count, as recorded at write time."""
        return self._entry(table)["rows"]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def _entry(self, table: str) -> dict[str, Any]:
        if not self.has(table):
            raise FileNotFoundError(
                f"no table {table!r} has been published in {self._folder}"
            )
        return self._tables[table]

    def _table_folder(self, table: str) -> str:
        return f"{self._folder}/tables/{table}"

    def _read(self, table: str, paths: Sequence[str]) -> DataFrame:
        schema = self._schema(table)
        if not paths:
            return create_empty_df(self._spark, schema)
        base_path = self._table_folder(table)
        return (
            self._spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(escape_glob_path(f"{base_path}/{path}") for path in paths))
            .select(*schema.names)
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class Transaction(Snapshot):
    """The uncommitted next version of a store. It reads its own writes, which other readers cannot yet see."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        placed: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df``, and return the stored table.

        ``placed`` holds additional rows that are already clustered so that each task writes only a few
        partitions. They are not shuffled.
        """
        paths, row_count = self._write(table, df, layout, placed)
        metadata = {"schema": df.schema.jsonValue(), "layout": asdict(layout)}
        self._tables[table] = {**metadata, "paths": paths, "rows": row_count}
        self._grow_buckets(table)
        return self.read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        placed: DataFrame | None = None,
    ) -> DataFrame:
        """Append ``df`` and any ``placed`` rows, and return only the appended rows as stored.

        ``layout`` applies only when the table does not exist yet.
        """
        if not self.has(table):
            return self.replace(table, df, layout, placed)
        entry = self._entry(table)
        schema = self._schema(table)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{table} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        new_paths, row_count = self._write(table, df, self.layout(table), placed)
        entry.update(paths=entry["paths"] + new_paths, rows=entry["rows"] + row_count)
        write_counts = Counter(map(_get_partition_path, entry["paths"]))
        self._rewrite(
            table,
            [
                path
                for path in entry["paths"]
                if write_counts[_get_partition_path(path)] > _MAX_WRITES
            ],
        )
        self._grow_buckets(table)
        return self._read(table, new_paths)

    def merge(
        self,
        table: str,
        df: DataFrame,
        keys_df: DataFrame,
        layout: Layout = UNPARTITIONED,
    ) -> None:
        """Delete the stored rows that match ``keys_df``, and insert ``df``.

        Partitions are pruned on the key columns, and only directories that contain a match are rewritten.
        Retained rows are copied without a shuffle until merges have left enough files to trigger
        compaction. Key matching is null-safe, and the merge is idempotent.
        """
        if not self.has(table):
            self.replace(table, df, layout)
            return
        key_set = KeySet(keys_df)
        candidates_df = self.read_near(table, keys_df).select(
            *keys_df.columns, F.input_file_name().alias("_file")
        )
        matched_files_df = key_set.matching(candidates_df).select("_file").distinct()
        matched_dirs_df = matched_files_df.select(
            F.regexp_extract("_file", f".*/({_WRITE_PREFIX}.*)/", 1)
        ).distinct()
        affected_paths = [unquote(folder) for (folder,) in matched_dirs_df.collect()]
        existing_df = self._read(table, affected_paths)
        shuffled_df, unshuffled_df = key_set.others(existing_df)
        df = shuffled_df.unionByName(df)
        if len(existing_df.inputFiles()) >= _MAX_WRITES * len(affected_paths):
            df = unshuffled_df.unionByName(df)
            unshuffled_df = None
        self._forget(table, affected_paths)
        self._entry(table)["rows"] -= existing_df.count()
        self.append(table, df, placed=unshuffled_df)

    def rebucket(self, table: str, buckets: Buckets) -> None:
        """Rewrite a table with the given bucketing spec, unless it already uses it. The data is unchanged."""
        layout = self.layout(table)
        if layout.buckets != buckets:
            self.replace(table, self.read(table), Layout(layout.columns, buckets))

    def compact(self, table: str) -> None:
        """Compact a whole table into evenly sized files. The data is unchanged."""
        self._rewrite(table, self._entry(table)["paths"])

    def drop(self, table: str) -> None:
        """Drop a table from the next version if it exists. Its files are not deleted."""
        self._tables.pop(table, None)

    def manifest(self) -> dict[str, Any]:
        return {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }

    def _grow_buckets(self, table: str) -> None:
        """Rebucket once buckets exceed twice their target size. The amortized cost is about one rewrite per row."""
        buckets = self.layout(table).buckets
        row_count = self.row_count(table)
        if buckets and buckets.are_outgrown_by(row_count):
            self.rebucket(table, buckets.fitted_to(self.read(table), row_count))

    def _rewrite(self, table: str, paths: Sequence[str]) -> None:
        if paths:
            compacted_paths, _ = self._write(
                table, self._read(table, paths).hint("rebalance"), self.layout(table)
            )
            self._forget(table, paths)
            self._entry(table)["paths"] += compacted_paths

    def _forget(self, table: str, paths: Iterable[str]) -> None:
        entry = self._entry(table)
        entry["paths"] = sorted(set(entry["paths"]) - set(paths))

    def _write(
        self, table: str, df: DataFrame, layout: Layout, placed: DataFrame | None = None
    ) -> tuple[list[str], int]:
        """Write rows to a new directory, and return its partition paths and the row count."""
        base_path = self._table_folder(table)
        path = (
            f"{_WRITE_PREFIX}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        output_df = layout.gathered(df)
        if placed is not None:
            output_df = output_df.unionByName(layout.labelled(placed))
        # Count in the write tasks, after the last shuffle, so that retried tasks are not double-counted.
        observation = Observation()
        layout.write(
            output_df.observe(observation, F.count("*").alias("rows")),
            f"{base_path}/{path}",
        )
        partition_dirs = Folder(self._spark, base_path).paths(
            "/".join([path, *(f"{name}=*" for name in layout.levels)])
        )
        return [
            folder.removeprefix(f"{base_path}/") for folder in partition_dirs
        ], observation.get["rows"]


def _get_partition_values(
    path: str, partition_columns: Iterable[str]
) -> tuple[str, ...]:
    return tuple(map(parse_partition_values(path).get, partition_columns))


def _get_partition_path(path: str) -> str:
    return unquote(path.partition("/")[2])


def _manifest_name(version: int) -> str:
    return f"{version:010}.json"


class Store:
    """A versioned collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Open the store at ``folder``, defaulting to a new one in the shared checkpoint directory."""
        self._spark = spark
        self._manifests = Folder(
            spark, f"{folder or make_unique_path(spark, 'output')}/manifests"
        )
        self.folder = self._manifests.path.removesuffix("/manifests")

    def current(self) -> Snapshot:
        return Snapshot(self._spark, self.folder, self._newest_manifest())

    def at(self, version: int) -> Snapshot:
        return Snapshot(
            self._spark,
            self.folder,
            json.loads(self._manifests.read_text(_manifest_name(version))),
        )

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Open a multi-table transaction that commits atomically if the block exits without an error."""
        txn = Transaction(self._spark, self.folder, self._newest_manifest())
        yield txn
        manifest = txn.manifest()
        self._manifests.create_text(
            _manifest_name(manifest["version"]), json.dumps(manifest)
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction, and return the stored table."""
        with self.publishing() as txn:
            return txn.replace(table, df)

    def superseded(self) -> list[str]:
        """Return the unreferenced data directories left by earlier versions and failed runs.

        They are safe to delete when no job is writing to the store or reading an earlier version.
        """
        referenced_dirs = {
            f"{self.folder}/tables/{table}/{path.partition('/')[0]}"
            for table, entry in self._newest_manifest().get("tables", {}).items()
            for path in entry["paths"]
        }
        write_dirs = Folder(self._spark, self.folder).paths(
            f"tables/*/{_WRITE_PREFIX}*"
        )
        return [path for path in write_dirs if path not in referenced_dirs]

    def _newest_manifest(self) -> dict[str, Any]:
        name = self._manifests.last_name("*.json")
        return json.loads(self._manifests.read_text(name)) if name else {}
