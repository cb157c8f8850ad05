"""Helpers for running NumPy and Arrow code in Spark tasks, on chunks of bounded size.

A task function takes Arrow tables and returns its output as a mapping from column name to array.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.llm.arrays import lengths_to_offsets
from casemart.operators.joins import broadcast_if_few, splittable_join
from casemart.storage.files import Folder
from casemart.storage.workspace import ScratchSpace, make_unique_path

Columns = Mapping[str, Any]

# The low bits of a chunk id are its index within the partition, and the high bits are the partition id.
CHUNK_BITS = 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64
# Columns added by ``tile_skewed_keys``.
TILE_COLUMNS = ("_left_slice", "_right_slice")

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pieces(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup batches into chunks, each ending at the row whose ``text`` brings it to at least ``size`` bytes."""
    buffered, remaining_bytes = [], size
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], size
    if buffered:
        yield pa.Table.from_batches(buffered)


def map_chunks(
    rows: DataFrame, task: Callable[[pa.Table, int], Columns], schema: str, size: int
) -> DataFrame:
    """Apply ``task`` to each chunk from ``pieces`` and its chunk id. Chunk ids increase in row order."""
    to_table = _prepare_task(rows.sparkSession, schema)

    def run(batches):
        first_chunk_id = TaskContext.get().partitionId() << CHUNK_BITS
        for chunk_id, chunk in enumerate(pieces(batches, size), first_chunk_id):
            yield from to_table(task(chunk, chunk_id)).to_batches()

    return rows.mapInArrow(run, schema)


def map_partitions(
    rows: DataFrame,
    task: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``task`` to each partition's iterator of record batches."""
    to_table = _prepare_task(rows.sparkSession, schema)

    def run(batches):
        for output in task(batches):
            yield from to_table(output).to_batches()

    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame, task: Callable[[pa.Table], Columns], schema: str, max_rows: int
) -> DataFrame:
    """Apply ``task`` to non-empty batches of at most ``max_rows`` consecutive rows."""

    def process_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), max_rows):
                yield task(pa.Table.from_batches([batch.slice(start, max_rows)]))

    return map_partitions(rows, process_batches, schema)


def map_rows(
    rows: DataFrame, task: Callable[[Mapping[str, pa.Scalar]], Columns], schema: str
) -> DataFrame:
    """Apply ``task`` to each row. Intended for tables where a row holds an entire block or shard."""
    to_table = _prepare_task(rows.sparkSession, schema)

    def run(batches):
        for batch in batches:
            for row in batch.to_struct_array():
                yield from to_table(task(row)).to_batches()

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, key: str, task: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``task`` to each group. The caller must keep the groups small."""
    to_table = _prepare_task(rows.sparkSession, schema)
    return rows.groupBy(key).applyInArrow(lambda group: to_table(task(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    task: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by ``keys`` and apply ``task`` to each pair of groups. Either group may be empty."""
    to_table = _prepare_task(left.sparkSession, schema)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: to_table(task(left_group, right_group)), schema
    )


def map_probes_by_key(
    build_side: DataFrame,
    probes: DataFrame,
    key: str,
    task: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    *,
    load: Column,
    salt: Column,
    equip: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``task`` to each key's single ``build_side`` row and the matching rows of ``probes``.

    ``load`` is the fraction of one call's capacity that a probe row uses. Probes for a skewed key are hashed
    by ``salt`` into as many slices as needed, and the build row is replicated to each slice. Build rows without
    probes are skipped, though an individual slice may be empty. ``probes`` is read twice, so add any large
    columns through ``equip``.
    """
    slice_counts = probes.groupBy(key).agg(
        F.ceil(F.sum(load.cast("decimal(20, 12)"))).cast("int").alias("_slices")
    )
    salted = splittable_join(
        probes, slice_counts.where("_slices > 1"), key, "left"
    ).withColumn("_slice", F.coalesce(F.pmod(F.hash(salt), F.col("_slices")), F.lit(0)))
    replicated = splittable_join(build_side, slice_counts, key).withColumn(
        "_slice", F.expr("explode(sequence(0, greatest(_slices - 1, 0)))")
    )
    sides = (side.drop("_slices") for side in (replicated, equip(salted)))
    return map_cogroups(
        *(side.toDF(*side.columns) for side in sides), [key, "_slice"], task, schema
    )


def tile_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    scratch: ScratchSpace,
    *,
    size: Column,
    limits: Sequence[int],
    salt: str,
) -> list[DataFrame]:
    """Add ``TILE_COLUMNS`` to both sides of a cogroup, splitting skewed keys into tiles that fit ``limits``.

    When a key's total ``size`` on one side exceeds that side's limit, its rows are hashed by ``salt`` into slices
    and the other side is replicated to each slice. Every pair of left and right rows with the same key appears
    in exactly one tile. Both sides are read twice.
    """
    slice_counts = (
        side.groupBy(key).agg(F.ceil(F.sum(size) / limit).cast("int").alias(name))
        for side, limit, name in zip((left, right), limits, TILE_COLUMNS)
    )
    skewed_keys = (
        next(slice_counts)
        .join(next(slice_counts), key)
        .where(F.greatest(*TILE_COLUMNS) > 1)
    )
    skewed_keys = broadcast_if_few(scratch.materialize(skewed_keys, "crowded"))

    def salt_and_replicate(side: DataFrame, own_col: str, other_col: str) -> DataFrame:
        with_counts = splittable_join(side, skewed_keys, key, "left").fillna(
            1, list(TILE_COLUMNS)
        )
        salted = with_counts.withColumn(own_col, F.pmod(F.hash(salt), F.col(own_col)))
        return salted.withColumn(
            other_col, F.expr(f"explode(sequence(0, {other_col} - 1))")
        ).toDF(*salted.columns)

    return [
        salt_and_replicate(left, *TILE_COLUMNS),
        salt_and_replicate(right, *reversed(TILE_COLUMNS)),
    ]


def _prepare_task(spark: SparkSession, schema: str) -> Callable[[Columns], pa.Table]:
    """Ship the library to the executors and return a function that converts task output to a table with ``schema``."""
    _ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)


def _ship_library(spark: SparkSession) -> None:
    """Send the library's source to the executors once per SparkContext, so they don't need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files("casemart"), "casemart"):
                archive.writestr(name, source)
        # Use a unique file name: Spark rejects duplicate names, and a reloaded module ships the archive again.
        folder, name = (
            Folder(spark, make_unique_path(spark, "library")),
            f"casemart-{uuid.uuid4().hex}.zip",
        )
        folder.create(name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.child(name))
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
