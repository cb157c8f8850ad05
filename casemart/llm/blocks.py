"""Store a corpus as blocks of texts and count fingerprints across those blocks.

Some operators extract several fingerprints per line of text. Shuffling them as rows would move many times
the size of the corpus. Instead, texts are packed into blocks of a few megabytes, and each block emits its
distinct fingerprints as packed arrays, at eight bytes each. Even a fingerprint that occurs in every
document is emitted only once per block. Blocks are materialized before use, so a retried task sees exactly
the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import mark_run_starts, run_bounds, hash_to_range
from casemart.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_chunks,
    map_rows,
    shuffle_partitions,
)
from casemart.llm.units import binary_column, flat_bytes

BLOCK_BYTES = 2 << 20
NO_HOME = -1

_BLOCK_SCHEMA = "block long, n_bytes long, payload binary"
# A row id holds the row's offset within its block in the low bits and the block id in the high bits.
_ROW_BITS = 20
# An entry packs 48 bits of a fingerprint, the block part where it first occurs, and a saturating count.
_PART_BITS, _COUNT_BITS = 11, 5
_FINGERPRINTS_PER_PART = 512
_BUCKET_ENTRIES = 1_000_000
# A fingerprint with more occurrences than this is a hot key.
_HOT_KEY_THRESHOLD = 16
# By default, Parquet would buffer 100 blocks (one per row) before its first page size check.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def pack_blocks(
    rows: DataFrame, store: Callable[..., DataFrame], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add a ``row`` id to rows with a binary ``text`` column and ``store`` them as compressed blocks."""
    return store(
        map_chunks(rows, _serialise_block, _BLOCK_SCHEMA, block_bytes),
        "blocks",
        **_LARGE_ROW_WRITE_OPTIONS,
    )


def pack_assigned_blocks(rows: DataFrame, store: Callable[..., DataFrame]) -> DataFrame:
    """Like ``pack_blocks``, for rows that already have a ``block`` column. The caller must keep blocks small."""
    blocks = map_groups(
        rows,
        "block",
        lambda group: _serialise_block(group, group["block"][0].as_py()),
        _BLOCK_SCHEMA,
    )
    return store(blocks, "blocks", **_LARGE_ROW_WRITE_OPTIONS)


def _serialise_block(rows: pa.Table, number: int) -> Columns:
    rows = rows.append_column(
        "row", pa.array((number << _ROW_BITS) + np.arange(len(rows)))
    ).combine_chunks()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return {
        "block": [number],
        "n_bytes": [rows.nbytes],
        "payload": [sink.getvalue().to_pybytes()],
    }


def unpack_block(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def block_of(row_id_col: str) -> Column:
    return F.shiftright(row_id_col, _ROW_BITS)


class Fingerprinted(Protocol):
    fingerprints: np.ndarray


Sample = TypeVar("Sample", bound=Fingerprinted)


class FingerprintStats(NamedTuple):
    """Corpus-wide statistics for each fingerprint in a block.

    ``homes`` is ``NO_HOME`` for a fingerprint that occurs once. Otherwise it identifies the small block
    part containing the first occurrence, so all occurrences share a home, as do most adjacent fingerprints
    in a duplicated passage. ``crowded`` flags hot keys. Rare hash collisions can cause false matches, but
    equal fingerprints always match.
    """

    homes: np.ndarray
    crowded: np.ndarray


def map_with_fingerprint_stats(
    blocks: DataFrame,
    sample_fn: Callable[[pa.Table], Sample],
    map_fn: Callable[[pa.Table, Sample, FingerprintStats], Columns],
    schema: str,
    *,
    per_byte: float,
) -> DataFrame:
    """Count the fingerprints that ``sample_fn`` extracts from all blocks, then apply ``map_fn`` to each block.

    ``per_byte`` is the estimated number of fingerprints per byte of text, used to choose the bucket count.
    """
    total_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    bucket_count = max(
        shuffle_partitions(blocks.sparkSession),
        math.ceil(total_bytes * per_byte / _BUCKET_ENTRIES),
    )

    def emit_entries(block: Columns) -> Columns:
        return _entries(
            sample_fn(unpack_block(block["payload"])).fingerprints,
            block["block"].as_py(),
            bucket_count,
        )

    def process_block(block: pa.Table, bucket_stats: pa.Table) -> Columns:
        rows = unpack_block(block["payload"][0])
        sample = sample_fn(rows)
        return map_fn(
            rows,
            sample,
            _decode_fingerprint_stats(sample.fingerprints, bucket_stats, bucket_count),
        )

    entries = map_rows(blocks, emit_entries, "bucket long, block long, entries binary")
    bucket_stats = map_groups(
        entries,
        "bucket",
        _count_fingerprints,
        "block long, bucket long, places binary, answers binary",
    )
    return map_cogroups(
        blocks.toDF(*blocks.columns), bucket_stats, ["block"], process_block, schema
    )


def _entries(fingerprints: np.ndarray, block_id: int, bucket_count: int) -> Columns:
    order = np.argsort(fingerprints)
    run_starts, run_ends = run_bounds(mark_run_starts(fingerprints[order]))
    distinct = fingerprints[order[run_starts]]
    parts = (
        np.minimum.reduceat(order, run_starts)
        // _FINGERPRINTS_PER_PART
        % (1 << _PART_BITS)
    )
    counts = np.minimum(run_ends + 1 - run_starts, (1 << _COUNT_BITS) - 1)
    entries = distinct << (_PART_BITS + _COUNT_BITS) | (
        parts << _COUNT_BITS | counts
    ).view(np.uint64)
    bucket_ids = hash_to_range(distinct, bucket_count)
    bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids))
    packed = binary_column(entries, np.append(bucket_starts, len(entries)))
    return {
        "bucket": bucket_ids[bucket_starts],
        "block": np.full(len(bucket_starts), block_id),
        "entries": packed,
    }


def _count_fingerprints(reports: pa.Table) -> Columns:
    """Return the positions, homes and hot-key flags of each block's repeated fingerprints in one bucket."""
    data, offsets = flat_bytes(reports["entries"])
    entries = data.view(np.int64)
    offsets = offsets // 8
    parts = entries >> _COUNT_BITS & (1 << _PART_BITS) - 1
    homes = (
        np.repeat(reports["block"].to_numpy() << _PART_BITS, np.diff(offsets)) | parts
    )

    order = np.argsort(entries)
    sorted_entries = entries[order]
    run_starts, run_ends = run_bounds(
        mark_run_starts(sorted_entries >> (_PART_BITS + _COUNT_BITS))
    )
    counts = np.add.reduceat(sorted_entries & (1 << _COUNT_BITS) - 1, run_starts)
    run_stats = np.where(
        counts > 1,
        np.minimum.reduceat(homes[order], run_starts) << 1
        | (counts > _HOT_KEY_THRESHOLD),
        NO_HOME,
    )
    entry_stats = np.empty_like(entries)
    entry_stats[order] = np.repeat(run_stats, run_ends + 1 - run_starts)

    repeated = np.flatnonzero(entry_stats != NO_HOME)
    output_offsets = np.searchsorted(repeated, offsets)
    positions = (repeated - np.repeat(offsets[:-1], np.diff(output_offsets))).astype(
        np.int32
    )
    bucket_stats = reports.select(["block", "bucket"])
    bucket_stats = bucket_stats.append_column(
        "places", binary_column(positions, output_offsets)
    )
    return bucket_stats.append_column(
        "answers", binary_column(entry_stats[repeated], output_offsets)
    ).filter(np.diff(output_offsets) > 0)


def _decode_fingerprint_stats(
    fingerprints: np.ndarray, bucket_stats: pa.Table, bucket_count: int
) -> FingerprintStats:
    distinct, inverse = np.unique(fingerprints, return_inverse=True)
    positions, offsets = flat_bytes(bucket_stats["places"])
    bucket_starts = np.searchsorted(
        hash_to_range(distinct, bucket_count), bucket_stats["bucket"].to_numpy()
    )
    packed_stats = np.full(len(distinct), NO_HOME << 1)
    repeated = np.repeat(bucket_starts, np.diff(offsets) // 4) + positions.view(
        np.int32
    )
    packed_stats[repeated] = flat_bytes(bucket_stats["answers"])[0].view(np.int64)
    packed_stats = packed_stats[inverse]
    return FingerprintStats(packed_stats >> 1, (packed_stats & 1).astype(bool))
