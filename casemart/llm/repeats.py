"""Remove repeated windows of bytes or words by sharding a corpus so that identical windows are co-located.

An index of the whole corpus does not fit in one task, and searching every shard's index for every document
would be quadratic in the corpus size. All documents are streamed through a router instead:

1. Each window selects an anchor, a little over half its length, based only on its content. Identical windows
   select the same anchor, as do long runs of adjacent windows (Groot Koerkamp and Pibiri's mod-minimizers, 2024).
2. Fingerprint statistics assign each recurring anchor a routing key, ``home``. A window with a unique anchor
   cannot be a repeat.
3. Consecutive windows with the same home form a span, identified by ``stretch``. Spans are deduplicated, and a
   shard holds the spans of a few homes. Searching one shard therefore finds every occurrence of its windows.
4. Spans with a hot anchor, such as a licence line, would skew their home. They are rerouted with each window
   as its own anchor, which strips their differing context so that they can be deduplicated. They are also split
   into short spans, so separator lines and other periodic text of any length reduce to the same few spans.
5. A few windows recurring in many different orders, as in table borders, can still skew a home. It is salted
   into slices, and the few spans containing the first occurrences of those windows are replicated to every slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.llm.arrays import mark_run_starts, expand_ranges, run_bounds
from casemart.llm.blocks import (
    BLOCK_BYTES,
    NO_HOME,
    FingerprintStats,
    block_of,
    pack_blocks,
    unpack_block,
    map_with_fingerprint_stats,
)
from casemart.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_chunks,
    shuffle_partitions,
)
from casemart.llm.units import Units, list_column, window_starts
from casemart.operators.joins import broadcast_if_few, splittable_join
from casemart.storage.workspace import ScratchSpace, materialize

MAX_DOC_ID = np.iinfo(np.int64).max

_HOT_KEY_MARKER = -2
_SHARD_BYTES = 512 << 10
# A home is sliced once it exceeds both this many bytes and this many spans. A few huge spans would only be replicated.
_SLICE_BYTES = _SHARD_BYTES // 2
_SLICE_STRETCHES = 128
_MAX_SPAN_LENGTH = 1 << 16
# Runs of hot windows are split at content-defined boundaries into spans of about this many windows.
_HOT_SPAN_LENGTH = 64
# Anchors are selected for this many windows at a time, so that a position fits in 16 bits.
_BATCH_SIZE = 1 << 15
_NO_ANCHOR = 0xFFF0


class RepeatedRanges(NamedTuple):
    """Ranges of a shard's units, each within one span, and the smallest id of a document containing each range."""

    starts: np.ndarray
    ends: np.ndarray
    first_ids: np.ndarray


# Takes a shard's spans, the minimum and maximum document id of each, and the window length.
RepeatSearch = Callable[[Units, np.ndarray, np.ndarray, int], RepeatedRanges]


class _AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, and the fingerprint of each anchor."""

    units: Units
    starts: np.ndarray
    stops: np.ndarray
    fingerprints: np.ndarray


def remove_repeats(
    docs: DataFrame, view: type[Units], length: int, search: RepeatSearch
) -> DataFrame:
    """Remove from each document the windows of ``length`` units that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the maximal ``removed`` ranges and the remaining text as ``kept``.
    """
    if not 0 < length < _BATCH_SIZE:
        raise ValueError(f"the length of a window must be from 1 to {_BATCH_SIZE - 1}")
    rank = F.coalesce(columns.doc_id(), F.lit(MAX_DOC_ID))
    rows = docs.select(
        columns.doc_id(),
        rank.alias("first_id"),
        rank.alias("last_id"),
        columns.text_bytes(),
    )
    blocks = pack_blocks(rows, materialize)
    with ScratchSpace(docs.sparkSession, "repeats") as scratch:
        repeats = _Router(view, length, search).repeats(
            blocks, "row", "long", scratch, sparse=True
        )
        repeats = materialize(repeats.select("row", "start", "end"), "repeats")
    schema = "doc_id long, n_units long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    return map_cogroups(
        blocks,
        repeats.withColumn("block", block_of("row")),
        ["block"],
        partial(_remove_ranges, view),
        schema,
    )


@dataclass(frozen=True)
class _Router:
    view: type[Units]
    length: int
    search: RepeatSearch

    def repeats(
        self,
        blocks: DataFrame,
        key: str,
        key_type: str,
        scratch: ScratchSpace,
        *,
        sparse: bool,
    ) -> DataFrame:
        """Find the ranges of each text, identified by ``key``, that occur in a document with an id below its ``last_id``."""
        spans = map_with_fingerprint_stats(
            blocks,
            self._minimizers if sparse else self._every_window,
            partial(self._stretches, key, sparse),
            f"origin {key_type}, offset long, first_id long, last_id long, home long, text binary",
            per_byte=(min(1, 4 / self.length) if sparse else 1) / self.view.usual_size,
        )
        span_id = F.unhex(
            F.sha2(F.concat(F.format_string("%d:", "home").cast("binary"), "text"), 256)
        )
        spans = spans.withColumns({"stretch": span_id, "n_bytes": F.length("text")})
        spans = scratch.materialize(spans, "stretches", compression="zstd")
        distinct = spans.groupBy("stretch", "home", "text").agg(
            F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
        )

        not_hot = F.col("home") != _HOT_KEY_MARKER
        total_bytes = spans.where(not_hot).agg(F.sum("n_bytes")).first()[0] or 0
        # When homes are sliced, there must be a shard for every slice, even if one home holds all the data.
        shard_bytes = _SHARD_BYTES if sparse else _SLICE_BYTES
        shard_count = max(
            shuffle_partitions(blocks.sparkSession),
            math.ceil(total_bytes / shard_bytes),
        )
        slices = distinct.where(not_hot).withColumn("slice", F.lit(0))
        if not sparse:
            slices = self._sliced(slices, _find_skewed_homes(spans), scratch)
        shard = (
            F.pmod(F.xxhash64("home"), F.lit(shard_count)) + F.col("slice")
        ) % shard_count
        shards = slices.withColumn("shard", shard).drop("slice")
        matches = map_groups(
            shards,
            "shard",
            self._search_shard,
            "stretch binary, start long, end long, first_id long",
        )
        matches = scratch.materialize(matches, "found")
        if sparse:
            hot_blocks = pack_blocks(
                distinct.where(~not_hot), scratch.materialize, BLOCK_BYTES // 4
            )
            matches = matches.unionByName(
                self.repeats(hot_blocks, "stretch", "binary", scratch, sparse=False)
            )

        occurrences = splittable_join(
            spans.select("stretch", "origin", "offset", "last_id"), matches, "stretch"
        )
        return occurrences.where("first_id < last_id").selectExpr(
            f"origin AS {key}",
            "offset + start AS start",
            "offset + `end` AS `end`",
            "first_id",
        )

    def _sliced(
        self, distinct: DataFrame, skewed_homes: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Salt the spans of skewed homes, replicating the first span containing each window to every ``slice``."""
        skewed_homes = scratch.materialize(skewed_homes, "large-homes")
        if skewed_homes.isEmpty():
            return distinct
        spans = splittable_join(
            distinct, broadcast_if_few(skewed_homes), "home", "left"
        ).fillna(1, "slices")
        spans = scratch.materialize(spans, "counted", compression="zstd")

        skewed_spans = spans.where("slices > 1")
        schema = "fingerprint long, first_id long, stretch binary"
        candidates = map_chunks(
            skewed_spans.select("first_id", "stretch", "text"),
            self._first_holders,
            schema,
            _SHARD_BYTES,
        )
        first_spans = candidates.groupBy("fingerprint").agg(
            F.min(F.struct("first_id", "stretch"))["stretch"].alias("stretch")
        )
        # Use the smallest possible last_id, so a replica contributes its first_id but yields no matches itself.
        replicas = skewed_spans.join(first_spans, "stretch", "left_semi").withColumn(
            "last_id", F.lit(-MAX_DOC_ID - 1)
        )
        replicas = replicas.withColumn(
            "slice", F.expr("explode(sequence(0, slices - 1))")
        )
        salted = spans.withColumn(
            "slice", F.pmod(F.xxhash64("stretch"), F.col("slices"))
        )
        return salted.unionByName(replicas).drop("slices")

    def _first_holders(self, spans: pa.Table, _: int) -> Columns:
        """Return the span with the smallest ``first_id`` per distinct window, breaking ties by span id for determinism."""
        spans = spans.sort_by([("first_id", "ascending"), ("stretch", "ascending")])
        windows = self._every_window(spans)
        fingerprints, first_indices = np.unique(windows.fingerprints, return_index=True)
        span_indices = (
            np.searchsorted(
                windows.units.bounds, windows.starts[first_indices], "right"
            )
            - 1
        )
        return {
            "fingerprint": fingerprints.view(np.int64),
            "first_id": spans["first_id"].take(span_indices),
            "stretch": spans["stretch"].take(span_indices),
        }

    def _every_window(self, rows: pa.Table) -> _AnchoredRuns:
        units = self.view(rows["text"])
        starts, _ = window_starts(units, self.length)
        return _AnchoredRuns(
            units, starts, starts + 1, units.fingerprints(starts, self.length)
        )

    def _minimizers(self, rows: pa.Table) -> _AnchoredRuns:
        """Anchor each window at the offset of its minimum-hash seed, modulo half the number of seeds."""
        units = self.view(rows["text"])
        seed_width = min(max(self.length // 7, 1), 8)
        n_seeds = self.length - seed_width + 1
        period = (n_seeds + 1) // 2
        offsets = np.empty(units.bounds[-1], np.uint16)
        for start in range(0, len(offsets) - self.length + 1, _BATCH_SIZE):
            stop = min(start + _BATCH_SIZE, len(offsets) - self.length + 1)
            seed_offsets = _minimiser_offsets(
                units.rough_hashes(start, stop + n_seeds - 1, seed_width), n_seeds
            )
            offsets[start:stop] = np.minimum(seed_offsets, seed_offsets - period)
        tail_lengths = np.minimum(np.diff(units.bounds), self.length - 1)
        offsets[expand_ranges(units.bounds[1:] - tail_lengths, tail_lengths)] = (
            _NO_ANCHOR
        )

        anchor_changed = np.ones(len(offsets), bool)
        anchor_changed[1:] = offsets[1:] + 1 != offsets[:-1]
        first_indices, last_indices = run_bounds(anchor_changed)
        has_anchor = offsets[first_indices] != _NO_ANCHOR
        starts = first_indices[has_anchor]
        stops = last_indices[has_anchor] + 1
        return _AnchoredRuns(
            units,
            starts,
            stops,
            units.fingerprints(starts + offsets[starts], self.length - period + 1),
        )

    def _stretches(
        self,
        key: str,
        sparse: bool,
        rows: pa.Table,
        runs: _AnchoredRuns,
        stats: FingerprintStats,
    ) -> Columns:
        homes = stats.homes
        is_merged = rows["first_id"].to_numpy() < rows["last_id"].to_numpy()
        if is_merged.any():
            # A text deduplicated from several documents repeats in full, although the statistics count it only once.
            fallback_homes = np.where(is_merged, rows["row"].to_numpy(), NO_HOME)
            anchors_per_text = np.diff(np.searchsorted(runs.starts, runs.units.bounds))
            homes = np.where(
                homes == NO_HOME, np.repeat(fallback_homes, anchors_per_text), homes
            )
        recurring = np.flatnonzero(homes != NO_HOME)
        starts = runs.starts[recurring]
        stops = runs.stops[recurring]
        is_hot = stats.crowded[recurring]
        homes = np.where(is_hot & sparse, _HOT_KEY_MARKER, homes[recurring])
        text_indices = np.searchsorted(runs.units.bounds, starts, "right") - 1
        offsets = starts - runs.units.bounds[text_indices]

        is_span_start = mark_run_starts(
            text_indices, homes, offsets // _MAX_SPAN_LENGTH
        )
        is_span_start[1:] |= starts[1:] != stops[:-1]
        if not sparse:
            fingerprints = runs.fingerprints[recurring]
            is_span_start |= (
                is_hot
                & (fingerprints % _HOT_SPAN_LENGTH == 0)
                & mark_run_starts(fingerprints)
            )
            # Periodic text has few distinct windows and may never hit a content-defined boundary, so cap the length.
            first_indices, last_indices = run_bounds(is_span_start)
            is_span_start |= is_hot & (
                expand_ranges(0, last_indices + 1 - first_indices)
                % (2 * _HOT_SPAN_LENGTH)
                == 0
            )
        first_indices, last_indices = run_bounds(is_span_start)
        source_rows = rows.select([key, "first_id", "last_id"]).take(
            text_indices[first_indices]
        )
        return {
            "origin": source_rows[key],
            "offset": offsets[first_indices],
            "first_id": source_rows["first_id"],
            "last_id": source_rows["last_id"],
            "home": homes[first_indices],
            "text": runs.units.excerpts(
                starts[first_indices], stops[last_indices] + self.length - 1
            ),
        }

    def _search_shard(self, spans: pa.Table) -> Columns:
        units = self.view(spans["text"])
        last_ids = spans["last_id"].to_numpy()
        matches = self.search(
            units, spans["first_id"].to_numpy(), last_ids, self.length
        )
        span_indices = np.searchsorted(units.bounds, matches.starts, "right") - 1
        is_repeat = matches.first_ids < last_ids[span_indices]
        span_indices = span_indices[is_repeat]
        return {
            "stretch": spans["stretch"].take(span_indices),
            "start": matches.starts[is_repeat] - units.bounds[span_indices],
            "end": matches.ends[is_repeat] - units.bounds[span_indices],
            "first_id": matches.first_ids[is_repeat],
        }


def _find_skewed_homes(spans: DataFrame) -> DataFrame:
    """Return the homes that must be split, with the number of ``slices`` each needs."""
    n_slices = F.least(F.sum("n_bytes") / _SLICE_BYTES, F.count("*") / _SLICE_STRETCHES)
    return (
        spans.groupBy("home").agg(F.ceil(n_slices).alias("slices")).where("slices > 1")
    )


def _minimiser_offsets(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window of ``width`` hashes, comparing the top 16 bits."""
    positions = np.arange(len(hashes), dtype=np.uint32)
    keys = (hashes >> 48).astype(np.uint32) << 16 | positions
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & 0xFFFF) - positions[: len(keys)]


def _remove_ranges(view: type[Units], block: pa.Table, repeats: pa.Table) -> Columns:
    """Merge the repeated ranges of each document in a block and concatenate the remaining text."""
    docs = unpack_block(block["payload"][0])
    units = view(docs["text"])
    doc_indices = np.searchsorted(docs["row"].to_numpy(), repeats["row"].to_numpy())
    starts, ends = (
        units.bounds[doc_indices] + repeats[name].to_numpy()
        for name in ("start", "end")
    )
    order = np.argsort(starts)
    doc_indices, starts, ends = (
        doc_indices[order],
        starts[order],
        np.maximum.accumulate(ends[order]),
    )
    is_range_start = mark_run_starts(doc_indices)
    is_range_start[1:] |= starts[1:] > ends[:-1]
    first_indices, last_indices = run_bounds(is_range_start)
    doc_indices, starts, ends = (
        doc_indices[first_indices],
        starts[first_indices],
        ends[last_indices],
    )
    removed = pa.StructArray.from_arrays(
        [positions - units.bounds[doc_indices] for positions in (starts, ends)],
        ["start", "end"],
    )

    gap_starts = np.sort(np.append(units.bounds[:-1], ends))
    gap_ends = np.sort(np.append(starts, units.bounds[1:]))
    is_nonempty = gap_starts < gap_ends
    gaps = units.excerpts(gap_starts[is_nonempty], gap_ends[is_nonempty])
    gaps = list_column(
        gaps,
        np.searchsorted(units.bounds, gap_starts[is_nonempty], "right") - 1,
        len(docs),
    )
    return {
        "doc_id": docs["doc_id"],
        "n_units": np.diff(units.bounds),
        "n_removed": np.bincount(doc_indices, ends - starts, len(docs)),
        "removed": list_column(removed, doc_indices, len(docs)),
        "kept": pc.binary_join(gaps, view.separator),
    }
