"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Remove exact duplicates, so only distinct texts are joined.
2. Count segments across the corpus (see ``pigeonhole``) and prune texts with too many unique segments.
3. Partition the rest into small blocks (cells), co-locating similar texts. Build an inverted index from their
   segments and one-deletion neighbourhoods to cells. Posting list lengths are the costs for probe allocation.
4. Route each text to the cells that its selected signatures point to, and verify it against their texts.

Candidate pairs are never materialized as rows. Each text first probes only the cell with the most postings
in each list, which connects a large cluster of near duplicates at linear cost. The second pass only shuffles
texts outside a list's largest component, so the remaining work scales with those few texts rather than with
the cluster size.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    expand_ranges,
    segment_ids,
)
from casemart.llm.blocks import (
    NO_HOME,
    FingerprintStats,
    pack_blocks,
    pack_assigned_blocks,
    unpack_block,
    map_with_fingerprint_stats,
)
from casemart.llm.pigeonhole import Segments, Similarity
from casemart.llm.tasks import (
    Columns,
    map_cogroups,
    map_rows,
    map_probes_by_key,
    shuffle_partitions,
)
from casemart.llm.units import list_column
from casemart.operators.graph import connected_components
from casemart.operators.joins import splittable_join, with_totals
from casemart.operators.offsets import with_offsets
from casemart.storage.workspace import ScratchSpace, materialize

_CELL_BYTES = 256 << 10
# A cell id fits in this many bits, so a count and a cell id can be packed into one integer sort key.
_CELL_BITS = 43
# Approximate limits on the total size and number of probe texts in one verification batch.
_VISITOR_BYTES, _VISITORS = 512 << 10, 128
# A posting list's cells are collected into arrays, one per region of consecutive cells.
_REGION_BITS = 12
_TEXTS_SCHEMA = "node long, digest binary, first_id long, n_shingles long, least_shingle long, n_bytes int, text binary"
_POSTINGS_SCHEMA = "signature long, block long, whole int, cut int"
_PROBES_SCHEMA = "node long, n_bytes int, block long, first_cells array<long>, asks array<long>, answers array<long>"
_LINKS_SCHEMA = "node long, other long, similarity double"


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``digest`` and ``kept`` for each row of ``docs``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a
    shorter text is one shingle. Documents are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.

    Null and empty texts have no shingles and never match. Long texts are not truncated. Null ids sort last.
    If different texts in a component share its smallest id, the one with the smallest SHA-256 ``digest`` is
    kept. Duplicate rows get the same result, and empty input returns no rows.
    """
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        join = _JaccardJoin(docs, _similarity(shingle_words, threshold), scratch)
        initial_components = connected_components(
            join.links(join.first_visits(), spanning=True).select("node", "other")
        )
        extra_links = join.links(
            join.visits_between(initial_components), spanning=True
        ).select("node", "other")
        components = (
            initial_components
            if extra_links.isEmpty()
            else connected_components(
                extra_links.union(initial_components.select("node", "component"))
            )
        )

        texts = join.texts.select("node", "digest", "first_id", "n_shingles")
        linked_texts = texts.join(components, "node")
        canonical = F.min(F.struct(F.isnull("first_id"), "first_id", "digest")).alias(
            "leader"
        )
        canonical_by_node = splittable_join(
            components, linked_texts.groupBy("component").agg(canonical), "component"
        )
        texts = texts.join(canonical_by_node, "node", "left").select(
            "digest",
            "n_shingles",
            F.coalesce("leader.first_id", "first_id").alias("least_id"),
            F.coalesce(F.col("leader.digest") == F.col("digest"), F.lit(True)).alias(
                "leads"
            ),
        )
        texts = materialize(texts, "near-duplicates")
    rows = splittable_join(
        docs.select(columns.doc_id(), columns.text_digest()), texts, "digest"
    )
    rows = rows.withColumn(
        "component_id", F.expr("if(n_shingles = 0, doc_id, least_id)")
    )
    is_kept = F.expr("leads AND doc_id <=> component_id").alias("kept")
    return rows.select("doc_id", "n_shingles", "component_id", "digest", is_kept)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row of ``docs`` that ``near_duplicate_groups`` keeps for each group, unchanged.

    Among rows with the same id and text, only the one whose other columns sort first as JSON is kept.
    """
    canonical_docs = near_duplicate_groups(docs, shingle_words, threshold).where("kept")
    canonical_keys = canonical_docs.select(
        F.struct("doc_id", "digest").alias("key")
    ).distinct()
    key = F.struct(columns.doc_id(), columns.text_digest()).alias("key")
    keyed_docs = docs.select(
        key, F.struct("*").alias("document"), columns.tiebreak(docs).alias("turn")
    )
    deduplicated = (
        keyed_docs.groupBy("key")
        .agg(F.min_by("document", "turn").alias("document"))
        .join(canonical_keys, "key")
    )
    return deduplicated.select("document.*")


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id`` <= ``other_id`` with its ``similarity``.

    Exact duplicates are represented by their smallest id. Shingling and edge cases are handled as in
    ``near_duplicate_groups``. Prefer that function if groups may be large, as the pair count grows quadratically.
    """
    with ScratchSpace(docs.sparkSession, "similar-pairs") as scratch:
        join = _JaccardJoin(docs, _similarity(shingle_words, threshold), scratch)
        singletons = join.probes.selectExpr("node", "node AS component", "1L AS size")
        links = join.links(
            join.first_visits().union(join.visits_between(singletons)).distinct(),
            spanning=False,
        )
        ordered = links.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other", "similarity"
        )
        pairs = ordered.distinct()
        for endpoint in ("node", "other"):
            pairs = splittable_join(
                pairs,
                join.texts.selectExpr(
                    f"node AS {endpoint}", f"first_id AS {endpoint}_id"
                ),
                endpoint,
            )
        max_id_expr = (
            "if(node_id IS NULL OR other_id IS NULL, NULL, greatest(node_id, other_id))"
        )
        pairs = pairs.selectExpr(
            "least(node_id, other_id) AS doc_id",
            f"{max_id_expr} AS other_id",
            "similarity",
        )
        return materialize(pairs, "similar-pairs")


def _similarity(shingle_words: int, threshold: float) -> Similarity:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    return Similarity(shingle_words, Fraction(threshold).limit_denominator(1_000_000))


class _JaccardJoin:
    """Self-join state: the distinct ``texts``, keyed by ``node``, and the ``probes`` of candidate texts."""

    def __init__(self, docs: DataFrame, similarity: Similarity, scratch: ScratchSpace):
        self._similarity = similarity
        self._scratch = scratch
        spark = docs.sparkSession
        build_segments = partial(Segments, similarity)
        rows = docs.select(
            columns.text_digest(), columns.doc_id(), columns.text_bytes()
        )
        distinct = rows.groupBy("digest", "text").agg(F.min("doc_id").alias("first_id"))
        with ScratchSpace(spark, "distinct-texts") as staging:
            texts = map_with_fingerprint_stats(
                pack_blocks(distinct, staging.materialize),
                build_segments,
                _filter_candidates,
                _TEXTS_SCHEMA,
                per_byte=0.1,
            )
            self.texts = scratch.materialize(texts, "texts", compression="zstd")

        self._linkable = self.texts.where("least_shingle IS NOT NULL")
        self._cells = pack_assigned_blocks(
            _partition_into_cells(self._linkable), scratch.materialize
        )
        with ScratchSpace(spark, "segment-index") as staging:
            postings = staging.materialize(
                map_rows(
                    self._cells, partial(_build_postings, similarity), _POSTINGS_SCHEMA
                ),
                "postings",
            )
            shifted_count = F.shiftleft(
                F.expr("CAST(whole + cut AS BIGINT)"), _CELL_BITS
            )
            list_stats = postings.groupBy("signature").agg(
                F.sum("whole").alias("whole"),
                F.sum("cut").alias("cut"),
                F.max(shifted_count + F.col("block"))
                .bitwiseAND((1 << _CELL_BITS) - 1)
                .alias("first_cell"),
                F.count("*").alias("cells"),
            )
            list_stats = list_stats.where("whole > 0 AND whole + cut > 1")
            costs = splittable_join(
                postings.select("signature", "block"), list_stats, "signature"
            )
            probes = map_cogroups(
                self._cells,
                costs,
                ["block"],
                partial(_choose_probes, similarity),
                _PROBES_SCHEMA,
            )
            self.probes = scratch.materialize(probes, "probes")

    def first_visits(self) -> DataFrame:
        return self.probes.select(
            "node", "n_bytes", F.explode("first_cells").alias("block")
        )

    def visits_between(self, components: DataFrame) -> DataFrame:
        """Return cell probes for all remaining candidates, except pairs within a posting list's largest component.

        A text outside that component is routed to the cells that index a signature it queries, and to the cells
        where members of the component query a signature it is indexed under. Texts that share a component and
        a cell are routed together.
        """
        probes = self.probes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        unpivoted = probes.select(
            "*", F.expr("stack(2, true, asks, false, answers) AS (asking, lists)")
        )
        endpoints = unpivoted.select(
            "block", "component", "size", "asking", F.explode("lists").alias("list")
        ).distinct()
        largest_components = endpoints.groupBy("list").agg(
            F.max(F.struct("size", "component"))["component"].alias("main"),
            F.expr(
                "min(component) != max(component) AND min(asking) != max(asking)"
            ).alias("unsettled"),
        )
        endpoints = self._scratch.materialize(
            splittable_join(endpoints, largest_components.where("unsettled"), "list"),
            "unsettled",
        )

        targets = endpoints.where("NOT asking OR component = main").withColumn(
            "asking", ~F.col("asking")
        )
        by_region = targets.groupBy(
            "list", "asking", F.shiftright("block", _REGION_BITS).alias("region")
        )
        cell_sets = by_region.agg(F.sort_array(F.collect_set("block")).alias("cells"))
        # Most of a text's posting lists point to the same cells, so deduplicate the sets before exploding them.
        target_cell_sets = splittable_join(
            endpoints.where("component != main"), cell_sets, ["list", "asking"]
        )
        merged_cells = F.array_distinct(F.flatten(F.collect_set("cells"))).alias(
            "cells"
        )
        routes = target_cell_sets.groupBy("block", "component", "region").agg(
            merged_cells
        )
        return probes.join(routes, ["block", "component"]).selectExpr(
            "node", "n_bytes", "explode(cells) AS block"
        )

    def links(self, cell_probes: DataFrame, *, spanning: bool) -> DataFrame:
        """Verify the cell probes. With ``spanning``, skip links between texts that a task has already connected."""
        links = map_probes_by_key(
            self._cells,
            self._scratch.materialize(cell_probes, "visits"),
            "block",
            partial(_verify_candidates, self._similarity, spanning),
            _LINKS_SCHEMA,
            load=F.greatest(F.col("n_bytes") / _VISITOR_BYTES, F.lit(1 / _VISITORS)),
            salt=F.col("node"),
            equip=lambda probes: splittable_join(
                probes, self._linkable.select("node", "text"), "node"
            ),
        )
        return self._scratch.materialize(links, "links")


def _partition_into_cells(texts: DataFrame) -> DataFrame:
    """Assign texts to equal-sized cells regardless of input partitioning, co-locating equal minimum shingle hashes."""
    range_bits = shuffle_partitions(texts.sparkSession).bit_length() + 2
    # The minimum of many hashes is skewed towards zero, so rehash it to spread the texts across ranges.
    text_sizes = texts.select(
        "node", "n_bytes", F.xxhash64("least_shingle").alias("turn")
    )
    # Near duplicates share their minimum shingle hash. Hot keys larger than a range are salted into dedicated sections.
    counts = with_totals(
        text_sizes.groupBy("turn").count(), text_sizes.agg(F.count("*").alias("total"))
    )
    salt_counts = counts.selectExpr(
        "turn", f"ceil(count / greatest(total / {1 << range_bits}, 1)) AS sections"
    )
    section = F.struct(
        F.shiftright("turn", 64 - range_bits).alias("range"),
        F.when(F.col("sections") > 1, F.col("turn")).alias("crowd"),
        F.pmod(F.hash("node"), F.col("sections")).alias("salt"),
    )
    # Safe to broadcast: there are fewer hot keys than ranges.
    with_salt_counts = text_sizes.join(
        F.broadcast(salt_counts.where("sections > 1")), "turn", "left"
    )
    text_offsets = with_offsets(
        with_salt_counts, "offset", "n_bytes", section=section, order=["turn", "node"]
    )
    return texts.select("node", "text").join(
        text_offsets.selectExpr("node", f"offset DIV {_CELL_BYTES} AS block"), "node"
    )


def _filter_candidates(
    rows: pa.Table, segments: Segments, census: FingerprintStats
) -> Columns:
    """Null out the text and minimum shingle hash (used to order cells) for texts that cannot match."""
    is_candidate = segments.may_link(census.homes == NO_HOME)
    shingle_sets = segments.sets
    return {
        "node": rows["row"],
        "digest": rows["digest"],
        "first_id": rows["first_id"],
        "n_shingles": shingle_sets.sizes,
        "least_shingle": pc.take(
            shingle_sets.hashes.view(np.int64),
            pa.array(lengths_to_offsets(shingle_sets.sizes)[:-1], mask=~is_candidate),
        ),
        "n_bytes": pc.binary_length(rows["text"]),
        "text": pc.if_else(is_candidate, rows["text"], None),
    }


def _build_postings(similarity: Similarity, cell: Columns) -> Columns:
    """Count a cell's texts that have each signature as a ``whole`` segment or a one-deletion variant (``cut``)."""
    segments = Segments(similarity, unpack_block(cell["payload"]))
    signatures, inverse = np.unique(
        np.append(segments.fingerprints, segments.deletions()), return_inverse=True
    )
    segment_idx, deletion_idx = np.split(inverse, [len(segments.fingerprints)])
    return {
        "signature": signatures.view(np.int64),
        "block": np.full(len(signatures), cell["block"].as_py()),
        "whole": np.bincount(segment_idx, minlength=len(signatures)),
        "cut": np.bincount(deletion_idx, minlength=len(signatures)),
    }


def _choose_probes(similarity: Similarity, cell: pa.Table, lists: pa.Table) -> Columns:
    """Select the posting lists to probe for each text in a cell, based on their cost.

    ``first_cells`` holds the cell with the most postings in each selected list, and ``asks`` holds the selected
    lists that span other cells. ``answers`` holds the lists that contain the text and whose top cell is another
    one. Segment lists are keyed by their signature, and one-deletion lists by its bitwise complement.
    """
    rows = unpack_block(cell["payload"][0])
    cell_id = cell["block"][0].as_py()
    segments, lists = Segments(similarity, rows), lists.sort_by("signature")
    # Append a sentinel entry for signatures that cannot match any other text.
    signatures, segment_counts, deletion_counts, first_cell, cell_counts = (
        np.append(lists[name].to_numpy(), 0)
        for name in ("signature", "whole", "cut", "first_cell", "cells")
    )

    def find_list_indices(keys: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(signatures[:-1], keys.view(np.int64))
        return np.where(
            signatures[positions] == keys.view(np.int64), positions, len(lists)
        )

    segment_idx = find_list_indices(segments.fingerprints)
    deletion_idx = find_list_indices(segments.deletions())
    exact_costs = np.maximum(segment_counts[segment_idx] - 1, 0)
    probe_exact, probe_near = segments.allocate(
        exact_costs,
        deletion_counts[segment_idx]
        + np.bincount(segments.holders, segment_counts[deletion_idx], len(segment_idx)),
    )

    # Three match types: equal segments, one deletion on the indexed side, and one deletion on the probe side.
    text_idx = np.concatenate(
        [segments.texts, segments.texts, segments.texts[segments.holders]]
    )
    list_idx = np.concatenate([segment_idx, segment_idx, deletion_idx])
    is_probed = np.concatenate(
        [
            probe_exact & (exact_costs > 0),
            probe_near & (deletion_counts[segment_idx] > 0),
            probe_near[segments.holders],
        ]
    )
    is_probed &= list_idx < len(lists)
    probe_keys = np.concatenate(
        [signatures[segment_idx], ~signatures[segment_idx], signatures[deletion_idx]]
    )
    index_keys = np.concatenate(
        [signatures[segment_idx], signatures[segment_idx], ~signatures[deletion_idx]]
    )

    def collect_set_by_text(values: np.ndarray, mask: np.ndarray) -> pa.Array:
        order = np.flatnonzero(mask)[np.lexsort((values[mask], text_idx[mask]))]
        order = order[mark_run_starts(text_idx[order], values[order])]
        return list_column(values[order], text_idx[order], len(rows))

    return {
        "node": rows["node"],
        "n_bytes": pc.binary_length(rows["text"]),
        "block": np.full(len(rows), cell_id),
        "first_cells": collect_set_by_text(first_cell[list_idx], is_probed),
        "asks": collect_set_by_text(
            probe_keys, is_probed & (cell_counts[list_idx] > 1)
        ),
        "answers": collect_set_by_text(
            index_keys, (list_idx < len(lists)) & (first_cell[list_idx] != cell_id)
        ),
    }


def _verify_candidates(
    similarity: Similarity, spanning: bool, cell: pa.Table, visitors: pa.Table
) -> Columns:
    """Count each probe text's hash overlap with every text in a cell, then verify matches on the raw shingles."""
    cell_rows = unpack_block(cell["payload"][0])
    nodes = cell_rows["node"].to_numpy()
    cell_sets = similarity.hashed(cell_rows["text"])
    order = np.argsort(cell_sets.hashes)
    text_idx = segment_ids(cell_sets.sizes)[order]
    probe_sets = similarity.hashed(visitors["text"])
    lower_bounds, upper_bounds = (
        np.searchsorted(cell_sets.hashes[order], probe_sets.hashes, side)
        for side in ("left", "right")
    )
    get_cell_shingles = cache(
        lambda idx: similarity.shingles(cell_rows["text"][idx].as_py())
    )

    links = {"node": [], "other": [], "similarity": []}
    components = np.arange(len(nodes))
    offsets = lengths_to_offsets(probe_sets.sizes)
    for node, text, start, end in zip(
        visitors["node"].to_pylist(), visitors["text"], offsets, offsets[1:]
    ):
        hits = text_idx[
            expand_ranges(
                lower_bounds[start:end],
                upper_bounds[start:end] - lower_bounds[start:end],
            )
        ]
        is_candidate = similarity.reached(
            np.bincount(hits, minlength=len(nodes)), end - start, cell_sets.sizes
        )
        is_connected = np.isin(components, components[nodes == node])
        shingles = None
        while (pending := is_candidate & ~is_connected).any():
            idx = int(pending.argmax())
            is_candidate[idx] = False
            shingles = shingles or similarity.shingles(text.as_py())
            other_shingles = get_cell_shingles(idx)
            overlap = len(shingles & other_shingles)
            if similarity.reached(overlap, len(shingles), len(other_shingles)):
                links["node"].append(node)
                links["other"].append(nodes[idx])
                links["similarity"].append(
                    overlap / (len(shingles) + len(other_shingles) - overlap)
                )
                is_connected |= components == components[idx]
        if spanning:
            components[is_connected] = is_connected.argmax()
    return links
