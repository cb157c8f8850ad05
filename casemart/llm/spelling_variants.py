"""Group spelling variants using a pivotal prefix similarity join (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency over the whole vocabulary. A word's *prefix* is its three rarest bigrams,
and its *pivots* are the non-overlapping pair of those with the lowest total frequency. One edit changes at most one
pivot. So for two words at edit distance 1, the one whose prefix ends at the lower rank has a pivot in the other's
prefix, at most one position away.

An alphabet has few bigrams, so even a rare bigram's posting list holds a fixed fraction of the vocabulary. Two
optimisations keep the work linear in the number of words without losing any pairs. Posting lists are partitioned by
a word's first letters and separately by its last, since an edit leaves one end unchanged. And instead of verifying
every pair in a list, entries are joined on the deletion variants that preserve the gram, and only the matches are
compared letter by letter.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    equi_join_indices,
    expand_ranges,
    splitmix64,
    segment_ids,
)
from casemart.llm.tasks import (
    TILE_COLUMNS,
    Columns,
    map_cogroups,
    map_chunks,
    shuffle_partitions,
    tile_skewed_keys,
)
from casemart.llm.units import CodePoints, list_column
from casemart.operators.graph import resolve_roots
from casemart.operators.joins import splittable_join
from casemart.storage.workspace import ScratchSpace, materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_GRAM, _PREFIX, _PIVOTS = 2, 3, 2
# Number of hash slots for bigram counts, which bounds the rank table. Latin-1 bigrams never collide with each other.
_BIGRAM_SLOTS = 1 << 16
_CHUNK_BYTES = 4 << 20
# Approximate number of vocabulary letters per shard; each word appears in ten posting lists.
_SHARD_LETTERS = 50_000
_TILE_LETTERS = 2_000_000
_SIGNATURE_SCHEMA = "id long, word string, last_rank int, grams array<struct<gram: int, place: int, pivot: boolean>>"


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lower-casing A to Z.

    Null and empty texts produce no rows. Long texts are not truncated, and input rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        columns.text(), F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    words = docs.select(columns.doc_id(), F.explode(matches).alias("word"))
    lowercased = F.translate(
        "word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    # translate() is slow and most words have no upper-case letters, so apply it only where needed.
    return words.withColumn(
        "word",
        F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word")),
    )


def group_spellings(
    occurrences: DataFrame,
    *,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences,
    with its count as ``n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` counts a
    word's neighbours. ``form`` is the most frequent neighbour and ``form_n`` its count, provided that count is at
    least ``dominance`` times ``n``; otherwise both are null. Ties go to the first in code-point order.
    ``root`` is the last word in the chain of ``form`` links.

    Null words are dropped, and long words are not truncated. Only the ``word`` column is read. Empty input
    gives an empty result.
    """
    if min_length < _GRAM * _PIVOTS or dominance <= 1:
        raise ValueError(
            "words need four code points for two pivots, and a form must be commoner than its word"
        )
    word_counts = occurrences.groupBy(F.col("word").cast("string")).agg(
        F.count("*").alias("n")
    )
    word_counts = word_counts.where(
        (F.col("n") >= min_count) & (F.length("word") >= min_length)
    )
    with ScratchSpace(occurrences.sparkSession, "spellings") as scratch:
        # Ids are assigned in order of preference, so a word's best neighbour is the one with the smallest id.
        ordered = scratch.materialize(word_counts, "counts").orderBy(
            F.desc("n"), "word"
        )
        words = scratch.materialize(
            ordered.withColumn("id", F.monotonically_increasing_id()), "words"
        )
        edges = _find_near_pairs(words, min_length // 2, scratch).selectExpr(
            "stack(2, a, b, b, a) AS (id, other)"
        )
        neighbour_stats = edges.groupBy("id").agg(
            F.count("*").alias("n_near"), F.min("other").alias("form_id")
        )
        candidate_forms = splittable_join(
            neighbour_stats, words.toDF("form", "form_n", "form_id"), "form_id"
        )
        is_dominant = F.col("form_n") >= F.col("n") * dominance
        word_forms = words.join(candidate_forms, "id", "left").withColumns(
            {name: F.when(is_dominant, F.col(name)) for name in ("form", "form_n")}
        )
        word_forms = scratch.materialize(
            word_forms.select("word", "form", "n", "n_near", "form_n"), "forms"
        )
        word_roots = word_forms.join(
            _resolve_roots(word_forms), "word", "left"
        ).selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "form_n",
        )
        return materialize(word_roots, "spellings")


def choose_pivots(positions: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return a mask of the lowest-cost pair of non-overlapping grams in each row. Grams must be sorted by position.

    Uses dynamic programming: ``min_cost[:, i]`` is the cost of the best selection among the first ``i`` grams.
    Each pass adds one pivot, extending the best selection among the grams that end before it.
    """
    rows = np.arange(len(positions))
    width = positions.shape[1]
    n_preceding = (positions[:, None, :] + _GRAM <= positions[:, :, None]).sum(axis=2)
    min_cost = np.zeros((len(positions), width + 1))
    masks = np.zeros((len(positions), width + 1), np.int64)
    for _ in range(_PIVOTS):
        prev_cost, prev_masks = min_cost, masks
        min_cost = np.full_like(prev_cost, np.inf)
        masks = np.zeros_like(masks)
        for gram in range(width):
            cost_with_gram = prev_cost[rows, n_preceding[:, gram]] + costs[:, gram]
            is_better = cost_with_gram < min_cost[:, gram]
            min_cost[:, gram + 1] = np.where(
                is_better, cost_with_gram, min_cost[:, gram]
            )
            masks[:, gram + 1] = np.where(
                is_better,
                prev_masks[rows, n_preceding[:, gram]] | 1 << gram,
                masks[:, gram],
            )
    return (masks[:, -1:] >> np.arange(width) & 1).astype(bool)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``word`` that has a form or is another word's form."""
    edges = word_forms.where("form IS NOT NULL").select("word", "form")
    roots = edges.select(F.col("form").alias("word")).subtract(edges.select("word"))
    return resolve_roots(edges.union(roots.select("word", "word"))).selectExpr(
        "node AS word", "root"
    )


def _find_near_pairs(
    words: DataFrame, end_letters: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row with the ids ``a`` and ``b`` for each pair of words at edit distance 1."""
    texts = words.selectExpr("id", "word AS text")
    totals = (
        map_chunks(texts, _count_grams, "gram int, n long", _CHUNK_BYTES)
        .groupBy("gram")
        .sum("n")
    )
    counts = np.zeros(_BIGRAM_SLOTS, np.int64)
    for gram, count in totals.collect():
        counts[gram] = count
    signatures = scratch.materialize(
        map_chunks(
            texts, partial(_build_signatures, counts), _SIGNATURE_SCHEMA, _CHUNK_BYTES
        ),
        "signatures",
    )

    n_shards = max(
        4 * shuffle_partitions(words.sparkSession),
        math.ceil(counts.sum() / _SHARD_LETTERS),
    )
    entries = (
        signatures.selectExpr("id", "word", "last_rank", "inline(grams)")
        .withColumn("at_start", F.explode(F.lit([True, False])))
        .withColumn(
            "shared",
            F.expr(
                f"if(at_start, left(word, {end_letters}), right(word, {end_letters}))"
            ),
        )
        .withColumn("list", F.xxhash64("gram", "at_start", "shared"))
        .withColumn("shard", F.pmod("list", F.lit(n_shards)).cast("int"))
        .drop("gram", "shared")
    )
    sides = tile_skewed_keys(
        entries.where("pivot"),
        entries,
        "shard",
        scratch,
        size=F.length("word"),
        limits=[_TILE_LETTERS] * 2,
        salt="id",
    )
    return map_cogroups(
        *sides,
        ["shard", *TILE_COLUMNS],
        partial(_join_posting_lists, end_letters),
        "a long, b long",
    ).distinct()


def _bigram_slots(words: CodePoints) -> np.ndarray:
    """Return the hash slot of every bigram, flattened in word order."""
    starts = expand_ranges(words.bounds[:-1], words.lengths - 1)
    first = words.data[starts].astype(np.int64)
    second = words.data[starts + 1]
    return ((first << 8) + (first >> 8) + second) % _BIGRAM_SLOTS


def _count_grams(piece: pa.Table, _: int) -> Columns:
    counts = np.bincount(_bigram_slots(CodePoints(piece["text"])))
    return {"gram": np.flatnonzero(counts), "n": counts[counts > 0]}


def _build_signatures(counts: np.ndarray, piece: pa.Table, _: int) -> Columns:
    """Return each word's prefix grams with their positions and pivot flags."""
    words = CodePoints(piece["text"])
    grams = _bigram_slots(words)
    word_idx = segment_ids(words.lengths - 1)
    positions = expand_ranges(0, words.lengths - 1)
    ranks = np.argsort(np.argsort(counts, kind="stable"))[grams]
    by_rank = np.argsort(word_idx * _BIGRAM_SLOTS + ranks, kind="stable")
    prefixes = by_rank[
        lengths_to_offsets(words.lengths - 1)[:-1, None] + np.arange(_PREFIX)
    ]
    last_ranks = ranks[prefixes[:, -1]]
    prefixes.sort(axis=1)
    is_pivot = np.zeros(len(grams), bool)
    is_pivot[prefixes] = choose_pivots(positions[prefixes], counts[grams[prefixes]])

    # An edit creates up to two new grams, which can displace as many duplicates of the last gram from a prefix.
    selected = by_rank[
        (positions < _PREFIX + _GRAM) & (ranks[by_rank] <= last_ranks[word_idx])
    ]
    entries = pa.StructArray.from_arrays(
        [grams[selected], positions[selected], is_pivot[selected]],
        ["gram", "place", "pivot"],
    )
    return {
        "id": piece["id"],
        "word": piece["text"],
        "last_rank": last_ranks,
        "grams": list_column(entries, word_idx[selected], len(piece)),
    }


class _DeletionVariants(NamedTuple):
    """Posting entries with one letter deleted. Join keys hash the posting list, gram position and remaining text."""

    entries: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray


class _PostingEntries:
    """One side of a posting list join: either the pivots or the prefix grams."""

    def __init__(self, rows: pa.Table, end_letters: int):
        self.words = CodePoints(rows["word"])
        self.ids = rows["id"].to_numpy()
        self.last_ranks = rows["last_rank"].to_numpy()
        self._lists = rows["list"].to_numpy()
        self._gram_places = rows["place"].to_numpy()

        lengths = self.words.lengths
        entries = segment_ids(lengths - end_letters)
        positions = expand_ranges(
            rows["at_start"].to_numpy() * end_letters, lengths - end_letters
        )
        outside_gram = (positions < self._gram_places[entries]) | (
            positions >= self._gram_places[entries] + _GRAM
        )
        self.whole = self._remains(np.arange(len(rows)), lengths)
        self.shortened = self._remains(entries[outside_gram], positions[outside_gram])

    def _remains(self, entries: np.ndarray, positions: np.ndarray) -> _DeletionVariants:
        gram_positions = self._gram_places[entries]
        lengths = self.words.lengths[entries]
        gram_hashes = splitmix64(
            (self._lists[entries] + gram_positions - (positions < gram_positions)).view(
                np.uint64
            )
        )
        keys = gram_hashes + self.words.fingerprints_without(entries, positions)
        return _DeletionVariants(
            entries, positions, lengths - (positions < lengths), keys
        )

    def after_deletion(self) -> _DeletionVariants:
        """Return the deletion variants, deduplicated to one per run of a repeated letter."""
        is_run_start = mark_run_starts(self.shortened.entries, self.shortened.keys)
        return _DeletionVariants(*(column[is_run_start] for column in self.shortened))

    def around_replacement(self) -> _DeletionVariants:
        """Return the deletion variants with the deleted position added to the join key, to match substitutions."""
        return self.shortened._replace(
            keys=self.shortened.keys + self.shortened.places.view(np.uint64)
        )


def _join_posting_lists(
    end_letters: int, pivot_rows: pa.Table, prefix_rows: pa.Table
) -> Columns:
    if not len(pivot_rows) or not len(prefix_rows):
        return {"a": [], "b": []}
    pivots = _PostingEntries(pivot_rows, end_letters)
    prefixes = _PostingEntries(prefix_rows, end_letters)

    def join_and_verify(
        left: _DeletionVariants, right: _DeletionVariants
    ) -> np.ndarray:
        left_idx, right_idx = equi_join_indices(left.keys, right.keys)
        ids = np.array(
            [pivots.ids[left.entries[left_idx]], prefixes.ids[right.entries[right_idx]]]
        )
        rank_diff = (
            prefixes.last_ranks[right.entries[right_idx]]
            - pivots.last_ranks[left.entries[left_idx]]
        )
        is_candidate = np.where(rank_diff == 0, ids[0] < ids[1], rank_diff > 0) & (
            left.lengths[left_idx] == right.lengths[right_idx]
        )
        left_idx, right_idx, lengths = (
            left_idx[is_candidate],
            right_idx[is_candidate],
            left.lengths[left_idx[is_candidate]],
        )
        left_letters = pivots.words.spelled_without(
            left.entries[left_idx], left.places[left_idx], lengths
        )
        right_letters = prefixes.words.spelled_without(
            right.entries[right_idx], right.places[right_idx], lengths
        )
        return ids[:, is_candidate][
            :,
            np.logical_and.reduceat(
                left_letters == right_letters, lengths_to_offsets(lengths)[:-1]
            ),
        ]

    a, b = np.hstack(
        [
            join_and_verify(pivots.around_replacement(), prefixes.around_replacement()),
            join_and_verify(pivots.after_deletion(), prefixes.whole),
            join_and_verify(pivots.whole, prefixes.after_deletion()),
        ]
    )
    return {"a": a, "b": b}
