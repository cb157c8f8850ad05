"""Passage-level deduplication with Aho-Corasick automata.

Every document is streamed through the router in ``repeats``, which sends each span that could contain a
duplicate to the one shard that can match it. Each shard finds the passages that occur in multiple documents,
compiles them into automata, and scans its text with them to locate every occurrence. Hashes only generate
candidates: a word is removed only after an automaton has found an exact match.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from casemart.llm.arrays import mark_run_starts, expand_ranges, segment_ids, run_bounds
from casemart.llm.repeats import RepeatedRanges, remove_repeats
from casemart.llm.units import Words, window_starts

# The automata are tries that are freed recursively, so long passages are split to limit recursion depth.
_PASSAGE_WINDOWS = 1024
# An automaton of this many words takes up to about 60 MB.
_AUTOMATON_WORDS = 250_000
# Word ids are encoded as digits of this many bits to limit fan-out, since trie nodes search children linearly.
_DIGIT_BITS = 6


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the ``start``
    and exclusive ``end`` of each maximal run, as zero-based word offsets) and ``text`` (the remaining
    words joined by spaces). Words are split on ASCII whitespace and compared without normalisation. Windows
    are matched against the original input, and repeats within a single document are kept.

    Null or empty texts have no words, and long texts are searched in full. Rows that share an id are not
    deduplicated against each other, and a null id sorts last. Empty input gives an empty result.
    """
    return remove_repeats(docs, Words, window_words, _search).selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "removed",
        "CAST(kept AS STRING) AS text",
    )


def _search(
    words: Words, first_ids: np.ndarray, last_ids: np.ndarray, length: int
) -> RepeatedRanges:
    passages = _find_repeated_passages(words, first_ids, last_ids, length)
    sizes = passages.ends - passages.starts
    text, width = _encode_words(words)
    matches = []
    for first, last in zip(
        *run_bounds(mark_run_starts(np.cumsum(sizes) // _AUTOMATON_WORDS))
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index in range(first, last + 1):
            automaton.add_word(
                text[width * passages.starts[index] : width * passages.ends[index]],
                index,
            )
        automaton.make_automaton()
        matches += automaton.iter(text)

    last_char_indices, passage_ids = np.array(matches, np.int64).reshape(-1, 2).T
    ends = (last_char_indices + 1) // width
    starts = ends - sizes[passage_ids]
    within_span = ends <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
    return RepeatedRanges(
        starts[within_span],
        ends[within_span],
        passages.first_ids[passage_ids[within_span]],
    )


def _find_repeated_passages(
    words: Words, first_ids: np.ndarray, last_ids: np.ndarray, length: int
) -> RepeatedRanges:
    """Return one occurrence of each passage that appears in multiple documents.

    A passage is a chain of windows that only ever occur together. An occurrence of any one window implies
    the whole passage, so matching the passages finds every repeated window.
    """
    starts, counts = window_starts(words, length)
    span_ids = segment_ids(counts)
    fingerprints = words.fingerprints(starts, length)
    order = np.argsort(fingerprints)
    group_firsts, group_lasts = run_bounds(mark_run_starts(fingerprints[order]))
    group_sizes = group_lasts + 1 - group_firsts
    group_ids = np.empty_like(order)
    group_ids[order] = segment_ids(group_sizes)
    min_doc_ids = np.minimum.reduceat(first_ids[span_ids[order]], group_firsts)
    max_doc_ids = np.maximum.reduceat(last_ids[span_ids[order]], group_firsts)

    is_start = mark_run_starts(span_ids)
    next_groups = np.roll(np.where(is_start, -1, group_ids), -1)[order]
    is_branching = np.minimum.reduceat(
        next_groups, group_firsts
    ) != np.maximum.reduceat(next_groups, group_firsts)
    is_start |= np.roll(is_branching[group_ids], 1) | mark_run_starts(
        group_sizes[group_ids]
    )
    heads, tails = run_bounds(is_start)
    heads, tails = run_bounds(
        expand_ranges(0, tails + 1 - heads) % _PASSAGE_WINDOWS == 0
    )

    head_groups, indices = np.unique(group_ids[heads], return_index=True)
    is_repeat = min_doc_ids[head_groups] < max_doc_ids[head_groups]
    indices = indices[is_repeat]
    return RepeatedRanges(
        starts[heads[indices]],
        starts[tails[indices]] + length,
        min_doc_ids[head_groups[is_repeat]],
    )


def _encode_words(words: Words) -> tuple[str, int]:
    """Return the words as a string of fixed-width codes, along with the code width.

    Each code's first character comes from a separate range, so matches align with word boundaries.
    """
    encoded = words.column().dictionary_encode()
    shifts = np.arange(0, max(len(encoded.dictionary).bit_length(), 1), _DIGIT_BITS)
    digits = (
        encoded.indices.to_numpy()[:, None] >> shifts & (1 << _DIGIT_BITS) - 1
    ).astype(np.uint8)
    digits[:, 0] += 1 << _DIGIT_BITS
    return (digits + 1).tobytes().decode("latin-1"), len(shifts)
