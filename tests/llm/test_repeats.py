"""Tests for passage and byte-level deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import phrase_dedup, repeats, suffix_dedup
from casemart.llm.phrase_dedup import remove_repeated_passages
from casemart.llm.statements import REPEATED_PASSAGES_SQL
from casemart.llm.suffix_dedup import lcp_array, remove_repeated_bytes, suffix_array
from casemart.llm.units import Bytes, Words
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_rows,
    read_sample_rows,
    join_with_random_whitespace,
    run_reference_sql,
    words,
)
from tests.support import assert_same_rows, collect_by_key


def brute_force(rows, length, by_word):
    """Yield each row's ID, unit count, removed unit count, removed spans and remaining content."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    docs = [(doc_id, tuple(text.split()) if by_word else text) for doc_id, text in docs]
    first_ids = {}
    for doc_id, units in sorted(docs, key=lambda row: id_order(row[0])):
        for start in range(len(units) - length + 1):
            first_ids.setdefault(units[start : start + length], doc_id)
    for doc_id, units in docs:
        removed = [False] * len(units)
        for start in range(len(units) - length + 1):
            if first_ids[units[start : start + length]] != doc_id:
                removed[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(units)), removed.__getitem__)
            if is_removed
        ]
        remaining = [unit for unit, is_removed in zip(units, removed) if not is_removed]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield doc_id, len(units), sum(removed), spans, (
            b" ".join(remaining).decode() if by_word else bytes(remaining)
        )


def planted():
    """Build passages near the length threshold, boilerplate in a third of rows, near-duplicates and periodic text."""
    rng = random.Random(1)
    boilerplate = words(rng, 60)
    base_words = words(rng, 200)
    long_doc = words(rng, 12_000)
    texts = [
        " ".join([*words(rng, 30), *boilerplate, *words(rng, 30)]) for _ in range(50)
    ]
    for _ in range(40):
        edited = list(base_words)
        edited[rng.randrange(200)] = "edit"
        texts.append(" ".join(edited))
    for size in (49, 50, 51, 120):
        passage = words(rng, size)
        texts += [
            join_with_random_whitespace(
                rng, [*words(rng, pad), *passage, *words(rng, pad)]
            )
            for pad in (0, 7, 7)
        ]
        letters = "".join(rng.choices("abcdef", k=size))
        texts += [f"<{letters}>", f"[{letters}]", letters[:25], letters[25:]]
    texts += [
        "la " * 3000,
        "la " * 60,
        "a b c " * 500,
        "x a b c a b c " * 40,
        "z" * 70_000,
        "z" * 50,
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[5:]),
        " ".join(words(rng, 80) * 2),
        *[" ".join(words(rng, 90))] * 20,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(rng)]


def dense():
    """Build texts from a tiny vocabulary, so short windows repeat by chance and overlap arbitrarily."""
    rng = random.Random(2)
    return [
        (
            rng.randrange(100),
            join_with_random_whitespace(rng, words(rng, rng.randrange(60), 6)),
        )
        for _ in range(120)
    ]


CASES = {"planted": (planted, 50), "dense": (dense, 4), "empty": (list, 50)}


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("case", CASES)
def test_deduplication_matches_brute_force(spark, computed, case, by_word):
    def deduplicate(case, by_word):
        make_rows, length = CASES[case]
        remove_repeats = remove_repeated_passages if by_word else remove_repeated_bytes
        return remove_repeats(documents(spark, make_rows()), length).collect()

    make_rows, length = CASES[case]
    result = Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row[4])
        for row in computed(deduplicate)
    )
    assert result == Counter(brute_force(make_rows(), length, by_word))


@pytest.fixture
def searched_bytes(monkeypatch) -> dict[str, list[int]]:
    """Record the size in bytes of each ``shard`` and each ``home`` searched during the test."""
    sizes = {"shard": [], "home": []}
    map_groups = repeats.map_groups

    def spy_map_groups(shards, *args):
        rows = shards.selectExpr(
            "shard", "home", "stretch", "length(text) AS n"
        ).collect()
        for key, rows_to_sum in (
            ("shard", rows),
            ("home", {bytes(row.stretch): row for row in rows}.values()),
        ):
            totals = Counter()
            for row in rows_to_sum:
                totals[row[key]] += row.n
            sizes[key] += totals.values()
        return map_groups(shards, *args)

    monkeypatch.setattr(repeats, "map_groups", spy_map_groups)
    return sizes


def assert_agrees_with_brute_force(spark, rows, by_word):
    deduped = (remove_repeated_passages if by_word else remove_repeated_bytes)(
        documents(spark, rows)
    ).collect()
    result = Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row[4]) for row in deduped
    )
    assert result == Counter(brute_force(rows, 50, by_word))


@pytest.mark.parametrize("unit, by_word", [("=", False), ("la ", True)])
def test_periodic_texts_of_varying_length_do_not_skew_shards(
    spark, searched_bytes, unit, by_word
):
    rows = [(n, f"title{n} {unit * (100 + n * 7 % 1200)} end{n}") for n in range(1200)]
    assert_agrees_with_brute_force(spark, rows, by_word)
    assert (
        max(searched_bytes["shard"]) < 100_000 < sum(len(text) for _, text in rows) / 8
    )


@pytest.mark.parametrize(
    "line, corner, by_word", [("-", "+", False), ("= ", "| ", True)]
)
def test_partition_skewed_by_distinct_table_borders_is_split(
    spark, searched_bytes, line, corner, by_word
):
    rng = random.Random(3)
    borders = [
        corner.join(line * rng.randrange(50, 80) for _ in range(20))
        for _ in range(1200)
    ]
    assert_agrees_with_brute_force(
        spark, list(zip(rng.sample(range(-600, 600), 1200), borders)), by_word
    )
    assert max(searched_bytes["shard"]) < min(300_000, max(searched_bytes["home"]) / 4)


def test_passage_job_matches_reference_sql(results, sample):
    assert_same_rows(
        results["repeated_passages"], run_reference_sql(sample, REPEATED_PASSAGES_SQL)
    )


def test_byte_job_matches_brute_force(results, sample):
    expected = brute_force(
        read_sample_rows(sample, "documents", "doc_id", "text"), 50, by_word=False
    )
    assert collect_by_key(results["repeated_bytes"]) == {
        doc_id: (size, removed, len(spans), sha256(remaining).hexdigest())
        for doc_id, size, removed, spans, remaining in expected
    }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=80),
    st.integers(1, 20),
)
def test_suffix_and_lcp_arrays_match_sorted_rotations(values, limit):
    text = np.array(values, np.uint8)
    suffixes = suffix_array(text, limit)
    rotations = [
        (bytes(values) * (limit + 1))[start : start + limit] for start in suffixes
    ]
    assert rotations == sorted(rotations)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *rotations], rotations)
    ]
    assert lcp_array(text[suffixes - 1], limit).tolist() == expected_lcp


@pytest.mark.parametrize("module, view", [(phrase_dedup, Words), (suffix_dedup, Bytes)])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=6, max_size=30), min_size=1, max_size=6),
    st.integers(1, 6),
)
def test_shard_search_covers_exactly_the_windows_seen_in_earlier_texts(
    module, view, texts, length
):
    units = view(pa.array([view.separator.decode().join(text) for text in texts]))
    ids = np.arange(len(texts))
    unit_doc_ids = np.repeat(ids, list(map(len, texts)))
    covered = {
        unit
        for start, end, first_id in zip(*module._search(units, ids, ids, length))
        if first_id < unit_doc_ids[start]
        for unit in range(start, end)
    }
    expected = brute_force(enumerate(texts), length, by_word=False)
    assert covered == {
        units.bounds[row[0]] + unit
        for row in expected
        for span in row[3]
        for unit in range(*span)
    }


def test_rejects_zero_window_length(spark):
    with pytest.raises(ValueError, match="length of a window"):
        remove_repeated_bytes(documents(spark, []), 0)
