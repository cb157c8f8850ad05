"""Tests for spelling variant grouping against an all-pairs reference. All words are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casemart.llm import spelling_variants
from casemart.llm.spelling_variants import choose_pivots, group_spellings, extract_words
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns
from tests.support import create_df, collect_by_key, collect_row_counts


def is_one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[prefix_length + (len(a) >= len(b)) :]
        == b[prefix_length + (len(b) >= len(a)) :]
    )


def all_pairs(words: list[str]) -> list[tuple[str, str]]:
    return [pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)]


def reference_groups(
    occurrences, min_length: int = 7, min_count: int = 2, find_pairs=all_pairs
) -> dict:
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if w and len(w) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    for a, b in find_pairs(list(counts)):
        neighbours[a].append(b)
        neighbours[b].append(a)
    most_frequent = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in most_frequent.items()
        if counts[parent] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return {
        w: (
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    }


def grouped(spark, occurrences, **settings) -> dict:
    words = with_clashing_columns(
        create_df(spark, "word string", [(word,) for word in occurrences])
    )
    return collect_by_key(group_spellings(words, **settings))


@pytest.mark.parametrize(
    ("alphabet", "lengths", "tile"),
    [("ab", (4, 11), 2_000_000), ("aaabcé\U0001f642", (4, 6), 300)],
)
def test_finds_all_neighbours_in_dense_vocabularies(
    spark, monkeypatch, alphabet, lengths, tile
):
    monkeypatch.setattr(spelling_variants, "_TILE_LETTERS", tile)
    rng = random.Random(1)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(1500)
    ]
    occurrences = [word for word in words for _ in range(rng.choice([1, 1, 1, 2, 12]))]
    assert grouped(spark, occurrences, min_length=4, min_count=1) == reference_groups(
        occurrences, 4, 1
    )


def test_handles_chains_ties_long_words_and_nulls(spark):
    long_word = "ab" * 20_000 + "c" * 20_000
    counts = {
        "housing": 2000,
        "housings": 200,
        "housingss": 20,
        "housingssx": 2,
        "houzing": 201,
        "mousing": 1,
    }
    counts |= {
        "benefita": 30,
        "benefitÀ": 30,
        "benefitz": 3,
        "short": 50,
        "shorts": 2,
        None: 9,
        "": 9,
    }
    counts |= {
        long_word: 20,
        long_word[:-1]: 2,
        long_word[:99] + "x" + long_word[100:]: 2,
        long_word[2:]: 2,
    }
    result = grouped(spark, Counter(counts).elements())
    assert result == reference_groups(Counter(counts).elements())
    assert (
        result["housingssx"][:2] == ("housingss", "housing")
        and result["benefitz"][0] == "benefita"
    )


def test_empty_input_produces_no_groups(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []


def test_extract_words_lowercases_only_ascii(spark):
    rows = [
        *make_edge_case_rows(random.Random(2), 3000),
        (1, "ÉCOLE Straße×x,ab3Cd Āa"),
    ]
    words = [
        (doc_id, word)
        for doc_id, text in rows
        for word in re.findall("[A-Za-zÀ-ÿ]{2,}", text or "")
    ]
    expected = Counter(
        (doc_id, re.sub("[A-Z]", lambda m: m[0].lower(), word))
        for doc_id, word in words
    )
    assert (
        collect_row_counts(extract_words(documents(spark, rows), 2)) == expected
        and (1, "École") in expected
    )


@given(st.dictionaries(st.integers(0, 9), st.integers(1, 20), min_size=3, max_size=6))
def test_pivots_are_lowest_cost_disjoint_pair(costs):
    positions = sorted(costs)
    (selected,) = choose_pivots(
        np.array([positions]), np.array([[costs[position] for position in positions]])
    )
    first, second = np.array(positions)[selected]
    assert second - first >= 2
    assert costs[first] + costs[second] == min(
        costs[a] + costs[b] for a, b in combinations(positions, 2) if b - a >= 2
    )
