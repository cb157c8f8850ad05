"""Test exact deduplication with and without historical documents."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest

from casemart.llm.exact_dedup import DigestIndex, find_exact_duplicates
from casemart.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpora import documents, make_edge_case_rows, run_reference_sql
from tests.support import assert_same_rows, collect_by_key, collect_row_counts


def crowded():
    return [
        *((n, "hot" if n % 3 == 0 else f"text {n % 500}") for n in range(1500)),
        *make_edge_case_rows(random.Random(1)),
    ]


@pytest.mark.parametrize("rows", [crowded, list])
def test_maps_each_row_to_max_id_in_duplicate_group(spark, computed, rows):
    ids_by_text = {}
    for doc_id, text in rows():
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = Counter()
    for text, doc_ids in ids_by_text.items():
        max_id = max(set(doc_ids) - {None}, default=None)
        expected.update(
            (n, max_id, len(doc_ids), n == max_id, sha256(text.encode()).digest())
            for n in doc_ids
        )
    assert (
        computed(
            lambda rows: collect_row_counts(
                find_exact_duplicates(documents(spark, rows()))
            )
        )
        == expected
    )


def test_deduplicates_new_batch_against_stored_index(spark, tmp_path):
    history = {n: f"old {n}" for n in range(300)} | {300: "old 1"}
    DigestIndex.build(
        documents(spark, history.items()), str(tmp_path / "index"), shard_keys=20
    )
    history[2] = "changed since it was indexed"
    del history[3]
    batch = {
        1001: "old 1",
        1002: "old 2",
        1003: "old 3",
        1004: "old 3",
        1005: "Old 1",
        4: "old 4",
    }
    batch |= {n: f"new {n // 2}" for n in range(2000, 2400)}

    index = DigestIndex.open(spark, str(tmp_path / "index"))
    actual = find_exact_duplicates(
        documents(spark, batch.items()), documents(spark, history.items()), index
    )
    assert collect_by_key(actual.drop("digest")) == {
        1001: (300, 2, False),
        1002: (1002, 1, True),
        1003: (1004, 2, False),
        1004: (1004, 2, True),
        1005: (1005, 1, True),
        4: (4, 1, True),
        **{n: (n | 1, 2, n % 2 == 1) for n in range(2000, 2400)},
    }


def test_job_matches_reference_sql(results, sample):
    assert_same_rows(
        results["exact_copies"], run_reference_sql(sample, EXACT_DUPLICATES_SQL)
    )
