"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from casemart.llm import jaccard_join
from casemart.llm.jaccard_join import (
    _partition_into_cells,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from casemart.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_rows,
    join_with_random_whitespace,
    run_reference_sql,
    words,
)
from tests.support import assert_same_rows, collect_by_key


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similar_pairs(rows, width, threshold):
    """Yield each pair of distinct texts that meets the threshold, with its Jaccard similarity."""
    sets = {
        text: shingle_set for _, text in rows if (shingle_set := shingles(text, width))
    }
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        similarity = Fraction(overlap, len(sets[left]) + len(sets[right]) - overlap)
        if similarity >= Fraction(str(threshold)):
            yield left, right, float(similarity)


def reference_representatives(rows, width, threshold):
    """Return the representative of each row's near-duplicate group."""
    groups = {text: {text} for _, text in rows}
    for left, right, _ in reference_similar_pairs(rows, width, threshold):
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    sorted_rows = sorted(
        rows,
        key=lambda row: (id_order(row[0]), sha256((row[1] or "").encode()).digest()),
    )
    return [
        (
            next(row for row in sorted_rows if row[1] in groups[text])
            if shingles(text, width)
            else (doc_id, text)
        )
        for doc_id, text in rows
    ]


def planted():
    """Build pairs at and just below the threshold and across bands, a transitive chain, and a cluster with outliers."""
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randrange(1, 200))) for _ in range(30)]
    for size in (5, 10, 35, 40, 65, 70, 130, 160, 260, 640):
        tokens = words(rng, size + 4)
        texts += [
            " ".join(tokens),
            join_with_random_whitespace(rng, tokens[: 4 * size // 5 + 4]).replace(
                "w", "W"
            ),
        ]
        tokens = words(rng, size + 4)
        texts += [" ".join(tokens), " ".join(tokens[: 4 * size // 5 + 3])]
    chain_words = words(rng, 400)
    base_words = words(rng, 150)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for _ in range(120):
        edited = list(base_words)
        for position in rng.sample(range(150), rng.choice([1, 2, 2, 3, 4])):
            edited[position] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(edited))
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(rng)]


def dense():
    """Build short texts from a small vocabulary, so nearly every segment is shared and deletions are needed."""
    rng = random.Random(4)
    return [
        (doc_id, " ".join(words(rng, rng.randrange(1, 30), 24)))
        for doc_id in range(250)
    ]


CASES = {
    "planted": (planted, 5, 0.8),
    "dense": (dense, 1, 0.7),
    "empty": (list, 5, 0.8),
}
OPERATORS = {
    "groups": near_duplicate_groups,
    "pairs": similar_pairs,
    "kept": drop_near_duplicates,
}


@pytest.fixture(scope="module", autouse=True)
def small_cells():
    """Lower the size limits so that small test inputs span many cells and slices."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(jaccard_join, "_CELL_BYTES", 4000)
        monkeypatch.setattr(jaccard_join, "_VISITOR_BYTES", 30_000)
        yield


@pytest.mark.parametrize(
    "case, operator",
    [
        *((case, "groups") for case in CASES),
        ("planted", "pairs"),
        ("dense", "pairs"),
        ("planted", "kept"),
    ],
)
def test_join_matches_all_pairs_reference(spark, computed, case, operator):
    def run_operator(case, operator):
        make_rows, *settings = CASES[case]
        return OPERATORS[operator](documents(spark, make_rows()), *settings).collect()

    result, rows, (width, threshold) = (
        computed(run_operator),
        CASES[case][0](),
        CASES[case][1:],
    )
    if operator == "groups":
        assert Counter((*row[:3], row.kept) for row in result) == Counter(
            (
                row[0],
                len(shingles(row[1], width)),
                representative[0],
                row == representative,
            )
            for row, representative in zip(
                rows, reference_representatives(rows, width, threshold)
            )
        )
    elif operator == "kept":
        assert Counter(row[:2] for row in result) == Counter(
            set(reference_representatives(rows, width, threshold))
        )
        assert all(row.digest == "clash" for row in result)
    else:
        first_ids = {
            text: doc_id
            for doc_id, text in sorted(
                rows, key=lambda row: id_order(row[0]), reverse=True
            )
        }
        assert Counter(map(tuple, result)) == Counter(
            (*sorted((first_ids[left], first_ids[right]), key=id_order), similarity)
            for left, right, similarity in reference_similar_pairs(
                rows, width, threshold
            )
        )


def test_job_matches_reference_sql(results, sample):
    assert_same_rows(
        results["near_duplicates"], run_reference_sql(sample, NEAR_DUPLICATES_SQL)
    )


def test_hot_key_split_across_sections_fills_adjacent_cells(spark):
    skewed_key_expr = "if(id % 3 = 0, 7, xxhash64(id)) AS least_shingle"
    texts = spark.range(30_000).selectExpr(
        "id AS node", skewed_key_expr, "CAST(repeat('x', 40) AS BINARY) AS text"
    )
    cells = collect_by_key(
        _partition_into_cells(texts.withColumn("n_bytes", F.length("text"))).drop(
            "text"
        )
    )
    assert Counter(cells.values()) == dict.fromkeys(range(300), 100)
    hot_key_cells = [cells[node] for node in range(0, 30_000, 3)]
    assert max(hot_key_cells) - min(hot_key_cells) <= 100 and hot_key_cells != sorted(
        hot_key_cells
    )


def test_many_moderately_hot_keys_are_all_split(spark, configure, monkeypatch):
    def count_section_rows(df, *_, section, order):
        return df.groupBy(section).agg(
            F.min("node").alias("node"), F.count("*").alias("offset")
        )

    configure({"spark.sql.shuffle.partitions": "200"})
    monkeypatch.setattr(jaccard_join, "with_offsets", count_section_rows)
    monkeypatch.setattr(jaccard_join, "_CELL_BYTES", 1)
    texts = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS node", "id % 200 AS least_shingle", "1 n_bytes", "'' text"
    )
    assert _partition_into_cells(texts).agg(F.max("block")).first()[0] < 500 / 3


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=0)


def test_cell_assignment_spreads_small_min_hashes_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # The minimum hash of a text with a few hundred shingles has about eight leading zero bits.
    texts = spark.range(4000).selectExpr(
        "id AS node",
        "shiftrightunsigned(xxhash64(id DIV 2), 8) AS least_shingle",
        f"CAST(repeat('x', {jaccard_join._CELL_BYTES // 8}) AS BINARY) AS text",
        "length(text) AS n_bytes",
    )
    assignments = (
        _partition_into_cells(texts)
        .selectExpr("node", "block", "spark_partition_id() AS task")
        .collect()
    )
    assert max(Counter(row.task for row in assignments).values()) < len(assignments) / 3
    assert (
        len({(row.node // 2, row.block) for row in assignments})
        == len(assignments) // 2
    )
