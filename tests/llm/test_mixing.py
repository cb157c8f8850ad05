"""Tests for source mixing: targets match an iterative reference, and blocks preserve the sampled words."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casemart.llm.mixing import fixed_weights, mix_sources, permute_index
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    join_with_random_whitespace,
)
from tests.support import collect_row_counts

WEIGHTS = {"big": 1, "small": 2, "tiny": 5, None: 1, "odd": 0.5, "wordless": 1}
SETTINGS = {"block_words": 16, "shard_slots": 100}


def reference_targets(sizes, weights):
    """Allocate the total by weight, capping each source at three times its size and redistributing the excess."""
    targets, remaining = {}, dict(weights)
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = [
            source
            for source in remaining
            if remaining[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * words_per_weight
                for source, weight in remaining.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del remaining[source]


def make_corpus():
    """Build a corpus where each word encodes its document ID and position, except in the edge-case rows."""
    rng = random.Random(1)
    sources = (
        ["big"] * 200 + ["small"] * 30 + ["tiny"] * 2 + [None] * 40 + ["unlisted"] * 5
    )
    rows = [
        (
            n,
            join_with_random_whitespace(
                rng, (f"{n}:{position}" for position in range(rng.randrange(1, 90)))
            ),
            source,
        )
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        *((*row, "odd") for row in make_edge_case_rows(rng, 3000)),
        (8000, "", "wordless"),
    ]


def count_words(text):
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, make_corpus(), "source string"),
        fixed_weights(WEIGHTS),
        **SETTINGS,
    )


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def assert_targets_are_met(usage, rows, weights):
    sizes, sampled = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    targets = defaultdict(float, reference_targets(sizes, weights))
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], count_words(row[1])) for row in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled[row.source] - row.target) <= 0.5
        assert 0 <= row.taken <= 3 * row.size


def test_sources_meet_targets_within_upsampling_cap(usage):
    assert_targets_are_met(usage, make_corpus(), WEIGHTS)
    assert all(row.taken == 3 * row.size for row in usage if row.source == "tiny")


def test_blocks_and_documents_contain_planned_words(mix, usage):
    blocks = mix.blocks().collect()
    sampled = mix.documents().collect()
    word_counts = Counter(word.encode() for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in sampled for word in row.text.encode().split()
    )
    assert word_counts.total() == sum(row.taken for row in usage)
    assert max(count for word, count in word_counts.items() if b":" in word) == 3
    assert sorted(block.shard * 100 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        <= 3
    )
    assert all(row.size == "clash" for row in sampled)
    assert {row[:3] for row in sampled if row.source == "tiny"} == {
        row for row in make_corpus() if row[2] == "tiny"
    }


def test_source_counts_per_shard_vary_within_tolerance(mix):
    slots = mix.pieces.where("source = 'big'").select("shard", "slot").distinct()
    *counts, _ = (
        count for _, count in sorted(slots.groupBy("shard").count().collect())
    )
    mean = sum(counts) / len(counts)
    assert len(set(counts)) > 1 and all(
        abs(count - mean) < 4 * mean**0.5 for count in counts
    )


def test_mix_is_independent_of_partitioning_and_row_order(spark, mix, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    docs = documents(spark, reversed(make_corpus()), "source string").repartition(5)
    assert collect_row_counts(
        mix_sources(docs, fixed_weights(WEIGHTS), **SETTINGS).pieces
    ) == collect_row_counts(mix.pieces)


def test_different_keys_produce_different_permutations(spark):
    indices = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    permuted = indices.select(
        "size",
        "place",
        *(permute_index(F.col("place"), F.col("size"), F.lit(k)) for k in (1, 2)),
    )
    permuted = permuted.collect()
    for column in (2, 3):
        assert {(row.size, row[column]) for row in permuted} == {
            row[:2] for row in permuted
        }
        assert (
            sum(row[column] == row[column - 1] for row in permuted) < len(permuted) / 10
        )


def test_job_assigns_cyclic_source_weights(results, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text", "source")
    weights = {
        source: 1 + n % 3 for n, source in enumerate(sorted({row[2] for row in rows}))
    }
    assert_targets_are_met(results["source_mix"].collect(), rows, weights)
