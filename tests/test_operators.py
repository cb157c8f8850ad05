"""Tests for generic operators: correctness against brute force and behaviour under key skew."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from casemart.operators import graph
from casemart.operators.attributes import pivot_attributes
from casemart.operators.checks import (
    DataCheckError,
    require_row_count,
    require_unique_key,
)
from casemart.operators.grouping import concat_sorted, max_row_per_key
from casemart.operators.heavy_hitters import heavy_keys, salt_slices
from casemart.operators.joins import salted_join, splittable_join, with_totals
from casemart.operators.offsets import with_offsets
from casemart.operators.sequences import pair_consecutive_rows
from casemart.operators.spelling import fuzzy_join
from tests.support import (
    assert_scalable,
    create_df,
    collect_by_key,
    get_physical_plan,
    collect_row_counts,
)

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def crowded(spark):
    """Return 90,000 skewed rows, a third of them with key 0, and a lookup aggregated by key."""
    skewed_df = spark.range(90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 9000) key", "id"
    )
    return skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last"))


def test_splittable_join_splits_hot_key_against_aggregated_side(configure, crowded):
    partition_size = "16k"
    configure(NO_BROADCAST)
    configure(
        {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_size}
    )
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size})
    skewed_df, lookup_df = crowded
    split_df, baseline_df = (
        joined_df.groupBy("key").agg(F.sum(F.col("last") - F.col("id")))
        for joined_df in (
            splittable_join(skewed_df, lookup_df, "key"),
            skewed_df.join(lookup_df, "key"),
        )
    )
    assert collect_row_counts(split_df) == collect_row_counts(baseline_df)
    assert "skew=true" in get_physical_plan(split_df)
    assert "skew=true" not in get_physical_plan(baseline_df)


def test_salted_join_distributes_hot_key_and_matches_plain_join(configure, crowded):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    skewed_df, lookup_df = crowded
    lookup_df = lookup_df.union(lookup_df)
    salt_counts = salt_slices(skewed_df.sparkSession, heavy_keys(skewed_df, "key"))
    joined_df = salted_join(skewed_df, lookup_df, "key", salt_counts)
    assert list(salt_counts) == [0]
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed_df.join(lookup_df, "key")
    )
    partition_sizes = collect_by_key(
        joined_df.groupBy(F.spark_partition_id()).count()
    ).values()
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_with_totals_does_not_shuffle_input(configure, crowded):
    configure(NO_BROADCAST)
    skewed_df, lookup_df = crowded
    joined_df = with_totals(skewed_df, skewed_df.agg(F.count("*").alias("total")))
    assert (
        max(collect_by_key(joined_df.groupBy(F.spark_partition_id()).count()).values())
        == 90_000 / 12
    )
    assert_scalable(joined_df)
    with pytest.raises(AssertionError):
        assert_scalable(with_totals(skewed_df, lookup_df))


def test_offsets_and_consecutive_pairs_span_section_boundaries(spark):
    groups = {None: [3], 1: [0, 1, 2, 9, 10, 35, 40, 41], 2: [10, 11]}
    df = create_df(
        spark,
        "key int, n int",
        [(key, n) for key, values in groups.items() for n in reversed(values)],
    )
    window_kwargs = {"by": ["key"], "section": F.expr("n DIV 10"), "order": ["n"]}
    assert collect_row_counts(
        with_offsets(df, "offset", "n", **window_kwargs)
    ) == Counter(
        (key, n, sum(values[:index]))
        for key, values in groups.items()
        for index, n in enumerate(values)
    )
    assert collect_row_counts(
        pair_consecutive_rows(df, ["n"], **window_kwargs).select(
            "key", "earlier.n", "later.n"
        )
    ) == Counter(
        (key, *pair) for key, values in groups.items() for pair in pairwise(values)
    )


def test_null_safe_join_is_opt_in(spark):
    left_df = create_df(spark, "key int", [(1,), (None,)])
    right_df = create_df(spark, "key int, name string", [(None, "nobody")])
    assert collect_by_key(splittable_join(left_df, right_df, "key", "left")) == {
        1: None,
        None: None,
    }
    assert collect_by_key(
        splittable_join(left_df, right_df, "key", nulls_match=True)
    ) == {None: "nobody"}
    with pytest.raises(ValueError, match="full"):
        splittable_join(left_df, right_df, "key", "full")


def test_max_row_per_key_ranks_nulls_lowest(spark):
    rows = [(1, None, 9), (1, 5, None), (1, 5, 2), (2, None, None)]
    max_rows_df = max_row_per_key(
        create_df(spark, "key int, a int, b int", rows), "key", ["a", "b"]
    )
    assert collect_by_key(max_rows_df) == {1: (5, 2), 2: (None, None)}


def test_concat_sorted_keeps_duplicates_and_empty_strings(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None), (3, ""), (3, "")]
    concatenated_df = concat_sorted(
        create_df(spark, "key int, name string", rows), "key", "name", ", "
    )
    assert collect_by_key(concatenated_df) == {1: "a, b, b", 2: None, 3: ", "}


def test_pivot_keeps_max_value(spark):
    rows = [
        (1, "Town", "Alpha"),
        (1, "TOWN ", "Beta"),
        (1, " Town", "Zeta"),
        (2, "Other", "x"),
    ]
    attributes_df = create_df(spark, "id int, field string, value string", rows)
    assert collect_by_key(pivot_attributes(attributes_df, "id", {"town": "Town"})) == {
        1: "Beta"
    }
    all_entities_df = pivot_attributes(
        attributes_df, "id", {"town": "Town"}, keep_unlisted=True
    )
    assert collect_by_key(all_entities_df) == {1: "Beta", 2: None}


@pytest.mark.parametrize(
    "keys, fault", [([1, 2, 2], "repeats the value 2"), ([1, None], "is null")]
)
def test_unique_key_check_reports_duplicate_or_null_key(spark, keys, fault):
    with pytest.raises(DataCheckError, match=f"things.id {fault}"):
        require_unique_key(create_df(spark, "id int", zip(keys)), "id", "things")


def test_row_count_check_reports_mismatch(spark):
    with pytest.raises(DataCheckError, match="3 rows where 2"):
        require_row_count(3, 2, "things")


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    edges += [*pairwise(chain), *((2500, spoke) for spoke in range(2000, 2500))]
    edges += [(3000, 3000), (3001, None), (None, None), *edges[:10]]

    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        if None not in (a, b) and a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    components_df = graph.connected_components(
        create_df(spark, "a long, b long", edges)
    )
    assert collect_by_key(components_df) == {
        node: (min(members), len(members))
        for node, members in component_by_node.items()
    }


def test_resolve_roots_matches_iterative_traversal(spark):
    rng = random.Random(7)
    targets = {
        node: rng.choice([None, node, *rng.sample(range(210), 12)])
        for node in range(200)
    }
    targets |= {node: min(node + 1, 1300) for node in range(1000, 1301)}
    targets |= {node: node + 1 for node in range(2000, 2040)}
    targets |= {node: 3000 + (node + 1) % 8 for node in range(3000, 3020)}

    def find_root(node):
        for hops in range(len(targets)):
            if targets.get(node) is None:
                return "broken", None, None
            if targets[node] == node:
                return "resolved", node, hops
            node = targets[node]
        return "cycle", None, None

    roots_df = graph.resolve_roots(
        create_df(spark, "node long, target long", targets.items())
    )
    assert collect_by_key(roots_df) == {node: find_root(node) for node in targets}


def test_graph_operators_handle_empty_input(spark):
    empty_df = create_df(spark, "a long, b long", [])
    assert graph.connected_components(empty_df).isEmpty()
    assert graph.resolve_roots(empty_df).isEmpty()


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, edits):
    rng = random.Random(edits)

    def generate_words() -> set[tuple[int, str]]:
        words = (
            "".join(rng.choices("aé\U0001f642", k=rng.randrange(10)))
            for _ in range(250)
        )
        return {(rng.randrange(2), word) for word in words}

    input_words = generate_words()
    reference_words = generate_words()
    pairs_df = fuzzy_join(
        create_df(spark, "list int, typed string", input_words),
        create_df(spark, "list int, known string", reference_words),
        "list",
        "typed",
        "known",
        edits,
    )
    assert collect_row_counts(pairs_df.distinct()) == Counter(
        (left_key, a, b, edit_distance(a, b))
        for (left_key, a), (right_key, b) in product(input_words, reference_words)
        if left_key == right_key and edit_distance(a, b) <= edits
    )
