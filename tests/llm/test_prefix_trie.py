"""Tests for the prefix trie against a reference keyed by full prefixes. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casemart.llm import id_lists, prefix_trie
from casemart.llm.prefix_trie import build_trie
from tests.llm.corpora import with_clashing_columns
from tests.support import create_df, collect_by_key, collect_row_counts

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return each node's column values, followed by the IDs of the conversations that end at that node."""
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes, totals = [], {}
    for node in sorted(members, key=len, reverse=True):
        ids, subtotals = members[node], [totals[child] for child in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        totals[node] = sum(leaves for leaves, _ in subtotals) or 1, (
            len(ids) - 1
        ) * size + sum(n for _, n in subtotals)
        terminal_ids = [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        ]
        parent = members[node[:-1]][0] if node else None
        nodes.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                len(subtotals),
                *totals[node],
                size,
                terminal_ids,
            )
        )
        children[node[:-1]].append(node)
    return nodes


def assert_trie_matches_reference(trie, conversations) -> None:
    nodes = reference_trie(conversations)
    assert collect_row_counts(trie.nodes) == Counter(
        (*node, min(ids, default=None)) for *node, ids in nodes
    )
    assert collect_by_key(trie.conversations) == {
        conv_id: ids[0] for *_, ids in nodes for conv_id in ids
    }


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie_matches_reference_for_any_block_size(spark, computed, block_turns):
    rng, conversations = random.Random(5), {}
    for conv_id in rng.sample(range(-50, 1000), 300):
        base_turns = rng.choice([[], *conversations.values()])
        new_turns = [
            (rng.choice(["user", "bot"]), rng.choice(["a", "béé"]))
            for _ in range(rng.randint(0, 6))
        ]
        conversations[conv_id] = base_turns[: rng.randint(0, 14)] + new_turns
    rows = [
        (conv_id, 7 * n - 9, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns = create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    ids = create_df(spark, "conv_id long", zip(conversations))
    assert_trie_matches_reference(
        computed(lambda block_turns: build_trie(turns, ids, block_turns=block_turns)),
        conversations,
    )


def test_handles_edge_case_rows_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_SECTION", 16)
    long_conv = [("user", f"line {n % 3}") for n in range(400)]
    large_turn = ("user", "é" * 500_000)
    tied = sorted(
        ["x", "y"], key=lambda text: hashlib.sha256(f"1:u:{text}".encode()).digest()
    )
    rows = [
        *[
            (1, 0, None, None),
            (2, 5, "", ""),
            (3, 0, "a:", "b"),
            (4, 0, "a", ":b"),
            (None, 0, "u", "nobody's"),
        ],
        *[
            (5, 0, "u", "x"),
            (5, 0, "u", "y"),
            (6, 0, "u", "y"),
            (6, 0, "u", "x"),
            (7, 1, "u", "x"),
            (7, 1, "u", "x"),
        ],
        *[
            (8, -3, "u", "y"),
            (8, None, "u", "x"),
            (9, 0, *large_turn),
            (2**62, 0, *large_turn),
        ],
        *[
            (conv_id, n, *turn)
            for conv_id, count in ((10, 400), (11, 333))
            for n, turn in enumerate(long_conv[:count])
        ],
    ]
    conversations = {
        1: [("", "")],
        2: [("", "")],
        3: [("a:", "b")],
        4: [("a", ":b")],
        9: [large_turn],
        2**62: [large_turn],
    }
    conversations |= {
        n: [("u", text) for text in texts]
        for n, texts in {5: tied, 6: tied, 7: "xx", 8: "xy"}.items()
    }
    conversations |= {10: long_conv, 11: long_conv[:333]}
    assert_trie_matches_reference(
        build_trie(with_clashing_columns(create_df(spark, TURNS_SCHEMA, rows))),
        conversations,
    )


def test_supports_custom_token_count_expression(spark):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(conv_id, 0, "user", "one two three") for conv_id in range(5)],
    )
    trie = build_trie(turns, tokens=F.size(F.split("text", " ")))
    assert collect_by_key(trie.nodes.select("depth", "saved_tokens")) == {0: 12, 1: 12}


def test_empty_input_produces_empty_trie(spark):
    trie = build_trie(create_df(spark, TURNS_SCHEMA, []))
    assert trie.nodes.isEmpty() and id_lists.list_digests(trie.conversations).isEmpty()


def test_long_id_lists_are_hashed_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(id_lists, "_RUN_IDS", 50)
    members = {1: range(-700, 9000, 7), 2: [5], 3: range(51), 4: [3, 3, 20, 100]}
    rows = [(node, member) for node, ids in members.items() for member in reversed(ids)]
    digests = id_lists.list_digests(
        create_df(spark, "node long, member long", [*rows, (2, None), (None, 1)])
    )
    assert collect_by_key(digests) == {
        k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest()
        for k, v in members.items()
    }
