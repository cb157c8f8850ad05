"""Prefix trie over conversations, built from the digests of blocks of turns.

Turns are hashed as they are read, so no text is shuffled. Each conversation is split into blocks of a fixed
number of turns, and a block's *path* is the sum of the digests of the preceding blocks. All conversations with
the same path and block are grouped into one *branch*. A branch with no siblings on its path is a linear chain
of nodes. Blocks are compared turn by turn only when sibling branches share a path.

A node's *owner* is the conversation with the smallest id that passes through it. All nodes owned by its other
conversations are its descendants, so a subtree total is the sum over the node's conversations, minus the
owner's contribution from ancestor nodes. This avoids iterating over the levels of the trie.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join
from casemart.operators.offsets import with_offsets
from casemart.storage.workspace import ScratchSpace, materialize

# Running totals are computed in sections of this many turns, so a long conversation is spread across tasks.
_SECTION = 1 << 14
_BRANCH_KEY = ["block", "path", "digest"]


@dataclass(frozen=True)
class PrefixTrie:
    """All distinct conversation prefixes. A node is keyed by its smallest ``conv_id`` and its ``depth``.

    Attributes:
        nodes: One row per node, from the root at depth 0, with ``parent_conv_id`` (null for the root),
            ``n_convs`` (conversations sharing the prefix), ``n_children`` and the ``n_tokens`` of its last turn.
            ``n_leaves`` and ``saved_tokens`` cover its subtree, including the node itself. The latter counts the
            tokens saved by processing each node once instead of once per conversation. ``first_end`` is the
            smallest id of a conversation that ends at the node, if any.
        conversations: One row per ``conv_id``, with the ``first_end`` of its terminal node, which is the
            smallest id among conversations with identical turns.
    """

    nodes: DataFrame
    conversations: DataFrame


def build_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    *,
    block_turns: int = 4,
    tokens: Column | None = None,
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    ``ids`` may list the ``conv_id`` of additional conversations that have no turns. ``tokens`` gives the size of
    a turn and defaults to the text length in UTF-8 bytes. ``block_turns`` affects performance but not the result.

    Turns are ordered by ``turn``, nulls first, and their numbering may have gaps. Ties are broken by the SHA-256
    of their content, and duplicate rows count as separate turns. A null role or text is treated as empty, and
    long texts are not truncated. Rows with a null ``conv_id`` are dropped. Other columns are read only if
    ``tokens`` references them. If there are no conversations, the trie has no nodes, not even a root.
    """
    if block_turns < 1:
        raise ValueError("a block needs at least one turn")
    with ScratchSpace(turns.sparkSession, "trie") as scratch:
        blocks = _build_blocks(
            _number_turns(turns, ids, tokens, scratch), block_turns, scratch
        )
        branches = scratch.materialize(_build_branches(blocks), "branches")

        nodes = _build_nodes(branches, block_turns)
        owner_totals = nodes.groupBy("conv_id").agg(
            F.count_if(F.col("n_children") == 0).alias("n_leaves"),
            F.sum("own_saving").alias("saved_tokens"),
        )
        metrics = ["n_leaves", "saved_tokens"]
        block_totals = splittable_join(
            blocks.select("conv_id", *_BRANCH_KEY), owner_totals, "conv_id", "left"
        ).fillna(0, metrics)
        branch_totals = branches.join(
            block_totals.groupBy(*_BRANCH_KEY).agg(
                *(F.sum(name).alias(name) for name in metrics)
            ),
            _BRANCH_KEY,
        )
        nodes = scratch.materialize(
            _build_nodes(
                scratch.materialize(branch_totals, "summed"), block_turns, metrics
            ),
            "nodes",
        )

        last_blocks = blocks.where(F.size("turns") <= block_turns).select(
            "conv_id", *_BRANCH_KEY
        )
        branch_owners = branches.select(
            *_BRANCH_KEY, F.col("conv_id").alias("first_end")
        )
        conversations = splittable_join(last_blocks, branch_owners, _BRANCH_KEY).select(
            "conv_id", "first_end"
        )
        return PrefixTrie(
            materialize(
                _finalise_nodes(nodes, _find_forks(branches, block_turns)), "trie-nodes"
            ),
            materialize(conversations, "trie-conversations"),
        )


def _number_turns(
    turns: DataFrame,
    ids: DataFrame | None,
    tokens: Column | None,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each turn's ``depth``, ``content`` digest and ``n_tokens``, adding an empty root turn at depth 0."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, columns.text()), 256)
    ).substr(1, 16)
    n_tokens = (
        F.octet_length(columns.text())
        if tokens is None
        else F.coalesce(tokens, F.lit(0))
    )
    keys = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    hashed = turns.select(
        *keys, digest.alias("content"), n_tokens.cast("long").alias("n_tokens")
    )
    hashed = scratch.materialize(hashed.dropna(subset="conv_id"), "turns")

    section = F.expr(f"turn DIV {_SECTION}")
    numbered = with_offsets(
        hashed.withColumn("one", F.lit(1)),
        "depth",
        "one",
        by=["conv_id"],
        section=section,
        order=["turn", "content"],
    )
    conv_ids = union_all(
        df.select(F.col("conv_id").cast("long"))
        for df in (hashed, ids)
        if df is not None
    )
    roots = (
        conv_ids.dropna()
        .distinct()
        .selectExpr("conv_id", "0L AS depth", "X'' AS content", "0L AS n_tokens")
    )
    return roots.unionByName(
        numbered.selectExpr("conv_id", "depth + 1 AS depth", "content", "n_tokens")
    )


def _build_blocks(
    turns: DataFrame, block_turns: int, scratch: ScratchSpace
) -> DataFrame:
    """Split each conversation into blocks, returning each block's ``turns``, ``digest`` and ``path``.

    Each block also includes the first turn of the next block, so the child of each of its nodes is available.
    The last block of a conversation is the one without this lookahead turn.
    """
    block_expr = f"explode(sequence(greatest(depth - 1, 0) DIV {block_turns}, depth DIV {block_turns}))"
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("depth", "content", "n_tokens"))
    )
    blocks = (
        turns.withColumn("block", F.expr(block_expr))
        .groupBy("conv_id", "block")
        .agg(sorted_turns.alias("turns"))
    )
    hex_digest = F.sha2(
        F.aggregate(
            "turns.content",
            F.expr("binary(block || ':')"),
            lambda acc, x: F.concat(acc, x),
        ),
        256,
    )
    # Keep 96 bits of the digest as a decimal, so a billion of them can be summed without overflow.
    high, low = (
        F.conv(F.substring("digest", start, 12), 16, 10).cast("decimal(15, 0)")
        for start in (1, 13)
    )
    blocks = blocks.withColumn("digest", hex_digest).withColumn(
        "digest", high * F.lit(1 << 48) + low
    )
    blocks = scratch.materialize(blocks, "blocks")
    section = F.expr(f"block DIV {_SECTION}")
    with_paths = with_offsets(
        blocks, "path", "digest", by=["conv_id"], section=section, order=["block"]
    )
    return scratch.materialize(with_paths, "paths")


def _build_branches(blocks: DataFrame) -> DataFrame:
    """Return one row per branch, with its conversation count, its owner and whether it ``diverges`` from a sibling."""
    conv_aggs = F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    branches = blocks.groupBy(*_BRANCH_KEY).agg(
        *conv_aggs, F.min("turns").alias("turns")
    )
    paths = blocks.groupBy("block", "path").agg(
        (F.min("digest") != F.max("digest")).alias("diverges")
    )
    return splittable_join(
        branches, paths.where("diverges"), ["path", "block"], "left"
    ).fillna(False, ["diverges"])


def _explode_branch_turns(branches: DataFrame, block_turns: int) -> DataFrame:
    """Return one row per branch and turn, with the prefix within the block (``so_far``) and the ``next`` turn."""
    exploded = branches.selectExpr(
        "*", f"posexplode(slice(turns, 1, {block_turns})) AS (place, turn)"
    )
    return exploded.selectExpr(
        "*",
        "turn.depth",
        "turn.n_tokens",
        "slice(turns.content, 2, place) AS so_far",
        "get(turns.content, place + 1) AS next",
        "if(place + 1 = size(turns), conv_id, NULL) AS first_end",
    )


def _build_nodes(
    branches: DataFrame, block_turns: int, metrics: Sequence[str] = ()
) -> DataFrame:
    """Expand branches into trie nodes, summing each column in ``metrics`` over a node's conversations."""
    sum_cols = ["n_convs", *metrics]
    min_cols = ["conv_id", "n_tokens", "first_end"]
    chain_nodes = _explode_branch_turns(branches.where("NOT diverges"), block_turns)
    chain_nodes = chain_nodes.withColumn("n_children", F.isnotnull("next").cast("long"))
    merged_nodes = (
        _explode_branch_turns(branches.where("diverges"), block_turns)
        .groupBy("path", "depth", "so_far")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            *(F.min(name).alias(name) for name in min_cols),
            F.count_distinct("next").alias("n_children"),
        )
    )
    nodes = union_all(
        df.select("depth", "n_children", *sum_cols, *min_cols)
        for df in (chain_nodes, merged_nodes)
    )
    return nodes.withColumn("own_saving", F.expr("(n_convs - 1) * n_tokens"))


def _find_forks(branches: DataFrame, block_turns: int) -> DataFrame:
    """Find nodes whose parent has a different owner. These arise only from diverging blocks."""
    node_key = ["path", "depth", "so_far"]
    owner = F.min("conv_id").alias("conv_id")
    edges = (
        _explode_branch_turns(branches.where("diverges"), block_turns)
        .groupBy(*node_key, "next")
        .agg(owner)
    )
    parents = edges.groupBy(*node_key).agg(owner.alias("forked_from"))
    forks = splittable_join(edges, parents, node_key).where(
        "next IS NOT NULL AND conv_id != forked_from"
    )
    return forks.selectExpr("conv_id", "depth + 1 AS depth", "forked_from")


def _finalise_nodes(nodes: DataFrame, forks: DataFrame) -> DataFrame:
    """Add each node's parent and subtract its owner's savings at ancestor nodes from ``saved_tokens``."""
    node_key = ["conv_id", "depth"]
    section = F.expr(f"depth DIV {_SECTION}")
    with_ancestor_savings = with_offsets(
        nodes, "above", "own_saving", by=["conv_id"], section=section, order=["depth"]
    )
    return with_ancestor_savings.join(forks, node_key, "left").selectExpr(
        *node_key,
        "if(depth > 0, coalesce(forked_from, conv_id), NULL) AS parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens - above AS saved_tokens",
        "n_tokens",
        "first_end",
    )
