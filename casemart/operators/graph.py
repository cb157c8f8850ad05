"""Iterative graph algorithms for paths of arbitrary length.

Both algorithms compress paths, so long chains converge in few iterations. Each iteration is written to
the shared checkpoint directory, which truncates the query plan and tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import splittable_join
from casemart.storage.workspace import ScratchSpace, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with its ``component`` and that component's ``size``.

    A component is identified by its minimum node. Self-loops and edges with a null endpoint are
    ignored, so every component has at least two nodes.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each step is a per-node minimum and a join, so the neighbours of a
    high-degree node are never collected in a single task.
    """
    valid_edges_df = edges_df.toDF("a", "b").where("a != b")
    oriented_df = valid_edges_df.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()
    with ScratchSpace(edges_df.sparkSession, "components") as scratch:
        oriented_df = scratch.materialize(oriented_df, "links")
        while not _is_star_forest(oriented_df):
            oriented_df = scratch.materialize(
                _small_star(_large_star(oriented_df)), "links"
            )

        sizes_df = oriented_df.groupBy("low").agg((F.count("*") + 1).alias("size"))
        members_df = splittable_join(oriented_df, sizes_df, "low").select(
            "high", "low", "size"
        )
        roots_df = sizes_df.selectExpr("low AS high", "low", "size")
        return materialize(
            members_df.unionByName(roots_df).toDF("node", "component", "size"),
            "components",
        )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = splittable_join(edges_df, min_neighbours_df, "low", "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = splittable_join(edges_df, _get_min_neighbours(edges_df), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, downwards)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("downwards").alias("member"), F.count("*").alias("links")
    )
    return degrees_df.where("member AND links > 1").isEmpty()


def resolve_roots(pointers_df: DataFrame) -> DataFrame:
    """Resolve each node in a ``(node, target)`` table to its root, a node that points to itself.

    Nodes must be unique. The result has ``node``, ``status``, ``root`` and ``hops``. The status is
    "resolved", "broken" if the path reaches a null or unknown target, or "cycle" if it never terminates.

    Uses pointer jumping: each iteration replaces a target with the target's target. Broken paths drop
    out of the join. Each iteration completes the shortest remaining paths, so if none complete, the
    rest are cycles.
    """
    initial_df = pointers_df.toDF("node", "target").selectExpr(
        "node",
        "target",
        "CAST(node != target AS BIGINT) AS hops",
        "node = target AS arrived",
    )
    with ScratchSpace(pointers_df.sparkSession, "pointers") as scratch:
        initial_df = scratch.materialize(initial_df, "pointers")
        resolved_df, pending_df = initial_df.where("arrived"), initial_df.where(
            "NOT arrived"
        )
        previous_count, pending_count = None, pending_df.count()
        while pending_count not in (0, previous_count):
            targets_df = resolved_df.unionByName(pending_df).toDF(
                "target", "onward", "more_hops", "ends"
            )
            updated_df = splittable_join(pending_df, targets_df, "target").selectExpr(
                "node",
                "onward AS target",
                "hops + more_hops AS hops",
                "ends AS arrived",
            )
            updated_df = scratch.materialize(updated_df, "pointers")
            resolved_df, pending_df = resolved_df.unionByName(
                updated_df.where("arrived")
            ), updated_df.where("NOT arrived")
            previous_count, pending_count = pending_count, pending_df.count()

        paths_df = initial_df.select("node").join(
            resolved_df.unionByName(pending_df), "node", "left"
        )
        paths_df = materialize(paths_df, "walks")

    is_resolved = F.col("arrived")
    return paths_df.select(
        "node",
        F.when(is_resolved, "resolved")
        .when(~is_resolved, "cycle")
        .otherwise("broken")
        .alias("status"),
        F.when(is_resolved, F.col("target")).alias("root"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
    )
