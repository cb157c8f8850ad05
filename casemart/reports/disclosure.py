"""Disclosure control for published client counts, which pools or suppresses small groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.checks import DataCheckError
from casemart.operators.grouping import union_all
from casemart.plans.star import Star
from casemart.reports.clients import served_by_year, with_age_band
from casemart.storage.store import Transaction
from casemart.storage.workspace import ScratchSpace

RELEASE = "released_client_counts"
WITHHELD = "withheld_client_counts"
# Client attributes allowed in a released row. Pooling suppresses them from last to first.
ATTRIBUTES = ("gender", "age_band", "region", "local_authority", "ward")
_GROUP_SIZE_COLUMN = "clients_served"


def pool_small_groups(
    groups: DataFrame, within: str, attributes: Sequence[str], size: str, minimum: int
) -> DataFrame:
    """Keep groups whose ``size`` is at least ``minimum``, and repeatedly regroup the rest by one fewer attribute.

    ``level`` is the number of suppressed attributes, which are set to null. Groups that are still too small with
    every attribute suppressed are returned at level ``len(attributes) + 1``.
    """
    level_dfs = []
    for num_attributes in reversed(range(len(attributes) + 1)):
        groups = groups.groupBy(within, *attributes[:num_attributes]).agg(
            F.sum(size).alias(size)
        )
        level_dfs.append(groups.where(F.col(size) >= minimum))
        groups = groups.where(F.col(size) < minimum)
    pooled_df = union_all(
        df.withColumn("level", F.lit(level))
        for level, df in enumerate([*level_dfs, groups])
    )
    return pooled_df.select(within, "level", *attributes, size)


def write_release(txn: Transaction, star: Star, minimum: int) -> DataFrame:
    """Write the pooled client counts per financial year, and the withheld counts as a separate table.

    Both are validated after writing: no released row is below ``minimum``, and together they cover all served clients.
    """
    with ScratchSpace(star.spark, "release") as scratch:
        served = scratch.materialize(served_by_year(star), "served")
        enriched_df = star.describe_clients(
            served, ["date_of_birth", *(a for a in ATTRIBUTES if a != "age_band")]
        )
        groups = (
            with_age_band(star, enriched_df)
            .groupBy("fy", *ATTRIBUTES)
            .agg(F.count("*").alias(_GROUP_SIZE_COLUMN))
        )
        pooled_df = pool_small_groups(
            scratch.materialize(groups, "groups"),
            "fy",
            ATTRIBUTES,
            _GROUP_SIZE_COLUMN,
            minimum,
        )
        pooled_df, is_released = scratch.materialize(pooled_df, "pooled"), F.col(
            "level"
        ) <= len(ATTRIBUTES)

        release_df = txn.replace(RELEASE, pooled_df.where(is_released))
        withheld_count = F.sum(
            F.when(is_released, 0).otherwise(F.col(_GROUP_SIZE_COLUMN))
        ).alias("clients_withheld")
        _validate_release(
            release_df,
            txn.replace(WITHHELD, pooled_df.groupBy("fy").agg(withheld_count)),
            served,
            minimum,
        )
        return release_df


def _validate_release(
    release_df: DataFrame, withheld_df: DataFrame, served: DataFrame, minimum: int
) -> None:
    yearly_stats = (
        union_all([release_df, withheld_df, served.groupBy("fy").count()])
        .groupBy("fy")
        .agg(
            F.min(_GROUP_SIZE_COLUMN).alias("smallest"),
            F.expr(
                f"sum(coalesce(count, -{_GROUP_SIZE_COLUMN}, -clients_withheld))"
            ).alias("unaccounted"),
        )
    )
    for fy, smallest, unaccounted in yearly_stats.where(
        f"smallest < {minimum} OR unaccounted != 0"
    ).take(1):
        raise DataCheckError(
            f"in {fy} the smallest group has {smallest} clients and {unaccounted} are unaccounted for"
        )
