"""Household membership history. The main model attributes all of a client's activity to their latest household."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.checks import require_row_count
from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join
from casemart.operators.timelines import (
    merge_consecutive_runs,
    max_rank_by_day,
    join_runs_as_of,
)
from casemart.plans import flatten
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY
from casemart.plans.records import client_records
from casemart.plans.staging import stage
from casemart.plans.star import SourceStar
from casemart.sources.extracts import Extracts
from casemart.storage.store import Transaction
from casemart.storage.workspace import ScratchSpace

HISTORY = "household_history"
FACTS = "household_facts"
HOUSEHOLD_KEY = "household_reference"


def build_household_intervals(extracts: Extracts) -> DataFrame:
    """Build each live client's household validity intervals. They cover all dates; null bounds are open-ended.

    A link is valid from its creation date until its deletion date. Where links overlap, the latest takes
    precedence. If this yields no household, a main applicant defaults to their own client key.
    """
    links_df = extracts.all_rows("client_relationships").select(
        F.col("rel_client_id").alias(CLIENT_KEY),
        F.col("rel_created_at").cast("date").alias("valid_from"),
        F.col("rel_deleted_at").cast("date").alias("valid_to"),
        F.struct("rel_created_at", "rel_household_ref_id").alias("rank"),
    )
    clients_df = client_records(extracts, ["is_main_client"])
    changes_df = union_all(
        [
            max_rank_by_day(links_df.dropna(subset=CLIENT_KEY), CLIENT_KEY),
            clients_df.select(CLIENT_KEY),
        ]
    )
    changes_df = changes_df.groupBy(CLIENT_KEY, "valid_from").agg(
        F.max("rank").alias("rank")
    )
    household = F.coalesce(
        "rank.rel_household_ref_id", F.when(F.col("is_main_client"), F.col(CLIENT_KEY))
    )
    return merge_consecutive_runs(
        changes_df.join(clients_df, CLIENT_KEY).withColumn(HOUSEHOLD_KEY, household),
        CLIENT_KEY,
        HOUSEHOLD_KEY,
    )


def write_history(txn: Transaction, star: SourceStar) -> DataFrame:
    """Write the intervals with their ``total_actions``, and the facts with the household as of each action date."""
    with ScratchSpace(star.spark, "household-history") as scratch:
        intervals_df = scratch.materialize(
            build_household_intervals(star.extracts), "runs"
        )
        daily_keys = [CLIENT_KEY, "action_date"]
        daily_df = flatten.aggregate_actions(star.facts(daily_keys), daily_keys)
        daily_df = scratch.materialize(
            join_runs_as_of(daily_df, intervals_df, CLIENT_KEY, F.col("action_date")),
            "days",
        )

        facts_df = flatten.build_flat_table(
            star.extracts,
            [CLIENT_KEY, ENQUIRY_KEY, "action_date", "action_time"],
            stage,
        )
        txn.replace(
            FACTS,
            splittable_join(
                facts_df,
                daily_df.select(*daily_keys, f"run.{HOUSEHOLD_KEY}"),
                daily_keys,
                "left",
            ),
        )
        require_row_count(
            txn.row_count(FACTS), daily_df.agg(F.sum("actions")).first()[0] or 0, FACTS
        )

        activity_df = union_all(
            [
                intervals_df,
                daily_df.where("run IS NOT NULL").select(
                    CLIENT_KEY, "run.*", "actions"
                ),
            ]
        )
        total_actions = F.coalesce(F.sum("actions"), F.lit(0)).alias("total_actions")
        return txn.replace(
            HISTORY, activity_df.groupBy(*intervals_df.columns).agg(total_actions)
        )
