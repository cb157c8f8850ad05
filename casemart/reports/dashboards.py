"""Aggregate tables for the interactive dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.conditions import Condition
from casemart.functions.dates import Grain
from casemart.measures import catalog
from casemart.measures.report import evaluate
from casemart.operators.bitmaps import count_distinct_members, build_member_bitmaps
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY
from casemart.plans.flatten import TOTAL_COLUMNS
from casemart.plans.star import Star


def overview_page(star: Star, filters: Sequence[Condition]) -> DataFrame:
    """Evaluate measures from all four tables for each region and enquiry type with an action matching ``filters``.

    Each measure is affected only by the filters and grouping keys of its own table, so some values repeat.
    """
    measures = {
        "total_actions": catalog.action_count,
        "total_clients_served": catalog.clients_served,
        "clients_last_year": catalog.clients_served.last_year(),
        "pct_of_clients_served": "pct_of_clients_served",
        "new_enquiries": catalog.opened_enquiries,
        "open_enquiries": catalog.open_enquiries,
        "total_records_assessed": catalog.clients_on_file,
        "total_staff": catalog.headcount,
    }
    report = evaluate(star, measures, by=["region", "enquiry_type"], where=filters)
    return report.where(F.col("total_actions") > 0)


def subtotals(
    star: Star, attributes: Sequence[str] = ("region", "enquiry_type")
) -> DataFrame:
    """Compute a cube of exact totals over financial year and ``attributes``.

    ``level`` is a grouping ID with a bit set for each rolled-up key, the highest being the year. A null in a key
    that is not rolled up is an ordinary value, so undated facts are included in every total.

    Clients and enquiries are encoded as bitmaps at the finest grain. Only the bitmaps are rolled up, not the IDs.
    """
    keys = ["fy", *attributes]
    facts = star.facts(
        [CLIENT_KEY, ENQUIRY_KEY, "action_date", *attributes], Grain.YEAR
    )
    stacked_df = facts.withColumn("fy", star.fiscal.year("action_date")).selectExpr(
        *keys,
        f"stack(2, true, {CLIENT_KEY}, actions, minutes, false, {ENQUIRY_KEY}, 0L, 0L) AS (is_client, id, actions, minutes)",
    )
    bitmaps = build_member_bitmaps(
        stacked_df, ["is_client", *keys], ["is_client", "id"], TOTAL_COLUMNS
    )
    return (
        count_distinct_members(bitmaps, keys, ["is_client"], TOTAL_COLUMNS)
        .groupBy("level", *keys)
        .agg(
            F.sum("actions").alias("total_actions"),
            F.sum(F.when(F.col("is_client"), F.col("members"))).alias(
                "total_clients_served"
            ),
            F.sum(F.when(~F.col("is_client"), F.col("members"))).alias(
                "total_enquiries"
            ),
            (F.sum("minutes") / 60).alias("total_action_hours"),
        )
    )


def monthly_client_bitmaps(star: Star) -> DataFrame:
    """Build client bitmaps and ``actions`` totals per month and site. Merged bitmaps give exact distinct counts."""
    dated_facts = star.facts(
        [CLIENT_KEY, "action_date", "staff_site"], Grain.MONTH
    ).dropna(subset="action_date")
    monthly_facts = dated_facts.withColumnRenamed("action_date", "month_start")
    bitmaps = build_member_bitmaps(
        monthly_facts, ["month_start", "staff_site"], [CLIENT_KEY], ["actions"]
    )
    return bitmaps.withColumns(
        {
            name: star.fiscal.attribute(name, F.col("month_start"))
            for name in ("fy", "quarter")
        }
    )


def clients_from_bitmaps(
    bitmaps: DataFrame, keys: Sequence[str] = ("fy", "quarter", "staff_site")
) -> DataFrame:
    """Count distinct clients for every subset of ``keys``. For a custom month range, filter the bitmaps first."""
    counts = count_distinct_members(bitmaps, keys, sums=["actions"])
    return counts.withColumnsRenamed(
        {"members": "total_clients_served", "actions": "total_actions"}
    )
