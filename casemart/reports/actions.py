"""Action reports by channel, site, agency and staff member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.conditions import Condition
from casemart.functions.dates import Grain
from casemart.functions.ratios import growth
from casemart.measures import catalog
from casemart.measures.periods import shift_to_prior_year
from casemart.measures.report import evaluate
from casemart.operators.grouping import share_within
from casemart.plans.columns import CLEAN_AGENCIES, CLIENT_KEY
from casemart.plans.star import Star
from casemart.vocabulary import SENTINELS


def referral_rates_by_site(star: Star) -> DataFrame:
    """Return the share of actions that refer or signpost to an agency, by financial year and site."""
    measures = {
        "total_actions": catalog.action_count,
        "total_referrals": catalog.referral_count,
        "total_signposts": catalog.signpost_count,
        "referral_rate": "referral_rate_pct",
        "signpost_rate": "signpost_rate_pct",
    }
    return evaluate(star, measures, by=["fy", "staff_site"])


def by_type(star: Star) -> DataFrame:
    """Return action counts and hours by financial year and contact channel."""
    measures = {
        "total_actions": catalog.action_count,
        "total_action_hours": catalog.action_hours,
    }
    return evaluate(star, measures, by=["fy", "action_type"]).select(
        "fy",
        "action_type",
        "total_actions",
        share_within("total_actions", "fy").alias("pct_actions_by_type"),
        "total_action_hours",
    )


def share_of_selection(star: Star, filters: Sequence[Condition]) -> DataFrame:
    """Return the share of the filtered actions and the actions per selected month, by site and quarter."""
    keys = ["staff_site", "quarter"]
    return evaluate(star, ["total_actions", "actions_per_month"], keys, filters).select(
        *keys,
        "total_actions",
        share_within("total_actions").alias("pct_of_total_actions"),
        "actions_per_month",
    )


def growth_by_week(star: Star) -> DataFrame:
    """Compare each Monday-to-Sunday week's action count with the same seven dates a year earlier."""
    daily_totals = evaluate(star, ["total_actions"], by=["date"])
    weekly_totals = daily_totals.groupBy(
        F.trunc("date", "week").alias("week_start")
    ).agg(F.sum("total_actions").alias("total_actions"))
    week_dates = F.explode(F.sequence("week_start", F.date_add("week_start", 6)))
    return (
        shift_to_prior_year(
            weekly_totals.withColumn("date", week_dates), weekly_totals.columns
        )
        .join(daily_totals.toDF("day", "then"), "day", "left")
        .groupBy(*weekly_totals.columns)
        .agg(F.coalesce(F.sum("then"), F.lit(0)).alias("total_actions_last_year"))
        .withColumn(
            "total_actions_growth",
            growth(F.col("total_actions"), F.col("total_actions_last_year")),
        )
    )


def top_agencies(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` agencies per financial year, ranked separately by referrals and by signposts.

    Names are cleaned first, so all spellings of an agency count together.
    """
    agency_counts = (
        star.facts([CLIENT_KEY, "action_date", *CLEAN_AGENCIES], Grain.YEAR)
        .withColumnsRenamed(CLEAN_AGENCIES)
        .unpivot(
            [CLIENT_KEY, "action_date", "actions"],
            list(CLEAN_AGENCIES.values()),
            "field",
            "agency",
        )
        .where(F.col("action_date").isNotNull() & ~F.col("agency").isin(*SENTINELS))
        .groupBy(star.fiscal.year("action_date").alias("fy"), "field", "agency")
        .agg(
            F.sum("actions").alias("actions"),
            F.count_distinct(CLIENT_KEY).alias("clients"),
        )
    )
    rank_window = Window.partitionBy("fy", "field").orderBy(F.desc("actions"), "agency")
    ranked_df = agency_counts.withColumn("position", F.row_number().over(rank_window))
    return ranked_df.where(F.col("position") <= top_n).select(
        "fy", "field", "position", "agency", "actions", "clients"
    )


def staff_workload(star: Star) -> DataFrame:
    """Count actions and enquiries owned, created, closed and currently open, by financial year and staff member."""
    measures = {
        "actions": "actions_by_staff",
        "enquiries_owned": "enquiries_owned_by_staff",
        "new_enquiries_owned": "new_enquiries_owned_by_staff",
        "enquiries_created": "enquiries_created_by_staff",
        "enquiries_closed": "enquiries_closed_by_staff",
        "enquiries_open": "enquiries_open_by_staff",
    }
    return evaluate(star, measures, by=["fy", "name"])
