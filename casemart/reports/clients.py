"""Client reports covering counts over time, demographics, geography and households."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.bands import AGE_BAND_EDGES, age_band
from casemart.functions.dates import Grain, age_on
from casemart.functions.ratios import format_growth, safe_ratio
from casemart.measures import catalog
from casemart.measures.report import evaluate
from casemart.operators.grouping import share_within, unpivot_column_groups
from casemart.plans.columns import CLIENT_KEY
from casemart.plans.star import Star
from casemart.reports.layout import fill_missing_months, build_yoy_measures
from casemart.vocabulary import DEMOGRAPHIC_FIELDS

_SEGMENTS = {
    "disability": "clients_with_disability",
    "global_majority": "clients_from_global_majority_backgrounds",
    "nrpf": "clients_with_no_recourse_to_public_funds",
}


def growth_by_month(star: Star) -> DataFrame:
    """Return monthly year-over-year growth in served, new and returning clients."""
    measures = build_yoy_measures(
        total_clients=catalog.clients_served,
        new_clients=catalog.new_clients_served,
        returning_clients=catalog.returning_clients,
    )
    report = evaluate(star, measures, by=["month_start"])
    return report.withColumn(
        "growth_label", format_growth(F.col("total_clients_growth"))
    )


def share_by_demographic(
    star: Star, fields: Sequence[str] = DEMOGRAPHIC_FIELDS
) -> DataFrame:
    """Return client counts and shares by financial year, field and value, including sentinels and nulls."""
    return (
        star.describe_clients(served_by_year(star), fields)
        .unpivot("fy", list(fields), "field", "value")
        .groupBy("fy", "field", "value")
        .agg(F.count("*").alias("clients_served"))
        .withColumn(
            "pct_of_clients_served", share_within("clients_served", "fy", "field")
        )
    )


def inclusion_by_year(star: Star) -> DataFrame:
    """Compare each inclusion segment's clients, both on file and served in the year, with the year's total served."""
    segments = {
        segment: (name, f"served_{name}") for segment, name in _SEGMENTS.items()
    }
    measures = [
        "total_clients_served",
        *(name for pair in segments.values() for name in pair),
    ]
    count_columns = ("clients", "served_clients")
    yearly_counts = evaluate(star, measures, by=["fy"])
    return unpivot_column_groups(
        yearly_counts,
        ["fy", "total_clients_served"],
        "segment",
        count_columns,
        segments,
    ).select(
        "fy",
        "segment",
        *count_columns,
        "total_clients_served",
        *(
            safe_ratio(count, "total_clients_served").alias(f"{count}_pct")
            for count in count_columns
        ),
    )


def diversity_by_authority(star: Star) -> DataFrame:
    """Count distinct nationalities, religions and languages per local authority and across all clients."""
    count_columns = (
        "distinct_nationalities",
        "distinct_religions",
        "distinct_spoken_languages",
    )
    measures = {
        "clients": "total_records_assessed",
        **{name: name for name in count_columns},
    }
    authority_counts = evaluate(star, measures, by=["local_authority"]).withColumn(
        "is_total", F.lit(False)
    )
    overall_counts = evaluate(star, measures).withColumn("is_total", F.lit(True))
    report = authority_counts.unionByName(overall_counts, allowMissingColumns=True)
    return report.select("is_total", "local_authority", *measures)


def service_area_by_year(star: Star, region: str = catalog.SERVICE_AREA) -> DataFrame:
    """Count clients, enquiries and actions inside and outside ``region``. A shared enquiry can count in both."""
    scopes = ("total", "in_area", "out_of_area")
    base_measures = {
        "clients": catalog.clients_served,
        "enquiries": catalog.active_enquiries,
        "actions": catalog.action_count,
    }
    measures = {
        f"{unit}_{scope}": measure
        for unit, base_measure in base_measures.items()
        for scope, measure in zip(
            scopes, (base_measure, *catalog.split_by_area(base_measure, region))
        )
    }
    column_groups = {
        unit: [f"{unit}_{scope}" for scope in scopes] for unit in base_measures
    }
    report = unpivot_column_groups(
        evaluate(star, measures, by=["fy"]), ["fy"], "unit", scopes, column_groups
    )
    return report.withColumns(
        {f"pct_{scope}": safe_ratio(scope, "total") for scope in scopes[1:]}
    )


def by_local_authority(star: Star) -> DataFrame:
    """Return each local authority's yearly client count and its share of the regional and overall totals."""
    # Each client has one location, so the counts are additive and the totals need no separate distinct count.
    authority_counts = evaluate(
        star,
        {"clients_served": catalog.clients_served},
        ["fy", "region", "local_authority"],
    )
    return authority_counts.withColumns(
        {
            "pct_clients_by_la": share_within("clients_served", "fy", "region"),
            "pct_of_clients_served": share_within("clients_served", "fy"),
        }
    )


def by_age_band(star: Star, edges: Sequence[int] = AGE_BAND_EDGES) -> DataFrame:
    """Count clients by financial year and age band, using their age on the last day of that year."""
    return (
        with_age_band(
            star, star.describe_clients(served_by_year(star), ["date_of_birth"]), edges
        )
        .groupBy("fy", "age_band")
        .agg(F.count("*").alias("clients_served"))
        .withColumn("pct_of_clients_served", share_within("clients_served", "fy"))
    )


def households_by_year(star: Star) -> DataFrame:
    """Count households served per financial year. Household size includes only members served in that year."""
    served_clients = star.describe_clients(
        served_by_year(star), ["household_reference"]
    )
    households = served_clients.groupBy("fy", "household_reference").count()
    has_household = F.col("household_reference").isNotNull()
    member_count = F.when(has_household, F.col("count")).otherwise(0)
    return households.groupBy("fy").agg(
        F.count_if(has_household).alias("households_served"),
        F.count_if(member_count > 1).alias("multi_client_households"),
        F.max(member_count).alias("largest_household"),
        F.sum(F.col("count") - member_count).alias("clients_without_household"),
    )


def rolling_served(star: Star) -> DataFrame:
    """Return exact distinct client counts for each month, the year to date and the trailing twelve months.

    In any month, a client is counted once, by their latest visit so far. Each visit therefore covers the
    months until the next one, capped at twelve, so visits can be aggregated before being exploded into
    those months. Each client's window partition has at most one row per calendar month.
    """
    return star.summarised([CLIENT_KEY], Grain.MONTH, _compute_rolling_clients_served)


def _compute_rolling_clients_served(star: Star) -> DataFrame:
    visits = star.facts([CLIENT_KEY, "action_date"], Grain.MONTH).dropna(
        subset="action_date"
    )
    visits = visits.select(CLIENT_KEY, F.col("action_date").alias("visit")).distinct()
    next_visit = F.lead("visit").over(Window.partitionBy(CLIENT_KEY).orderBy("visit"))
    months_covered = F.least(
        F.months_between(next_visit, "visit").cast("int"), F.lit(12)
    )
    exploded_df = (
        visits.withColumn("reach", months_covered)
        .groupBy("visit", "reach")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .withColumn("month_start", F.add_months("visit", F.col("age")))
    )
    window_lengths = {
        "clients_in_month": F.lit(1),
        "clients_year_to_date": star.fiscal.month_no("month_start"),
        "clients_last_12_months": F.lit(12),
    }
    counts = exploded_df.groupBy("month_start").agg(
        *(
            F.sum(F.when(F.col("age") < months, F.col("count"))).alias(name)
            for name, months in window_lengths.items()
        )
    )
    return fill_missing_months(star, counts)


def retention_cohorts(star: Star) -> DataFrame:
    """Return clients served and retention rates by registration-year cohort and years since registration."""
    client_years = star.facts(
        [CLIENT_KEY, "client_added_date", "action_date"], Grain.YEAR
    ).select(
        CLIENT_KEY,
        star.fiscal.year("client_added_date").alias("cohort_fy"),
        star.fiscal.year("action_date").alias("fy"),
    )
    # Every client in the model has at least one fact, dated or not, so the subtotal equals the cohort size.
    counts = (
        client_years.dropna(subset="cohort_fy")
        .groupingSets([["cohort_fy", "fy"], ["cohort_fy"]], "cohort_fy", "fy")
        .agg(F.count_distinct(CLIENT_KEY).alias("clients_served"))
        .withColumn(
            "cohort_size", F.max("clients_served").over(Window.partitionBy("cohort_fy"))
        )
    )
    return counts.dropna(subset="fy").select(
        "cohort_fy",
        (F.col("fy") - F.col("cohort_fy")).alias("years_since"),
        "cohort_size",
        "clients_served",
        safe_ratio("clients_served", "cohort_size").alias("retention"),
    )


def with_age_band(
    star: Star, df: DataFrame, edges: Sequence[int] = AGE_BAND_EDGES
) -> DataFrame:
    """Add ``age_band``, derived from ``date_of_birth`` as of the last day of each row's ``fy``."""
    age_df = df.withColumn(
        "age_band", age_on(star.fiscal.last_day(F.col("fy")), F.col("date_of_birth"))
    )
    return age_df.withColumn("age_band", age_band(F.col("age_band"), edges))


def served_by_year(star: Star) -> DataFrame:
    """Return one row per client for each ``fy`` in which they have an action."""
    dated_facts = star.facts([CLIENT_KEY, "action_date"], Grain.YEAR).dropna(
        subset="action_date"
    )
    return dated_facts.select(
        star.fiscal.year("action_date").alias("fy"), CLIENT_KEY
    ).distinct()
