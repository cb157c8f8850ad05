"""Approximate aggregations using fixed-size sketches, for queries that are slow to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import Grain
from casemart.operators.grouping import union_all
from casemart.plans.columns import CLIENT_KEY
from casemart.plans.star import Star

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_PERCENTILES = (50, 90, 99)


def monthly_client_sketches(star: Star) -> DataFrame:
    """Return the exact action count and a HyperLogLog sketch of clients per month and office."""
    return (
        star.facts([CLIENT_KEY, "action_date", "staff_site"], Grain.MONTH)
        .dropna(subset="action_date")
        .groupBy(F.col("action_date").alias("month_start"), "staff_site")
        .agg(
            F.sum("actions").alias("actions"),
            # Cast to string so a client key hashes the same regardless of which star supplied the facts.
            F.hll_sketch_agg(F.col(CLIENT_KEY).cast("string"), _SKETCH_BITS).alias(
                "clients"
            ),
        )
        .withColumn("fy", star.fiscal.year("month_start"))
    )


def clients_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct clients by year and office, by year, by office, and overall.

    Filter the sketches first to estimate over any other range of months.
    """
    agg_exprs = (
        F.coalesce(F.sum("actions"), F.lit(0)).alias("total_actions"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
    )
    level = F.get(
        F.lit(["year_site", "year", "site"]), F.grouping_id().cast("int")
    ).alias("level")
    grouped = sketches_df.groupingSets(
        [["fy", "staff_site"], ["fy"], ["staff_site"]], "fy", "staff_site"
    )
    # Unlike a grouping set, a global aggregate returns a row even when the input is empty.
    grand_total_df = sketches_df.agg(F.lit("all").alias("level"), *agg_exprs)
    return union_all([grouped.agg(level, *agg_exprs), grand_total_df]).select(
        "level", "fy", "staff_site", "total_actions", "approx_clients"
    )


def closure_percentiles(star: Star) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days to closure for each enquiry type."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    by_type_df = (
        star.enquiries(["enquiry_type", "enquiry_date", "enquiry_closed_date"])
        .select(
            "enquiry_type",
            F.datediff("enquiry_closed_date", "enquiry_date").alias("days"),
        )
        .dropna(subset="days")
        .groupBy("enquiry_type")
        .agg(
            F.count("*").alias("closed_enquiries"),
            F.percentile_approx("days", quantiles, _RANK_ACCURACY).alias("days"),
        )
    )
    return by_type_df.select(
        "enquiry_type",
        "closed_enquiries",
        *(
            F.get("days", i).alias(f"p{percentile}_days")
            for i, percentile in enumerate(_PERCENTILES)
        ),
    )
