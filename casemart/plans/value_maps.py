"""Mappings from each distinct raw value in the staged interactions to its cleaned value.

These maps are for maintainers of the cleaning rules, and for tools that join cleaned values back to raw data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.cleaning.categories import (
    ACTION_CATEGORIES,
    ALL_CATEGORIES,
    CLIENT_CATEGORIES,
    ENQUIRY_CATEGORIES,
    CategoryCleaner,
    distinct_raw_values,
)
from casemart.cleaning.postcodes import RAW_POSTCODE_COLUMN
from casemart.cleaning.review import unmapped_entries
from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join
from casemart.plans import flatten, records
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY
from casemart.plans.staging import stage
from casemart.plans.star import SourceStar


def build_value_map(
    star: SourceStar, fields: Sequence[str] = ALL_CATEGORIES
) -> DataFrame:
    """Return ``(field, raw, clean)`` for every distinct staged value of the given category columns."""
    return star.conformer.rules.clean_entries(
        get_distinct_raw_values(star, fields), fields
    )


def get_distinct_raw_values(
    star: SourceStar, fields: Sequence[str] = ALL_CATEGORIES
) -> DataFrame:
    """Return ``(field, raw)`` for every distinct staged value of the given category columns."""
    loaders = {
        CLIENT_CATEGORIES: _stage_served_clients,
        ENQUIRY_CATEGORIES: _stage_active_enquiries,
        ACTION_CATEGORIES: _get_distinct_action_values,
    }
    return union_all(
        distinct_raw_values(loader(star, requested_fields), requested_fields)
        for categories, loader in loaders.items()
        if (requested_fields := records.filter_requested(fields, categories))
    )


def build_review_queue(star: SourceStar) -> DataFrame:
    """Return every unmapped ``(field, raw)`` with counts of the affected ``interactions`` and ``clients``.

    Unmapped values are detected on their source records first, so only that small subset is joined and counted.
    """
    extracts = star.extracts
    cleaner = star.conformer.rules
    live_cases = records.enquiry_records(extracts)
    links = flatten.aggregate_links(
        splittable_join(records.get_linked_clients(extracts), live_cases, ENQUIRY_KEY)
    )
    action_counts = (
        records.action_records(extracts)
        .groupBy(ENQUIRY_KEY)
        .agg(F.count("*").alias("actions"))
    )
    weights = splittable_join(links, action_counts, ENQUIRY_KEY)

    def find_unmapped(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        return unmapped_entries(stage(raw_df, star.options), fields, cleaner)

    clients = records.client_records(extracts, CLIENT_CATEGORIES)
    enquiries = records.enquiry_records(extracts, ENQUIRY_CATEGORIES)
    actions = records.action_records(extracts, [*ACTION_CATEGORIES, "action_time"])
    actions = flatten.aggregate_actions(actions, [ENQUIRY_KEY, *ACTION_CATEGORIES])
    occurrences = [
        splittable_join(weights, find_unmapped(clients, CLIENT_CATEGORIES), CLIENT_KEY),
        splittable_join(
            weights, find_unmapped(enquiries, ENQUIRY_CATEGORIES), ENQUIRY_KEY
        ),
        splittable_join(find_unmapped(actions, ACTION_CATEGORIES), links, ENQUIRY_KEY),
    ]
    return (
        union_all(occurrences)
        .groupBy("field", "raw")
        .agg(
            F.sum(F.col("actions") * F.col("links")).alias("interactions"),
            F.count_distinct(CLIENT_KEY).alias("clients"),
        )
    )


def find_ambiguous_genders(star: SourceStar) -> DataFrame:
    """Return raw gender values that substring and whole-word matching label differently, with client counts."""
    raw_counts = (
        _stage_served_clients(star, ["gender"])
        .groupBy(F.col("gender").alias("raw"))
        .count()
    )
    labelled_df = raw_counts.withColumn("field", F.lit("gender"))
    for column, whole_words in (("by_substring", False), ("by_whole_word", True)):
        options = replace(star.options, whole_word_gender_cues=whole_words)
        cleaner = CategoryCleaner(star.extracts.live_rows("lookup_values"), options)
        labelled_df = cleaner.clean_entries(labelled_df, ["gender"]).withColumnRenamed(
            "clean", column
        )
    return labelled_df.where("by_substring != by_whole_word").select(
        "raw", "by_substring", "by_whole_word", F.col("count").alias("clients")
    )


def get_standardised_postcodes(star: SourceStar) -> DataFrame:
    """Return each distinct raw postcode with its ``final_postcode`` and ``method``."""
    return star.conformer.with_final_postcode(
        _get_raw_postcodes(star), RAW_POSTCODE_COLUMN
    )


def location_map(star: SourceStar) -> DataFrame:
    """Map each distinct raw postcode to its validated form and geography."""
    return star.conformer.with_location(_get_raw_postcodes(star), RAW_POSTCODE_COLUMN)


def _get_raw_postcodes(star: SourceStar) -> DataFrame:
    return (
        _stage_served_clients(star, ["post_code"])
        .select("post_code")
        .toDF(RAW_POSTCODE_COLUMN)
        .distinct()
    )


def _stage_served_clients(star: SourceStar, columns: Sequence[str]) -> DataFrame:
    clients = records.client_records(star.extracts, columns)
    return stage(flatten.filter_served_clients(star.extracts, clients), star.options)


def _stage_active_enquiries(star: SourceStar, columns: Sequence[str]) -> DataFrame:
    enquiries = records.enquiry_records(star.extracts, columns)
    return stage(
        flatten.with_activity(star.extracts, enquiries).select(*columns), star.options
    )


def _get_distinct_action_values(star: SourceStar, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the given action columns, which are few enough to stage cheaply."""
    extracts = star.extracts
    linked_cases = records.enquiry_records(extracts).join(
        flatten.count_links(extracts), ENQUIRY_KEY
    )
    values_per_case = records.action_records(extracts, columns).distinct()
    distinct_values = (
        splittable_join(values_per_case, linked_cases, ENQUIRY_KEY)
        .select(*columns)
        .distinct()
    )
    return stage(distinct_values, star.options)
