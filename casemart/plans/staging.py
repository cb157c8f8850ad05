"""Staging: parse dates, normalise staff names and clean text.

Each value is transformed independently. Staging can therefore be applied to any subset of the flat
columns, before or after a join, with the same result.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import parse_date
from casemart.functions.text import person_name, tidy, trim_text
from casemart.operators.grouping import union_all
from casemart.operators.joins import add_lookup_columns
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY, FLAT_COLUMNS
from casemart.plans.flatten import build_flat_table, apply_link_options
from casemart.plans.records import (
    action_records,
    filter_requested,
    client_records,
    enquiry_records,
)
from casemart.sources.extracts import Extracts

REFERENCE_COLUMNS = (CLIENT_KEY, ENQUIRY_KEY, "household_reference")
STAFF_NAME_COLUMNS = (
    "client_added_by",
    "enquiry_created_by",
    "enquiry_owner",
    "enquiry_closed_by",
    "action_by",
)
FREE_TEXT_DATE_COLUMNS = ("date_of_birth", "date_of_arrival")
# Passed through unchanged; ``parse_free_text_date`` parses them where they are needed.
PASSTHROUGH_COLUMNS = (
    "client_immigration_status_grant_date",
    "client_immigration_status_expiry_date",
)


def stage(
    records: DataFrame,
    options: Options = DEFAULT_OPTIONS,
    only: Collection[str] | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """Stage all flat columns that are present, or just those in ``only``. Not idempotent.

    Reference columns keep their type because numeric keys join faster; see ``cast_references_to_string``. If ``names``
    is a ``build_staff_name_map`` result covering the records, staff names are looked up instead of normalised per row.
    """
    staged_exprs, lookup_keys = {}, {}
    for name, dtype in records.dtypes:
        if name in PASSTHROUGH_COLUMNS or (only is not None and name not in only):
            continue
        if dtype.startswith("timestamp"):
            staged_exprs[name] = F.col(name).cast("date")
        elif name in STAFF_NAME_COLUMNS and names is not None:
            staged_exprs[name], lookup_keys[f"_{name}"] = F.col(f"_{name}"), F.col(name)
        elif dtype == "string":
            staged_exprs[name] = _stage_text(name, options)
    if lookup_keys:
        return (
            add_lookup_columns(records, names, lookup_keys)
            .withColumns(staged_exprs)
            .drop(*lookup_keys)
        )
    return records.withColumns(staged_exprs) if staged_exprs else records


def build_staff_name_map(extracts: Extracts) -> DataFrame:
    """Map each distinct raw staff name (``typed``) on a live record to its normalised ``name``."""
    source_dfs = (
        get_records(extracts, STAFF_NAME_COLUMNS)
        for get_records in (action_records, enquiry_records, client_records)
    )
    raw_name_dfs = (
        df.select(
            F.explode(F.array(*filter_requested(df.columns, STAFF_NAME_COLUMNS))).alias(
                "typed"
            )
        )
        for df in source_dfs
    )
    return (
        union_all(raw_name_dfs)
        .dropna()
        .distinct()
        .withColumn("name", person_name(F.col("typed")))
    )


def cast_references_to_string(df: DataFrame) -> DataFrame:
    """Cast reference IDs to string, their published type, so that downstream tools do not sum them."""
    return df.withColumns(
        {
            c: F.col(c).cast("string")
            for c in filter_requested(df.columns, REFERENCE_COLUMNS)
        }
    )


def build_staged_table(
    extracts: Extracts,
    columns: Sequence[str] = FLAT_COLUMNS,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build the staged flat table. All columns except dates and minutes are strings."""
    extracts = apply_link_options(extracts, options)
    staged_df = cast_references_to_string(
        build_flat_table(extracts, columns, partial(stage, options=options))
    )
    boolean_columns = [name for name, dtype in staged_df.dtypes if dtype == "boolean"]
    return staged_df.withColumns(
        {name: F.col(name).cast("string") for name in boolean_columns}
    )


def parse_free_text_date(column_name: str, options: Options) -> Column:
    return parse_date(trim_text(column_name), options.date_formats)


def _stage_text(column_name: str, options: Options) -> Column:
    if column_name in FREE_TEXT_DATE_COLUMNS:
        return parse_free_text_date(column_name, options)
    if column_name in STAFF_NAME_COLUMNS:
        return person_name(F.col(column_name))
    text = tidy(column_name)
    if column_name == "enquiry_type":
        for old, new in options.renamed_enquiry_types:
            text = F.replace(text, F.lit(old), F.lit(new))
    return text
