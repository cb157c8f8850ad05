"""Clean each distinct staged value once, and store the maps alongside the tables built from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.cleaning.categories import ALL_CATEGORIES, distinct_raw_values
from casemart.cleaning.postcodes import RAW_POSTCODE_COLUMN
from casemart.operators.grouping import union_all
from casemart.parallel import run_parallel
from casemart.plans.conform import Conformer, CleaningMaps
from casemart.plans.records import filter_requested
from casemart.storage.store import Transaction, Snapshot

VALUE_MAPS = "value_maps"
LOCATION_MAP = "location_map"
DECISIONS = "review_decisions"


def read_maps(model: Snapshot) -> CleaningMaps:
    return CleaningMaps(model.read(VALUE_MAPS), model.read(LOCATION_MAP))


def write_maps(
    draft: Transaction, staged_dfs: Sequence[DataFrame], conformer: Conformer
) -> CleaningMaps:
    """Overwrite the stored maps with maps built from the categories and postcodes in the staged tables."""
    draft.drop(VALUE_MAPS)
    draft.drop(LOCATION_MAP)
    return extend_maps(draft, staged_dfs, conformer)


def extend_maps(
    draft: Transaction, staged_dfs: Sequence[DataFrame], conformer: Conformer
) -> CleaningMaps:
    """Append values missing from the stored maps. Stored review decisions take precedence over the rules."""
    builders = _get_map_builders(
        draft, staged_dfs, conformer, lambda entries, stored: entries.subtract(stored)
    )
    run_parallel(
        staged_dfs[0].sparkSession,
        lambda: draft.append(VALUE_MAPS, builders[VALUE_MAPS]()),
        lambda: draft.append(LOCATION_MAP, builders[LOCATION_MAP]()),
    )
    return read_maps(draft)


def recompute_maps(
    model: Snapshot, staged_dfs: Sequence[DataFrame], conformer: Conformer
) -> CleaningMaps:
    """Recompute the maps by applying the current rules to all values in the stored maps and staged tables."""
    builders = _get_map_builders(
        model,
        staged_dfs,
        conformer,
        lambda entries, stored: entries.union(stored).distinct(),
    )
    return CleaningMaps(builders[VALUE_MAPS](), builders[LOCATION_MAP]())


def _get_map_builders(
    model: Snapshot,
    staged_dfs: Sequence[DataFrame],
    conformer: Conformer,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each map. ``combine`` takes the staged and stored entries and returns those to clean."""

    def select_entries(entries: DataFrame, table: str) -> DataFrame:
        return (
            combine(entries, model.read(table).select(*entries.columns))
            if model.has(table)
            else entries
        )

    def build_value_map() -> DataFrame:
        category_sources = [
            (df, filter_requested(df.columns, ALL_CATEGORIES)) for df in staged_dfs
        ]
        entries = union_all(
            distinct_raw_values(df, columns)
            for df, columns in category_sources
            if columns
        )
        return with_decisions(
            conformer.rules.clean_entries(
                select_entries(entries, VALUE_MAPS), ALL_CATEGORIES
            ),
            model,
        )

    def build_location_map() -> DataFrame:
        raw_postcodes = union_all(
            df.select("post_code") for df in staged_dfs if "post_code" in df.columns
        )
        return conformer.with_location(
            select_entries(
                raw_postcodes.toDF(RAW_POSTCODE_COLUMN).distinct(), LOCATION_MAP
            ),
            RAW_POSTCODE_COLUMN,
        )

    return {VALUE_MAPS: build_value_map, LOCATION_MAP: build_location_map}


def with_decisions(value_map: DataFrame, model: Snapshot) -> DataFrame:
    """Override the clean values in a value map with the model's review decisions, if it has any."""
    if not model.has(DECISIONS):
        return value_map
    joined_df = value_map.join(
        model.read(DECISIONS).withColumnRenamed("clean", "decided"),
        ["field", "raw"],
        "left",
    )
    return joined_df.select(
        "field", "raw", F.coalesce("decided", "clean").alias("clean")
    )
