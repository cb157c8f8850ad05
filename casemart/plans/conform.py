"""Conform staged records to the star schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.cleaning import postcodes
from casemart.cleaning.categories import (
    CLIENT_CATEGORIES,
    ENQUIRY_CATEGORIES,
    CategoryCleaner,
    apply_value_map,
    mark_blanks_missing,
)
from casemart.functions import bands
from casemart.functions.dates import FiscalCalendar, age_on
from casemart.functions.text import person_name
from casemart.operators.joins import can_broadcast, splittable_join
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.parallel import parallel_map
from casemart.plans.columns import DIM_DATE, ENQUIRY_DATES
from casemart.plans.records import filter_requested
from casemart.plans.staging import STAFF_NAME_COLUMNS
from casemart.sources.extracts import Extracts
from casemart.storage.workspace import ScratchSpace
from casemart.vocabulary import DEMOGRAPHIC_FIELDS, REGULATED, UNKNOWN

# Star schema columns that are not in the flat table, mapped to the staged columns they are derived from.
_COLUMN_DEPENDENCIES = {
    "age_band": ("date_of_birth",),
    **dict.fromkeys(postcodes.LOCATION_COLUMNS, ("post_code",)),
    "is_iaa": ("enquiry_type", "q3_answer"),
    "closure_time_band": ("enquiry_date", "enquiry_closed_date"),
    "closure_time_band_sort": ("enquiry_date", "enquiry_closed_date"),
}
# The star schema keeps staged agency names, so that a referral to an unmapped agency is still counted.
_CLEANED_COLUMNS = (*CLIENT_CATEGORIES, *ENQUIRY_CATEGORIES, "action_type")
_NON_CATEGORY_FIELDS = tuple(
    field for field in DEMOGRAPHIC_FIELDS if field not in CLIENT_CATEGORIES
)


def get_required_staged_columns(columns: Iterable[str]) -> set[str]:
    """Return the staged columns that the given star schema columns depend on."""
    return {
        dependency
        for column in columns
        for dependency in _COLUMN_DEPENDENCIES.get(column, (column,))
    }


@dataclass(frozen=True)
class CleaningMaps:
    """Lookup tables holding ``(field, raw, clean)`` for each distinct staged value and each raw postcode's location."""

    values: DataFrame
    locations: DataFrame
    by_field: Mapping[str, DataFrame] | None = None

    def split(self, scratch: ScratchSpace) -> CleaningMaps:
        """Materialise one map per field if the combined map is too large to broadcast and would force a shuffle."""
        if can_broadcast(self.values):
            return self

        def materialize_field_map(field: str) -> DataFrame:
            return scratch.materialize(
                self.values.where(F.col("field") == field).hint("rebalance"), "map"
            )

        field_maps = parallel_map(
            self.values.sparkSession, materialize_field_map, _CLEANED_COLUMNS
        )
        return CleaningMaps(
            self.values, self.locations, dict(zip(_CLEANED_COLUMNS, field_maps))
        )

    def covering(self, field: str) -> DataFrame:
        """Return the per-field map for ``field``, falling back to the combined map."""
        return (self.by_field or {}).get(field, self.values)

    def clean_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        if not self.by_field:
            return apply_value_map(df, columns, self.values)
        for column in columns:
            df = apply_value_map(df, [column], self.covering(column))
        return df

    def with_location(self, df: DataFrame, column: str) -> DataFrame:
        locations_df = self.locations.withColumnRenamed(
            postcodes.RAW_POSTCODE_COLUMN, column
        )
        return splittable_join(df, locations_df, column, "left", nulls_match=True)


class Conformer:
    """Cleans and enriches staged records using the lookup tables from one set of extracts.

    If given ``maps`` that cover the records, it joins to those instead of applying the rules to each row.
    """

    def __init__(
        self,
        extracts: Extracts,
        options: Options = DEFAULT_OPTIONS,
        maps: CleaningMaps | None = None,
    ):
        self._extracts = extracts
        self._options = options
        self._maps = maps

    @cached_property
    def rules(self) -> CategoryCleaner:
        return CategoryCleaner(self._extracts.live_rows("lookup_values"), self._options)

    @cached_property
    def gazetteer(self) -> DataFrame:
        return postcodes.build_gazetteer(self._extracts.live_rows("postcode_responses"))

    def conform(self, staged_df: DataFrame, columns: Collection[str]) -> DataFrame:
        """Clean or derive the requested ``columns`` whose dependencies are present in ``staged_df``.

        Every lookup has unique keys, so the row count is preserved.
        """
        available_columns = set(staged_df.columns)
        target_columns = [
            column
            for column in columns
            if get_required_staged_columns([column]) <= available_columns
        ]
        df = staged_df
        if staff_columns := filter_requested(target_columns, STAFF_NAME_COLUMNS):
            df = df.fillna(UNKNOWN, subset=staff_columns)
        if non_category_columns := filter_requested(
            target_columns, _NON_CATEGORY_FIELDS
        ):
            df = mark_blanks_missing(df, non_category_columns)
        if category_columns := filter_requested(target_columns, _CLEANED_COLUMNS):
            df = (self._maps or self.rules).clean_columns(df, category_columns)
        if filter_requested(target_columns, postcodes.LOCATION_COLUMNS):
            df = self.with_location(df, "post_code", wards="ward" in target_columns)
        if "is_iaa" in target_columns:
            df = self._with_regulated_flag(df)
        if "age_band" in target_columns:
            age = age_on(self._age_day(), F.col("date_of_birth"))
            df = df.withColumn("age_band", age).withColumn(
                "age_band",
                bands.age_band(F.col("age_band"), self._options.age_band_edges),
            )
        if filter_requested(
            target_columns, ("closure_time_band", "closure_time_band_sort")
        ):
            date_columns = F.col("enquiry_date"), F.col("enquiry_closed_date")
            df = df.withColumn(
                "closure_time_band", bands.closure_time_band(*date_columns)
            )
            df = df.withColumn(
                "closure_time_band_sort", bands.closure_time_band_sort(*date_columns)
            )
        return df

    def with_final_postcode(self, df: DataFrame, column: str) -> DataFrame:
        return postcodes.standardise_postcodes(
            df,
            column,
            self._extracts.live_rows("lookup_values"),
            repair_inward_only=self._options.repair_inward_only,
        )

    def with_location(
        self, df: DataFrame, column: str, *, wards: bool = True
    ) -> DataFrame:
        """Add the validated postcode and geography columns for a column of raw postcodes.

        With ``wards=False`` the ward column may be omitted, which usually avoids reading the postcode cache.
        """
        if self._maps:
            return self._maps.with_location(df, column)
        enriched_df = postcodes.add_location_columns(
            self.with_final_postcode(df, column), self.gazetteer
        )
        if self._options.cache_first:
            enriched_df = postcodes.prefer_cached_locations(
                enriched_df, self._extracts.live_rows("postcode_cache")
            )
        elif wards:
            cache_df = self._extracts.live_rows("postcode_cache")
            enriched_df = postcodes.prefer_cached_wards(enriched_df, cache_df)
        location_columns = [
            name for name in postcodes.LOCATION_COLUMNS if wards or name != "ward"
        ]
        return enriched_df.select(*df.columns, *location_columns)

    def _with_regulated_flag(self, enquiries_df: DataFrame) -> DataFrame:
        """Flag enquiries whose type and advice tier are listed as a regulated pair."""
        join_keys = _COLUMN_DEPENDENCIES["is_iaa"]
        lookup_df = self._extracts.live_rows("lookup_values").where(
            "list_name = 'iaa' AND kind = 'pair'"
        )
        pairs_df = lookup_df.select("entry", "target").toDF(*join_keys).distinct()
        return splittable_join(
            enquiries_df,
            pairs_df.withColumn("is_iaa", F.lit(REGULATED)),
            join_keys,
            "left",
        )

    def _age_day(self) -> Column:
        if self._options.age_as_of:
            return F.lit(self._options.age_as_of)
        return (
            self._extracts.live_rows("crm_clients")
            .agg(F.max("created_at").cast("date"))
            .scalar()
        )


def staff_names(active_staff_df: DataFrame) -> DataFrame:
    """Build the staff dimension from all active accounts, including those with no recorded activity."""
    names_df = active_staff_df.select(
        person_name(F.col("staff_username")).alias("name")
    )
    return names_df.where("name != ''").distinct()


def build_date_dimension(
    facts_df: DataFrame, enquiries_df: DataFrame, fiscal: FiscalCalendar
) -> DataFrame:
    """Build the date dimension, covering all action dates and enquiry opening and closing dates."""
    enquiry_dates_df = enquiries_df.select(F.explode(F.array(*ENQUIRY_DATES)))
    return build_covering_calendar(
        facts_df.select("action_date").union(enquiry_dates_df), fiscal
    )


def build_covering_calendar(days: DataFrame, fiscal: FiscalCalendar) -> DataFrame:
    """Build a calendar with one row per day of the financial years spanned by a single date column."""
    (date_column,) = days.columns
    year_range_df = days.agg(
        fiscal.year(F.min(date_column)).alias("first"),
        fiscal.year(F.max(date_column)).alias("last"),
    )
    years_df = year_range_df.select(
        F.explode(F.sequence("first", "last")).alias("year")
    )
    year_dates = F.sequence(
        fiscal.first_day(F.col("year")), fiscal.last_day(F.col("year"))
    )
    dates_df = years_df.select(F.explode(year_dates).alias("date"))
    return dates_df.select(
        *(fiscal.attribute(name, F.col("date")).alias(name) for name in DIM_DATE)
    )
