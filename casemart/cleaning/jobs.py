"""Jobs that clean the categories and postcodes in a folder of extracts.

Only values in staged interactions are processed, which excludes deleted records and clients who
were never served. A job that persists its result publishes it to ``output_dir``, by default a new
folder under the session's ``spark.checkpoint.dir``, and returns the table read back from storage.
``cache_dir`` holds a stored postcode cache that supplements the manually maintained one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.cleaning import cache, postcodes
from casemart.cleaning.categories import AGENCY_CATEGORIES, sort_value_map
from casemart.cleaning.review import suggest_labels, variant_usage
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.plans import value_maps
from casemart.plans.clean_table import write_clean_interactions
from casemart.plans.decisions import DECISION_SHEET, apply_decisions
from casemart.plans.star import SourceStar
from casemart.plans.stored_maps import LOCATION_MAP
from casemart.sources.extracts import Extracts, fingerprint
from casemart.sources.lookup_files import read_lookup_file
from casemart.storage.store import Store
from casemart.storage.workspace import ScratchSpace, materialize

# Dates of the earlier refreshes that the lookup cycle replays by default.
LOOKUP_CUTOFFS = (date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1))

_OTHER_CATEGORIES = (
    "ethnic_origin",
    "spoken_language",
    "housing_status",
    "housing_provider",
    "client_immigration_status",
    "enquiry_immigration_status",
)


def clean_gender(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the map from each raw gender to a label, a sentinel, or null for review."""
    star = SourceStar.from_folder(spark, source_dir, options)
    return _publish_value_map(star, "gender_map", ["gender"], output_dir)


def clean_nationality(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the map from each raw nationality to a label, a sentinel, or null for review."""
    star = SourceStar.from_folder(spark, source_dir, options)
    return _publish_value_map(star, "nationality_map", ["nationality"], output_dir)


def clean_employment_status(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the map from each raw employment status to a label, a sentinel, or null for review."""
    star = SourceStar.from_folder(spark, source_dir, options)
    return _publish_value_map(
        star, "employment_status_map", ["employment_status"], output_dir
    )


def clean_action_type(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the map from each raw action type to a contact channel. Subjects are marked invalid."""
    star = SourceStar.from_folder(spark, source_dir, options)
    return _publish_value_map(star, "action_type_map", ["action_type"], output_dir)


def clean_other_categories(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the value maps for ethnic origin, language, housing and both immigration statuses."""
    star = SourceStar.from_folder(spark, source_dir, options)
    return _publish_value_map(star, "category_maps", _OTHER_CATEGORIES, output_dir)


def clean_agencies(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the value maps for raw referral and signpost agency names."""
    star = SourceStar.from_folder(spark, source_dir, options)
    return _publish_value_map(star, "agency_maps", AGENCY_CATEGORIES, output_dir)


def clean_interactions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the cleaned interactions, along with all twelve category maps and the postcode map."""
    with Store(spark, output_dir).publishing() as transaction:
        return write_clean_interactions(
            spark, transaction, Extracts.from_folder(spark, source_dir), options
        )


def unmapped_variants(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the review queue: each unmapped value and how much data it affects."""
    queue = value_maps.build_review_queue(
        SourceStar.from_folder(spark, source_dir, options)
    )
    return Store(spark, output_dir).publish("review_queue", queue)


def suggest_variant_labels(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Suggest a mapping for each value in the review queue by fuzzy matching known spellings."""
    star = SourceStar.from_folder(spark, source_dir, options)
    queue = value_maps.build_value_map(star).where(F.col("clean").isNull())
    return suggest_labels(
        materialize(queue, "unmapped"), star.extracts.live_rows("lookup_values")
    )


def apply_review_decisions(
    spark: SparkSession, model_dir: str, decisions: DataFrame | str
) -> DataFrame:
    """Apply approved mappings to a published model, and count each clean value before and after.

    ``decisions`` has the columns ``field``, ``raw`` and ``clean``, or is the path of such a CSV or Parquet file.
    """
    if isinstance(decisions, str):
        folder, _, filename = decisions.rpartition("/")
        decisions = read_lookup_file(spark, folder or ".", filename, DECISION_SHEET)
    return apply_decisions(spark, Store(spark, model_dir), decisions)


def variant_rule_usage(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report which variant rules are in use, unused, overridden or target an unknown label."""
    star = SourceStar.from_folder(spark, source_dir, options)
    return variant_usage(
        value_maps.get_distinct_raw_values(star),
        star.extracts.live_rows("lookup_values"),
    )


def gender_cue_review(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List raw gender values that substring matching may misclassify, with client counts."""
    return value_maps.find_ambiguous_genders(
        SourceStar.from_folder(spark, source_dir, options)
    )


def normalize_postcodes(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each raw postcode in standard form, with the method that matched it."""
    return value_maps.get_standardised_postcodes(
        SourceStar.from_folder(spark, source_dir, options)
    )


def gazetteer_from_json(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the geography of each postcode from its latest valid lookup service response."""
    responses = Extracts.from_folder(spark, source_dir).live_rows("postcode_responses")
    return Store(spark, output_dir).publish(
        "gazetteer", postcodes.build_gazetteer(responses)
    )


def build_locations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    cache_dir: str | None = None,
) -> DataFrame:
    """Publish the map from each raw postcode to its validated form, authority, region and ward."""
    locations = value_maps.location_map(
        _star_with_cache(spark, source_dir, options, cache_dir)
    )
    return Store(spark, output_dir).publish(LOCATION_MAP, locations)


def locations_cache_first(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    cache_dir: str | None = None,
) -> DataFrame:
    """Resolve postcodes from the cache, falling back to the gazetteer, and publish the cache misses."""
    star = _star_with_cache(spark, source_dir, options, cache_dir)
    cache_df = star.extracts.live_rows(cache.CACHE)
    valid_postcodes = materialize(
        postcodes.distinct_valid_postcodes(value_maps.get_standardised_postcodes(star)),
        "postcodes",
    )
    Store(spark, output_dir).publish(
        cache.TO_LOOK_UP, postcodes.cache_misses(valid_postcodes, cache_df)
    )
    locations = postcodes.prefer_cached_locations(
        postcodes.add_location_columns(valid_postcodes, star.conformer.gazetteer),
        cache_df,
    )
    return locations.select("final_postcode", "source", *postcodes.GEOGRAPHY_COLUMNS)


def update_postcode_cache(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append newly validated postcodes to the stored cache, leaving existing rows unchanged.

    Manual cache rows missing from the stored cache are copied first, so they take precedence.
    ``added`` is true for rows validated by any run of this job and false for manual rows. Pass the output
    folder to other jobs as their ``cache_dir``.
    """
    star = SourceStar.from_folder(spark, source_dir, options)
    with Store(spark, output_dir).publishing() as transaction:
        cache_df = cache.sync_manual_cache(
            transaction, star.extracts.live_rows(cache.CACHE)
        )
        cache.append_validated_rows(
            transaction,
            postcodes.new_cache_rows(value_maps.location_map(star), cache_df),
        )
        return transaction.read(cache.CACHE)


def postcode_lookup_cycle(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    cutoffs: Sequence[date] = LOOKUP_CUTOFFS,
) -> DataFrame:
    """Resolve postcodes in a series of runs, each reusing the cache stored by the previous run.

    There is one run per cutoff, using the responses fetched before it, and a final run using all responses.
    Once resolved, a postcode is served from the cache. Each run is published atomically, and a restart on the
    same input resumes after the last committed run. Without cutoffs this is the single run of a weekly refresh.
    """
    star = SourceStar.from_folder(spark, source_dir, options)
    store = Store(spark, output_dir)
    responses = star.extracts.live_rows("postcode_responses")
    responses_by_run = [
        *(
            responses.where(F.col("fetched_at").cast("date") < cutoff)
            for cutoff in sorted(cutoffs)
        ),
        responses,
    ]
    cycle_key = f"{fingerprint(spark, source_dir)} {options!r} {sorted(cutoffs)}"
    last_cycle_key, completed_runs = store.current().notes.get("lookups", (None, 0))
    with ScratchSpace(spark, "lookup-cycle") as scratch:
        valid_postcodes = scratch.materialize(
            postcodes.distinct_valid_postcodes(
                value_maps.get_standardised_postcodes(star)
            ),
            "postcodes",
        )
        for run in range(
            completed_runs + 1 if last_cycle_key == cycle_key else 1,
            len(responses_by_run) + 1,
        ):
            with store.publishing() as transaction:
                if run == 1:
                    cache.start_lookup_cycle(
                        transaction, star.extracts.live_rows(cache.CACHE)
                    )
                cache.run_lookups(
                    transaction, run, valid_postcodes, responses_by_run[run - 1]
                )
                transaction.notes["lookups"] = (cycle_key, run)
    return store.read(cache.LOOKUP_RUNS).select(
        "run", "final_postcode", "source", *postcodes.GEOGRAPHY_COLUMNS
    )


def repair_postcodes_inward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which mistyped postcodes are recovered by repairing only the inward digit."""
    star = SourceStar.from_folder(spark, source_dir)
    standardised = value_maps.get_standardised_postcodes(star)
    return postcodes.compare_repairs(
        standardised, postcodes.RAW_POSTCODE_COLUMN, star.conformer.gazetteer
    )


def postcode_cache_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """List cached postcodes whose local authority differs from the latest lookup response."""
    extracts = Extracts.from_folder(spark, source_dir)
    gazetteer = postcodes.build_gazetteer(extracts.live_rows("postcode_responses"))
    return postcodes.find_stale_cache_rows(
        extracts.live_rows("postcode_cache"), gazetteer
    )


def _star_with_cache(
    spark: SparkSession, source_dir: str, options: Options, cache_dir: str | None
) -> SourceStar:
    extracts = cache.with_stored_cache(
        spark, Extracts.from_folder(spark, source_dir), cache_dir
    )
    return SourceStar(spark, extracts, options)


def _publish_value_map(
    star: SourceStar, table: str, fields: Sequence[str], output_dir: str | None
) -> DataFrame:
    value_map = value_maps.build_value_map(star, fields)
    if len(fields) == 1:
        value_map = value_map.drop("field")
    return Store(star.spark, output_dir).publish(table, sort_value_map(value_map))
