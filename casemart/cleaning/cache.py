"""Persistent postcode cache for reusing validated postcodes across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.cleaning import postcodes
from casemart.sources.extracts import Extracts
from casemart.storage.store import Transaction, Store

CACHE = "postcode_cache"
TO_LOOK_UP = "postcodes_to_look_up"
LOOKUP_RUNS = "lookup_runs"
CACHE_MISSES_BY_RUN = "postcodes_to_look_up_by_run"


def with_stored_cache(
    spark: SparkSession, extracts: Extracts, cache_dir: str | None
) -> Extracts:
    """Return the extracts with the validated rows stored in ``cache_dir`` added to the manual cache.

    Stored rows are skipped for postcodes the manual cache resolves, so manual corrections take precedence.
    """
    if cache_dir is None:
        return extracts
    manual_cache = extracts.live_rows(CACHE)
    stored_only = postcodes.cache_misses(
        Store(spark, cache_dir).read(CACHE).where("added").drop("added"), manual_cache
    )
    return extracts.replacing(postcode_cache=manual_cache.unionByName(stored_only))


def sync_manual_cache(draft: Transaction, manual_cache: DataFrame) -> DataFrame:
    """Append manual cache rows missing from the stored cache, and return the full cache."""
    if draft.has(CACHE):
        manual_cache = manual_cache.exceptAll(draft.read(CACHE).drop("added"))
    draft.append(CACHE, manual_cache.withColumn("added", F.lit(False)))
    return draft.read(CACHE)


def append_validated_rows(draft: Transaction, rows: DataFrame) -> None:
    draft.append(CACHE, rows.withColumn("added", F.lit(True)))


def start_lookup_cycle(draft: Transaction, manual_cache: DataFrame) -> None:
    """Sync the manual cache and drop the run history of any previous cycle. Cached rows are retained."""
    sync_manual_cache(draft, manual_cache)
    draft.drop(LOOKUP_RUNS)
    draft.drop(CACHE_MISSES_BY_RUN)


def run_lookups(
    draft: Transaction, run: int, in_use: DataFrame, responses: DataFrame
) -> None:
    """Resolve the ``in_use`` postcodes from the stored cache, falling back to ``responses``.

    Newly resolved postcodes are cached. The locations and cache misses are stored with the run number.
    """
    locations = postcodes.add_location_columns(
        in_use, postcodes.build_gazetteer(responses)
    )
    locations = postcodes.prefer_cached_locations(locations, draft.read(CACHE))
    run_results = draft.append(LOOKUP_RUNS, locations.withColumn("run", F.lit(run)))
    draft.append(
        CACHE_MISSES_BY_RUN,
        run_results.where("source != 'cache'").select("run", "final_postcode"),
    )
    append_validated_rows(
        draft, postcodes.to_cache_rows(run_results.where("source = 'lookup'"))
    )
