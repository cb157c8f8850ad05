"""Validate raw postcodes and resolve them to a ward, local authority and region.

Geography comes from joins to stored lookup service responses and a manually maintained cache. No
job calls the service: ``cache_misses`` lists the postcodes that still need a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions import postcodes as shape
from casemart.functions.text import trim_text
from casemart.operators.grouping import max_row_per_key
from casemart.operators.joins import splittable_join
from casemart.vocabulary import INVALID, MISSING, SENTINELS

RAW_POSTCODE_COLUMN = "original_post_code"
GEOGRAPHY_COLUMNS = ("local_authority", "region", "ward")
LOCATION_COLUMNS = ("postcode", *GEOGRAPHY_COLUMNS)

_RESPONSE_SCHEMA = "struct<result struct<admin_district string, admin_ward string, region string>, end string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def standardise_postcodes(
    df: DataFrame,
    column: str,
    active_rules: DataFrame,
    *,
    repair_inward_only: bool = False,
) -> DataFrame:
    """Add ``final_postcode`` and the ``method`` that produced it, in order of precedence:

    - missing: the value is null or blank;
    - format: the text before any trailing remark is well formed;
    - typo: that text is well formed after repairing letters that look like digits;
    - correction: a rule in the "postcode" list matches the full text;
    - ll: the full text is a code ending in LL that suffix stripping truncated at a hyphen;
    - invalid.
    """
    corrections = (
        active_rules.where("list_name = 'postcode' AND kind = 'correction'")
        .groupBy(F.col("entry").alias("_typed"))
        .agg(F.min(F.struct("entry_id", "target")).alias("_correction"))
    )
    input_text = F.col("_typed")
    code = F.col("_code")
    correction = F.col("_correction")
    repaired = shape.repair_lookalikes(code, inward_only=repair_inward_only)
    full_code = shape.compact(input_text)
    methods = (
        ("missing", input_text.isNull() | (input_text == ""), F.lit(MISSING)),
        ("format", shape.is_well_formed(code), shape.format_postcode(code)),
        ("typo", shape.is_well_formed(repaired), shape.format_postcode(repaired)),
        ("correction", correction.isNotNull(), correction.target),
        ("ll", shape.is_double_l_code(full_code), shape.format_postcode(full_code)),
        ("invalid", F.lit(True), F.lit(INVALID)),
    )
    candidates = [
        F.when(
            condition,
            F.struct(result.alias("final_postcode"), F.lit(name).alias("method")),
        )
        for name, condition, result in methods
    ]
    prepared = df.withColumn("_typed", F.upper(trim_text(column)))
    prepared = prepared.withColumn(
        "_code", shape.compact(shape.strip_suffix(input_text))
    )
    return (
        splittable_join(prepared, corrections, "_typed", "left")
        .withColumn("_outcome", F.coalesce(*candidates))
        .select(*df.columns, "_outcome.*")
    )


def build_gazetteer(responses: DataFrame) -> DataFrame:
    """Return one row per postcode, from its latest response with valid JSON and a local authority.

    Spark's parser stops after the first value and ignores trailing content. An end marker is
    therefore appended to each body, and is parsed only if there is no trailing content before it.
    The marker is the body's own hash, which the body cannot contain.
    """
    marker = F.sha2("body", 256)
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(', {"end": "'), marker, F.lit('"}]')
    )
    parsed = F.col("parsed")
    is_valid_json = (F.size(parsed) == 2) & (F.get(parsed, 1)["end"] == marker)
    parsed_responses = (
        responses.withColumn(
            "parsed",
            F.from_json(
                wrapped_body, f"array<{_RESPONSE_SCHEMA}>", _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn("result", F.when(is_valid_json, F.get(parsed, 0)["result"]))
        .withColumn("usable", F.col("result.admin_district").isNotNull())
    )
    # Rank usable responses first instead of filtering, so each body is parsed only once.
    latest_responses = max_row_per_key(
        parsed_responses, "postcode", ["usable", "fetched_at", "body", "result"]
    )
    return latest_responses.where("usable").select(
        "postcode",
        F.col("result.admin_district").alias("local_authority"),
        F.col("result.admin_ward").alias("ward"),
        F.coalesce("result.region", shape.infer_region(F.col("postcode"))).alias(
            "region"
        ),
    )


def add_location_columns(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the ``LOCATION_COLUMNS`` for each row's ``final_postcode``.

    A missing postcode sets all four to ``MISSING``. Values not in the gazetteer become ``INVALID``.
    """
    final_postcode = F.col("final_postcode")
    geography = F.col("_place")
    lookup_exprs = {
        "postcode": F.when(geography.isNotNull(), final_postcode),
        **{c: geography[c] for c in GEOGRAPHY_COLUMNS},
    }
    location_exprs = {
        name: F.when(final_postcode.isin(*SENTINELS), final_postcode).otherwise(
            F.coalesce(value, F.lit(INVALID))
        )
        for name, value in lookup_exprs.items()
    }
    return (
        _look_up(df, final_postcode, gazetteer, "_place")
        .withColumns(location_exprs)
        .drop("_place")
    )


def prefer_cached_wards(locations: DataFrame, cache: DataFrame) -> DataFrame:
    """Override looked-up wards with cached ones, which may have been corrected manually."""
    wards = cache.groupBy("final_postcode").agg(F.max("ward").alias("_ward"))
    joined = splittable_join(locations, wards, "final_postcode", "left")
    return joined.withColumn("ward", F.coalesce("_ward", "ward")).drop("_ward")


def prefer_cached_locations(locations: DataFrame, cache: DataFrame) -> DataFrame:
    """Override all location columns on a cache hit, and add a ``source`` column.

    The source is "cache", "lookup" or "unmatched". A cache row without an authority is a miss.
    """
    deduplicated_cache = max_row_per_key(
        _cache_hits(cache), "final_postcode", ["ward", *GEOGRAPHY_COLUMNS[:2]]
    )
    hits = deduplicated_cache.select(
        "final_postcode", F.struct(*GEOGRAPHY_COLUMNS).alias("_hit")
    )
    hit = F.col("_hit")
    cached_exprs = {
        name: F.coalesce(hit[name], F.lit(INVALID)) for name in GEOGRAPHY_COLUMNS
    }
    cached_exprs["postcode"] = F.col("final_postcode")
    source = (
        F.when(hit.isNotNull(), "cache")
        .when(F.col("postcode").isin(*SENTINELS), "unmatched")
        .otherwise("lookup")
    )
    location_exprs = {
        name: F.when(hit.isNotNull(), value).otherwise(F.col(name))
        for name, value in cached_exprs.items()
    }
    joined = splittable_join(locations, hits, "final_postcode", "left")
    return joined.withColumn("source", source).withColumns(location_exprs).drop("_hit")


def distinct_valid_postcodes(df: DataFrame) -> DataFrame:
    """Return the distinct ``final_postcode`` values, excluding nulls and sentinels."""
    return (
        df.select("final_postcode")
        .where(~F.col("final_postcode").isin(*SENTINELS))
        .distinct()
    )


def cache_misses(postcodes: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the rows whose ``final_postcode`` has no usable cache entry."""
    cached_postcodes = _cache_hits(cache).select("final_postcode").distinct()
    return postcodes.join(cached_postcodes, "final_postcode", "left_anti")


def to_cache_rows(locations: DataFrame) -> DataFrame:
    """Build a cache row for each validated postcode in ``locations``, with unknown values as null."""
    validated = locations.where(~F.col("postcode").isin(*SENTINELS)).select(
        F.col("postcode").alias("final_postcode"),
        "local_authority",
        *(F.nullif(name, F.lit(INVALID)).alias(name) for name in ("region", "ward")),
    )
    return validated.distinct()


def new_cache_rows(locations: DataFrame, cache: DataFrame) -> DataFrame:
    """Build a cache row for each validated postcode in ``locations`` that is not already cached."""
    return to_cache_rows(locations).join(
        cache.select("final_postcode").distinct(), "final_postcode", "left_anti"
    )


def find_stale_cache_rows(cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return cached postcodes whose local authority differs from the latest lookup response."""
    cached = _cache_hits(cache).select("final_postcode", "local_authority").distinct()
    compared = _look_up(cached, F.col("final_postcode"), gazetteer, "place").select(
        "final_postcode",
        F.col("local_authority").alias("cached_authority"),
        F.col("place.local_authority").alias("current_authority"),
    )
    return compared.where("cached_authority != current_authority")


def compare_repairs(
    standardised: DataFrame, column: str, gazetteer: DataFrame
) -> DataFrame:
    """Return each typo's full and inward-only repairs, flagging those found in the gazetteer."""
    code = shape.compact(shape.strip_suffix(F.upper(trim_text(column))))
    repairs = standardised.where("method = 'typo'").select(
        column,
        F.col("final_postcode").alias("whole_postcode"),
        shape.format_postcode(shape.repair_lookalikes(code, inward_only=True)).alias(
            "inward_postcode"
        ),
    )
    for strategy in ("whole", "inward"):
        found_column = f"{strategy}_found"
        repairs = _look_up(
            repairs, F.col(f"{strategy}_postcode"), gazetteer, found_column
        )
        repairs = repairs.withColumn(found_column, F.col(found_column).isNotNull())
    return repairs


def _cache_hits(cache: DataFrame) -> DataFrame:
    return cache.dropna(subset=["final_postcode", "local_authority"])


def _look_up(
    df: DataFrame, postcode: Column, gazetteer: DataFrame, output_column: str
) -> DataFrame:
    lookup = gazetteer.select(
        F.col("postcode").alias("_asked"),
        F.struct(*GEOGRAPHY_COLUMNS).alias(output_column),
    )
    keyed = df.withColumn("_asked", F.replace(postcode, F.lit(" ")))
    return splittable_join(keyed, lookup, "_asked", "left").drop("_asked")
