"""Merge duplicate registrations into one golden record per person, linked to all of their casework."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.cleaning.postcodes import LOCATION_COLUMNS
from casemart.functions.conditions import none_of
from casemart.operators.checks import (
    require_referential_integrity,
    require_row_count,
    require_unique_key,
)
from casemart.operators.joins import splittable_join
from casemart.operators.selection import KeySet
from casemart.parallel import parallel_map
from casemart.plans.columns import CLIENT_KEY, DIM_CLIENT, DIMENSION_KEYS, ENQUIRY_KEY
from casemart.plans.stored_maps import VALUE_MAPS
from casemart.storage.store import Transaction, Snapshot
from casemart.vocabulary import DEMOGRAPHIC_FIELDS, SENTINELS

CLIENT_PERSONS = "client_persons"
PERSON_KEY = "person_reference"


def write_merged_model(
    spark: SparkSession, merged: Transaction, model: Snapshot, groups: DataFrame
) -> None:
    """Write and validate a copy of ``model`` with its clients, facts and enquiries remapped to person keys.

    ``groups`` maps each duplicate ``client_id`` to its ``group_id``. All other clients map to themselves.
    The client-to-person mapping is stored with the tables, and ``model`` is not modified.
    Facts and enquiries whose client key is unchanged are copied from file to file, without a shuffle.
    """
    duplicates_df = groups.selectExpr(
        f"string(client_id) AS {CLIENT_KEY}", f"string(group_id) AS {PERSON_KEY}"
    )
    all_clients_df = (
        model.read("dim_client")
        .select(CLIENT_KEY)
        .join(duplicates_df, CLIENT_KEY, "full")
    )
    mapping_df = merged.replace(
        CLIENT_PERSONS,
        all_clients_df.withColumn(PERSON_KEY, F.coalesce(PERSON_KEY, CLIENT_KEY)),
    )
    key_changes_df = duplicates_df.where(F.col(CLIENT_KEY) != F.col(PERSON_KEY))
    changed_keys = KeySet(key_changes_df.select(CLIENT_KEY))

    def remap_keys(df: DataFrame, key_col: str = CLIENT_KEY) -> DataFrame:
        joined_df = splittable_join(
            df, key_changes_df.toDF(key_col, PERSON_KEY), key_col, "left"
        )
        return joined_df.withColumn(key_col, F.coalesce(PERSON_KEY, key_col)).drop(
            PERSON_KEY
        )

    def write_table(table: str) -> None:
        df, unchanged_df = model.read(table), None
        if table == "dim_client":
            candidates_df, unmatched_df = KeySet(
                key_changes_df.select(F.col(CLIENT_KEY).alias("household_reference"))
            ).split(df)
            df = best_records(
                remap_keys(candidates_df, "household_reference")
                .unionByName(unmatched_df)
                .join(mapping_df, CLIENT_KEY)
            )
        elif CLIENT_KEY in df.columns:
            candidates_df, unchanged_df = changed_keys.split(df)
            df = remap_keys(candidates_df)
        written_df = merged.replace(table, df, model.layout(table), unchanged_df)
        if table in DIMENSION_KEYS:
            require_unique_key(written_df, DIMENSION_KEYS[table], table)

    merged.notes.update(
        {name: model.notes[name] for name in ("fy_start_month", "options")}
    )
    parallel_map(spark, write_table, ["fact_actions", *DIMENSION_KEYS, VALUE_MAPS])
    require_row_count(
        merged.row_count("fact_actions"),
        model.row_count("fact_actions"),
        "fact_actions",
    )
    require_referential_integrity(
        merged.read("fact_actions"),
        merged.read("dim_client"),
        CLIENT_KEY,
        "fact_actions",
    )


def best_records(clients: DataFrame) -> DataFrame:
    """Build one golden record per ``PERSON_KEY``, with a count of its ``registrations``.

    Each field comes from the latest registration with a non-null, non-sentinel value, falling back to the latest
    overall. Related fields, such as a postcode and its geography, come from the same registration.
    ``client_added_date`` and ``client_added_by`` come from the earliest registration.
    """
    recency_cols = "client_added_date", F.col(CLIENT_KEY).cast("long").alias("id")

    def select_best_values(ranking_col: str, value_cols: Sequence[str]) -> list[Column]:
        best_record = F.max(
            F.struct(
                none_of(ranking_col, *SENTINELS, None).holds().alias("answered"),
                *recency_cols,
                *value_cols,
            )
        )
        return [best_record[name].alias(name) for name in value_cols]

    earliest_record = F.min(
        F.struct(
            F.isnull("client_added_date").alias("undated"),
            *recency_cols,
            "client_added_by",
        )
    )
    merged_df = clients.groupBy(PERSON_KEY).agg(
        F.count("*").alias("registrations"),
        *(
            earliest_record[name].alias(name)
            for name in ("client_added_date", "client_added_by")
        ),
        *(
            column
            for name in (*DEMOGRAPHIC_FIELDS, "household_reference")
            for column in select_best_values(name, [name])
        ),
        *select_best_values("postcode", ["post_code", *LOCATION_COLUMNS]),
        F.max(
            F.struct(
                F.isnotnull("date_of_birth"), *recency_cols, "date_of_birth", "age_band"
            )
        ).alias("born"),
    )
    birth_cols = {name: F.col("born")[name] for name in ("date_of_birth", "age_band")}
    return merged_df.withColumns({CLIENT_KEY: F.col(PERSON_KEY), **birth_cols}).select(
        *DIM_CLIENT, "registrations"
    )


def summarise_persons(merged: Snapshot) -> DataFrame:
    """Return each stored person's record with their action and distinct enquiry counts."""
    activity_df = (
        merged.read("fact_actions")
        .groupBy(CLIENT_KEY)
        .agg(
            F.count("*").alias("total_actions"),
            F.count_distinct(ENQUIRY_KEY).alias("total_enquiries"),
        )
    )
    output_cols = (
        CLIENT_KEY,
        "registrations",
        "client_added_date",
        *DEMOGRAPHIC_FIELDS,
        *LOCATION_COLUMNS,
    )
    return merged.read("dim_client").select(*output_cols).join(activity_df, CLIENT_KEY)
