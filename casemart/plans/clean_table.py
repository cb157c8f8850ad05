"""Build a single denormalised interactions table for analysts, with all categories and postcodes cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.cleaning.categories import (
    ACTION_CATEGORIES,
    ALL_CATEGORIES,
    CLIENT_CATEGORIES,
    ENQUIRY_CATEGORIES,
)
from casemart.cleaning.postcodes import LOCATION_COLUMNS
from casemart.operators.checks import require_row_count
from casemart.operators.joins import splittable_join
from casemart.options import Options
from casemart.plans import flatten, records
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY
from casemart.plans.conform import Conformer
from casemart.plans.staging import cast_references_to_string, stage
from casemart.plans.stored_maps import write_maps
from casemart.sources.extracts import Extracts
from casemart.storage.store import Transaction
from casemart.storage.workspace import ScratchSpace

_STAGED_COLUMNS = (
    CLIENT_KEY,
    ENQUIRY_KEY,
    "action_date",
    "action_time",
    "referral_date",
    "signpost_date",
    *ALL_CATEGORIES,
)


def write_clean_interactions(
    spark: SparkSession, transaction: Transaction, extracts: Extracts, options: Options
) -> DataFrame:
    """Write the cleaning maps and the cleaned table, and validate that it has one row per interaction.

    The maps are applied to actions, enquiries and clients before those are joined to each other, so each
    value is looked up once per record.
    """
    extracts = flatten.apply_link_options(extracts, options)
    with ScratchSpace(spark, "clean-interactions") as scratch:

        def materialize_staged(df: DataFrame, name: str) -> DataFrame:
            return scratch.materialize(stage(df, options), name)

        link_counts_df = records.enquiry_records(extracts).join(
            flatten.count_links(extracts).drop(CLIENT_KEY), ENQUIRY_KEY
        )
        actions_df = materialize_staged(
            splittable_join(
                records.action_records(extracts, _STAGED_COLUMNS),
                link_counts_df,
                ENQUIRY_KEY,
            ),
            "actions",
        )
        enquiry_keys_df = actions_df.select(ENQUIRY_KEY).distinct()
        enquiries_df = materialize_staged(
            records.enquiry_records(extracts, _STAGED_COLUMNS).join(
                enquiry_keys_df, ENQUIRY_KEY
            ),
            "enquiries",
        )
        client_keys_df = (
            splittable_join(records.get_case_links(extracts), enquiries_df, ENQUIRY_KEY)
            .select(CLIENT_KEY)
            .distinct()
        )
        clients_df = materialize_staged(
            records.client_records(extracts, [*_STAGED_COLUMNS, "post_code"]).join(
                client_keys_df, CLIENT_KEY
            ),
            "clients",
        )

        maps = write_maps(
            transaction,
            [actions_df, enquiries_df, clients_df],
            Conformer(extracts, options),
        )
        enquiry_clients_df = flatten.join_enquiries_to_clients(
            extracts,
            maps.clean_columns(enquiries_df, ENQUIRY_CATEGORIES),
            maps.with_location(
                maps.clean_columns(clients_df, CLIENT_CATEGORIES), "post_code"
            ),
        )
        cleaned_df = flatten.join_actions(
            extracts,
            maps.clean_columns(actions_df, ACTION_CATEGORIES),
            enquiry_clients_df,
        )
        stored_df = transaction.replace(
            "clean_interactions",
            cast_references_to_string(
                cleaned_df.select(*_STAGED_COLUMNS, *LOCATION_COLUMNS)
            ),
        )
        (expected_count,) = actions_df.agg(F.sum("links")).first()
        require_row_count(
            transaction.row_count("clean_interactions"),
            expected_count or 0,
            "clean_interactions",
        )
        return stored_df
