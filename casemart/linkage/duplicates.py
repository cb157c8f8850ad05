"""Detect duplicate client registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import match_key
from casemart.operators.graph import connected_components
from casemart.operators.joins import splittable_join
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.plans.columns import CLIENT_KEY
from casemart.plans.records import client_records
from casemart.plans.staging import stage
from casemart.sources.extracts import Extracts
from casemart.storage.workspace import materialize


def build_identity_keys(
    extracts: Extracts, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build up to two ``identity`` keys per live client, either of which identifies a person.

    One is the full name and date of birth. The other is the Home Office reference, which must contain
    a digit to exclude placeholders such as "pending".
    """
    fields = ["surname", "first_names", "date_of_birth", "ho_ref_number"]
    normalised_df = stage(client_records(extracts, fields), options).select(
        CLIENT_KEY,
        match_key("surname").alias("surname"),
        match_key("first_names").alias("first_names"),
        "date_of_birth",
        F.regexp_replace(F.upper("ho_ref_number"), "[^A-Z0-9]", "").alias("number"),
    )
    has_name_and_dob = F.expr(
        "surname != '' AND first_names != '' AND date_of_birth IS NOT NULL"
    )
    # The fields contain no control characters, so the separator also prevents collisions between key types.
    name_key = F.when(
        has_name_and_dob, F.concat_ws("\x1f", "surname", "first_names", "date_of_birth")
    )
    reference_key = F.when(F.col("number").rlike(r"\d"), F.col("number"))
    return normalised_df.select(
        CLIENT_KEY, F.explode(F.array(name_key, reference_key)).alias("identity")
    ).dropna()


def find_duplicate_groups(
    extracts: Extracts, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Group clients that share an identity key, including transitive matches.

    Each client is linked only to the minimum client key for that identity, rather than pairwise, so an
    identity shared by a million records produces a million edges instead of a trillion.
    """
    keys_df = materialize(build_identity_keys(extracts, options), "identities")
    key_stats_df = keys_df.groupBy("identity").agg(
        F.min(CLIENT_KEY).alias("first"), F.count("*").alias("holders")
    )
    edges_df = splittable_join(
        keys_df, key_stats_df.where("holders > 1"), "identity"
    ).select(CLIENT_KEY, "first")
    return connected_components(edges_df).toDF("client_id", "group_id", "group_size")
