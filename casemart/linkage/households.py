"""Resolve household links transitively. The main model follows only a single hop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.graph import connected_components, resolve_roots
from casemart.operators.joins import splittable_join
from casemart.plans.columns import CLIENT_KEY
from casemart.plans.records import client_records
from casemart.sources.extracts import Extracts


def build_household_networks(extracts: Extracts) -> DataFrame:
    """Assign each live client to an extended family: a connected component of live clients and live links."""
    clients_df = client_records(extracts).toDF("client_id")
    edges_df = extracts.live_rows("client_relationships").select(
        "rel_client_id", "rel_household_ref_id"
    )
    for endpoint_col in edges_df.columns:
        edges_df = splittable_join(
            edges_df, clients_df.toDF(endpoint_col), endpoint_col
        )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "client_id"
    )
    return clients_df.join(components_df, "client_id", "left").select(
        "client_id",
        F.coalesce("component", "client_id").alias("network_id"),
        F.coalesce("size", F.lit(1)).alias("network_size"),
    )


def find_household_roots(extracts: Extracts) -> DataFrame:
    """Return each live client with the main applicant at the root of their household chain, if any."""
    households_df = client_records(extracts, ["household_reference"])
    roots_df = resolve_roots(households_df.select(CLIENT_KEY, "household_reference"))
    return roots_df.withColumnsRenamed({"node": CLIENT_KEY, "root": "root_reference"})
