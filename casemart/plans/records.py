"""Build live client, enquiry and action records with flat table column names and raw values.

Each builder takes the requested columns, returns those that belong to its entity, and reads only
the source tables they require.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import source_key
from casemart.operators.attributes import pivot_attributes
from casemart.operators.grouping import concat_sorted, max_row_per_key
from casemart.operators.joins import splittable_join
from casemart.plans.columns import (
    ACCOUNT_COLUMNS,
    CASE_FIELDS,
    CLIENT_KEY,
    CLIENT_FIELDS,
    ENQUIRY_KEY,
    CASE_SOURCE_COLUMNS,
    CLIENT_SOURCE_COLUMNS,
    CONTACT_SOURCE_COLUMNS,
)
from casemart.sources.extracts import Extracts


def filter_requested(
    requested: Collection[str], candidates: Iterable[str]
) -> list[str]:
    """Return the candidates that are in ``requested``, preserving candidate order."""
    return [column for column in candidates if column in requested]


def client_records(extracts: Extracts, columns: Collection[str] = ()) -> DataFrame:
    """Return one row per live client."""
    clients = _rename_source_columns(
        extracts.live_rows("crm_clients"), CLIENT_SOURCE_COLUMNS
    )
    if "household_reference" in columns:
        clients = _with_household(clients, extracts.live_rows("client_relationships"))
    fields = {
        column: CLIENT_FIELDS[column]
        for column in filter_requested(columns, CLIENT_FIELDS)
    }
    if fields:
        attributes = pivot_attributes(client_attributes(extracts), CLIENT_KEY, fields)
        clients = clients.join(attributes, CLIENT_KEY, "left")
    return _select_columns(clients, CLIENT_KEY, columns)


def enquiry_records(extracts: Extracts, columns: Collection[str] = ()) -> DataFrame:
    """Return one row per live case."""
    enquiries = _rename_source_columns(extracts.live_rows("cases"), CASE_SOURCE_COLUMNS)
    if "previous_owners" in columns:
        enquiries = enquiries.join(get_owner_history(extracts), ENQUIRY_KEY, "left")
    fields = {
        column: CASE_FIELDS[column] for column in filter_requested(columns, CASE_FIELDS)
    }
    if fields:
        attributes = pivot_attributes(case_attributes(extracts), ENQUIRY_KEY, fields)
        enquiries = enquiries.join(attributes, ENQUIRY_KEY, "left")
    return _select_columns(enquiries, ENQUIRY_KEY, columns)


def action_records(extracts: Extracts, columns: Collection[str] = ()) -> DataFrame:
    """Return one row per live contact.

    A contact has one agency and date. They populate either the referral or the signpost columns
    depending on the raw action type, so a misspelt type leaves both null.
    """
    outbound_columns = {
        f"{action_type}_{suffix}": F.when(
            source_key("action_type") == action_type, F.col(source_column)
        )
        for action_type in ("referral", "signpost")
        for suffix, source_column in (
            ("agency", "action_referral_org"),
            ("date", "action_referral_date"),
        )
        if f"{action_type}_{suffix}" in columns
    }
    contacts = extracts.live_rows("contacts").withColumns(outbound_columns)
    actions = _rename_source_columns(
        contacts, {ENQUIRY_KEY: "action_case_id", **CONTACT_SOURCE_COLUMNS}
    )
    if filter_requested(columns, ACCOUNT_COLUMNS):
        actions = with_staff_account(extracts, actions, "action_by")
    return _select_columns(actions, ENQUIRY_KEY, columns)


def get_case_links(extracts: Extracts) -> DataFrame:
    """Return one ``(enquiry, client)`` row per live link, including duplicate and orphaned links."""
    links = extracts.live_rows("case_client_link").select(
        "link_case_id", "link_client_id"
    )
    return links.toDF(ENQUIRY_KEY, CLIENT_KEY)


def get_linked_clients(
    extracts: Extracts, clients: DataFrame | None = None
) -> DataFrame:
    """Inner join live links to ``clients``, which defaults to all live clients."""
    clients = client_records(extracts) if clients is None else clients
    return splittable_join(get_case_links(extracts), clients, CLIENT_KEY)


def client_attributes(extracts: Extracts) -> DataFrame:
    df = extracts.live_rows("client_attributes")
    return df.select("attr_client_id", "attr_field", "attr_value").toDF(
        CLIENT_KEY, "field", "value"
    )


def case_attributes(extracts: Extracts) -> DataFrame:
    df = extracts.live_rows("case_attributes")
    attributes = df.select("case_attr_case_id", "case_attr_field", "case_attr_value")
    return attributes.toDF(ENQUIRY_KEY, "field", "value")


def get_owner_history(extracts: Extracts) -> DataFrame:
    """Concatenate each case's previous owners into one string, sorted because the audit trail is unordered."""
    source_columns = {
        ENQUIRY_KEY: "hist_case_id",
        "previous_owners": "hist_previous_owner",
    }
    history = _rename_source_columns(
        extracts.live_rows("case_ownership_history"), source_columns
    ).dropna(subset=ENQUIRY_KEY)
    return concat_sorted(history, ENQUIRY_KEY, "previous_owners", ", ")


def with_staff_account(
    extracts: Extracts, df: DataFrame, username_column: str
) -> DataFrame:
    """Add the site and access level of the live staff account matching ``username_column``, if any.

    Accounts are deduplicated first so the join cannot fan out. The one with the greatest site, then
    access level, is kept, so an account with a site takes precedence over one without.
    """
    accounts = extracts.live_rows("staff").select(
        source_key("staff_username").alias("account"),
        F.col("staff_primary_site").alias("staff_site"),
        "staff_access_level",
    )
    unique_accounts = max_row_per_key(
        accounts, "account", ["staff_site", "staff_access_level"]
    )
    keyed_df = df.withColumn("account", source_key(username_column))
    return splittable_join(keyed_df, unique_accounts, "account", "left").drop("account")


def _with_household(clients: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add ``household_reference`` from the latest relationship. Main applicants default to their own id."""
    latest_relationships = max_row_per_key(
        relationships.withColumnRenamed("rel_client_id", CLIENT_KEY),
        CLIENT_KEY,
        ["rel_created_at", "rel_household_ref_id"],
    )
    household = F.coalesce(
        "rel_household_ref_id", F.when(F.col("is_main_client"), F.col(CLIENT_KEY))
    )
    return clients.join(latest_relationships, CLIENT_KEY, "left").withColumn(
        "household_reference", household
    )


def _rename_source_columns(df: DataFrame, source_columns: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(
        {source: target for target, source in source_columns.items()}
    )


def _select_columns(df: DataFrame, key: str, columns: Collection[str]) -> DataFrame:
    return df.select(*filter_requested({key, *columns}, df.columns))
