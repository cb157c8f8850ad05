"""Source table definitions: schemas, primary keys and soft-delete rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.checks import DataCheckError

NUMBER = "bigint"
TEXT = "string"
FLAG = "boolean"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class SourceTable:
    """The expected schema and constraints of a source table.

    Attributes:
        columns: Spark type of each column.
        key: Primary key column (unique and non-null), if any.
        deleted_at: Soft-delete timestamp column. A row is active while it is null.
        active_flag: Boolean column. A row is active while it is true.
        crowds_on: Join key for row-level joins that may be heavily skewed towards one value.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    deleted_at: str | None = None
    active_flag: str | None = None
    crowds_on: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def is_live(self) -> Column:
        """Return a predicate for active rows. It checks only the row itself, not the rows it references."""
        if self.deleted_at:
            return F.col(self.deleted_at).isNull()
        if self.active_flag:
            return F.col(self.active_flag).eqNullSafe(True)
        return F.lit(True)

    def require_columns(self, df: DataFrame) -> None:
        """Raise ``DataCheckError`` listing every missing column and type mismatch. Extra columns are allowed."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{self.name}.{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if errors:
            raise DataCheckError("; ".join(errors))


CONTACTS = SourceTable(
    "contacts",
    {
        "action_case_id": NUMBER,
        "action_date": TIME,
        "action_by": TEXT,
        "action_type": TEXT,
        "action_duration_mins": NUMBER,
        "action_notes": TEXT,
        "action_deadline_date": TIME,
        "action_referral_org": TEXT,
        "action_referral_date": TIME,
        "action_deleted_at": TIME,
    },
    deleted_at="action_deleted_at",
    crowds_on="action_case_id",
)
CASES = SourceTable(
    "cases",
    {
        "case_id": NUMBER,
        "case_date": TIME,
        "case_created_by": TEXT,
        "case_type": TEXT,
        "case_owner": TEXT,
        "case_current_status": TEXT,
        "case_status_grant_date": TIME,
        "case_status_expiry_date": TIME,
        "case_consent_type": TEXT,
        "case_q1_answer": TEXT,
        "case_q2_answer": TEXT,
        "case_q3_answer": TEXT,
        "case_desired_outcome": TEXT,
        "case_notes": TEXT,
        "case_actual_outcome": TEXT,
        "case_outcome_reason": TEXT,
        "case_closed_at": TIME,
        "case_closed_by": TEXT,
        "case_deleted_at": TIME,
    },
    key="case_id",
    deleted_at="case_deleted_at",
)
CASE_CLIENT_LINK = SourceTable(
    "case_client_link",
    {"link_case_id": NUMBER, "link_client_id": NUMBER, "link_deleted_at": TIME},
    deleted_at="link_deleted_at",
    crowds_on="link_client_id",
)
CRM_CLIENTS = SourceTable(
    "crm_clients",
    {
        "client_id": NUMBER,
        "is_primary_client": FLAG,
        "created_at": TIME,
        "created_by": TEXT,
        "client_deleted_at": TIME,
    },
    key="client_id",
    deleted_at="client_deleted_at",
)
CLIENT_ATTRIBUTES = SourceTable(
    "client_attributes",
    {
        "attr_client_id": NUMBER,
        "attr_field": TEXT,
        "attr_value": TEXT,
        "attr_deleted_at": TIME,
    },
    deleted_at="attr_deleted_at",
)
CLIENT_RELATIONSHIPS = SourceTable(
    "client_relationships",
    {
        "rel_client_id": NUMBER,
        "rel_household_ref_id": NUMBER,
        "rel_created_at": TIME,
        "rel_deleted_at": TIME,
    },
    deleted_at="rel_deleted_at",
)
CASE_ATTRIBUTES = SourceTable(
    "case_attributes",
    {
        "case_attr_case_id": NUMBER,
        "case_attr_field": TEXT,
        "case_attr_value": TEXT,
        "case_attr_deleted_at": TIME,
    },
    deleted_at="case_attr_deleted_at",
)
CASE_OWNERSHIP_HISTORY = SourceTable(
    "case_ownership_history", {"hist_case_id": NUMBER, "hist_previous_owner": TEXT}
)
STAFF = SourceTable(
    "staff",
    {
        "staff_username": TEXT,
        "staff_access_level": TEXT,
        "staff_primary_site": TEXT,
        "staff_deleted_at": TIME,
    },
    deleted_at="staff_deleted_at",
)
LOOKUP_VALUES = SourceTable(
    "lookup_values",
    {
        "entry_id": NUMBER,
        "list_name": TEXT,
        "kind": TEXT,
        "entry": TEXT,
        "target": TEXT,
        "is_active": FLAG,
    },
    key="entry_id",
    active_flag="is_active",
)
POSTCODE_RESPONSES = SourceTable(
    "postcode_responses", {"postcode": TEXT, "body": TEXT, "fetched_at": TIME}
)
POSTCODE_CACHE = SourceTable(
    "postcode_cache",
    {"final_postcode": TEXT, "local_authority": TEXT, "region": TEXT, "ward": TEXT},
)

# Tables from the casework database, and lookup files maintained separately by the data team.
DATABASE_TABLES = (
    CONTACTS,
    CASES,
    CASE_CLIENT_LINK,
    CRM_CLIENTS,
    CLIENT_ATTRIBUTES,
    CLIENT_RELATIONSHIPS,
    CASE_ATTRIBUTES,
    CASE_OWNERSHIP_HISTORY,
    STAFF,
)
LOOKUP_TABLES = (LOOKUP_VALUES, POSTCODE_RESPONSES, POSTCODE_CACHE)

SOURCE_TABLES = {table.name: table for table in DATABASE_TABLES + LOOKUP_TABLES}
SKEWED_TABLES = tuple(table for table in DATABASE_TABLES if table.crowds_on)
