"""Test report and audit jobs against hand-calculated expected rows. All names and numbers are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from casemart.cli import JOBS
from casemart.vocabulary import MISSING
from tests.awkward_extracts import make_postcode_response
from tests.support import collect_row_counts, write_extracts

DELETED_AT = "2025-01-01"
WM = "West Midlands"


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_casework_tables() -> dict[str, list[dict]]:
    """Build source tables that produce ten fact rows.

    Case 10 belongs to client 1, case 11 to clients 1 and 2, and cases 12 and 13 to client 3.
    """
    return {
        "crm_clients": table(
            "client_id created_at created_by client_deleted_at",
            *[
                (1, "2023-04-05", "ann"),
                (2, "2023-06-01", "left us"),
                (3, "2024-05-01"),
                (4, None, None, DELETED_AT),
            ],
        ),
        "cases": table(
            "case_id case_date case_type case_owner case_closed_at case_status_expiry_date case_q3_answer"
            " case_deleted_at",
            (10, "2023-04-05", "Visa", "ann", "2023-05-31", "2026-07-10", "Tier 1"),
            (11, "2023-06-01", "Housing", "bob", None, "2026-07-10", "Tier 1"),
            (12, "2024-05-01", "Visa", "ann", None, "2026-08-01", "Tier 1"),
            (13, "2024-05-01", "Visa", "ann"),
            (14, None, None, None, None, None, None, DELETED_AT),
            *[(15,), (16,)],
        ),
        "case_client_link": table(
            "link_case_id link_client_id",
            (10, 1),
            (11, 1),
            (11, 2),
            (12, 3),
            (13, 3),
            (14, 1),
            (16, 4),
        ),
        "contacts": table(
            "action_case_id action_date action_duration_mins action_by action_deadline_date action_deleted_at",
            *[
                (10, "2023-04-04", 30, "ann"),
                (10, "2023-04-04", 30, "ann"),
                (10, "2023-06-10", 60, "ann"),
            ],
            *[(11, "2023-06-01", 15, "bob"), (11, "2024-05-20", 45, "bob")],
            *[
                (12, "2024-05-01", None, "ann"),
                (12, None, 6),
                (13, "2025-03-01", 12, "ann", "2024-12-31"),
            ],
            *[
                (10, None, 1, None, None, DELETED_AT),
                (14, None, 2),
                (15, None, 3),
                (16, None, 4),
                (99, None, 5),
            ],
        ),
        "client_attributes": table(
            "attr_client_id attr_field attr_value",
            *[
                (1, "Post Code", "B1 1AA"),
                (1, "Nationality", "ELBONIA"),
                (2, "Nationality", "Elbonia"),
            ],
            *[
                (2, "Status Expiry Date", " 27/12/2026"),
                (3, "Status Expiry Date", "28/12/2026"),
            ],
        ),
        "staff": table(
            "staff_username staff_primary_site staff_deleted_at",
            *[
                ("ann", "North"),
                ("ANN ", "South"),
                ("bob", "North"),
                ("bob", "South", DELETED_AT),
            ],
        ),
        "lookup_values": table(
            "entry_id list_name kind entry target is_active",
            (1, "nationality", "label", "Elbonian", None, True),
            (2, "nationality", "variant", "elbonia", "Elbonian", True),
            (3, "nationality", "variant", "elbonia", "Elbonian", True),
            (4, "nationality", "variant", "elbonia", MISSING, True),
            (5, "nationality", "variant", "elbonien", "Elbonian", True),
            (6, "nationality", "variant", "ruritania", "Ruritanian", True),
            (7, "iaa", "pair", "Housing", "Tier 1", True),
        ),
        "postcode_responses": table(
            "postcode body fetched_at",
            ("B11AA", make_postcode_response("Midtown", "Hill", WM), DELETED_AT),
        ),
        "postcode_cache": table(
            "final_postcode local_authority",
            ("B1 1AA", "Old Town"),
            ("B1 1AA", "Midtown"),
            ("Z9 9ZZ", "Far"),
        ),
    }


# Maps each job name to (job kwargs, result filter, expected rows after filtering).
EXPECTED = {
    "rolling_clients_served": (
        {},
        "month(month_start) BETWEEN 4 AND 6",
        [
            *[
                (date(2023, 4, 1), 1, 1, 1),
                (date(2023, 5, 1), 0, 1, 1),
                (date(2023, 6, 1), 2, 2, 2),
            ],
            *[
                (date(2024, 4, 1), 0, 0, 2),
                (date(2024, 5, 1), 3, 3, 3),
                (date(2024, 6, 1), 0, 3, 3),
            ],
        ],
    ),
    "open_caseload_by_month": (
        {},
        "month(month_start) IN (4, 5, 10)",
        [
            *[
                (date(2023, 4, 1), 1, 0, 1, 0),
                (date(2023, 5, 1), 0, 1, 0, 0),
                (date(2023, 10, 1), 0, 0, 1, 0),
            ],
            *[
                (date(2024, 4, 1), 0, 0, 1, 1),
                (date(2024, 5, 1), 2, 0, 3, 1),
                (date(2024, 10, 1), 0, 0, 3, 3),
            ],
        ],
    ),
    "client_retention_cohorts": (
        {},
        "true",
        [(2023, 0, 2, 2, 1), (2023, 1, 2, 2, 1), (2024, 0, 1, 1, 1)],
    ),
    "kpi_subtotals": (
        {},
        "level IN (3, 5, 7)",
        [
            *[(3, 2023, None, None, 5, 2, 2, 2.5), (3, 2024, None, None, 4, 3, 3, 1.7)],
            *[
                (3, None, None, None, 1, 1, 1, 0.1),
                (7, None, None, None, 10, 3, 4, 4.3),
            ],
            *[(5, None, WM, None, 5, 1, 2, 3), (5, None, MISSING, None, 5, 2, 3, 1.3)],
        ],
    ),
    "overdue_enquiries": (
        {"report_day": date(2025, 1, 1), "idle_days": 226},
        "true",
        [
            ("12", "Ann", "Visa", False, True, 245, None),
            ("13", "Ann", "Visa", True, False, -59, None),
        ],
    ),
    "model_integrity_check": (
        {},
        "null_rows + unmatched_rows > 0",
        [
            *[
                ("fact_actions", "action_date", 10, 1, 0, 0),
                ("fact_actions", "action_by", 10, 0, 1, 1),
            ],
            *[
                ("fact_actions", "enquiry_closed_by", 10, 0, 10, 1),
                ("dim_client", "client_added_by", 3, 0, 2, 2),
            ],
            *[
                ("dim_enquiry", "enquiry_created_by", 4, 0, 4, 1),
                ("dim_enquiry", "enquiry_closed_by", 4, 0, 4, 1),
            ],
            ("dim_enquiry", "enquiry_closed_date", 4, 3, 0, 0),
        ],
    ),
    "contact_reconciliation": (
        {},
        "true",
        [
            *[
                ("kept_once", 6, 6),
                ("kept_repeated", 2, 4),
                ("contact_deleted", 1, 0),
                ("case_deleted", 1, 0),
            ],
            *[("no_live_link", 1, 0), ("no_live_client", 1, 0), ("case_unknown", 1, 0)],
        ],
    ),
    "timeline_anomalies": (
        {"records_begin": date(2023, 6, 1), "report_day": date(2024, 5, 20)},
        "true",
        [
            *[
                ("undated", 1, 1),
                ("before_records_began", 2, 1),
                ("in_the_future", 1, 1),
            ],
            *[("before_opening", 2, 1), ("after_closing", 1, 1)],
        ],
    ),
    "double_saved_contacts": (
        {},
        "true",
        [(2023, 4, 1, 30), (2024, 3, 0, 0), (None, 5, 0, 0)],
    ),
    "staff_account_conflicts": ({}, "true", [("ann", 2, "South", 5)]),
    "variant_rule_usage": (
        {},
        "true",
        [
            (2, "nationality", "elbonia", "Elbonian", "in_use", 2),
            (3, "nationality", "elbonia", "Elbonian", "repeated", 2),
            (4, "nationality", "elbonia", MISSING, "overruled", 2),
            (5, "nationality", "elbonien", "Elbonian", "unused", 0),
            (6, "nationality", "ruritania", "Ruritanian", "dangling", 0),
        ],
    ),
    "postcode_cache_drift": ({}, "true", [("B1 1AA", "Old Town", "Midtown")]),
    "enquiry_pathways": (
        {},
        "true",
        [("Visa", "Housing", 1, 1, 0.5, 57), ("Visa", "Visa", 1, 1, 0.5, 0)],
    ),
    "expiring_statuses": (
        {},
        "true",
        [
            ("1", date(2026, 7, 10), 10, "11", 1),
            ("2", date(2026, 12, 27), 180, None, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("worked"), **make_casework_tables())


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, computed, name):
    def run_job(name):
        job_kwargs, filter_expr, _ = EXPECTED[name]
        return collect_row_counts(
            JOBS[name](spark, folder, **job_kwargs).where(filter_expr)
        )

    assert computed(run_job) == Counter(EXPECTED[name][2])


def test_ranks_top_ten_agencies_and_breaks_ties_by_name(spark, tmp_path):
    referral_counts = dict(zip("LKJIHGFEDCBA", [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 1]))
    contacts = [
        (1, "2024-05-01", "Referral", agency)
        for agency in Counter(referral_counts).elements()
    ]
    labels = [
        (entry_id, "referral_agency", "label", agency, True)
        for entry_id, agency in enumerate(referral_counts)
    ]
    folder = write_extracts(
        tmp_path,
        cases=[{"case_id": 1}],
        crm_clients=[{"client_id": 1}],
        case_client_link=[{"link_case_id": 1, "link_client_id": 1}],
        contacts=table(
            "action_case_id action_date action_type action_referral_org", *contacts
        ),
        lookup_values=table("entry_id list_name kind entry is_active", *labels),
    )
    assert collect_row_counts(JOBS["top_outbound_agencies"](spark, folder)) == Counter(
        (2024, "referral_agency", rank, agency, referral_counts[agency], 1)
        for rank, agency in enumerate("LKJIHGFEDB", 1)
    )


def test_clients_match_on_full_name_and_birth_date_or_on_a_reference_with_a_digit(
    spark, tmp_path
):
    clients = {
        1: ("Roe", "Al", "1990-02-01", None),
        2: (" ROE", "al", "1/2/1990", "ab-12"),
        3: ("Poe", "Bea", None, "AB 12"),
        4: ("Roe", "Al", "1990-02-02", "pending"),
        5: ("Poe", "Bea", None, "PENDING"),
        6: ("", "Cy", "1980-01-01", None),
        7: ("", "Cy", "1980-01-01", None),
    }
    fields = ("Surname", "First Names", "Date Of Birth", "Home Office Ref")
    attributes = [
        (client_id, *pair)
        for client_id, values in clients.items()
        for pair in zip(fields, values)
    ]
    folder = write_extracts(
        tmp_path,
        crm_clients=table("client_id", *zip(clients)),
        client_attributes=table("attr_client_id attr_field attr_value", *attributes),
    )
    assert collect_row_counts(
        JOBS["duplicate_client_groups"](spark, folder)
    ) == Counter((client_id, 1, 3) for client_id in (1, 2, 3))
