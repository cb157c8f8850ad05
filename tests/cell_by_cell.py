"""Brute-force Python reference implementation of the standard measures, computed per report row."""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date
from statistics import mean

from casemart.measures import catalog
from casemart.vocabulary import (
    DEMOGRAPHIC_FIELDS,
    FEMALE,
    INVALID,
    MALE,
    MISSING,
    SENTINELS,
)

Rows = list[dict]


@dataclass(frozen=True)
class ReportCell:
    """Filter context for one report row: the five tables and the allowed values for each filtered column."""

    tables: dict[str, Rows]
    allowed: dict[str, set]
    fixed_days: frozenset[date] | None = None

    def without(self, *columns: str) -> ReportCell:
        return replace(
            self, allowed={c: v for c, v in self.allowed.items() if c not in columns}
        )

    def calendar(self) -> Rows:
        return self._passing("dim_date")

    def days(self) -> set[date] | frozenset[date]:
        return (
            {day["date"] for day in self.calendar()}
            if self.fixed_days is None
            else self.fixed_days
        )

    def a_year_ago(self) -> ReportCell:
        days = self.days()
        prior_year_days = {
            date(d.year - 1, d.month, min(d.day, 28 if d.month == 2 else 31))
            for d in days
        }
        for year in {day.year for day in days}:
            if (
                calendar.isleap(year - 1)
                and {date(year, 2, 27), date(year, 2, 28)} <= days
            ):
                prior_year_days.add(date(year - 1, 2, 29))
        return replace(self, fixed_days=frozenset(prior_year_days))

    def clients(self, person: str | None = None) -> Rows:
        return self._in_roles(self._passing("dim_client"), None, person)

    def enquiries(self, day: str | None = None, person: str | None = None) -> Rows:
        return self._in_roles(
            self.without("client_reference")._passing("dim_enquiry"), day, person
        )

    def facts(self, day: str = "action_date", person: str = "action_by") -> Rows:
        return self._in_roles(self._passing("wide_facts"), day, person)

    def staff(self) -> Rows:
        return self._passing("dim_staff")

    def is_dated(self) -> bool:
        return self.fixed_days is not None or bool(
            self.tables["dim_date"][0].keys() & self.allowed
        )

    def _passing(self, table: str) -> Rows:
        rows = self.tables[table]
        for column in self.allowed.keys() & rows[0].keys():
            values = self.allowed[column]
            rows = [row for row in rows if row[column] in values]
        return rows

    def _in_roles(self, rows: Rows, day: str | None, person: str | None) -> Rows:
        if day and self.is_dated():
            days = self.days()
            rows = [row for row in rows if row[day] in days]
        if person and "name" in self.allowed:
            rows = [row for row in rows if row[person] in self.allowed["name"]]
        return rows


def safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


def distinct(rows: Rows, column: str) -> int:
    return len({row[column] for row in rows})


def having(rows: Rows, column: str, *values: object) -> Rows:
    return [row for row in rows if row[column] in values]


def lacking(rows: Rows, column: str, *values: object) -> Rows:
    return [row for row in rows if row[column] not in values]


def served(facts: Rows) -> int:
    return distinct(facts, "client_reference")


def active(facts: Rows) -> int:
    return distinct(facts, "enquiry_reference")


def get_new_client_facts(cell: ReportCell) -> Rows:
    start_date = min(cell.days(), default=None)
    end_date = max(cell.days(), default=None)
    facts = lacking(cell.facts(), "client_added_date", None)
    return [
        fact for fact in facts if start_date <= fact["client_added_date"] <= end_date
    ]


def compute_volume_measures(cell: ReportCell) -> dict[str, int]:
    facts = cell.facts()
    new_client_count = served(get_new_client_facts(cell))
    opened = cell.enquiries("enquiry_date")
    return {
        "total_actions": len(facts),
        "total_clients_served": served(facts),
        "new_clients_served": new_client_count,
        "returning_clients": served(facts) - new_client_count,
        "total_enquiries": active(facts),
        "new_enquiries": len(opened),
        "returning_enquiries": active(facts) - len(opened),
    }


def compute_all_measures(cell: ReportCell) -> dict[str, float | None]:
    current_volumes = compute_volume_measures(cell)
    measures = dict(current_volumes)
    for name, prior_volume in compute_volume_measures(cell.a_year_ago()).items():
        measures[f"{name}_last_year"] = prior_volume
        measures[f"{name}_growth_pct"] = safe_divide(
            current_volumes[name] - prior_volume, prior_volume
        )
    all_region_facts = cell.without("region").facts()
    for unit, count_fn in {
        "clients": served,
        "enquiries": active,
        "actions": len,
    }.items():
        for area, filter_fn in {"wm": having, "out_of_service_area": lacking}.items():
            measures[f"{area}_{unit}"] = count_fn(
                filter_fn(all_region_facts, "region", "West Midlands")
            )
            measures[f"pct_{area}_{unit}"] = safe_divide(
                measures[f"{area}_{unit}"], count_fn(cell.facts())
            )
    for measure_fn in (
        client_measures,
        enquiry_measures,
        action_measures,
        staff_measures,
        quality,
    ):
        measures |= measure_fn(cell)
    return measures


def client_measures(cell: ReportCell) -> dict:
    total, measures = served(cell.facts()), {}
    for name, label in {"female": FEMALE, "male": MALE}.items():
        all_genders = cell.without("gender")
        measures[f"{name}_clients"] = served(
            having(all_genders.facts(), "gender", label)
        )
        measures[f"new_{name}_clients"] = served(
            having(get_new_client_facts(all_genders), "gender", label)
        )
    for name, column in {
        "nationalities": "nationality",
        "religions": "religion",
        "spoken_languages": "spoken_language",
    }.items():
        labelled_clients = lacking(
            cell.without(column).clients(), column, None, *SENTINELS
        )
        measures[f"distinct_{name}"] = distinct(labelled_clients, column)
    for name, (column, labels) in {
        "disability": ("disability", catalog.DISABILITIES),
        "no_recourse_to_public_funds": (
            "client_immigration_status",
            catalog.NO_RECOURSE_STATUSES,
        ),
    }.items():
        measures[f"clients_with_{name}"] = len(
            having(cell.without(column).clients(), column, *labels)
        )
    global_majority_key = "clients_from_global_majority_backgrounds"
    excluded_origins = (None, *SENTINELS, *catalog.NOT_GLOBAL_MAJORITY)
    measures[global_majority_key] = len(
        lacking(cell.clients(), "ethnic_origin", *excluded_origins)
    )
    for name in (
        "female_clients",
        "male_clients",
        "clients_with_disability",
        global_majority_key,
    ):
        measures[f"{name}_pct"] = safe_divide(measures[name], total)
    all_clients = cell.without(*cell.tables["dim_client"][0])
    measures["pct_of_clients_served"] = safe_divide(total, served(all_clients.facts()))
    measures["pct_clients_by_la"] = safe_divide(
        total, served(cell.without("local_authority").facts())
    )
    return measures


def enquiry_measures(cell: ReportCell) -> dict:
    total = active(cell.facts())
    opened = cell.enquiries("enquiry_date")
    closed = lacking(cell.enquiries("enquiry_closed_date"), "enquiry_closed_date", None)
    days_to_closure = [
        (e["enquiry_closed_date"] - e["enquiry_date"]).days
        for e in closed
        if e["enquiry_date"]
    ]
    open_count = len(having(cell.enquiries(), "enquiry_closed_date", None))
    regulated_count = active(having(cell.without("is_iaa").facts(), "is_iaa", "IAA"))
    all_months = cell.without("month", "fy_month_no", "month_start")
    if cell.is_dated():
        all_months.allowed["fy"] = {day["fy"] for day in cell.calendar()}
    all_types = cell.without("enquiry_type")
    all_answers = cell.without("q1_answer", "q2_answer", "q3_answer")
    return {
        "new_enquiries_pct": safe_divide(len(opened), total),
        "returning_enquiries_pct": safe_divide(total - len(opened), total),
        "open_enquiries": open_count,
        "open_enquiries_pct": safe_divide(open_count, total),
        "closed_enquiries": len(closed),
        "closed_enquiries_pct": safe_divide(len(closed), total),
        "new_enquiries_closed": len(lacking(opened, "enquiry_closed_date", None)),
        "avg_days_to_closure": mean(days_to_closure) if days_to_closure else None,
        "iaa_enquiries": regulated_count,
        "iaa_enquiries_pct": safe_divide(regulated_count, total),
        "pct_new_enquiries_by_month": safe_divide(
            len(opened), len(all_months.enquiries("enquiry_date"))
        ),
        "pct_new_enquiries_by_enquiry_type": safe_divide(
            len(opened), len(all_types.enquiries("enquiry_date"))
        ),
        "pct_total_enquiries_by_type": safe_divide(total, active(all_types.facts())),
        "enquiries_by_q_answer": total,
        "pct_enquiries_by_q_answer": safe_divide(total, active(all_answers.facts())),
        "enquiries_per_client": safe_divide(total, served(cell.facts())),
        "avg_enquiries_per_month": safe_divide(
            total, distinct(cell.calendar(), "fy_month_no")
        ),
    }


def action_measures(cell: ReportCell) -> dict:
    facts = cell.facts()
    hours = sum(fact["action_time"] or 0 for fact in facts) / 60
    regulated_count = len(having(cell.without("is_iaa").facts(), "is_iaa", "IAA"))
    measures = {
        "total_iaa_actions": regulated_count,
        "iaa_actions_pct": safe_divide(regulated_count, len(facts)),
        "actions_for_new_enquiries": len(cell.facts(day="enquiry_date")),
        "pct_actions_by_type": safe_divide(
            len(facts), len(cell.without("action_type").facts())
        ),
        "total_action_time_hours": hours,
        "avg_action_time_hours": safe_divide(hours, len(facts)),
        "actions_per_enquiry": safe_divide(len(facts), active(facts)),
        "actions_per_client": safe_divide(len(facts), served(facts)),
    }
    for kind in ("referral", "signpost"):
        action_count = len(
            lacking(cell.without(f"{kind}_agency").facts(), f"{kind}_agency", None)
        )
        measures |= {
            f"total_{kind}s": action_count,
            f"{kind}_rate_pct": safe_divide(action_count, len(facts)),
        }
    return measures


def compute_selection_measures(cell: ReportCell, selection: ReportCell) -> dict:
    """Compute the two measures that compare a row against the report's entire filtered selection."""
    action_count = len(cell.facts())
    month_count = distinct(selection.calendar(), "fy_month_no")
    return {
        "pct_of_total_actions": safe_divide(action_count, len(selection.facts())),
        "actions_per_month": action_count / month_count if month_count else None,
    }


def staff_measures(cell: ReportCell) -> dict:
    def get_closed(context: ReportCell, person: str | None) -> Rows:
        return lacking(
            context.enquiries("enquiry_closed_date", person),
            "enquiry_closed_date",
            None,
        )

    staff_count = len(cell.staff())
    action_count = len(cell.facts())
    owned_count = active(cell.facts(person="enquiry_owner"))
    closed_count = len(get_closed(cell, "enquiry_closed_by"))
    all_closed = get_closed(cell.without("enquiry_closed_by"), None)
    open_enquiries = having(
        cell.enquiries(person="enquiry_owner"), "enquiry_closed_date", None
    )
    return {
        "total_staff": staff_count,
        "actions_by_staff": action_count,
        "enquiries_owned_by_staff": owned_count,
        "new_enquiries_owned_by_staff": len(
            cell.enquiries("enquiry_date", "enquiry_owner")
        ),
        "enquiries_open_by_staff": len(open_enquiries),
        "enquiries_created_by_staff": len(
            cell.enquiries("enquiry_date", "enquiry_created_by")
        ),
        "enquiries_closed_by_staff": closed_count,
        "closed_no_staff": len(having(all_closed, "enquiry_closed_by", "Unknown")),
        "avg_actions_per_staff": safe_divide(action_count, staff_count),
        "avg_enquiries_owned_per_staff": safe_divide(owned_count, staff_count),
        "avg_enquiries_closed_per_staff": safe_divide(closed_count, staff_count),
    }


def quality(cell: ReportCell) -> dict:
    def count_flagged(sentinel: str, person: str | None = None) -> int:
        clients = cell.without(*DEMOGRAPHIC_FIELDS).clients(person)
        return sum(
            any(client[f] == sentinel for f in DEMOGRAPHIC_FIELDS) for client in clients
        )

    def count_postcodes(filter_fn, person: str | None = None) -> int:
        clients = cell.without("postcode").clients(person)
        return distinct(filter_fn(clients, "postcode", *SENTINELS), "post_code")

    raw_postcode_count = distinct(
        lacking(cell.without("post_code").clients(), "post_code", None, ""), "post_code"
    )
    return {
        "total_records_assessed": len(cell.clients()),
        "client_missing_entries": count_flagged(MISSING),
        "client_invalid_entries": count_flagged(INVALID),
        "client_dq_issues_pct": safe_divide(
            count_flagged(MISSING) + count_flagged(INVALID), len(cell.clients())
        ),
        "client_dq_errors_by_staff": sum(
            count_flagged(sentinel, "client_added_by") for sentinel in SENTINELS
        ),
        "postcodes_assessed": raw_postcode_count,
        "dq_ok_postcode": count_postcodes(lacking),
        "dq_error_postcode": count_postcodes(having),
        "pct_dq_error_postcode": safe_divide(
            count_postcodes(having), raw_postcode_count
        ),
        "postcode_dq_errors_by_staff": count_postcodes(having, "client_added_by"),
    }
