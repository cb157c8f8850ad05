"""Central catalog of measure definitions. Percentages are fractions, and empty counts and ratios default to 0."""

from __future__ import annotations

from casemart.functions.conditions import any_column_equals, none_of, one_of
from casemart.measures.definitions import (
    Aggregate,
    Formula,
    Measure,
    Table,
    fact_aggregate,
)
from casemart.measures.periods import InPeriod
from casemart.plans.columns import CLIENT_KEY, DIM_CLIENT, ENQUIRY_KEY
from casemart.vocabulary import (
    DEMOGRAPHIC_FIELDS,
    FEMALE,
    INVALID,
    MALE,
    MISSING,
    REGULATED,
    SENTINELS,
    UNKNOWN,
)

# The region that the organisation is funded to serve.
SERVICE_AREA = "West Midlands"

# The labels that define the three inclusion segments.
DISABILITIES = (
    "Sensory Impairment",
    "Mobility Impairment",
    "Mental Health Disability",
    "Chronic Health Condition",
    "Intellectual or Developmental Disability",
    "Other (Non-categorised)",
)
NOT_GLOBAL_MAJORITY = (
    "White British",
    "White Irish",
    "White Other",
    "Eastern European",
    "Declined To Disclose",
)
NO_RECOURSE_STATUSES = (
    "(NRPF) Limited Leave to Remain (LLR)",
    "(NRPF) Discretionary Leave to Remain (DLR)",
)

_is_female = one_of("gender", FEMALE)
_is_male = one_of("gender", MALE)
_has_disability = one_of("disability", *DISABILITIES)
_is_global_majority = none_of("ethnic_origin", *NOT_GLOBAL_MAJORITY, *SENTINELS, None)
_has_no_recourse = one_of("client_immigration_status", *NO_RECOURSE_STATUSES)
_is_open = one_of("enquiry_closed_date", None)
_is_closed = none_of("enquiry_closed_date", None)
_is_regulated = one_of("is_iaa", REGULATED)

# Work done in a period.
action_count = fact_aggregate("sum(actions)")
action_hours = Formula(lambda minutes: minutes / 60, (fact_aggregate("sum(minutes)"),))
referral_count = action_count.only(none_of("referral_agency", None))
signpost_count = action_count.only(none_of("signpost_agency", None))

# A client counts as served if they have an action in the period, and as new if they also registered in it.
clients_served = fact_aggregate(f"count(DISTINCT {CLIENT_KEY})", CLIENT_KEY)
new_clients_served = clients_served.narrowed(InPeriod("client_added_date"))
returning_clients = clients_served - new_clients_served
clients_on_file = Aggregate(Table.CLIENTS, "count(1)")

# An enquiry counts as active if it has an action in the period, but as new if it was opened in the
# period, with or without an action. The returning enquiry count can therefore be negative.
active_enquiries = fact_aggregate(f"count(DISTINCT {ENQUIRY_KEY})", ENQUIRY_KEY)
enquiries_on_file = Aggregate(Table.ENQUIRIES, "count(1)")
opened_enquiries = enquiries_on_file.dated_by("enquiry_date")
returning_enquiries = active_enquiries - opened_enquiries
open_enquiries = enquiries_on_file.only(_is_open)
closed_enquiries = enquiries_on_file.only(_is_closed).dated_by("enquiry_closed_date")

headcount = Aggregate(Table.STAFF, "count(1)", staff_role="name")
month_count = Aggregate(
    Table.CALENDAR, "count(DISTINCT month(date))", date_role="date", adds_rows=False
)


def _build_yoy_measures(name: str, measure: Measure) -> dict[str, Measure]:
    return {
        name: measure,
        f"{name}_last_year": measure.last_year(),
        f"{name}_growth_pct": measure.growth(),
    }


def split_by_area(
    measure: Measure, region: str = SERVICE_AREA
) -> tuple[Measure, Measure]:
    """Split a measure between clients in ``region`` and all others, including those with no known region."""
    return measure.only(one_of("region", region)), measure.only(
        none_of("region", region)
    )


def _build_service_area_measures(entity: str, measure: Measure) -> dict[str, Measure]:
    in_area, out_of_area = split_by_area(measure)
    return {
        f"wm_{entity}": in_area,
        f"out_of_service_area_{entity}": out_of_area,
        f"pct_wm_{entity}": in_area.per(measure),
        f"pct_out_of_service_area_{entity}": out_of_area.per(measure),
    }


def _count_distinct_labels(column: str) -> Measure:
    distinct_count = Aggregate(Table.CLIENTS, f"count(DISTINCT {column})", (column,))
    return distinct_count.only(none_of(column, *SENTINELS))


# Segment counts cover all clients on file regardless of the period, so their ratios can exceed 1.
CLIENT_MEASURES: dict[str, Measure] = {
    **_build_yoy_measures("total_clients_served", clients_served),
    **_build_yoy_measures("new_clients_served", new_clients_served),
    **_build_yoy_measures("returning_clients", returning_clients),
    "pct_of_clients_served": clients_served.share_of(
        clients_served.ignoring(*DIM_CLIENT)
    ),
    "female_clients": clients_served.only(_is_female),
    "male_clients": clients_served.only(_is_male),
    "new_female_clients": new_clients_served.only(_is_female),
    "new_male_clients": new_clients_served.only(_is_male),
    "female_clients_pct": clients_served.only(_is_female).per(clients_served),
    "male_clients_pct": clients_served.only(_is_male).per(clients_served),
    "clients_with_disability": clients_on_file.only(_has_disability),
    "clients_with_disability_pct": clients_on_file.only(_has_disability).per(
        clients_served
    ),
    "clients_from_global_majority_backgrounds": clients_on_file.narrowed(
        _is_global_majority
    ),
    "clients_from_global_majority_backgrounds_pct": (
        clients_on_file.narrowed(_is_global_majority).per(clients_served)
    ),
    "clients_with_no_recourse_to_public_funds": clients_on_file.only(_has_no_recourse),
    "distinct_nationalities": _count_distinct_labels("nationality"),
    "distinct_religions": _count_distinct_labels("religion"),
    "distinct_spoken_languages": _count_distinct_labels("spoken_language"),
    **_build_service_area_measures("clients", clients_served),
    "pct_clients_by_la": clients_served.share_of(
        clients_served.ignoring("local_authority")
    ),
}

ENQUIRY_MEASURES: dict[str, Measure] = {
    **_build_yoy_measures("total_enquiries", active_enquiries),
    **_build_yoy_measures("new_enquiries", opened_enquiries),
    **_build_yoy_measures("returning_enquiries", returning_enquiries),
    "new_enquiries_pct": opened_enquiries.per(active_enquiries),
    "returning_enquiries_pct": returning_enquiries.per(active_enquiries),
    "open_enquiries": open_enquiries,
    "open_enquiries_pct": open_enquiries.per(active_enquiries),
    "closed_enquiries": closed_enquiries,
    "closed_enquiries_pct": closed_enquiries.per(active_enquiries),
    "new_enquiries_closed": opened_enquiries.only(_is_closed),
    "avg_days_to_closure": Aggregate(
        Table.ENQUIRIES,
        "avg(datediff(enquiry_closed_date, enquiry_date))",
        reads=("enquiry_closed_date", "enquiry_date"),
        empty=None,
        date_role="enquiry_closed_date",
    ),
    "iaa_enquiries": active_enquiries.only(_is_regulated),
    "iaa_enquiries_pct": active_enquiries.only(_is_regulated).per(active_enquiries),
    "pct_new_enquiries_by_month": opened_enquiries.share_of(
        opened_enquiries.in_all_months()
    ),
    "pct_new_enquiries_by_enquiry_type": opened_enquiries.share_of(
        opened_enquiries.ignoring("enquiry_type")
    ),
    "pct_total_enquiries_by_type": active_enquiries.share_of(
        active_enquiries.ignoring("enquiry_type")
    ),
    "enquiries_by_q_answer": active_enquiries,
    "pct_enquiries_by_q_answer": (
        active_enquiries.share_of(
            active_enquiries.ignoring("q1_answer", "q2_answer", "q3_answer")
        )
    ),
    "enquiries_per_client": active_enquiries.per(clients_served),
    "avg_enquiries_per_month": active_enquiries.per(month_count),
    **_build_service_area_measures("enquiries", active_enquiries),
}

ACTION_MEASURES: dict[str, Measure] = {
    **_build_yoy_measures("total_actions", action_count),
    "total_iaa_actions": action_count.only(_is_regulated),
    "iaa_actions_pct": action_count.only(_is_regulated).per(action_count),
    "total_referrals": referral_count,
    "referral_rate_pct": referral_count.per(action_count),
    "total_signposts": signpost_count,
    "signpost_rate_pct": signpost_count.per(action_count),
    "actions_for_new_enquiries": action_count.dated_by("enquiry_date"),
    "pct_of_total_actions": action_count.share_of(action_count.ungrouped()),
    "pct_actions_by_type": action_count.share_of(action_count.ignoring("action_type")),
    "total_action_time_hours": action_hours,
    "avg_action_time_hours": action_hours.per(action_count),
    "actions_per_month": action_count.per(month_count.ungrouped(), fallback=None),
    "actions_per_enquiry": action_count.per(active_enquiries),
    "actions_per_client": action_count.per(clients_served),
    **_build_service_area_measures("actions", action_count),
}

_enquiries_by_owner = active_enquiries.credited_to("enquiry_owner")
_closures_by_staff = closed_enquiries.credited_to("enquiry_closed_by")

STAFF_MEASURES: dict[str, Measure] = {
    "total_staff": headcount,
    "actions_by_staff": action_count,
    "enquiries_owned_by_staff": _enquiries_by_owner,
    "new_enquiries_owned_by_staff": opened_enquiries.credited_to("enquiry_owner"),
    "enquiries_open_by_staff": open_enquiries.credited_to("enquiry_owner"),
    "enquiries_created_by_staff": opened_enquiries.credited_to("enquiry_created_by"),
    "enquiries_closed_by_staff": _closures_by_staff,
    "closed_no_staff": closed_enquiries.only(one_of("enquiry_closed_by", UNKNOWN)),
    "avg_actions_per_staff": action_count.per(headcount),
    "avg_enquiries_owned_per_staff": _enquiries_by_owner.per(headcount),
    "avg_enquiries_closed_per_staff": _closures_by_staff.per(headcount),
}

# A client with both missing and invalid values is counted twice. Postcodes are counted by distinct raw
# value, not by client, and wrapping them in a struct makes null count as a value too.
_clients_with_missing = clients_on_file.only(
    any_column_equals(DEMOGRAPHIC_FIELDS, MISSING)
)
_clients_with_invalid = clients_on_file.only(
    any_column_equals(DEMOGRAPHIC_FIELDS, INVALID)
)
_raw_postcodes = Aggregate(
    Table.CLIENTS, "count(DISTINCT struct(post_code))", ("post_code",)
)
_assessed_postcodes = _raw_postcodes.only(none_of("post_code", None, ""))
_failed_postcodes = _raw_postcodes.only(one_of("postcode", *SENTINELS))

QUALITY_MEASURES: dict[str, Measure] = {
    "total_records_assessed": clients_on_file,
    "client_missing_entries": _clients_with_missing,
    "client_invalid_entries": _clients_with_invalid,
    "client_dq_issues_pct": (_clients_with_missing + _clients_with_invalid).per(
        clients_on_file
    ),
    "client_dq_errors_by_staff": (
        _clients_with_missing + _clients_with_invalid
    ).credited_to("client_added_by"),
    "postcodes_assessed": _assessed_postcodes,
    "dq_ok_postcode": _raw_postcodes.only(none_of("postcode", *SENTINELS, None, "")),
    "dq_error_postcode": _failed_postcodes,
    "pct_dq_error_postcode": _failed_postcodes.per(_assessed_postcodes),
    "postcode_dq_errors_by_staff": _failed_postcodes.credited_to("client_added_by"),
}

STANDARD_MEASURES = (
    CLIENT_MEASURES
    | ENQUIRY_MEASURES
    | ACTION_MEASURES
    | STAFF_MEASURES
    | QUALITY_MEASURES
)

# Period-filtered versions of the all-time counts, so their ratios never exceed 1.
PERIOD_SEGMENT_MEASURES: dict[str, Measure] = {
    "served_clients_with_disability": clients_served.only(_has_disability),
    "served_clients_from_global_majority_backgrounds": clients_served.narrowed(
        _is_global_majority
    ),
    "served_clients_with_no_recourse_to_public_funds": clients_served.only(
        _has_no_recourse
    ),
    "active_enquiries_still_open": active_enquiries.only(_is_open),
}

MEASURES = STANDARD_MEASURES | PERIOD_SEGMENT_MEASURES
