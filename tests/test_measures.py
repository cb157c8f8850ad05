"""Tests for the measure catalog against hand-calculated values and a brute-force reference."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from casemart import between, evaluate, one_of, open_star
from casemart.functions.conditions import Between
from casemart.measures import catalog
from casemart.measures.definitions import fact_aggregate
from casemart.vocabulary import FEMALE, INVALID, MALE
from tests.awkward_extracts import make_postcode_response
from tests.cell_by_cell import (
    ReportCell,
    compute_all_measures,
    compute_selection_measures,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_and_assert_scalable,
    write_extracts,
)


def test_catalog_contains_standard_measures():
    measure_groups = (
        catalog.CLIENT_MEASURES,
        catalog.ENQUIRY_MEASURES,
        catalog.ACTION_MEASURES,
        catalog.STAFF_MEASURES,
        catalog.QUALITY_MEASURES,
    )
    assert [len(group) for group in measure_groups] == [29, 30, 21, 11, 10]
    assert len(catalog.STANDARD_MEASURES) == 101


def test_measures_match_hand_calculated_values(spark, tmp_path):
    registration_dates = {1: "2022-05-01", 2: "2023-06-01", 3: "2022-07-01"}
    cases = {
        1: ("2022-05-01", "2023-05-01"),
        2: ("2023-06-01", None),
        3: ("2023-03-31", None),
    }
    actions = [
        (1, "2022-05-01", 30),
        (1, "2023-04-10", 60),
        (2, "2023-06-01", None),
        (3, "2023-04-01", 30),
    ]
    attributes = [
        (1, "Post Code", "B1 1AA"),
        *((n, "Disability", "Sensory Impairment") for n in (1, 3)),
    ]
    body = make_postcode_response("Midtown", "North", "West Midlands")
    source_dir = write_extracts(
        tmp_path,
        crm_clients=[
            {"client_id": n, "created_at": day} for n, day in registration_dates.items()
        ],
        cases=[
            {"case_id": n, "case_date": opened, "case_closed_at": closed}
            for n, (opened, closed) in cases.items()
        ],
        case_client_link=[{"link_case_id": n, "link_client_id": n} for n in cases],
        contacts=[
            {"action_case_id": n, "action_date": day, "action_duration_mins": minutes}
            for n, day, minutes in actions
        ],
        client_attributes=[
            {"attr_client_id": n, "attr_field": field, "attr_value": value}
            for n, field, value in attributes
        ],
        postcode_responses=[
            {"postcode": "B11AA", "body": body, "fetched_at": "2024-01-01"}
        ],
    )
    expected = {
        "total_clients_served": (1, 3),
        "new_clients_served": (1, 1),
        "total_clients_served_growth_pct": (0, 2),
        "clients_with_disability_pct": (2, 2 / 3),
        "served_clients_with_disability": (1, 2),
        "out_of_service_area_clients": (0, 2),
        "new_enquiries": (2, 1),
        "returning_enquiries": (-1, 2),
        "open_enquiries": (2, 2),
        "active_enquiries_still_open": (0, 2),
        "closed_enquiries": (0, 1),
        "avg_days_to_closure": (None, 365),
        "actions_for_new_enquiries": (3, 1),
        "total_action_time_hours": (0.5, 1.5),
        "avg_action_time_hours": (0.5, 0.5),
    }
    report = evaluate(open_star(spark, source_dir), list(expected), by=["fy"])
    assert collect_by_key(report) == dict(zip((2022, 2023), zip(*expected.values())))


@pytest.fixture(scope="module")
def star(spark, awkward_model):
    return open_star(spark, awkward_model)


@pytest.fixture(scope="module")
def tables(awkward_sql):
    names = ("fact_actions", "dim_client", "dim_enquiry", "dim_staff", "dim_date")
    tables = {name: awkward_sql.of(name).to_pylist() for name in names}
    clients = {row["client_reference"]: row for row in tables["dim_client"]}
    enquiries = {row["enquiry_reference"]: row for row in tables["dim_enquiry"]}
    tables["wide_facts"] = [
        enquiries[fact["enquiry_reference"]] | clients[fact["client_reference"]] | fact
        for fact in tables["fact_actions"]
    ]
    for day in tables["dim_date"]:
        day["month_start"] = day["date"].replace(day=1)
        day["week_start"] = day["date"] - timedelta(day["date"].weekday())
    return tables


def get_allowed_values(condition) -> set:
    if isinstance(condition, Between):
        day_offsets = range((condition.high - condition.low).days + 1)
        return {condition.low + timedelta(n) for n in day_offsets}
    return set(condition.values)


SETTINGS = {
    "no grouping or filter": ([], []),
    "by year": (["fy"], []),
    "a month across years": (
        ["month"],
        [between("date", date(2023, 9, 29), date(2025, 2, 27))],
    ),
    "whole quarters across years": (
        ["fy"],
        [between("date", date(2023, 7, 1), date(2024, 6, 30))],
    ),
    "a client column": (
        ["fy_label", "gender"],
        [one_of("region", "West Midlands", INVALID)],
    ),
    "staff in every role": (
        ["name", "quarter"],
        [one_of("fy", 2020, 2024), one_of("q1_answer", "Yes")],
    ),
    "enquiry and fact columns": (
        ["enquiry_type", "action_type"],
        [one_of("gender", FEMALE, MALE, None), one_of("fy_month_no", 1, 11, 12)],
    ),
    "weeks": (["week_start"], [one_of("name", "Ann O'Dell", "Unknown")]),
}


@pytest.mark.parametrize("setting", SETTINGS)
def test_all_measures_match_brute_force(star, tables, computed, setting):
    by, where = SETTINGS[setting]
    selection = ReportCell(
        tables, {condition.column: get_allowed_values(condition) for condition in where}
    )
    measures = list(catalog.STANDARD_MEASURES)
    report = computed(
        lambda setting: collect_and_assert_scalable(
            evaluate(star, measures, *SETTINGS[setting])
        )
    )
    rows_by_key = {
        tuple(row[column] for column in by): row for row in report.to_pylist()
    }
    assert len(rows_by_key) == report.num_rows

    for group_key, row in rows_by_key.items():
        cell = ReportCell(
            tables, selection.allowed | {column: {row.pop(column)} for column in by}
        )
        assert row == pytest.approx(
            compute_all_measures(cell) | compute_selection_measures(cell, selection)
        ), group_key
    is_grouped_by_date = bool(set(by) & tables["dim_date"][0].keys())
    facts = [
        fact
        for fact in selection.facts()
        if fact["action_date"] or not is_grouped_by_date
    ]
    assert sum(row["total_actions"] for row in rows_by_key.values()) == len(facts) > 0


def test_extracts_and_published_model_produce_same_report(spark, awkward, star):
    report_args = (
        list(catalog.MEASURES),
        ["fy", "staff_site"],
        [one_of("age_band", "18-24", "Unknown")],
    )
    assert_same_rows(
        evaluate(open_star(spark, awkward), *report_args), evaluate(star, *report_args)
    )


def test_measure_repeats_across_unrelated_grouping_keys(star, tables):
    report = collect_by_key(evaluate(star, ["total_staff"], by=["region"]))
    assert report == {
        row["region"]: len(tables["dim_staff"]) for row in tables["dim_client"]
    }


def test_custom_measures_can_be_composed(star, tables):
    office_count = fact_aggregate("count(DISTINCT staff_site)", "staff_site")
    ((count, actions_per_office),) = evaluate(
        star, {"n": office_count, "rate": catalog.action_count.per(office_count)}
    ).collect()
    assert count == len(
        {fact["staff_site"] for fact in tables["fact_actions"]} - {None}
    )
    assert actions_per_office == len(tables["fact_actions"]) / count


@pytest.mark.parametrize("stored", [False, True])
def test_custom_measure_reads_action_date_at_daily_grain(
    spark, sample, sample_model, sample_sql, stored
):
    measures = {
        "in_june": catalog.action_count.narrowed(
            between("action_date", date(2024, 6, 1), date(2024, 6, 30))
        ),
        "working_days": fact_aggregate("count(DISTINCT action_date)", "action_date"),
        "actions": catalog.action_count,
    }
    expected_sql = """
        SELECT fy, count(*) FILTER (action_date BETWEEN '2024-06-01' AND '2024-06-30') AS in_june,
            count(DISTINCT action_date) AS working_days, count(*) AS actions
        FROM dated_facts GROUP BY fy"""
    report = evaluate(
        open_star(spark, sample_model if stored else sample), measures, ["fy"]
    )
    assert_same_rows(report, sample_sql.query(expected_sql))


@pytest.mark.parametrize("stored", [False, True])
def test_report_can_be_grouped_by_cleaned_agency(
    spark, awkward, star, awkward_sql, stored
):
    expected_sql = """
        SELECT clean AS clean_referral_agency, referral_agency, count(*) AS total_actions,
            (SELECT count(*) FROM dim_client) AS total_records_assessed
        FROM fact_actions LEFT JOIN clean_agencies ON field = 'referral_agency' AND raw = referral_agency
        GROUP BY 1, 2"""
    measures = ["total_actions", "total_records_assessed"]
    group_cols = ["clean_referral_agency", "referral_agency"]
    report = evaluate(
        star if stored else open_star(spark, awkward), measures, group_cols
    )
    assert_same_rows(report, awkward_sql.query(expected_sql))


def test_rejects_unknown_measures_and_columns(star):
    with pytest.raises(ValueError, match="no measure named .*happiness"):
        evaluate(star, ["happiness"])
    with pytest.raises(ValueError, match="grouped or filtered by .*surname"):
        evaluate(star, ["total_actions"], by=["surname"])
