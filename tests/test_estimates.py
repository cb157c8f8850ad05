"""Tests that estimates stay within their error bounds, even on inputs too large for sketches to be exact."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from casemart.reports import jobs
from tests.support import SqlReference, write_extracts


@pytest.fixture(scope="module", params=["awkward", "large"])
def folder(request, awkward, tmp_path_factory):
    if request.param == "awkward":
        return awkward
    ids = range(60_000)

    def to_iso_date(day_offset: int) -> str:
        return (date(2020, 1, 1) + timedelta(day_offset)).isoformat()

    return write_extracts(
        tmp_path_factory.mktemp("large"),
        crm_clients=[{"client_id": n} for n in ids],
        cases=[
            {
                "case_id": n,
                "case_date": to_iso_date(0),
                "case_closed_at": to_iso_date(n * n % 997),
            }
            for n in ids
        ],
        case_client_link=[
            {"link_case_id": n, "link_client_id": n % 45_000} for n in ids
        ],
        contacts=[
            {"action_case_id": n, "action_date": to_iso_date(n % 700)} for n in ids
        ],
    )


@pytest.fixture(scope="module")
def answers(folder):
    return SqlReference(folder)


def test_approx_distinct_client_counts_are_within_tolerance(spark, folder, answers):
    exact = answers.query(
        """SELECT ['year_site', 'year', 'site', 'all'][grouping(fy, staff_site) + 1] AS level,
            fy, staff_site, count(*) AS actions, count(DISTINCT client_reference) AS clients
        FROM dated_facts GROUP BY CUBE (fy, staff_site)"""
    )
    exact_counts = {
        tuple(row.values())[:4]: row["clients"] for row in exact.to_pylist()
    }
    estimates = {
        row[:4]: row.approx_clients
        for row in jobs.approx_clients_served(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, folder, answers
):
    exact = answers.query(
        """SELECT enquiry_type, list_sort(list(enquiry_closed_date - enquiry_date)) AS days
        FROM dim_enquiry WHERE enquiry_closed_date - enquiry_date IS NOT NULL GROUP BY ALL"""
    )
    durations = {row["enquiry_type"]: row["days"] for row in exact.to_pylist()}
    rows = jobs.approx_closure_percentiles(spark, folder).collect()
    assert {row[0]: row[1] for row in rows} == {
        enquiry_type: len(days) for enquiry_type, days in durations.items()
    }
    for enquiry_type, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(durations[enquiry_type], estimate) + 1
            max_rank = bisect_right(durations[enquiry_type], estimate)
            tolerance = count / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_clients_returns_grand_total_when_no_dated_facts(spark, tmp_path):
    rows = jobs.approx_clients_served(spark, write_extracts(tmp_path)).collect()
    assert [tuple(row) for row in rows] == [("all", None, None, 0, 0)]
