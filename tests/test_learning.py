"""Tests for predictions: holdout accuracy, data leakage and insufficient training data.

All action notes in this module are synthetic.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from casemart.functions.dates import FiscalCalendar
from casemart.learning import jobs
from casemart.learning.demand import forecast_year
from tests.awkward_extracts import make_edge_case_tables
from tests.support import assert_same_rows, create_df, collect_by_key, write_extracts


def test_slow_closure_predictions_meet_auc_threshold(spark, sample, sample_sql):
    scored_df = jobs.predict_slow_closure(spark, sample)
    labels_sql = """
        SELECT case_id, if(case_date::DATE > '2026-03-31', NULL,
            coalesce(case_closed_at::DATE - case_date::DATE > 90, true)) AS slow
        FROM cases WHERE case_deleted_at IS NULL AND case_date >= '2024-04-01'"""
    assert_same_rows(scored_df.drop("probability"), sample_sql.query(labels_sql))

    rows = scored_df.collect()
    slow_scores, quick_scores = (
        sorted(r.probability for r in rows if r.slow is label)
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(quick_scores, score) + bisect_right(quick_scores, score)
            for score in slow_scores
        )
        / 2
    )
    assert u_statistic / (len(slow_scores) * len(quick_scores)) >= 0.75
    assert all(0 <= row.probability <= 1 for row in rows)


def test_scored_case_outcome_does_not_leak_into_probability(spark, awkward, tmp_path):
    cases = make_edge_case_tables()["cases"]
    for case in cases:
        if (case["case_date"] or "") >= "2024-04-01":
            case.update(
                case_closed_at=None, case_closed_by=None, case_actual_outcome="Changed"
            )
    before, after = (
        collect_by_key(jobs.predict_slow_closure(spark, source_dir).drop("slow"))
        for source_dir in (awkward, write_extracts(tmp_path, cases=cases))
    )
    assert before and after == pytest.approx(before)


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path, cases=[{"case_id": 1, "case_date": "2026-04-01"}]
    )
    assert collect_by_key(jobs.predict_slow_closure(spark, source_dir)) == {
        1: (None, pytest.approx(0.5))
    }


def test_channel_predictions_meet_holdout_accuracy_threshold(spark, sample, sample_sql):
    rows = jobs.infer_action_channel(spark, sample).collect()
    holdout_rows = [row for row in rows if row.known_type]
    assert len(holdout_rows) >= 500
    assert sum(
        row.predicted_type == row.known_type for row in holdout_rows
    ) >= 0.7 * len(holdout_rows)
    assert all(
        not row.action_date or row.action_date.date() >= date(2025, 4, 1)
        for row in holdout_rows
    )
    predictions = {(row.action_notes, row.predicted_type) for row in rows}
    assert len(predictions) == len({notes for notes, _ in predictions})
    assert all(predicted for _, predicted in predictions)


def test_channel_inference_does_not_truncate_long_notes(spark, tmp_path):
    examples = [("Email", "wrote to them"), ("Telephone", "rang to them")]
    channel_by_note = {
        "to them " * 5000 + "RANG": "Telephone",
        "to them " * 5000 + "wrote": "Email",
    }
    source_dir = write_extracts(
        tmp_path,
        contacts=[
            *(
                {
                    "action_type": label,
                    "action_notes": text,
                    "action_date": "2020-01-01",
                }
                for label, text in examples
            ),
            *(
                {"action_notes": text}
                for text in [*channel_by_note, "12345", "é", None]
            ),
        ],
        lookup_values=[
            {
                "entry_id": n,
                "list_name": "action_type",
                "kind": "label",
                "entry": label,
                "is_active": True,
            }
            for n, (label, _) in enumerate(examples)
        ],
    )
    predictions_df = jobs.infer_action_channel(spark, source_dir)
    assert (
        collect_by_key(predictions_df.select("action_notes", "predicted_type"))
        == channel_by_note
    )


def test_predicted_channel_is_null_without_training_data(spark, tmp_path):
    source_dir = write_extracts(tmp_path, contacts=[{"action_notes": "rang"}] * 2)
    assert [
        row.predicted_type
        for row in jobs.infer_action_channel(spark, source_dir).collect()
    ] == [None] * 2


def test_forecast_beats_seasonal_naive_baseline(spark, sample_model, sample_sql):
    forecast_df = jobs.forecast_enquiry_demand(spark, sample_model)
    counts_sql = """
        SELECT enquiry_type, month_start::DATE AS month_start,
            count(*) FILTER (opened = month_start) AS actual,
            count(*) FILTER (opened = month_start - INTERVAL 1 YEAR) AS last_year
        FROM (SELECT enquiry_type, date_trunc('month', enquiry_date) AS opened FROM dim_enquiry),
            range(DATE '2025-04-01', DATE '2026-04-01', INTERVAL 1 MONTH) months (month_start)
        GROUP BY ALL HAVING min(opened) < '2025-04-01'"""
    assert_same_rows(forecast_df.drop("forecast"), sample_sql.query(counts_sql))
    rows = forecast_df.collect()
    assert sum(abs(r.forecast - r.actual) for r in rows) < sum(
        abs(r.last_year - r.actual) for r in rows
    )
    assert all(0 <= row.forecast < float("inf") for row in rows)


def test_forecast_reproduces_stable_seasonality_and_ignores_future_data(spark):
    pattern = {(None, 5): 10, (None, 9): 30, ("Visa", 5): 1, ("Visa", 9): 3}
    history = [
        (enquiry_type, date(year, month, 1), count)
        for year in range(2019, 2025)
        for (enquiry_type, month), count in pattern.items()
    ]
    future = [("Visa", date(2025, 5, 1), 500), ("Brand New", date(2025, 5, 1), 500)]
    monthly_df = create_df(
        spark,
        "enquiry_type string, month_start date, new_enquiries long",
        history + future,
    )
    rows = forecast_year(monthly_df, 2025, FiscalCalendar()).collect()
    assert len(rows) == 24
    for row in rows:
        assert row.forecast == pytest.approx(
            pattern.get((row.enquiry_type, row.month_start.month), 0)
        )


def test_forecast_uses_full_history_and_treats_missing_years_as_zero(spark):
    def forecast_total(years):
        history = [("Visa", date(year, 5, 1), 100) for year in years]
        monthly_df = create_df(
            spark, "enquiry_type string, month_start date, new_enquiries long", history
        )
        return sum(
            row.forecast
            for row in forecast_year(monthly_df, 2025, FiscalCalendar()).collect()
        )

    assert 0 < forecast_total([2020]) < forecast_total(range(2014, 2021)) < 50
