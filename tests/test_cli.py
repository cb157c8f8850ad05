"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from casemart import Store, between, none_of, one_of
from casemart.cli import JOBS, main, parse_filter
from tests.support import assert_same_rows


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "text, condition",
    [
        ("region=Wales|null", one_of("region", "Wales", None)),
        ("fy!=2020", none_of("fy", 2020)),
        (
            "date=2024-04-01..2024-06-30",
            between("date", date(2024, 4, 1), date(2024, 6, 30)),
        ),
    ],
)
def test_parse_filter_returns_typed_values(text, condition):
    assert parse_filter(text) == condition


def test_report_is_published_under_job_name(
    spark, awkward_model, awkward_sql, tmp_path, capsys
):
    report_args = (
        "--measures total_clients_served --by fy --where fy=2023..2024".split()
    )
    main(["run", "kpi_report", awkward_model, "--output", str(tmp_path), *report_args])
    expected_sql = "SELECT fy, total_clients_served FROM clients_served_by_year WHERE fy IN (2023, 2024)"
    assert_same_rows(
        Store(spark, str(tmp_path)).read("kpi_report"), awkward_sql.query(expected_sql)
    )
    assert "total_clients_served" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", ["dim_staff x --by fy", "stream_fact_actions x", "no_such_job x"]
)
def test_rejects_invalid_job_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments.split()])
    assert arguments.split()[0] in capsys.readouterr().err
