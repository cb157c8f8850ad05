"""Tests for flattening, model refresh and incremental updates."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from casemart import Extracts, Options, SourceStar, Store, between, evaluate, open_star
from casemart.cli import JOBS
from casemart.operators.checks import DataCheckError
from casemart.plans import flatten, jobs, refresh
from casemart.plans.columns import FLAT_COLUMNS
from casemart.reports.jobs import clients_served_by_year
from tests.awkward_extracts import make_tables_before
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    find_file_scans,
    collect_row_counts,
    write_extracts,
)


@pytest.fixture
def family_case(tmp_path):
    """Write extracts for one case with two actions, shared by a main applicant and a dependant."""
    return write_extracts(
        tmp_path / "family",
        cases=[{"case_id": 1, "case_date": "2024-02-01"}],
        crm_clients=[{"client_id": 7}, {"client_id": 8, "is_primary_client": True}],
        case_client_link=[
            {"link_case_id": 1, "link_client_id": client} for client in (7, 8)
        ],
        contacts=[
            {
                "action_case_id": 1,
                "action_date": day,
                "action_duration_mins": minutes,
                "action_notes": notes,
            }
            for day, minutes, notes in [
                ("2024-02-01", 10, "first"),
                ("2024-05-01", 20, None),
            ]
        ],
    )


def test_flat_table_and_analytics_view_have_expected_column_counts(spark, family_case):
    assert len(set(FLAT_COLUMNS)) == 80
    assert len(jobs.build_analytics_view(spark, family_case).columns) == 67


def test_shared_case_fans_out_actions_to_each_client(spark, family_case):
    columns = [
        "client_reference",
        "household_reference",
        "enquiry_time",
        "last_action_info",
    ]
    flat_df = flatten.build_flat_table(
        Extracts.from_folder(spark, family_case), columns
    )
    assert collect_row_counts(flat_df) == Counter(
        {(7, None, 60, None): 2, (8, 8, 60, None): 2}
    )


def test_model_persists_refresh_options(spark, family_case, tmp_path):
    options = Options(one_client_per_case=True, fy_start_month=1)
    jobs.refresh_model(spark, family_case, str(tmp_path / "model"), options)
    for star in (
        open_star(spark, str(tmp_path / "model")),
        open_star(spark, family_case, options),
    ):
        report = evaluate(
            star, ["total_actions"], ["fy_label", "client_reference", "enquiry_time"]
        )
        assert [tuple(map(str, row)) for row in report.collect()] == [
            ("2024", "8", "30", "2")
        ]


def test_report_scans_only_required_tables_and_columns(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(clients_served_by_year(spark, sample))
    assert plan.count("FileScan") == 4
    assert "action_notes" not in plan
    assert (
        "PushedFilters: [IsNotNull(action_date), IsNull(action_deleted_at), IsNotNull(action_case_id)]"
        in plan
    )


def test_enquiry_filter_is_pushed_down_to_all_contact_scans(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    filtered_df = jobs.flatten_interactions(spark, sample).where(
        "enquiry_reference = 5"
    )
    scans = find_file_scans([filtered_df], "contacts.parquet")
    assert scans and all("EqualTo(action_case_id,5)" in scan for scan in scans)


@pytest.mark.parametrize(
    "name, most_fact_scans",
    [
        ("kpi_report", 2),
        ("action_volume_by_year", 0),
        ("enquiry_growth_by_quarter", 2),
        ("staff_workload", 2),
        ("model_integrity_check", 3),
    ],
)
def test_report_scans_contacts_once(
    spark, family_case, configure, written, name, most_fact_scans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    result = JOBS[name](spark, family_case)
    assert len(find_file_scans([*written, result], "contacts.parquet")) == 1
    assert (
        min(most_fact_scans, 1)
        <= len(find_file_scans([*written, result], "/facts-"))
        <= most_fact_scans
    )


def test_report_applies_options(spark, family_case):
    report = JOBS["actions_by_type"](
        spark, family_case, options=Options(one_client_per_case=True)
    )
    assert collect_by_key(report.select("fy", "total_actions")) == {2023: 1, 2024: 1}


def test_date_filter_prunes_fact_partitions_by_year(spark, sample_model, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    date_filter = between("date", date(2024, 6, 1), date(2024, 8, 31))
    report = evaluate(
        open_star(spark, sample_model),
        ["total_actions_growth_pct"],
        where=[date_filter],
    )
    (fact_scan,) = [
        line
        for line in get_physical_plan(report).splitlines()
        if "fact_actions" in line
    ]
    partition_filters = fact_scan.partition("PartitionFilters")[2]
    assert ">= 2023" in partition_filters and "<= 2024" in partition_filters


def test_star_tables_avoid_window_functions(spark, sample):
    star = SourceStar.from_folder(spark, sample)
    for df in (
        star.fact_table(),
        star.enquiries(),
        flatten.build_flat_table(star.extracts),
    ):
        assert "Window" not in get_physical_plan(df)


def test_flat_table_salts_skewed_case_and_client_keys(spark, tmp_path, configure):
    ids = range(1, 12_001)
    skewed_ids = [n if n % 3 else 1 for n in ids]
    source_dir = write_extracts(
        tmp_path,
        cases=[{"case_id": n} for n in ids],
        crm_clients=[{"client_id": n, "created_by": str(n)} for n in ids],
        case_client_link=[
            {"link_case_id": n, "link_client_id": client}
            for n, client in zip(ids, skewed_ids)
        ],
        contacts=[
            {"action_case_id": case, "action_duration_mins": n}
            for n, case in zip(ids, skewed_ids)
        ],
    )
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    flat_df = flatten.build_flat_table(
        Extracts.from_folder(spark, source_dir), ["action_time", "client_added_by"]
    )
    assert collect_by_key(flat_df) == {n: str(case) for n, case in zip(ids, skewed_ids)}
    assert (
        max(collect_by_key(flat_df.groupBy(F.spark_partition_id()).count()).values())
        < len(ids) / 10
    )
    assert get_physical_plan(flat_df).count("Generate explode") == 2


def test_failed_refresh_preserves_model_and_resumes_from_staging(
    spark, family_case, awkward, awkward_sql, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "model")
    staging = Store(spark, f"{output_dir}/staging")
    initial_summary = collect_by_key(jobs.refresh_model(spark, family_case, output_dir))

    with monkeypatch.context() as patched, pytest.raises(
        DataCheckError, match="dim_staff.name"
    ):
        patched.setattr(
            refresh, "staff_names", lambda staff: staff.select(F.lit("A").alias("name"))
        )
        jobs.refresh_model(spark, awkward, output_dir)
    assert (
        collect_by_key(refresh.describe_model(Store(spark, output_dir).current()))
        == initial_summary
    )
    assert staging.current().version == 2

    assert_same_rows(
        jobs.refresh_model(spark, awkward, output_dir), awkward_sql.of("refresh_model")
    )
    assert staging.current().version == 2
    assert_same_rows(
        jobs.refresh_model(spark, awkward, output_dir), awkward_sql.of("refresh_model")
    )
    assert staging.current().version == 3


@pytest.mark.parametrize("since", [date(2010, 1, 1), date(2024, 4, 1)])
def test_incremental_update_matches_full_rebuild_and_is_idempotent(
    spark, awkward, awkward_sql, tmp_path, since
):
    initial_source_dir = write_extracts(
        tmp_path / "earlier", **make_tables_before(since.isoformat())
    )
    output_dir = str(tmp_path / "facts")
    jobs.fact_actions(spark, initial_source_dir, output_dir)
    for _ in range(2):
        updated_df = jobs.update_fact_actions(spark, awkward, output_dir, since)
        assert_same_rows(updated_df, awkward_sql.of("fact_actions"))


def test_incremental_update_does_not_rewrite_unchanged_partitions(
    spark, family_case, tmp_path
):
    output_dir = str(tmp_path / "facts")
    before = jobs.fact_actions(spark, family_case, output_dir).inputFiles()
    after = jobs.update_fact_actions(
        spark, family_case, output_dir, date(2024, 4, 1)
    ).inputFiles()
    assert (
        set(before) & set(after)
        == {file for file in before if "fy=2023" in file}
        != set()
    )
