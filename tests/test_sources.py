"""Tests for reading and validating source extracts and lookup files."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casemart import Extracts
from casemart.cli import JOBS
from casemart.operators.checks import DataCheckError
from casemart.sources.extracts import fingerprint, load_validated
from casemart.sources.lookup_files import read_lookup_file, write_lookup_file
from casemart.sources.schemas import POSTCODE_CACHE
from tests.support import (
    assert_same_rows,
    create_df,
    build_source_table,
    collect_row_counts,
    write_extracts,
)

HEADER = "final_postcode,local_authority,region,ward"


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    source_dir = write_extracts(tmp_path)
    links = pa.table({"link_case_id": ["1"], "link_client_id": [1]})
    pq.write_table(links, tmp_path / "case_client_link.parquet")
    with pytest.raises(DataCheckError) as exc_info:
        load_validated(spark, source_dir)
    assert "case_client_link.link_case_id should be bigint but is string" in str(
        exc_info.value
    )
    assert (
        "case_client_link.link_deleted_at should be timestamp_ntz but is missing"
        in str(exc_info.value)
    )


@pytest.mark.parametrize(
    "name", ["fact_actions", "clients_served_by_year", "clean_gender", "dim_enquiry"]
)
def test_jobs_fail_without_soft_delete_column(spark, tmp_path, name):
    source_dir = write_extracts(tmp_path)
    pq.write_table(
        build_source_table("contacts", []).drop_columns("action_deleted_at"),
        tmp_path / "contacts.parquet",
    )
    with pytest.raises(DataCheckError, match="contacts.action_deleted_at .* missing"):
        JOBS[name](spark, source_dir)


@pytest.mark.parametrize(
    "tables, fault",
    [
        ({"cases": [{"case_id": 1}, {"case_id": 1}]}, "cases.case_id repeats"),
        ({"crm_clients": [{"client_id": None}]}, "crm_clients.client_id is null"),
    ],
)
def test_load_rejects_duplicate_or_null_primary_keys(spark, tmp_path, tables, fault):
    with pytest.raises(DataCheckError, match=fault):
        load_validated(spark, write_extracts(tmp_path, **tables))


def test_missing_table_error_includes_table_name():
    with pytest.raises(KeyError, match="staff"):
        Extracts.from_frames({}).live_rows("staff")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    source_dir = write_extracts(tmp_path)
    before = fingerprint(spark, source_dir)
    assert fingerprint(spark, source_dir) == before
    assert (
        fingerprint(spark, write_extracts(tmp_path, cases=[{"case_id": 1}])) != before
    )


def test_lookup_file_round_trip_preserves_rows(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "é\\",
        "#x",
        "null",
    ]
    rows = [(a, b, None, a) for a in values for b in values] + [
        tuple(HEADER.split(","))
    ] * 2
    cache_df = create_df(spark, POSTCODE_CACHE.ddl, rows)
    write_lookup_file(cache_df, str(tmp_path), "cache [1].csv")
    write_lookup_file(cache_df.limit(3), str(tmp_path), "cache 1.csv")
    assert_same_rows(
        read_lookup_file(spark, str(tmp_path), "cache [1].csv", POSTCODE_CACHE),
        cache_df,
    )


def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path):
    csv_text = f'{HEADER}\r\nB1 1AA,"Town, City of",,""\r\n'
    (tmp_path / "cache.csv").write_bytes(csv_text.encode("utf-8-sig"))
    cache_df = read_lookup_file(spark, str(tmp_path), "cache.csv", POSTCODE_CACHE)
    assert list(collect_row_counts(cache_df)) == [("B1 1AA", "Town, City of", None, "")]


def test_rejects_missing_lookup_file_or_mismatched_header(spark, tmp_path):
    (tmp_path / "cache.csv").write_text("final_postcode,region,local_authority,ward\n")
    with pytest.raises(FileNotFoundError, match="cache"):
        read_lookup_file(spark, str(tmp_path), "cache.*", POSTCODE_CACHE)
    with pytest.raises(DataCheckError, match="header"):
        read_lookup_file(spark, str(tmp_path), "cache.csv", POSTCODE_CACHE)
