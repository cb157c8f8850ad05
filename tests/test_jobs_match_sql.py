"""Tests that every job with a SQL specification returns the same result as its reference SQL."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import DataFrameWriter

from casemart import refresh_model, sql_specs
from casemart.cli import JOBS
from casemart.plans.columns import DIMENSION_KEYS
from casemart.storage.store import Store
from tests.support import (
    SqlReference,
    assert_same_rows,
    assert_scalable,
    collect_and_assert_scalable,
    write_extracts,
)

JOBS_WITH_SQL = [name for name in JOBS if name in sql_specs.statements()]
MODEL_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if "folder" in inspect.signature(JOBS[name]).parameters
]


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check the plan of every DataFrame a job writes, since the returned DataFrame may only scan that output."""

    def with_plan_check(write):
        def wrapper(writer, *args, **kwargs):
            assert_scalable(writer._df)
            write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for method in ("parquet", "saveAsTable"):
            monkeypatch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_extracts(
    spark, awkward, awkward_sql, computed, name
):
    result = computed(
        lambda name: collect_and_assert_scalable(JOBS[name](spark, awkward))
    )
    assert result.num_rows > 0
    assert_same_rows(result, awkward_sql.of(name))


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_report_matches_sql_on_published_model(
    spark, sample_model, sample_sql, computed, name
):
    result = computed(
        lambda name: collect_and_assert_scalable(JOBS[name](spark, sample_model))
    )
    assert_same_rows(result, sample_sql.of(name))


@pytest.mark.parametrize("table", ["fact_actions", *DIMENSION_KEYS])
def test_published_model_table_matches_sql(spark, sample_model, sample_sql, table):
    stored_df = Store(spark, sample_model).read(table)
    assert_same_rows(
        stored_df.drop("fy") if table == "fact_actions" else stored_df,
        sample_sql.of(table),
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    """Build a model from empty extracts and return its path, refresh summary and SQL reference."""
    source_path = write_extracts(tmp_path_factory.mktemp("empty"))
    model_path = str(tmp_path_factory.mktemp("empty-model"))
    return (
        model_path,
        refresh_model(spark, source_path, model_path),
        SqlReference(source_path),
    )


def test_refresh_matches_sql_on_empty_extracts(empty):
    _, refresh_summary, sql_reference = empty
    assert_same_rows(refresh_summary, sql_reference.of("refresh_model"))


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_report_matches_sql_on_empty_model(spark, empty, computed, name):
    model_path, _, sql_reference = empty
    assert_same_rows(
        computed(lambda name: JOBS[name](spark, model_path).toArrow()),
        sql_reference.of(name),
    )


def test_standalone_sql_depends_only_on_source_tables(awkward, awkward_sql):
    standalone = SqlReference(awkward).connection.sql(
        sql_specs.get_job_sql("dq_errors_by_staff")
    )
    assert_same_rows(standalone.to_arrow_table(), awkward_sql.of("dq_errors_by_staff"))
