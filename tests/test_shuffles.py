"""Tests for shuffle volume during table maintenance when joins are too large to auto-broadcast."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import date

import pytest

from casemart import Extracts, Options, Store
from casemart.linkage.persons import write_merged_model
from casemart.operators.selection import semi_join_keys, anti_join_keys
from casemart.plans import refresh
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY
from casemart.plans.decisions import apply_decisions
from casemart.plans.incremental import find_changed_case_days
from casemart.storage.layout import Buckets, Layout
from tests.support import create_df, collect_by_key, collect_row_counts, write_extracts

FACTS = 100_000
OPTIONS = Options(rows_per_bucket=15_000)


@pytest.fixture
def shuffled_by(spark, configure):
    """Return a function that runs a callable and counts the shuffle records it writes."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_shuffle_records(func) -> int:
        job_group = uuid.uuid4().hex
        sc.setJobGroup(job_group, "counted")
        try:
            func()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        status_store = sc._jsc.sc().statusStore()
        return sum(
            status_store.lastStageAttempt(n).shuffleWriteRecords()
            for n in stage_ids
            if tracker.getStageInfo(n)
        )

    return count_shuffle_records


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    """Build 200 cases with one client each. Case 1 has a quarter of the contacts; 100 contacts have a rare type."""
    ids = range(1, 201)
    rare_indices = range(9, 20_000, 200)
    source_dir = write_extracts(
        tmp_path_factory.mktemp("source"),
        cases=[{"case_id": n} for n in ids],
        crm_clients=[{"client_id": n} for n in ids],
        case_client_link=[{"link_case_id": n, "link_client_id": n} for n in ids],
        contacts=[
            {
                "action_case_id": n % 200 + 1 if n < 75_000 else 1,
                "action_type": "fone" if n in rare_indices else "visit",
                "action_duration_mins": n,
            }
            for n in range(FACTS)
        ],
    )
    return Extracts.from_folder(spark, source_dir)


@pytest.fixture(scope="module")
def store(spark, extracts, tmp_path_factory):
    model_store = Store(spark, str(tmp_path_factory.mktemp("model")))
    refresh.refresh(spark, extracts, model_store, OPTIONS)
    return model_store


@pytest.mark.parametrize("step", [4, 400])
def test_semi_and_anti_joins_are_exact_for_small_and_large_key_sets(spark, step):
    df = spark.range(100_000).selectExpr(
        "nullif(id DIV 2, 0) AS a", "nullif(string(id DIV 2 % 3), '0') AS b"
    )
    keys_df = spark.range(0, 100_000, step).selectExpr(
        "int(nullif(id % 50000, 0)) AS a", "nullif(string(id % 50000 % 3), '0') AS b"
    )
    row_counts = collect_row_counts(df)
    key_counts = collect_row_counts(keys_df)
    matched_counts = Counter(
        {row: count for row, count in row_counts.items() if row in key_counts}
    )
    assert matched_counts[None, None] == 2
    assert collect_row_counts(semi_join_keys(df, keys_df)) == matched_counts
    assert (
        collect_row_counts(anti_join_keys(df, keys_df)) == row_counts - matched_counts
    )


def test_merge_shuffles_changed_rows_not_whole_buckets(spark, tmp_path, shuffled_by):
    changes_df = spark.range(0, 1_000_000, 40).selectExpr("id", "1 AS value")
    with Store(spark, str(tmp_path)).publishing() as draft:
        initial_df = spark.range(1_000_000).selectExpr("id", "0 AS value")
        draft.replace("numbers", initial_df, Layout(buckets=Buckets("id", 250_000, 4)))
        assert (
            0
            < shuffled_by(
                lambda: draft.merge("numbers", changes_df, changes_df.select("id"))
            )
            < 300_000
        )
        totals_df = draft.read_bucketed("numbers").selectExpr(
            "count(*)", "count(DISTINCT id)", "sum(value)"
        )
        assert (draft.row_count("numbers"), *totals_df.first()) == (
            1_000_000,
            1_000_000,
            1_000_000,
            25_000,
        )


def test_repeated_merges_keep_file_count_bounded(spark, tmp_path):
    with Store(spark, str(tmp_path)).publishing() as draft:
        draft.replace("numbers", spark.range(20), Layout(buckets=Buckets("id", 20)))
        for n in range(10):
            draft.merge("numbers", spark.range(n, n + 1), spark.range(n, n + 1))
            assert len(draft.read("numbers").inputFiles()) <= 8
        assert collect_row_counts(draft.read("numbers")) == collect_row_counts(
            spark.range(20)
        )


def test_apply_decisions_shuffles_only_affected_facts(spark, store, shuffled_by):
    decisions_df = create_df(
        spark,
        "field string, raw string, clean string",
        [("action_type", "fone", "Phone")],
    )
    assert (
        0
        < shuffled_by(lambda: apply_decisions(spark, store, decisions_df))
        < FACTS / 10
    )
    assert collect_by_key(
        store.read("fact_actions").groupBy("action_type").count()
    ) == {"Phone": 100, None: FACTS - 100}


def test_write_star_does_not_shuffle_staged_interactions(
    spark, extracts, store, tmp_path, shuffled_by, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "256k"})
    staging = Store(spark, f"{store.folder}/staging").current()
    rows_per_file_df = (
        staging.read("interactions")
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert (
        max(collect_by_key(rows_per_file_df).values()) < OPTIONS.rows_per_bucket * 1.5
    )
    with Store(spark, str(tmp_path)).publishing() as model:
        assert (
            0
            < shuffled_by(
                lambda: refresh.write_star(spark, model, staging, extracts, OPTIONS)
            )
            < FACTS / 10
        )
        facts_df = model.read_bucketed("fact_actions")
        assert len(facts_df.inputFiles()) <= len(
            staging.read("interactions").inputFiles()
        )
        assert (
            facts_df.join(model.read_bucketed("dim_enquiry"), ENQUIRY_KEY).count()
            == 199 * 375
        )
        assert model.read_crowded("fact_actions").count() == FACTS - 199 * 375


def test_facts_with_unknown_row_count_are_bucketed_in_one_shuffle(
    spark, store, tmp_path, shuffled_by
):
    facts_df = store.at(1).read("fact_actions").drop("fy")
    with Store(spark, str(tmp_path)).publishing() as draft:
        assert (
            FACTS
            <= shuffled_by(lambda: refresh.write_facts(draft, facts_df, OPTIONS))
            < FACTS * 1.1
        )
        assert draft.layout("fact_actions") == store.at(1).layout("fact_actions")
        assert collect_row_counts(
            draft.read("fact_actions").drop("fy")
        ) == collect_row_counts(facts_df)


def test_find_changed_case_days_does_not_shuffle_contacts(extracts, shuffled_by):
    deleted_at_expr = (
        "if(client_id = 7, TIMESTAMP_NTZ'2024-06-01', NULL) AS client_deleted_at"
    )
    clients_df = (
        extracts.all_rows("crm_clients")
        .drop("client_deleted_at")
        .selectExpr("*", deleted_at_expr)
    )
    updated = extracts.replacing(crm_clients=clients_df)
    actual = Counter()
    assert (
        shuffled_by(
            lambda: actual.update(
                collect_row_counts(find_changed_case_days(updated, date(2024, 1, 1)))
            )
        )
        < FACTS / 10
    )
    assert actual == {(7, None): 1}


@pytest.mark.parametrize("last", [200, 30_000])
def test_merging_clients_shuffles_only_rekeyed_facts(
    spark, store, tmp_path, shuffled_by, last
):
    groups_df = spark.range(198, last + 1).selectExpr(
        "id AS client_id", "198L AS group_id"
    )
    with Store(spark, str(tmp_path)).publishing() as merged:
        shuffle_records = shuffled_by(
            lambda: write_merged_model(spark, merged, store.at(1), groups_df)
        )
        assert 0 < shuffle_records < FACTS / 10 + 10 * last
        actions_per_client = collect_by_key(
            merged.read("fact_actions").groupBy(CLIENT_KEY).count()
        )
        assert actions_per_client == {str(n): 375 for n in range(2, 198)} | {
            "1": 25_375,
            "198": 3 * 375,
        }
