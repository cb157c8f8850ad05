"""Tests for the model's storage layout and the scans, shuffles and Spark jobs it avoids."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casemart import (
    Extracts,
    Options,
    Store,
    StoredStar,
    evaluate,
    none_of,
    one_of,
    open_star,
    refresh_model,
)
from casemart.cli import JOBS
from casemart.functions.conditions import between
from casemart.functions.dates import FiscalCalendar
from casemart.measures import catalog
from casemart.operators.bitmaps import count_distinct_members, build_member_bitmaps
from casemart.operators.checks import DataCheckError
from casemart.operators.sieve import BloomFilter
from casemart.parallel import parallel_map
from casemart.plans import flatten, refresh
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY
from casemart.sources import extracts
from casemart.sources.extracts import load_validated
from casemart.storage.workspace import ScratchSpace, materialize
from casemart.streaming.jobs import stream_enquiry_activity
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    find_file_scans,
    get_shuffle_row_counts,
    build_source_table,
    collect_row_counts,
    write_extracts,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
OPTIONS = Options(rows_per_bucket=150)
SPARSE_ID_STEP = 1_000_003


def make_casework_tables(id_step: int) -> dict[str, list[dict]]:
    """Build 200 cases, each with one client and an action in each of two years, plus 160 actions on the first."""
    ids = [n * id_step for n in range(1, 201)]
    actions = [(case, day) for case in ids for day in ("2023-05-01", "2024-05-01")] + [
        (ids[0], "2024-06-01")
    ] * 160
    return {
        "cases": [
            {"case_id": case, "case_type": "AB"[n % 2]} for n, case in enumerate(ids)
        ],
        "crm_clients": [{"client_id": client} for client in ids],
        "case_client_link": [
            {"link_case_id": entity_id, "link_client_id": entity_id}
            for entity_id in ids
        ],
        "contacts": [
            {"action_case_id": case, "action_date": day, "action_duration_mins": 5}
            for case, day in actions
        ],
    }


def count_spark_jobs(spark, func) -> int:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted")
    try:
        func()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return {
        step: write_extracts(
            tmp_path_factory.mktemp("source"), **make_casework_tables(step)
        )
        for step in (1, SPARSE_ID_STEP)
    }


@pytest.fixture(scope="module")
def models(spark, sources, tmp_path_factory):
    stores = {
        step: Store(spark, str(tmp_path_factory.mktemp("model"))) for step in sources
    }
    parallel_map(
        spark,
        lambda step: refresh_model(spark, sources[step], stores[step].folder, OPTIONS),
        sources,
    )
    return stores


@pytest.mark.parametrize(
    "table, key",
    [
        ("fact_actions", ENQUIRY_KEY),
        ("dim_enquiry", ENQUIRY_KEY),
        ("dim_client", CLIENT_KEY),
    ],
)
def test_sparse_ids_add_no_partitions_and_merge_rewrites_one_partition(
    spark, models, table, key
):
    dense_paths, sparse_paths = (
        models[step].at(1).paths(table) for step in (1, SPARSE_ID_STEP)
    )
    assert len(sparse_paths) == len(dense_paths) > 1
    with models[SPARSE_ID_STEP].publishing() as draft:
        updates_df = draft.read(table).where(F.col(key) == str(7 * SPARSE_ID_STEP))
        updates_df = (
            updates_df.where("fy = 2024") if table == "fact_actions" else updates_df
        )
        draft.merge(
            table, updates_df, updates_df.select(*{key, "fy"} & set(updates_df.columns))
        )
        assert len(set(sparse_paths) - set(draft.paths(table))) == 1
        assert collect_row_counts(draft.read(table)) == collect_row_counts(
            models[SPARSE_ID_STEP].at(1).read(table)
        )


def test_running_totals_size_buckets_by_row_count_for_sparse_ids(
    spark, sources, tmp_path
):
    contacts = make_casework_tables(SPARSE_ID_STEP)["contacts"]
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "totals")
    input_dir.mkdir()

    def ingest_and_list_paths(rows: list[dict]) -> set[str]:
        pq.write_table(
            build_source_table("contacts", rows), input_dir / f"{len(rows)}.parquet"
        )
        stream_enquiry_activity(
            spark,
            sources[SPARSE_ID_STEP],
            str(input_dir),
            output_dir,
            options=Options(rows_per_bucket=50),
        )
        return set(Store(spark, output_dir).current().paths("enquiry_activity"))

    before = ingest_and_list_paths(contacts)
    after = ingest_and_list_paths(contacts[20:21])
    assert len(before) == len(after) == 4 and len(before & after) == 3
    assert (
        Store(spark, output_dir)
        .read("enquiry_activity")
        .agg(F.sum("enquiry_time"))
        .first()[0]
        == 561 * 5
    )


def test_bucketed_facts_join_enquiries_without_shuffle(
    spark, models, awkward_model, configure
):
    configure(NO_BROADCAST)
    model = models[SPARSE_ID_STEP].current()
    joined_df = model.read_bucketed("fact_actions").join(
        model.read_bucketed("dim_enquiry"), ENQUIRY_KEY
    )
    assert len(joined_df.collect()) == 398 and "Exchange" not in get_physical_plan(
        joined_df
    )
    enriched_df = open_star(spark, awkward_model).facts(["action_date", "enquiry_type"])
    assert "Join" in get_physical_plan(
        enriched_df
    ) and "Exchange" not in get_physical_plan(enriched_df)


def test_skewed_case_is_stored_separately_and_included_in_totals(spark, models):
    assert models[SPARSE_ID_STEP].current().layout("fact_actions").buckets.crowded == (
        str(SPARSE_ID_STEP),
    )
    report = evaluate(
        open_star(spark, models[SPARSE_ID_STEP].folder),
        ["total_actions"],
        ["enquiry_type"],
    )
    assert collect_by_key(report) == {"A": 360, "B": 200}


def test_write_records_row_count_in_single_job(spark, tmp_path):
    with Store(spark, str(tmp_path)).publishing() as draft:
        assert (
            count_spark_jobs(
                spark,
                lambda: draft.replace("numbers", spark.range(50).where("id % 5 = 0")),
            )
            == 1
        )
        assert draft.row_count("numbers") == 10


def test_refresh_does_not_publish_when_fact_row_is_missing(
    spark, sources, tmp_path, monkeypatch
):
    with_year = refresh.with_year
    monkeypatch.setattr(
        refresh,
        "with_year",
        lambda *args: with_year(*args).where(f"{ENQUIRY_KEY} != '9' OR fy = 2023"),
    )
    with pytest.raises(DataCheckError, match="559 rows where 560"):
        refresh_model(spark, sources[1], str(tmp_path))
    assert Store(spark, str(tmp_path)).current().version == 0


def test_flattening_loaded_extracts_skips_hot_key_detection(
    spark, tmp_path, monkeypatch
):
    source_dir = write_extracts(
        tmp_path,
        **make_casework_tables(1) | {"contacts": [{"action_case_id": 1}] * 3000},
    )
    loaded_extracts = load_validated(spark, source_dir)
    assert (
        count_spark_jobs(spark, lambda: flatten.build_flat_table(loaded_extracts)) == 0
    )
    with monkeypatch.context() as patched:
        patched.delattr(extracts, "heavy_keys")
        assert Extracts.from_folder(spark, source_dir).salt_slices("contacts") == {
            1: 32
        }
    write_extracts(tmp_path, contacts=[{"action_case_id": 2}] * 5)
    assert Extracts.from_folder(spark, source_dir).heavy_keys("contacts") == [
        (2, 5, 1.0)
    ]


def test_all_enquiry_roles_are_counted_in_one_scan(spark, models, configure, written):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    role_measures = [
        "new_enquiries_owned_by_staff",
        "enquiries_created_by_staff",
        "enquiries_closed_by_staff",
    ]
    measures = [
        *role_measures,
        "enquiries_open_by_staff",
        "open_enquiries",
        "new_enquiries_last_year",
        "closed_no_staff",
    ]
    report = evaluate(open_star(spark, models[1].folder), measures, ["fy", "name"])
    assert len(find_file_scans([*written, report], "dim_enquiry")) == 1


@pytest.mark.parametrize(
    "name", ["staff_workload", "sliced_kpi_report", "rolling_clients_served"]
)
def test_report_on_extracts_cleans_up_intermediate_tables(spark, sources, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("casemart/*"))
    JOBS[name](spark, sources[1]).collect()
    (remaining_path,) = set(checkpoint_dir.glob("casemart/*")) - before
    assert (
        remaining_path.name.startswith("report-")
        and pq.read_table(remaining_path).num_rows < 30
    )


@pytest.fixture(scope="module")
def wide_star(spark):
    """Build 50,000 facts that pre-aggregation cannot reduce. 1% of clients are in region N; ten have no dimension row."""
    facts_df = spark.range(50_000).selectExpr(
        f"string(id % 5000) AS {CLIENT_KEY}",
        "string(id DIV 5000) AS action_type",
        "1L AS action_time",
    )
    clients_df = spark.range(10, 5000).selectExpr(
        f"string(id) AS {CLIENT_KEY}", "if(id % 100 = 99, 'N', 'S') AS region"
    )
    tables = {
        "fact_actions": materialize(facts_df, "facts"),
        "dim_client": materialize(clients_df, "clients"),
    }
    return StoredStar(tables.get, FiscalCalendar())


def test_selective_slicer_filters_facts_before_shuffle(wide_star, configure):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    report = evaluate(
        wide_star, ["total_actions"], ["action_type"], [one_of("region", "N")]
    )
    assert set(collect_by_key(report).values()) == {50}
    assert 500 <= max(get_shuffle_row_counts(report, "action_type")) < 1000


def test_null_accepting_slicer_keeps_facts_without_matching_client(wide_star):
    assert (
        evaluate(wide_star, ["total_actions"], where=[none_of("region", "S")]).first()[
            0
        ]
        == 600
    )


@pytest.fixture(scope="module")
def wide_extracts(spark, tmp_path_factory):
    """Build 20,000 contacts that pre-aggregation cannot reduce. 1% of cases are Debt; Ann created 1% of clients.

    Case 1 is also linked to one of Ann's clients, and the link for case 100 is soft-deleted.
    """
    ids = range(1, 2001)
    links = [{"link_case_id": n, "link_client_id": n} for n in ids] + [
        {"link_case_id": 1, "link_client_id": 200}
    ]
    links[99]["link_deleted_at"] = "2024-01-01"
    source_dir = write_extracts(
        tmp_path_factory.mktemp("wide"),
        cases=[
            {"case_id": n, "case_type": "Debt" if n % 100 == 1 else "Housing"}
            for n in ids
        ],
        crm_clients=[
            {"client_id": n, "created_by": "Bo" if n % 100 else " ann "} for n in ids
        ],
        case_client_link=links,
        contacts=[
            {"action_case_id": n, "action_date": f"{year}-05-01"}
            for n in ids
            for year in range(2010, 2020)
        ],
    )
    return open_star(spark, source_dir)


@pytest.mark.parametrize(
    "slicers, yearly",
    [
        ([one_of("enquiry_type", "Debt")], 21),
        ([one_of("client_added_by", "Ann")], 20),
        ([none_of("enquiry_type", "Housing"), none_of("client_added_by", "Bo")], 1),
    ],
)
def test_selective_slicer_filters_contacts_before_shuffle(
    wide_extracts, configure, slicers, yearly
):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    report = evaluate(wide_extracts, ["total_actions"], ["fy"], slicers)
    assert collect_by_key(report) == dict.fromkeys(range(2010, 2020), yearly)
    assert max(get_shuffle_row_counts(report, "action_date")) < 400


@pytest.fixture
def working_rows(monkeypatch) -> dict[str, int]:
    """Record the row count of each intermediate table materialized during the test."""
    counts = {}
    original_materialize = ScratchSpace.materialize

    def materialize_and_count(scratch, df, purpose):
        materialized_df = original_materialize(scratch, df, purpose)
        counts[purpose] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_and_count)
    return counts


@pytest.mark.parametrize(
    "slicers, years, yearly, clients",
    [
        ([one_of("enquiry_type", "Debt")], range(2010, 2020), 21, 1999),
        (
            [one_of("client_added_by", "Ann"), between("fy", 2012, 2013)],
            [2012, 2013],
            20,
            19,
        ),
        ([one_of("fy", 2015)], [2015], 2000, 1999),
        ([one_of("enquiry_type", "Tax")], [], 0, 1999),
    ],
)
def test_filtered_report_with_dimension_measure_materializes_only_matching_facts(
    wide_extracts, working_rows, slicers, years, yearly, clients
):
    report = evaluate(
        wide_extracts, ["total_actions", "total_records_assessed"], ["fy"], slicers
    )
    assert collect_by_key(report) == dict.fromkeys(years, (yearly, clients))
    assert working_rows["fact_actions"] <= 1.1 * yearly * len(years)


def test_filtered_report_without_dates_does_not_materialize_facts(
    wide_extracts, working_rows
):
    report = evaluate(
        wide_extracts,
        ["total_actions", "total_records_assessed"],
        [],
        [one_of("enquiry_type", "Debt")],
    )
    assert tuple(report.first()) == (210, 1999)
    assert "fact_actions" not in working_rows


@pytest.mark.parametrize(
    "by, slicers",
    [
        (["fy", "region"], [none_of("gender", "Female")]),
        (
            ["action_type"],
            [
                one_of("gender", "Female", None),
                none_of("enquiry_type", None),
                one_of("fy", 2024),
            ],
        ),
        (["month_start"], [between("date", date(2023, 5, 17), date(2024, 8, 3))]),
    ],
)
def test_filtered_extracts_match_published_model(
    spark, awkward, awkward_model, computed, by, slicers
):
    measures = {
        "actions": catalog.action_count,
        "served": catalog.clients_served,
        "served_before": catalog.clients_served.last_year(),
        "of_any_type": catalog.action_count.ignoring("enquiry_type"),
        "hours": "total_action_time_hours",
        "opened": catalog.opened_enquiries,
        "on_file": catalog.clients_on_file,
    }

    def build_reports(by, slicers):
        stars = [open_star(spark, path) for path in (awkward, awkward_model)]
        return [evaluate(star, measures, by, slicers).toArrow() for star in stars]

    extracts_report, model_report = computed(build_reports)
    assert any(model_report["actions"].to_pylist())
    assert_same_rows(extracts_report, model_report)


def test_slicer_matching_no_cases_returns_empty_report(wide_extracts):
    assert evaluate(
        wide_extracts, ["total_actions"], ["fy"], [one_of("enquiry_type", "Tax")]
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(0, 400_000, 10), 40_000)
    match_counts = collect_by_key(
        bloom_filter.sift(spark.range(400_000), "id")
        .groupBy(F.col("id") % 10 == 0)
        .count()
    )
    assert match_counts[True] == 40_000 and match_counts[False] < 3600


def test_bitmaps_stay_dense_for_sparse_members_and_merge_exactly(spark):
    df = spark.range(300_000).selectExpr(
        "id % 2 AS a",
        "id < 1000 AS b",
        f"nullif(id DIV 3, 0) * {SPARSE_ID_STEP} AS member",
    )
    bitmaps_df = materialize(
        build_member_bitmaps(df, ["a", "b"], ["member"]), "bitmaps"
    )
    expected_df = df.cube("a", "b").agg(
        F.grouping_id().alias("level"), F.count_distinct(F.struct("member")).alias("n")
    )
    assert collect_row_counts(
        count_distinct_members(bitmaps_df, ["a", "b"])
    ) == collect_row_counts(expected_df.select("level", "a", "b", "n"))
    assert bitmaps_df.agg(F.avg(F.bit_count("bitmap"))).first()[0] > 60


def test_subtotals_expand_bitmaps_instead_of_ids(spark, sources):
    plan = get_physical_plan(JOBS["kpi_subtotals"](spark, sources[1]))
    (expand_node,) = [line for line in plan.splitlines() if "Expand" in line]
    assert "bitmap#" in expand_node and " id#" not in expand_node
