"""Tests for maintaining a published model: incremental updates, review decisions and the postcode cache."""

from __future__ import annotations

from datetime import date

import pytest

from casemart import Options, Store, StoredStar, evaluate, open_star, refresh_model
from casemart.cleaning import cache, jobs
from casemart.measures.catalog import STANDARD_MEASURES
from casemart.operators.checks import DataCheckError
from casemart.parallel import parallel_map, run_parallel
from casemart.plans import decisions
from casemart.plans.columns import DIMENSION_KEYS
from casemart.plans.jobs import fact_actions, update_fact_actions
from casemart.sources.schemas import SOURCE_TABLES
from tests.awkward_extracts import make_edge_case_tables, make_tables_before
from tests.support import assert_same_rows, create_df, collect_by_key, write_extracts

SINCE = date(2024, 4, 1)
OPTIONS = Options(age_as_of=date(2026, 1, 1), rows_per_bucket=256)
DECISIONS = [
    ("action_type", "Telefone", "Telephone"),
    ("nationality", "Elbonain", "Elbonian"),
    ("enquiry_immigration_status", "setled", "Settled"),
    ("referral_agency", "foodhub", "Food Hub"),
]


def make_updated_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables plus a new client whose first case falls in a new year."""
    tables = make_edge_case_tables()
    tables["crm_clients"].append({"client_id": 500, "created_at": "2029-05-01"})
    tables["client_attributes"].append(
        {"attr_client_id": 500, "attr_field": "Nationality", "attr_value": "Elbonain"}
    )
    tables["cases"].append(
        {"case_id": 500, "case_date": "2029-05-01", "case_current_status": "Brand New"}
    )
    tables["case_client_link"].append({"link_case_id": 500, "link_client_id": 500})
    tables["contacts"].append(
        {"action_case_id": 500, "action_date": "2029-05-02", "action_type": "Telefone"}
    )
    return tables


def create_decisions_df(spark, rows):
    return create_df(spark, "field string, raw string, clean string", rows)


def assert_same_model(spark, actual, expected):
    tables = ["fact_actions", *DIMENSION_KEYS]
    parallel_map(
        spark,
        lambda name: assert_same_rows(actual.read(name), expected.read(name)),
        tables,
    )


@pytest.fixture(scope="module")
def later(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("later"), **make_updated_tables())


@pytest.fixture(scope="module")
def stores(spark, later, tmp_path_factory):
    """Return three stores: incrementally updated, fully refreshed, and refreshed with the decisions as lookup rules."""
    incremental_store, refreshed_store, rules_store = (
        Store(spark, str(tmp_path_factory.mktemp("model"))) for _ in range(3)
    )
    initial_source_dir = write_extracts(
        tmp_path_factory.mktemp("earlier"), **make_tables_before(SINCE.isoformat())
    )
    tables = make_updated_tables()
    tables["lookup_values"] += [
        dict(
            zip(
                SOURCE_TABLES["lookup_values"].columns,
                (900 + n, field, "variant", raw.lower(), clean, True),
            )
        )
        for n, (field, raw, clean) in enumerate(DECISIONS)
    ]
    rules_source_dir = write_extracts(tmp_path_factory.mktemp("ruled"), **tables)

    def refresh_then_update():
        refresh_model(spark, initial_source_dir, incremental_store.folder, OPTIONS)
        update_fact_actions(spark, later, incremental_store.folder, SINCE, OPTIONS)

    run_parallel(
        spark,
        refresh_then_update,
        lambda: refresh_model(spark, later, refreshed_store.folder, OPTIONS),
        lambda: refresh_model(spark, rules_source_dir, rules_store.folder, OPTIONS),
    )
    return incremental_store, refreshed_store, rules_store


def test_incremental_update_matches_full_refresh(spark, stores):
    incremental_store, refreshed_store, _ = stores
    assert_same_model(spark, incremental_store.at(2), refreshed_store)
    reports = parallel_map(
        spark,
        lambda model: evaluate(
            StoredStar.from_snapshot(model), STANDARD_MEASURES, ["fy"]
        ).toArrow(),
        [incremental_store.at(2), refreshed_store.current()],
    )
    assert 2029 in reports[0]["fy"].to_pylist()
    assert_same_rows(*reports)


def test_rejects_options_that_differ_from_stored_model(spark, later, stores):
    with pytest.raises(ValueError, match="were made with"):
        update_fact_actions(spark, later, stores[0].folder, SINCE)
    with pytest.raises(ValueError, match="were made with"):
        open_star(spark, stores[0].folder, Options(one_client_per_case=True))


def test_decisions_match_lookup_rules_and_persist_after_refresh(
    spark, later, stores, monkeypatch, tmp_path
):
    store, _, rules_store = stores
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(decisions, "_clean_again", lambda *_: 1 / 0)
        jobs.apply_review_decisions(
            spark, store.folder, create_decisions_df(spark, DECISIONS)
        )
    assert store.current().version == 2

    summary = jobs.apply_review_decisions(
        spark, store.folder, create_decisions_df(spark, DECISIONS * 2)
    ).collect()
    assert_same_model(spark, store, rules_store)
    deltas = {
        row[:2]: row.rows_after - row.rows_before
        for row in summary
        if row.rows_after != row.rows_before
    }
    assert set(deltas) == {
        (field, value) for field, _, clean in DECISIONS for value in (clean, None)
    }
    assert all(
        deltas[field, clean] == -deltas[field, None] > 0
        for field, _, clean in DECISIONS
    )

    (tmp_path / "approved.csv").write_text(
        "\n".join(map(",".join, [("field", "raw", "clean"), *DECISIONS]))
    )
    jobs.apply_review_decisions(spark, store.folder, str(tmp_path / "approved.csv"))
    assert store.current().version == 3
    refresh_model(spark, later, store.folder, OPTIONS)
    assert_same_model(spark, store, rules_store)


@pytest.mark.parametrize(
    "rows",
    [
        [("town", "a", "b")],
        [("gender", "x", None)],
        [("gender", "x", "a"), ("gender", "x", "b")],
    ],
)
def test_rejects_invalid_decisions(spark, stores, rows):
    with pytest.raises(DataCheckError, match=rows[0][0]):
        jobs.apply_review_decisions(
            spark, stores[1].folder, create_decisions_df(spark, rows)
        )


def test_facts_are_counted_with_missing_or_incomplete_dimensions(
    spark, awkward, stores, tmp_path
):
    expected_total = (
        fact_actions(spark, awkward, str(tmp_path)).dropna(subset="action_date").count()
    )
    facts_only_report_df = evaluate(
        open_star(spark, str(tmp_path)),
        ["total_actions", "total_actions_last_year"],
        ["fy"],
    )
    assert (
        sum(row.total_actions for row in facts_only_report_df.collect())
        == expected_total
    )
    with pytest.raises(FileNotFoundError, match="dim_client"):
        evaluate(open_star(spark, str(tmp_path)), ["new_clients_served"], ["fy"])

    with Store(spark, str(tmp_path)).publishing() as draft:
        for name in ("dim_client", "dim_enquiry"):
            draft.replace(name, stores[1].read(name).limit(3))
    measures = ["total_actions", "new_clients_served", "iaa_enquiries"]
    partial_dims_report_df = evaluate(open_star(spark, str(tmp_path)), measures, ["fy"])
    assert (
        sum(row.total_actions for row in partial_dims_report_df.collect())
        == expected_total
    )


def test_cached_postcodes_are_excluded_from_pending_lookups(
    spark, awkward, awkward_sql, tmp_path
):
    cache_dir = str(tmp_path / "cache")
    output_dir = str(tmp_path / "output")
    added = {
        row.final_postcode
        for row in jobs.update_postcode_cache(spark, awkward, cache_dir).collect()
        if row.added
    }
    baseline_rows = awkward_sql.of("locations_cache_first").to_pylist()
    before = {row.pop("final_postcode"): tuple(row.values()) for row in baseline_rows}
    assert added and all(before[postcode][0] == "lookup" for postcode in added)

    after = collect_by_key(
        jobs.locations_cache_first(spark, awkward, output_dir, cache_dir=cache_dir)
    )
    assert after == before | {
        postcode: ("cache", *before[postcode][1:]) for postcode in added
    }
    assert not added & {
        postcode
        for (postcode,) in Store(spark, output_dir).read(cache.TO_LOOK_UP).collect()
    }


def test_lookup_cycle_resumes_after_failure_and_keeps_first_response(
    spark, awkward, tmp_path, monkeypatch
):
    def run_cycle():
        return jobs.postcode_lookup_cycle(
            spark, source_dir, output_dir, cutoffs=[date(2020, 1, 1), date(2020, 6, 1)]
        )

    def fail_on_third_run(draft, run, *tables):
        original_run_lookups(draft, run, *tables)
        assert run < 3, "stopped"

    source_dir = write_extracts(
        tmp_path / "source", **make_edge_case_tables() | {"postcode_cache": []}
    )
    output_dir = str(tmp_path / "output")
    original_run_lookups = cache.run_lookups
    with monkeypatch.context() as patched, pytest.raises(
        AssertionError, match="stopped"
    ):
        patched.setattr(cache, "run_lookups", fail_on_third_run)
        run_cycle()
    runs_df = (
        run_cycle()
        .where("final_postcode = 'B1 1AA'")
        .select("run", "source", "local_authority")
    )
    assert collect_by_key(runs_df) == {
        1: ("unmatched", "Invalid entry"),
        2: ("lookup", "Old Town"),
        3: ("cache", "Old Town"),
    }
    store = Store(spark, output_dir)
    assert store.current().version == 3 and "B1 1AA" in collect_by_key(
        store.read(cache.CACHE)
    )
    assert collect_by_key(
        store.read(cache.CACHE_MISSES_BY_RUN).where("final_postcode = 'B1 1AA'")
    ).keys() == {1, 2}
