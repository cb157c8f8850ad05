"""Tests for detecting and applying changes between two full extracts."""

from __future__ import annotations

import copy
import random
from collections import Counter

import pytest

from casemart import Extracts, Options, Store, refresh_model
from casemart.operators.differences import find_changed_keys, compute_group_digests
from casemart.parallel import parallel_map
from casemart.plans import sync
from casemart.plans.digests import SOURCE_DIGESTS, compute_source_digests
from casemart.plans.jobs import sync_model_changes
from casemart.plans.sync import CHANGE_LOG, ROW_KEYS, UNLOGGED_COLUMNS
from tests.awkward_extracts import make_edge_case_tables, make_postcode_response
from tests.support import (
    SqlReference,
    assert_same_rows,
    create_df,
    find_file_scans,
    collect_row_counts,
    write_extracts,
)

OPTIONS = Options(rows_per_bucket=512)
CASE, OTHER_CASE, CLIENT, OTHER_CLIENT = (n * 10**12 for n in (1, 2, 3, 4))


def make_initial_tables() -> dict[str, list[dict]]:
    tables = make_edge_case_tables()
    tables["cases"] += [{"case_id": case} for case in (CASE, OTHER_CASE)]
    tables["crm_clients"] += [
        {"client_id": client} for client in (CLIENT, OTHER_CLIENT)
    ]
    tables["case_client_link"] += [
        {"link_case_id": case, "link_client_id": CLIENT} for case in (CASE, OTHER_CASE)
    ]
    tables["contacts"] += [
        {"action_case_id": case, "action_date": "2024-06-01"}
        for case in (OTHER_CASE, CASE, CASE)
    ]
    return tables


def with_small_edits(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return a copy of the tables with an updated duration, a backdated contact and a new case-client link."""
    tables = copy.deepcopy(tables)
    tables["contacts"][-1]["action_duration_mins"] = 25
    tables["contacts"].append({"action_case_id": CASE, "action_date": "2023-05-05"})
    tables["case_client_link"].append(
        {"link_case_id": OTHER_CASE, "link_client_id": OTHER_CLIENT}
    )
    return tables


def with_changes_everywhere(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with about 10% of rows replaced or deleted, plus new rules, geography, offices and years."""
    rng = random.Random(4)
    replacement_tables = make_edge_case_tables(seed=2)
    changed = {name: [] for name in tables}
    for name, rows in in_other_order(tables).items():
        for row, replacement in zip(rows, replacement_tables[name]):
            changed[name] += rng.choices([[row], [replacement], []], [90, 7, 3])[0]
    rules = [
        ("action_type", "variant", "face to face", "Email"),
        ("nationality", "variant", "elbonain", "Elbonian"),
    ]
    rules += [
        ("enquiry_immigration_status", "variant", "setled", "Settled"),
        ("iaa", "pair", "Visa", "Tier 2"),
    ]
    changed["lookup_values"] += [
        dict(
            zip(("list_name", "kind", "entry", "target"), rule),
            entry_id=-1 - n,
            is_active=True,
        )
        for n, rule in enumerate(rules)
    ]
    new_response = {
        "postcode": "B11AA",
        "body": make_postcode_response("Newtown", "East", "London"),
        "fetched_at": "2030-01-01",
    }
    changed["postcode_responses"].append(new_response)
    changed["staff"] += [
        account | {"staff_primary_site": "West"} for account in changed["staff"][:4]
    ]
    changed["crm_clients"].append({"client_id": 777, "created_at": "2041-01-01"})
    changed["contacts"].append({"action_case_id": 130, "action_date": "2041-01-01"})
    return changed


def in_other_order(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {name: rows[::-1] for name, rows in tables.items()}


def reference_change_log(before: SqlReference, after: SqlReference) -> Counter:
    change_log = Counter()
    for table, key_col in ROW_KEYS.items():
        snapshots = (
            reference.of(table).drop_columns(list(UNLOGGED_COLUMNS.get(table, ())))
            for reference in (before, after)
        )
        old, new = (
            Counter((str(row[key_col]), *row.values()) for row in rows.to_pylist())
            for rows in snapshots
        )
        removed, added, current = (
            Counter(row[0] for row in rows.elements())
            for rows in (old - new, new - old, new)
        )
        change_log.update(
            (table, key, removed[key], added[key], current[key])
            for key in removed | added
        )
    return change_log


def assert_matches_full_refresh(spark, model, reference: SqlReference) -> None:
    for table, actual in zip(
        ROW_KEYS,
        parallel_map(spark, lambda table: model.read(table).toArrow(), ROW_KEYS),
    ):
        assert_same_rows(
            actual.drop_columns("fy") if table == "fact_actions" else actual,
            reference.of(table),
        )
        assert model.row_count(table) == actual.num_rows


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a store after one full refresh and three syncs, with the source directory for each version."""
    store = Store(spark, str(tmp_path_factory.mktemp("model")))
    tables = make_initial_tables()
    source_dirs = {1: write_extracts(tmp_path_factory.mktemp("extract"), **tables)}
    refresh_model(spark, source_dirs[1], store.folder, OPTIONS)
    for version, transform in enumerate(
        [with_small_edits, in_other_order, with_changes_everywhere], start=2
    ):
        tables = transform(tables)
        source_dirs[version] = write_extracts(
            tmp_path_factory.mktemp("extract"), **tables
        )
        sync_model_changes(spark, source_dirs[version], store.folder, OPTIONS)
    return store, source_dirs


@pytest.mark.parametrize("version", [2, 4])
def test_sync_matches_full_refresh_and_logs_changes(spark, history, version):
    store, source_dirs = history
    before = SqlReference(source_dirs[version - 1])
    after = SqlReference(source_dirs[version])
    assert_matches_full_refresh(spark, store.at(version), after)
    assert collect_row_counts(
        store.at(version).read(CHANGE_LOG)
    ) == reference_change_log(before, after)


def test_small_edits_restage_and_rewrite_only_affected_data(history):
    before, after = (history[0].at(version) for version in (1, 2))
    assert set(collect_row_counts(after.read(CHANGE_LOG))) == {
        ("fact_actions", str(CASE), 1, 2, 3),
        ("fact_actions", str(OTHER_CASE), 0, 1, 2),
        ("dim_enquiry", str(CASE), 1, 1, 1),
        ("dim_client", str(OTHER_CLIENT), 0, 1, 1),
    }
    assert (
        after.row_count("restaged_interactions"),
        after.row_count("restaged_enquiries"),
    ) == (5, 2)
    rewritten_paths = set(before.paths("fact_actions")) - set(
        after.paths("fact_actions")
    )
    assert rewritten_paths and all("fy=2024" in path for path in rewritten_paths)


def test_reordered_source_rows_leave_tables_unchanged(history):
    before, after = (history[0].at(version) for version in (2, 3))
    assert after.row_count(CHANGE_LOG) == 0
    for table in (
        *ROW_KEYS,
        "value_maps",
        "location_map",
        "restaged_interactions",
        "restaged_enquiries",
    ):
        assert after.paths(table) == before.paths(table)


def test_sync_is_atomic_and_falls_back_to_full_diff_without_digests(
    spark, history, monkeypatch
):
    store, source_dirs = history
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(sync._SyncRun, "update_star", lambda *_: 1 / 0)
        sync_model_changes(spark, source_dirs[1], store.folder, OPTIONS)
    assert store.current().version == 4

    with store.publishing() as draft:
        draft.drop(SOURCE_DIGESTS)
    sync_model_changes(spark, source_dirs[1], store.folder, OPTIONS)
    assert_matches_full_refresh(spark, store.current(), SqlReference(source_dirs[1]))


def test_sync_requires_existing_model(spark, awkward, tmp_path):
    with pytest.raises(FileNotFoundError, match="no refreshed model"):
        sync_model_changes(spark, awkward, str(tmp_path))


def test_source_digests_scan_contacts_once(spark, awkward, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    assert (
        len(
            find_file_scans(
                [compute_source_digests(Extracts.from_folder(spark, awkward))],
                "contacts.parquet",
            )
        )
        == 1
    )


def test_digests_detect_duplicates_and_null_position_but_ignore_row_order(spark):
    before = [
        (1, "a", None),
        (2, "a", "b"),
        (3, "a", "b"),
        (3, "c", "d"),
        (4, "a", "b"),
        (4, "c", "d"),
        (None, "", ""),
    ]
    after = [
        (1, None, "a"),
        *[(2, "a", "b")] * 3,
        (3, "c", "d"),
        (3, "a", "b"),
        (4, "a", "d"),
        (4, "c", "b"),
    ]
    digests = (
        compute_group_digests(
            create_df(spark, "key int, x string, y string", rows), ["key"]
        )
        for rows in (before, after)
    )
    assert set(collect_row_counts(find_changed_keys(*digests, ["key"]))) == {
        (1,),
        (2,),
        (4,),
        (None,),
    }
