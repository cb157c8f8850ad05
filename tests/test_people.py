"""Tests for client deduplication, household history and disclosure control."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from casemart import Store, evaluate, open_star
from casemart.linkage import history, persons
from casemart.linkage.jobs import household_history, merge_duplicate_clients
from casemart.operators.checks import DataCheckError
from casemart.reports import disclosure
from casemart.reports.jobs import release_client_counts
from tests.awkward_extracts import make_postcode_response
from tests.support import (
    SqlReference,
    assert_same_rows,
    create_df,
    collect_by_key,
    collect_row_counts,
    write_extracts,
)


def make_one_case_per_client(client_ids, days) -> dict[str, list[dict]]:
    return {
        "cases": [{"case_id": client_id} for client_id in client_ids],
        "case_client_link": [
            {"link_case_id": client_id, "link_client_id": client_id}
            for client_id in client_ids
        ],
        "contacts": [
            {"action_case_id": client_id, "action_date": day}
            for client_id in client_ids
            for day in days
        ],
    }


def test_merged_client_gets_latest_valid_attributes_and_all_actions(
    spark, tmp_path, monkeypatch
):
    # The reference number is synthetic. Client 1 shares it but has no actions; client 4 is not a duplicate.
    attrs = [(client_id, "Home Office Ref", "X123") for client_id in (1, 2, 3)]
    attrs += [
        (2, "Religion", "Old"),
        (3, "Religion", "New"),
        (1, "Disability", "Unseen"),
        (2, "Disability", "No"),
    ]
    attrs += [(2, "Post Code", "B1 1AA"), (3, "Post Code", "junk")]
    source_dir = write_extracts(
        tmp_path / "source",
        **make_one_case_per_client([2, 3, 4], ["2024-05-01"]),
        crm_clients=[
            {"client_id": n, "created_at": f"202{n}-01-01"} for n in (1, 2, 3, 4)
        ],
        client_attributes=[
            dict(zip(("attr_client_id", "attr_field", "attr_value"), row))
            for row in attrs
        ],
        postcode_responses=[
            {
                "postcode": "B11AA",
                "body": make_postcode_response("Town", "Ward", "West"),
                "fetched_at": "2024-01-01",
            }
        ],
    )
    model = Store(spark, str(tmp_path / "model"))
    merged = Store(spark, str(tmp_path / "model" / "merged"))
    person_df = merge_duplicate_clients(spark, source_dir, model.folder).where(
        "client_reference = '1'"
    )
    actual_df = person_df.select(
        "registrations",
        "client_added_date",
        "religion",
        "disability",
        "ward",
        "total_enquiries",
    )
    assert collect_row_counts(actual_df) == {
        (2, date(2022, 1, 1), "New", "No", "Ward", 2): 1
    }
    assert collect_by_key(merged.read(persons.CLIENT_PERSONS)) == {
        "1": "1",
        "2": "1",
        "3": "1",
        "4": "4",
    }
    for store, clients_served in ((model, 3), (merged, 2)):
        report_df = evaluate(
            open_star(spark, store.folder),
            ["total_clients_served", "total_actions"],
            ["enquiry_type"],
        )
        assert collect_by_key(report_df) == {None: (clients_served, 3)}

    original_best_records = persons.best_records
    monkeypatch.setattr(
        persons,
        "best_records",
        lambda df: original_best_records(df).where("client_reference != '4'"),
    )
    with pytest.raises(
        DataCheckError, match="'4', which refers to nothing"
    ), merged.publishing() as draft:
        persons.write_merged_model(
            spark,
            draft,
            model.current(),
            create_df(spark, "client_id long, group_id long", []),
        )
    assert merged.current().version == 1


def test_household_history_resolves_overlapping_links(spark, tmp_path):
    rng = random.Random(3)
    days = [(date(2023, 12, 20) + timedelta(n)).isoformat() for n in range(70)]
    timestamps = [
        None,
        "1969-12-31",
        *(f"{day}T{hour}:00" for day in days for hour in ("09", "17")),
    ]
    links = [
        (
            rng.randrange(1, 30),
            rng.choice([None, 100, 200, 300]),
            *rng.choices(timestamps + [None] * 9, k=2),
        )
        for _ in range(300)
    ]
    columns = (
        "rel_client_id",
        "rel_household_ref_id",
        "rel_created_at",
        "rel_deleted_at",
    )
    source_dir = write_extracts(
        tmp_path / "source",
        **make_one_case_per_client(range(25), [None, *days[::3]]),
        crm_clients=[
            {"client_id": n, "is_primary_client": n % 2 == 0} for n in range(28)
        ],
        client_relationships=[dict(zip(columns, link)) for link in links + links[:20]],
    )
    intervals = household_history(
        spark, source_dir, str(tmp_path / "history")
    ).toArrow()
    assert_same_rows(intervals, SqlReference(source_dir).of("household_history"))

    expected = Counter((client_id, None, None) for client_id in range(25))
    for client_id, start, end, household_id, _ in zip(*intervals.to_pydict().values()):
        action_dates = map(date.fromisoformat, days[::3] if client_id < 25 else [])
        expected.update(
            (client_id, day, household_id)
            for day in action_dates
            if (start or date.min) <= day < (end or date.max)
        )
    facts_df = Store(spark, str(tmp_path / "history")).read(history.FACTS)
    assert (
        collect_row_counts(
            facts_df.select("client_reference", "action_date", "household_reference")
        )
        == expected
    )


def test_small_groups_are_pooled_level_by_level(spark):
    groups = [
        (1, "a", "x", 3),
        (1, "a", "y", 2),
        (1, "a", None, 1),
        (1, "b", "x", 2),
        (1, None, "x", 1),
    ]
    counts_df = create_df(
        spark, "fy int, coarse string, fine string, n long", [*groups, (2, "a", "x", 2)]
    )
    pooled_df = disclosure.pool_small_groups(
        counts_df, "fy", ["coarse", "fine"], "n", minimum=3
    )
    released_rows = [(1, 0, "a", "x", 3), (1, 1, "a", None, 3), (1, 2, None, None, 3)]
    assert collect_row_counts(pooled_df) == Counter(
        [*released_rows, (2, 3, None, None, 2)]
    )


def test_release_reconciles_totals_and_rejects_small_groups(
    spark, awkward_model, awkward_sql, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    release_df = release_client_counts(spark, awkward_model, store.folder, minimum=14)
    released = collect_by_key(release_df.groupBy("fy").sum("clients_served"))
    withheld = collect_by_key(store.read(disclosure.WITHHELD))
    assert 0 < max(withheld.values()) < 14
    assert Counter(released) + Counter(withheld) == Counter(
        awkward_sql.of("clients_of_each_year")["fy"].to_pylist()
    )

    original_pool = disclosure.pool_small_groups
    monkeypatch.setattr(
        disclosure, "pool_small_groups", lambda *args: original_pool(*args[:-1], 2)
    )
    with pytest.raises(DataCheckError, match="smallest group has [2-7] clients"):
        release_client_counts(spark, awkward_model, store.folder, minimum=14)
    assert store.current().version == 1
