"""Tests for atomic table publishing and the shared checkpoint directory."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from casemart.storage.layout import Buckets, Layout
from casemart.storage.store import Store
from casemart.storage.workspace import ScratchSpace, materialize, get_checkpoint_dir
from tests.support import create_df, collect_by_key, collect_row_counts


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a folder [with] 100% odd=names"))


def test_failed_job_publishes_no_tables(spark, store):
    store.publish("first", spark.range(1))
    with pytest.raises(RuntimeError), store.publishing() as draft:
        draft.replace("first", spark.range(5))
        draft.replace("second", spark.range(5))
        raise RuntimeError("stopped")
    assert store.read("first").count() == 1
    with pytest.raises(FileNotFoundError, match="second"):
        store.read("second")


def test_snapshot_is_isolated_from_later_writes(spark, store):
    store.publish("numbers", spark.range(1))
    snapshot = store.current()
    store.publish("numbers", spark.range(2))
    assert (snapshot.read("numbers").count(), store.read("numbers").count()) == (1, 2)


def test_superseded_folders_are_listed_for_retention(spark, store):
    assert store.superseded() == []
    store.publish("numbers", spark.range(1))
    old_paths = store.current().paths("numbers")
    store.publish("numbers", spark.range(2))
    assert store.superseded() == old_paths


def test_concurrent_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.publishing() as stale_draft:
        stale_draft.replace("numbers", spark.range(1))
        store.publish("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_merge_rewrites_only_affected_files(spark, store):
    schema = "key int, value string, year int"
    initial_rows = [
        (1, "kept", 2020),
        (2, "old", 2021),
        (3, "kept", 2021),
        (None, "old", None),
        (4, "gone", 2022),
    ]
    with store.publishing() as draft:
        before_df = draft.replace(
            "things", create_df(spark, schema, initial_rows), Layout(("year",))
        )
    changes_df = create_df(
        spark, schema, [(2, "new", 2021), (None, "new", None), (5, "new", 2023)]
    )
    keys_df = create_df(spark, "key int", [(2,), (None,), (4,), (5,)])
    for _ in range(2):
        with store.publishing() as draft:
            draft.merge("things", changes_df, keys_df)
        after_df = store.read("things")
        assert collect_by_key(after_df.drop("year")) == {
            1: "kept",
            2: "new",
            3: "kept",
            None: "new",
            5: "new",
        }
        assert store.current().row_count("things") == 5
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "year=2020" in unchanged_file


def test_merge_prunes_buckets_by_key(spark, store):
    with store.publishing() as draft:
        draft.replace(
            "numbers", spark.range(40), Layout(buckets=Buckets("id", 10).sized_for(40))
        )
        old_paths = set(draft.paths("numbers"))
        keys_df = create_df(spark, "id int", [(12,)])
        assert (
            len(old_paths) == 4
            and len(draft.read_near("numbers", keys_df).inputFiles()) == 1
        )
        draft.merge("numbers", spark.range(0), keys_df)
        assert len(old_paths & set(draft.paths("numbers"))) == 3
    for df in (store.read("numbers"), store.current().read_bucketed("numbers")):
        assert collect_row_counts(df) == Counter((n,) for n in range(40) if n != 12)


def test_append_grows_bucket_count_and_isolates_skewed_keys(spark, store):
    with store.publishing() as draft:
        draft.append("numbers", spark.range(20), Layout(buckets=Buckets("id", 10)))
        assert draft.layout("numbers").buckets.count == 1
        draft.append("numbers", spark.range(20, 60).selectExpr("least(id, 30) AS id"))
    snapshot = store.current()
    assert snapshot.layout("numbers").buckets == Buckets("id", 10, 8, ("30",))
    assert collect_row_counts(snapshot.read_bucketed("numbers")) == Counter(
        (n,) for n in range(30)
    )
    for df in (
        snapshot.read_crowded("numbers"),
        snapshot.read_near("numbers", spark.range(30, 31)),
    ):
        assert collect_row_counts(df) == {(30,): 30}


def test_repeated_appends_keep_path_count_bounded(spark, store):
    with store.publishing() as draft:
        for _ in range(12):
            draft.append(
                "numbers",
                spark.range(2).selectExpr("id", "id AS part"),
                Layout(("part",)),
            )
            assert len(draft.paths("numbers")) <= 2 * 8
    assert collect_row_counts(store.read("numbers")) == {(0, 0): 12, (1, 1): 12}


def test_scratch_tables_are_deleted_on_exit(spark):
    with ScratchSpace(spark, "job") as scratch:
        scratch_df = scratch.materialize(spark.range(2), "numbers")
        checkpointed_df = materialize(scratch_df, "numbers")
    for df, should_exist in ((scratch_df, False), (checkpointed_df, True)):
        assert {
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        } == {should_exist}


def test_compaction_combines_small_files(spark, store):
    with store.publishing() as draft:
        for _ in range(3):
            draft.append("numbers", spark.range(2))
        draft.compact("numbers")
    assert collect_row_counts(store.read("numbers")) == Counter({(0,): 3, (1,): 3})
    assert len(store.read("numbers").inputFiles()) == 1


def test_append_rejects_schema_mismatch(spark, store):
    store.publish("numbers", spark.range(1))
    with pytest.raises(ValueError, match="numbers holds"), store.publishing() as draft:
        draft.append("numbers", spark.range(1).toDF("other"))


def test_materialize_uses_configured_checkpoint_dir(spark):
    df = materialize(spark.range(2), "numbers")
    assert collect_row_counts(df) == Counter([(0,), (1,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    fake_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_sc))
