"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from casemart import Extracts, Options, Store
from casemart.sources.schemas import CONTACTS
from casemart.storage.files import Folder
from casemart.storage.store import Snapshot
from casemart.streaming import feeds, jobs
from casemart.streaming.delivery import read_file_stream
from tests.awkward_extracts import make_edge_case_tables
from tests.support import assert_same_rows, build_source_table, write_extracts

# Maps each streaming job to its source table and the reference SQL query for its final result.
STREAMS = {
    "stream_fact_actions": ("contacts", "fact_actions"),
    "stream_monthly_activity": ("contacts", "monthly_activity"),
    "stream_enquiry_activity": ("contacts", "enquiry_activity"),
    "stream_unmapped_variants": ("client_attributes", "unlisted_attributes"),
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes selected thirds of a shuffled table and returns the landing directory."""
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()

    def write_chunks(table: str, *chunk_ids: int) -> str:
        rows = make_edge_case_tables()[table]
        random.Random(3).shuffle(rows)
        for chunk_id in chunk_ids:
            pq.write_table(
                build_source_table(table, rows[chunk_id::3]),
                landing_dir / f"{chunk_id}.parquet",
            )
        return str(landing_dir)

    return write_chunks


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_matches_batch_result(
    spark, awkward, awkward_sql, deliver, tmp_path, name
):
    job, (table, reference_query) = getattr(jobs, name), STREAMS[name]
    output_dir = str(tmp_path / "output")
    job(spark, awkward, deliver(table, 0, 1), output_dir, files_per_batch=1)
    result_df = job(spark, awkward, deliver(table, 2), output_dir, files_per_batch=1)
    assert_same_rows(result_df, awkward_sql.of(reference_query))
    assert Store(spark, output_dir).current().version == 3


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_micro_batch_is_applied_exactly_once(
    spark, awkward, awkward_sql, deliver, tmp_path, monkeypatch, after_publishing
):
    job_args = (
        spark,
        awkward,
        deliver("contacts", 0, 1, 2),
        str(tmp_path / "output"),
        2,
    )
    original_create_text = Folder.create_text

    def failing_create_text(folder, name, text):
        if after_publishing:
            original_create_text(folder, name, text)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Folder, "create_text", failing_create_text)
        jobs.stream_monthly_activity(*job_args)
    assert_same_rows(
        jobs.stream_monthly_activity(*job_args), awkward_sql.of("monthly_activity")
    )


def test_stream_without_input_files_returns_empty_table(
    spark, awkward, awkward_sql, deliver, tmp_path
):
    output_dir = str(tmp_path / "output")
    expected = awkward_sql.of("fact_actions")
    empty_df = jobs.stream_fact_actions(spark, awkward, deliver("contacts"), output_dir)
    assert_same_rows(empty_df, expected.slice(0, 0))
    full_df = jobs.stream_fact_actions(
        spark, awkward, deliver("contacts", 0, 1, 2), output_dir
    )
    assert_same_rows(full_df, expected)


def test_rejects_table_written_by_another_stream(spark, awkward, deliver, tmp_path):
    store = Store(spark, str(tmp_path / "output"))
    with store.publishing() as draft:
        draft.notes["batches"] = {"fact_actions": (None, 5)}
    with pytest.raises(
        StreamingQueryException, match="progress of fact_actions is lost"
    ):
        jobs.stream_fact_actions(spark, awkward, deliver("contacts", 0), store.folder)


def test_stream_stays_active_with_processing_time_trigger(
    spark, awkward, awkward_sql, deliver, tmp_path
):
    store = Store(spark, str(tmp_path / "output"))
    sink = feeds.build_enquiry_activity_sink(Extracts.from_folder(spark, awkward))
    query = sink.start(
        read_file_stream(spark, deliver("contacts", 0, 1, 2), CONTACTS),
        store,
        "1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(store.read(sink.table), awkward_sql.of("enquiry_activity"))


def test_stream_fails_if_any_file_lacks_soft_delete_column(
    spark, awkward, deliver, tmp_path
):
    landing_dir = deliver("contacts", 0, 1)
    invalid_contacts = build_source_table(
        "contacts", [{"action_case_id": 1}]
    ).drop_columns("action_deleted_at")
    pq.write_table(invalid_contacts, f"{landing_dir}/2 unmarked.parquet")
    with pytest.raises(
        StreamingQueryException, match="contacts.action_deleted_at .* missing"
    ):
        jobs.stream_fact_actions(spark, awkward, landing_dir, str(tmp_path / "output"))
    assert Store(spark, str(tmp_path / "output")).current().version == 0


def test_micro_batch_reads_and_rewrites_only_affected_month_partition(
    spark, deliver, tmp_path, monkeypatch
):
    source_dir = write_extracts(
        tmp_path / "source",
        cases=[{"case_id": 1}],
        crm_clients=[{"client_id": 1}, {"client_id": 2}],
        case_client_link=[
            {"link_case_id": 1, "link_client_id": client_id} for client_id in (1, 2)
        ],
    )
    store = Store(spark, str(tmp_path / "output"))
    landing_dir = deliver("contacts")
    sink = feeds.build_monthly_activity_sink(
        Extracts.from_folder(spark, source_dir), Options(one_client_per_case=True)
    )

    def ingest_and_list_paths(*days):
        contacts = build_source_table(
            "contacts", [{"action_case_id": 1, "action_date": day} for day in days]
        )
        pq.write_table(contacts, f"{landing_dir}/{days[0]}.parquet")
        sink.start(
            read_file_stream(spark, landing_dir, CONTACTS), store
        ).awaitTermination()
        return {
            path
            for table in (sink.table, f"{sink.table}_counted")
            for path in store.current().paths(table)
        }

    before = ingest_and_list_paths("2024-01-05", "2024-02-05", None)
    read_paths = []
    original_read = Snapshot._read
    with monkeypatch.context() as patched:
        patched.setattr(
            Snapshot,
            "_read",
            lambda self, table, paths: read_paths.extend(paths)
            or original_read(self, table, paths),
        )
        after = ingest_and_list_paths("2024-02-20")
    assert read_paths and all(
        path.endswith("month_start=2024-02-01")
        for path in [*read_paths, *before ^ after]
    )
    assert sorted(row[1:] for row in store.read(sink.table).collect()) == [
        (1, 0, 1, 1)
    ] * 2 + [(2, 0, 1, 1)]
