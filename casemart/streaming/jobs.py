"""Incremental jobs that process all new files since their last run, then stop.

``source_dir`` holds the extracts of the static tables, and ``arrivals_dir`` holds the Parquet files
of the streaming source. The output table and its checkpoint are both stored in ``output_dir``. To run
continuously, call ``StreamSink.start`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.options import DEFAULT_OPTIONS, Options
from casemart.sources.extracts import Extracts
from casemart.sources.schemas import CLIENT_ATTRIBUTES, CONTACTS
from casemart.storage.store import Store
from casemart.streaming import feeds
from casemart.streaming.delivery import FILES_PER_BATCH, read_file_stream


def stream_fact_actions(
    spark: SparkSession,
    source_dir: str,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append incoming contacts to the stored fact table exactly once."""
    contacts_df = read_file_stream(spark, arrivals_dir, CONTACTS, files_per_batch)
    sink = feeds.build_fact_sink(
        spark, Extracts.from_folder(spark, source_dir), options
    )
    return sink.catch_up(contacts_df, Store(spark, output_dir)).drop("fy")


def stream_monthly_activity(
    spark: SparkSession,
    source_dir: str,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Update monthly totals from incoming contacts, correcting past months for late-arriving data."""
    contacts_df = read_file_stream(spark, arrivals_dir, CONTACTS, files_per_batch)
    sink = feeds.build_monthly_activity_sink(
        Extracts.from_folder(spark, source_dir), options
    )
    return sink.catch_up(contacts_df, Store(spark, output_dir))


def stream_enquiry_activity(
    spark: SparkSession,
    source_dir: str,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Update each enquiry's activity from contacts that may arrive out of order."""
    contacts_df = read_file_stream(spark, arrivals_dir, CONTACTS, files_per_batch)
    sink = feeds.build_enquiry_activity_sink(
        Extracts.from_folder(spark, source_dir), options
    )
    return sink.catch_up(contacts_df, Store(spark, output_dir))


def stream_unmapped_variants(
    spark: SparkSession,
    source_dir: str,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Update the review queue of unmapped values from incoming client attributes."""
    attributes_df = read_file_stream(
        spark, arrivals_dir, CLIENT_ATTRIBUTES, files_per_batch
    )
    sink = feeds.build_review_queue_sink(
        Extracts.from_folder(spark, source_dir), options
    )
    return sink.catch_up(attributes_df, Store(spark, output_dir))
