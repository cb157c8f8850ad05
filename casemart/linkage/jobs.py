"""Jobs that link the client records in a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.linkage import duplicates, history, households, persons
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.parallel import run_parallel
from casemart.plans.refresh import refresh
from casemart.plans.star import SourceStar
from casemart.sources.extracts import Extracts, fingerprint, load_validated
from casemart.storage.store import Store


def household_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group clients into extended families using all live links, including those to previous households."""
    return households.build_household_networks(Extracts.from_folder(spark, source_dir))


def household_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each household to its root main applicant, identifying nested and circular links."""
    return households.find_household_roots(Extracts.from_folder(spark, source_dir))


def household_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish each client's household history, and every action with the household as of its date."""
    with Store(spark, output_dir).publishing() as txn:
        return history.write_history(
            txn, SourceStar.from_folder(spark, source_dir, options)
        )


def duplicate_client_groups(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find duplicate registrations, which inflate client counts."""
    return duplicates.find_duplicate_groups(
        Extracts.from_folder(spark, source_dir), options
    )


def merge_duplicate_clients(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Refresh the model and publish a deduplicated, person-level copy in its ``merged`` subfolder."""
    extracts = load_validated(spark, source_dir)
    store = Store(spark, output_dir)
    model, groups_df = run_parallel(
        spark,
        lambda: refresh(
            spark, extracts, store, options, fingerprint(spark, source_dir)
        ),
        lambda: duplicates.find_duplicate_groups(extracts, options),
    )
    merged_store = Store(spark, f"{store.folder}/merged")
    with merged_store.publishing() as txn:
        persons.write_merged_model(spark, txn, model, groups_df)
    return persons.summarise_persons(merged_store.current())
