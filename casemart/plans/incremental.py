"""Incrementally update a stored fact table or a whole model without rebuilding its history.

Contacts have no id, so fact rows cannot be updated individually. Changes are instead applied per
case and day: all facts for that pair are deleted and rebuilt. This also makes updates idempotent.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join
from casemart.operators.selection import semi_join_keys
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.parallel import run_parallel
from casemart.plans import flatten, records, refresh
from casemart.plans.columns import (
    CASE_ID_COLUMNS,
    CLIENT_KEY,
    DIM_CLIENT,
    DIM_ENQUIRY,
    ENQUIRY_KEY,
    FACT_ACTIONS,
    CLIENT_ID_COLUMNS,
)
from casemart.plans.conform import Conformer, staff_names
from casemart.plans.digests import SOURCE_DIGESTS
from casemart.plans.staging import cast_references_to_string
from casemart.plans.star import SourceStar
from casemart.plans.stored_maps import extend_maps
from casemart.sources.extracts import Extracts
from casemart.storage.store import Transaction, Store
from casemart.storage.workspace import ScratchSpace


def find_changed_case_days(extracts: Extracts, since: date) -> DataFrame:
    """Return the ``(action_case_id, day)`` pairs whose facts may have changed on or after ``since``.

    These are the days of contacts dated or deleted in that period, plus every day of any case that
    was deleted, or had a link or client deleted, in that period.
    """

    def is_on_or_after_cutoff(column: str) -> Column:
        return F.col(column) >= F.lit(since).cast("timestamp_ntz")

    links = extracts.all_rows("case_client_link")
    deleted_clients = extracts.all_rows("crm_clients").where(
        is_on_or_after_cutoff("client_deleted_at")
    )
    deleted_clients = deleted_clients.select(F.col("client_id").alias("link_client_id"))
    case_ids = (
        extracts.all_rows("cases")
        .where(is_on_or_after_cutoff("case_deleted_at"))
        .select("case_id"),
        links.where(is_on_or_after_cutoff("link_deleted_at")).select("link_case_id"),
        semi_join_keys(links, deleted_clients.dropna()).select("link_case_id"),
    )
    cases_to_rebuild = union_all(
        ids.toDF("action_case_id") for ids in case_ids
    ).distinct()
    contacts = extracts.all_rows("contacts").where(F.col("action_case_id").isNotNull())
    is_recent = (
        is_on_or_after_cutoff("action_date")
        | is_on_or_after_cutoff("action_deleted_at")
    ).eqNullSafe(True)
    changed_contacts = contacts.where(is_recent).unionByName(
        semi_join_keys(contacts.where(~is_recent), cases_to_rebuild)
    )
    return changed_contacts.select(
        "action_case_id", F.col("action_date").cast("date").alias("day")
    ).distinct()


def update_facts(
    spark: SparkSession,
    extracts: Extracts,
    store: Store,
    since: date,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Merge contacts and deletions dated on or after ``since`` into the stored fact table.

    The table keeps its existing columns. Only the years and case buckets with changes are read or rewritten.
    For a refreshed model, the clients, enquiries, staff, calendar and value maps that those facts depend on
    are published in the same transaction. Returns the stored fact table.

    Changes are detected by date only. The source has no creation or modification timestamps, so edits and
    backdated contacts require ``sync_model`` or a full refresh.
    """
    with ScratchSpace(spark, "update") as scratch, store.publishing() as txn:
        columns = txn.read("fact_actions").drop("fy").columns
        refresh.require_same_options(txn, options)
        changed_keys = scratch.materialize(
            find_changed_case_days(extracts, since), "changed-case-days"
        )
        contacts_with_day = extracts.live_rows("contacts").withColumn(
            "day", F.col("action_date").cast("date")
        )
        contacts = semi_join_keys(contacts_with_day, changed_keys)
        case_days = changed_keys.toDF(ENQUIRY_KEY, "action_date")
        if "staging" in txn.notes:
            _update_model(txn, scratch, extracts, contacts, case_days, options)
        else:
            star = SourceStar(spark, extracts.narrowed_to(contacts=contacts), options)
            refresh.merge_facts(txn, star.fact_table(columns), case_days)
        return txn.read("fact_actions").drop("fy")


def _update_model(
    model: Transaction,
    scratch: ScratchSpace,
    extracts: Extracts,
    contacts: DataFrame,
    case_days: DataFrame,
    options: Options,
) -> None:
    """Stage and merge the changed case-days, their cases and every client ever linked to those cases."""
    spark = case_days.sparkSession
    case_keys = case_days.select(ENQUIRY_KEY).distinct()
    model.drop(SOURCE_DIGESTS)
    case_extracts = extracts.referring_to(CASE_ID_COLUMNS, case_keys)
    client_keys = (
        case_extracts.all_rows("case_client_link")
        .select(F.col("link_client_id").alias(CLIENT_KEY))
        .distinct()
    )
    client_keys = scratch.materialize(client_keys, "people")

    def stage_table(name: str, source: Extracts) -> DataFrame:
        builders = refresh.get_staging_builders(
            flatten.apply_link_options(source, options), options
        )
        return scratch.materialize(builders[name](), name)

    interactions, enquiries, clients = run_parallel(
        spark,
        lambda: stage_table(
            "interactions", case_extracts.narrowed_to(contacts=contacts)
        ),
        lambda: stage_table("enquiries", case_extracts),
        lambda: stage_table(
            "clients", extracts.referring_to(CLIENT_ID_COLUMNS, client_keys)
        ),
    )
    unchanged_case_keys = (
        model.read("dim_enquiry")
        .select(F.col(ENQUIRY_KEY).cast("long"))
        .join(case_keys, ENQUIRY_KEY, "left_anti")
    )
    links = splittable_join(
        records.get_case_links(flatten.apply_link_options(extracts, options)),
        client_keys,
        CLIENT_KEY,
    )
    links_with_facts = splittable_join(
        links, unchanged_case_keys.union(enquiries.select(ENQUIRY_KEY)), ENQUIRY_KEY
    )
    served_clients = scratch.materialize(
        clients.join(links_with_facts.select(CLIENT_KEY).distinct(), CLIENT_KEY),
        "served",
    )

    maps = extend_maps(
        model, [interactions, served_clients, enquiries], Conformer(extracts, options)
    )
    conform = partial(refresh.conformed, Conformer(extracts, options, maps))
    run_parallel(
        spark,
        lambda: refresh.merge_facts(
            model, conform(interactions, FACT_ACTIONS), case_days
        ),
        lambda: model.merge(
            "dim_enquiry",
            conform(enquiries, DIM_ENQUIRY),
            cast_references_to_string(case_keys),
        ),
        lambda: model.merge(
            "dim_client",
            conform(served_clients, DIM_CLIENT),
            cast_references_to_string(client_keys),
        ),
        lambda: refresh.write_dimension(
            model, "dim_staff", staff_names(extracts.live_rows("staff"))
        ),
        lambda: refresh.restage(model, "interactions", interactions, case_days),
        lambda: refresh.restage(model, "enquiries", enquiries, case_keys),
        lambda: refresh.restage(model, "clients", clients, client_keys),
    )
    refresh.align_buckets(model)
    refresh.write_dimension(model, "dim_date", refresh.build_calendar_from_model(model))
