"""Streaming sinks for the tables that support continuous updates.

Each sink produces the same result as a batch job over all the input, regardless of arrival order or
batch boundaries. Cases, links and clients are snapshotted when the sink is built, and are joined once
rather than in every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.cleaning.categories import CLIENT_CATEGORIES, CategoryCleaner
from casemart.functions.text import source_key, tidy
from casemart.operators.joins import splittable_join
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.plans import flatten, records
from casemart.plans.columns import CLIENT_KEY, CLIENT_FIELDS, ENQUIRY_KEY
from casemart.plans.refresh import append_facts
from casemart.plans.staging import stage
from casemart.plans.star import SourceStar
from casemart.sources.extracts import Extracts
from casemart.sources.schemas import CLIENT_ATTRIBUTES, CONTACTS
from casemart.storage.layout import Buckets, Layout
from casemart.storage.store import Transaction
from casemart.storage.workspace import materialize
from casemart.streaming.delivery import StreamSink
from casemart.streaming.totals import upsert, update_aggregates

# Gender is also classified by its wording, so its review queue does not reflect gaps in the lookup lists.
_REVIEW_FIELDS = tuple(field for field in CLIENT_CATEGORIES if field != "gender")


def build_fact_sink(
    spark: SparkSession, extracts: Extracts, options: Options = DEFAULT_OPTIONS
) -> StreamSink:
    """Build a sink that joins, stages and cleans incoming contacts, then appends them to the fact table."""
    parties_df = materialize(SourceStar(spark, extracts, options).parties(), "parties")

    def apply_batch(txn: Transaction, contacts_df: DataFrame) -> None:
        if txn.has("dim_enquiry"):
            raise ValueError(
                "a feed would leave the model's dimensions behind; give it a folder of its own"
            )
        star = SourceStar(spark, extracts.replacing(contacts=contacts_df), options)
        append_facts(txn, star.fact_table(parties=parties_df), options)

    return StreamSink("fact_actions", CONTACTS, apply_batch)


def build_monthly_activity_sink(
    extracts: Extracts, options: Options = DEFAULT_OPTIONS
) -> StreamSink:
    """Build a sink that updates monthly action, minute, client and enquiry totals from incoming contacts."""
    extracts = flatten.apply_link_options(extracts, options)
    parties_df = splittable_join(
        records.get_linked_clients(extracts),
        records.enquiry_records(extracts),
        ENQUIRY_KEY,
    )
    links_df = materialize(flatten.aggregate_links(parties_df), "links")

    def apply_batch(txn: Transaction, contacts_df: DataFrame) -> None:
        batch_extracts = extracts.replacing(contacts=contacts_df)
        actions_df = records.action_records(
            batch_extracts, ["action_date", "action_time"]
        )
        actions_df = stage(actions_df).withColumn(
            "month_start", F.trunc("action_date", "month")
        )
        aggregated_df = flatten.aggregate_actions(
            actions_df, [ENQUIRY_KEY, "month_start"]
        )
        update_aggregates(
            txn,
            "monthly_activity",
            flatten.join_aggregated_interactions(aggregated_df, links_df),
            keys=["month_start"],
            sums={"total_actions": "actions", "total_minutes": "minutes"},
            distinct={
                "total_clients_served": CLIENT_KEY,
                "total_enquiries": ENQUIRY_KEY,
            },
        )

    return StreamSink("monthly_activity", CONTACTS, apply_batch)


def build_enquiry_activity_sink(
    extracts: Extracts, options: Options = DEFAULT_OPTIONS
) -> StreamSink:
    """Build a sink that upserts each enquiry's last action, deadline, minutes and latest notes."""
    extracts = flatten.apply_link_options(extracts, options)
    linked_cases_df = records.enquiry_records(extracts).join(
        flatten.count_links(extracts), ENQUIRY_KEY
    )
    link_counts_df = materialize(linked_cases_df.drop(CLIENT_KEY), "link-counts")

    def apply_batch(txn: Transaction, contacts_df: DataFrame) -> None:
        updates_df = flatten.compute_link_weighted_activity(
            extracts.replacing(contacts=contacts_df), link_counts_df
        )
        layout = Layout(buckets=Buckets(ENQUIRY_KEY, options.rows_per_bucket))
        upsert(
            txn,
            "enquiry_activity",
            updates_df,
            [ENQUIRY_KEY],
            flatten.combine_activity,
            layout,
        )

    return StreamSink("enquiry_activity", CONTACTS, apply_batch)


def build_review_queue_sink(
    extracts: Extracts, options: Options = DEFAULT_OPTIONS
) -> StreamSink:
    """Build a sink that counts incoming client attribute values that match no cleaning rule."""
    cleaner = CategoryCleaner(extracts.live_rows("lookup_values"), options)
    source_field = source_key("field")
    review_field = F.coalesce(
        *(F.when(source_field == CLIENT_FIELDS[f].lower(), f) for f in _REVIEW_FIELDS)
    )

    def apply_batch(txn: Transaction, attributes_df: DataFrame) -> None:
        records_df = records.client_attributes(
            extracts.replacing(client_attributes=attributes_df)
        )
        entries_df = records_df.select(
            CLIENT_KEY, review_field.alias("field"), tidy("value").alias("raw")
        )
        cleaned_df = cleaner.clean_entries(
            entries_df.dropna(subset="field"), _REVIEW_FIELDS
        )
        update_aggregates(
            txn,
            "arriving_review_queue",
            cleaned_df.where("clean IS NULL")
            .groupBy("field", "raw", CLIENT_KEY)
            .count(),
            keys=["field", "raw"],
            sums={"entries": "count"},
            distinct={"clients": CLIENT_KEY},
        )

    return StreamSink("arriving_review_queue", CLIENT_ATTRIBUTES, apply_batch)
