"""Data quality audits for silently dropped or duplicated rows, conflicting values and orphaned foreign keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import FiscalCalendar, Grain
from casemart.functions.ratios import safe_ratio
from casemart.functions.text import source_key, tidy
from casemart.operators.attributes import find_conflicting_values
from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join, with_totals
from casemart.plans import flatten, records
from casemart.plans.columns import (
    CLIENT_KEY,
    DIMENSION_KEYS,
    ENQUIRY_KEY,
    ENQUIRY_DATES,
    RELATIONSHIPS,
)
from casemart.plans.staging import cast_references_to_string, stage
from casemart.plans.star import Star
from casemart.sources.extracts import Extracts
from casemart.sources.schemas import CASES, CONTACTS
from casemart.storage.workspace import ScratchSpace, materialize
from casemart.vocabulary import UNKNOWN

# Facts aggregate to few rows by each key group alone, but grouping by all the keys barely reduces the row count.
_FACT_KEY_GROUPS = (
    (CLIENT_KEY, ENQUIRY_KEY, "enquiry_owner", "enquiry_closed_by"),
    ("action_date",),
    ("action_by",),
)


def reconcile_contacts(extracts: Extracts) -> DataFrame:
    """Count source contacts by outcome (kept, or the reason for dropping), with the flat rows they produce."""
    grouped_contacts = extracts.all_rows("contacts").groupBy(
        F.col("action_case_id").alias(ENQUIRY_KEY),
        CONTACTS.is_live().alias("contact_is_live"),
    )
    cases = extracts.all_rows("cases").select(
        F.col("case_id").alias(ENQUIRY_KEY), CASES.is_live().alias("case_is_live")
    )
    live_clients = records.client_records(extracts).withColumn(
        "client_is_live", F.lit(True)
    )
    link_counts = (
        splittable_join(
            records.get_case_links(extracts), live_clients, CLIENT_KEY, "left"
        )
        .groupBy(ENQUIRY_KEY)
        .agg(F.count("client_is_live").alias("clients"))
    )
    client_count = F.col("clients")
    outcome = (
        F.when(~F.col("contact_is_live"), "contact_deleted")
        .when(F.col("case_is_live").isNull(), "case_unknown")
        .when(~F.col("case_is_live"), "case_deleted")
        .when(client_count.isNull(), "no_live_link")
        .when(client_count == 0, "no_live_client")
        .when(client_count == 1, "kept_once")
        .otherwise("kept_repeated")
    )
    fan_out = F.when(F.col("contact_is_live") & F.col("case_is_live"), client_count)
    return (
        grouped_contacts.count()
        .join(cases, ENQUIRY_KEY, "left")
        .join(link_counts, ENQUIRY_KEY, "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("contacts"),
            F.sum(F.col("count") * F.coalesce(fan_out, F.lit(0))).alias("flat_rows"),
        )
    )


def check_relationships(star: Star) -> DataFrame:
    """Check referential integrity by counting the rows with a null or unmatched value for each foreign key."""
    foreign_keys = {column for columns in RELATIONSHIPS.values() for column in columns}
    return star.summarised(foreign_keys, Grain.DAY, _compute_relationship_checks)


def _compute_relationship_checks(star: Star) -> DataFrame:
    dimensions = {
        "dim_enquiry": star.enquiries([ENQUIRY_KEY, *RELATIONSHIPS["dim_enquiry"]]),
        "dim_client": star.clients([CLIENT_KEY, *RELATIONSHIPS["dim_client"]]),
        "dim_staff": star.staff(),
        "dim_date": star.calendar(),
    }
    primary_keys = union_all(
        dimensions[name].select(
            F.lit(name).alias("dimension"),
            F.col(key).cast("string").alias("key"),
            F.lit(True).alias("found"),
        )
        for name, key in DIMENSION_KEYS.items()
    )
    references = [
        _build_placeholder_references(star),
        *(
            _unpivot_foreign_keys("fact_actions", star.facts(keys), F.col("actions"))
            for keys in _FACT_KEY_GROUPS
        ),
        *(
            _unpivot_foreign_keys(name, dimensions[name], F.lit(1))
            for name in ("dim_enquiry", "dim_client")
        ),
    ]
    is_null = F.col("key").isNull()
    is_unmatched = ~is_null & F.col("found").isNull()
    return (
        union_all(references)
        .groupBy("table_name", "column_name", "dimension", "key")
        .agg(F.sum("rows").alias("rows"))
        .join(primary_keys, ["dimension", "key"], "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(is_unmatched, F.col("rows")).otherwise(0)).alias(
                "unmatched_rows"
            ),
            F.count_if(is_unmatched).alias("unmatched_keys"),
        )
    )


def _unpivot_foreign_keys(table: str, df: DataFrame, weight: Column) -> DataFrame:
    """Return one row per input row and foreign key column, with the referenced dimension and the key value."""
    reference_structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(RELATIONSHIPS[table][column]).alias("dimension"),
            F.col(column).cast("string").alias("key"),
        )
        for column in records.filter_requested(df.columns, RELATIONSHIPS[table])
    ]
    return df.select(F.inline(F.array(*reference_structs)), weight.alias("rows"))


def _build_placeholder_references(star: Star) -> DataFrame:
    """Return a zero-count placeholder for every relationship, so that empty tables are still reported."""
    relationship_structs = [
        F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"))
        for table, columns in RELATIONSHIPS.items()
        for column in columns
    ]
    return star.spark.sql("SELECT 0L AS rows").select(
        F.inline(F.array(*relationship_structs)), "rows"
    )


def conflicting_attributes(extracts: Extracts) -> DataFrame:
    """Find client and case fields with multiple distinct live values, of which flattening keeps only one."""
    loaders = {"client": records.client_attributes, "case": records.case_attributes}
    return union_all(
        find_conflicting_values(
            loader(extracts).toDF("entity_id", "field", "value"), "entity_id"
        ).select(F.lit(entity).alias("entity"), "*")
        for entity, loader in loaders.items()
    )


def timeline_anomalies(star: Star, min_date: date, report_date: date) -> DataFrame:
    """Count facts with a missing or invalid date, by anomaly type. A fact can have more than one anomaly."""
    action_date = F.col("action_date")
    checks = {
        "undated": action_date.isNull(),
        "before_records_began": action_date < min_date,
        "in_the_future": action_date > report_date,
        "before_opening": action_date < F.col("enquiry_date"),
        "after_closing": action_date > F.col("enquiry_closed_date"),
    }
    anomalies = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        star.facts([ENQUIRY_KEY, "action_date", *ENQUIRY_DATES])
        .withColumn("anomaly", F.explode(anomalies))
        .dropna(subset="anomaly")
        .groupBy("anomaly")
        .agg(
            F.sum("actions").alias("actions"),
            F.count_distinct(ENQUIRY_KEY).alias("enquiries"),
        )
    )


def find_copied_times(
    extracts: Extracts, min_contacts: int, min_minutes: int
) -> DataFrame:
    """Find enquiries whose timed contacts all have the same long duration, probably a total copied to each.

    ``corrected_time`` counts that duration once. Like ``enquiry_time``, it is counted for each linked client.
    """
    minutes = F.col("action_time")
    duration_stats = (
        records.action_records(extracts, ["action_time"])
        .groupBy(ENQUIRY_KEY)
        .agg(
            F.count(minutes).alias("timed_contacts"),
            F.when(F.min(minutes) == F.max(minutes), F.min(minutes)).alias(
                "copied_minutes"
            ),
            F.sum(minutes).alias("minutes"),
        )
    )
    enquiries = duration_stats.join(flatten.count_links(extracts), ENQUIRY_KEY)
    enquiries = enquiries.join(
        records.enquiry_records(extracts, ["enquiry_owner"]), ENQUIRY_KEY
    ).selectExpr(
        ENQUIRY_KEY,
        "enquiry_owner",
        "timed_contacts",
        "copied_minutes",
        "minutes * links AS enquiry_time",
        "copied_minutes * links AS corrected_time",
    )
    with ScratchSpace(enquiries.sparkSession, "copied-times") as scratch:
        enquiries = scratch.materialize(enquiries, "enquiries")
        is_suspect = (F.col("timed_contacts") >= min_contacts) & (
            F.col("copied_minutes") >= min_minutes
        )
        suspect_df = cast_references_to_string(
            stage(enquiries.where(is_suspect))
        ).fillna(UNKNOWN, ["enquiry_owner"])
        excess_hours = (F.col("enquiry_time") - F.col("corrected_time")) / 60
        report = with_totals(
            suspect_df, enquiries.agg((F.sum("enquiry_time") / 60).alias("all_hours"))
        )
        metrics = {
            "excess_hours": excess_hours,
            "pct_of_total_hours": safe_ratio(excess_hours, "all_hours"),
        }
        return materialize(report.withColumns(metrics).drop("all_hours"), "report")


def count_duplicate_contacts(
    extracts: Extracts, fiscal_calendar: FiscalCalendar
) -> DataFrame:
    """Count exact duplicates among live contacts and sum their minutes, per financial year.

    Notes are compared by their SHA-256 digest, which keeps the bulk of the table out of the shuffle.
    """
    contacts = extracts.live_rows("contacts")
    hashed_df = contacts.withColumn(
        "action_notes", F.unhex(F.sha2("action_notes", 256))
    )
    duplicate_count = F.col("count") - 1
    minutes = F.coalesce("action_duration_mins", F.lit(0))
    return (
        hashed_df.groupBy(*contacts.columns)
        .count()
        .groupBy(fiscal_calendar.year("action_date").alias("fy"))
        .agg(
            F.sum("count").alias("contacts"),
            F.sum(duplicate_count).alias("surplus_contacts"),
            F.sum(duplicate_count * minutes).alias("surplus_minutes"),
        )
    )


def conflicting_accounts(extracts: Extracts) -> DataFrame:
    """Find usernames with live accounts at multiple sites, with the credited site and affected contact count."""
    grouped_accounts = extracts.live_rows("staff").groupBy(
        source_key("staff_username").alias("username")
    )
    site_counts = grouped_accounts.agg(
        F.count_distinct(tidy("staff_primary_site")).alias("sites")
    )
    grouped_contacts = extracts.live_rows("contacts").groupBy(
        source_key("action_by").alias("username")
    )
    conflicts = records.with_staff_account(
        extracts, site_counts.where("sites > 1").dropna(), "username"
    )
    return conflicts.join(grouped_contacts.count(), "username", "left").select(
        "username",
        "sites",
        tidy("staff_site").alias("credited_site"),
        F.coalesce("count", F.lit(0)).alias("contacts"),
    )
