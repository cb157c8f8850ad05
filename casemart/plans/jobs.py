"""Jobs that flatten, stage and model a directory of extracts.

Jobs that persist their result publish it to ``output_dir`` and return it as read back from storage. If
``output_dir`` is omitted, they use a new directory under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.cleaning.cache import with_stored_cache
from casemart.operators.attributes import pivot_attributes
from casemart.operators.checks import require_row_count
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.plans import flatten, records, refresh
from casemart.plans.columns import (
    ACTIVITY_COLUMNS,
    CASE_FIELDS,
    CLIENT_KEY,
    CLIENT_FIELDS,
    ENQUIRY_KEY,
)
from casemart.plans.incremental import update_facts
from casemart.plans.staging import cast_references_to_string, build_staged_table
from casemart.plans.star import SourceStar
from casemart.plans.sync import sync_model
from casemart.sources.extracts import (
    Extracts,
    fingerprint,
    load_with_heavy_keys,
    load_validated,
)
from casemart.storage.layout import Buckets
from casemart.storage.store import Store


def pivot_client_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot attributes into one row of 36 fields per client with at least one live attribute."""
    attributes = records.client_attributes(Extracts.from_folder(spark, source_dir))
    return pivot_attributes(attributes, CLIENT_KEY, CLIENT_FIELDS, keep_unlisted=True)


def pivot_case_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot attributes into one row of five fields per case with at least one live attribute."""
    attributes = records.case_attributes(Extracts.from_folder(spark, source_dir))
    return pivot_attributes(attributes, ENQUIRY_KEY, CASE_FIELDS, keep_unlisted=True)


def resolve_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each live client's household from their latest relationship. Main applicants default to their own id."""
    return records.client_records(
        Extracts.from_folder(spark, source_dir), ["household_reference"]
    )


def previous_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each case's previous owners from the audit trail, concatenated into one string."""
    return records.get_owner_history(Extracts.from_folder(spark, source_dir))


def enquiry_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each enquiry's last action date, latest deadline, total minutes and latest notes."""
    extracts = Extracts.from_folder(spark, source_dir)
    enquiries = flatten.with_activity(extracts, records.enquiry_records(extracts))
    return enquiries.select(ENQUIRY_KEY, *ACTIVITY_COLUMNS)


def flatten_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the flat table: one row per action and linked client, with 80 columns of raw values."""
    return flatten.build_flat_table(load_with_heavy_keys(spark, source_dir))


def build_analytics_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the flat table without its 13 columns of contact details and official reference numbers."""
    return flatten.drop_personal_columns(flatten_interactions(spark, source_dir))


def stage_interactions(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build the flat table with typed dates, normalized staff names and cleaned text."""
    return build_staged_table(load_with_heavy_keys(spark, source_dir), options=options)


def flatten_actions_with_lead_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per action with its case's lead client, so multi-client cases are not double-counted."""
    return flatten.actions_with_lead_client(Extracts.from_folder(spark, source_dir))


def fact_actions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the fact table after validating that it has one row per action and linked client."""
    star = SourceStar.from_folder(spark, source_dir, options)
    expected_count = star.facts([]).agg(F.sum("actions")).first()[0] or 0
    buckets = Buckets(ENQUIRY_KEY, options.rows_per_bucket).sized_for(expected_count)
    with Store(spark, output_dir).publishing() as txn:
        stored_facts = refresh.write_facts(txn, star.fact_table(), options, buckets)
        require_row_count(txn.row_count("fact_actions"), expected_count, "fact_actions")
        return stored_facts


def dim_client(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the client dimension: cleaned demographics, household, age band and geography."""
    star = SourceStar.from_folder(spark, source_dir, options)
    buckets = Buckets(CLIENT_KEY, options.rows_per_bucket).sized_for(
        star.extracts.all_rows("crm_clients").count()
    )
    return _publish_dimension("dim_client", star.clients(), output_dir, buckets)


def dim_enquiry(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the enquiry dimension: outcomes, activity, closure band and the regulated flag."""
    star = SourceStar.from_folder(spark, source_dir, options)
    buckets = Buckets(ENQUIRY_KEY, options.rows_per_bucket).sized_for(
        star.extracts.all_rows("cases").count()
    )
    return _publish_dimension("dim_enquiry", star.enquiries(), output_dir, buckets)


def dim_staff(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staff dimension: names from live accounts, normalized to match every staff role column."""
    staff = SourceStar.from_folder(spark, source_dir).staff()
    return _publish_dimension("dim_staff", staff, output_dir)


def dim_date(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the date dimension: a contiguous calendar of the full financial years that the model's dates span."""
    calendar = SourceStar.from_folder(spark, source_dir, options).calendar()
    return _publish_dimension("dim_date", calendar, output_dir)


def refresh_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    cache_dir: str | None = None,
) -> DataFrame:
    """Validate the extracts, publish the five star schema tables, and return their row counts.

    ``cache_dir`` points to a stored postcode cache that supplements the manually maintained sheet.
    """
    extracts = with_stored_cache(spark, load_validated(spark, source_dir), cache_dir)
    store = Store(spark, output_dir)
    model = refresh.refresh(
        spark, extracts, store, options, fingerprint(spark, source_dir)
    )
    return refresh.describe_model(model)


def update_fact_actions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    since: date,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Merge contacts and deletions dated on or after ``since`` into a stored fact table or a whole model."""
    extracts = Extracts.from_folder(spark, source_dir)
    return update_facts(spark, extracts, Store(spark, output_dir), since, options)


def sync_model_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    options: Options = DEFAULT_OPTIONS,
    cache_dir: str | None = None,
) -> DataFrame:
    """Apply the changes in new extracts to a refreshed model and return the change log."""
    extracts = with_stored_cache(spark, load_validated(spark, source_dir), cache_dir)
    return sync_model(spark, extracts, Store(spark, output_dir), options)


def _publish_dimension(
    name: str, rows: DataFrame, output_dir: str | None, buckets: Buckets | None = None
) -> DataFrame:
    with Store(rows.sparkSession, output_dir).publishing() as txn:
        return refresh.write_dimension(
            txn, name, cast_references_to_string(rows), buckets
        )
