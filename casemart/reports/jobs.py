"""Job entry points for the standard reports.

``folder`` contains either a published model, which is faster when running many reports, or raw
extracts, from which each report derives only what it needs. ``source_dir`` must contain extracts.
A published model retains the ``options`` it was refreshed with.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.functions.bands import AGE_BAND_EDGES
from casemart.functions.conditions import Condition, between, one_of
from casemart.measures import catalog
from casemart.measures.report import evaluate
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.plans.jobs import refresh_model
from casemart.plans.star import SourceStar, open_star
from casemart.reports import (
    actions,
    audits,
    clients,
    dashboards,
    disclosure,
    enquiries,
    estimates,
    quality,
    renewals,
    yearly,
)
from casemart.sources.extracts import Extracts
from casemart.storage.store import Store
from casemart.vocabulary import FEMALE

# Default arguments for the parameterised reports.
RECORDS_BEGIN = date(2014, 1, 1)
REPORT_DAY = date(2026, 6, 30)
MAIN_CHANNELS_FIRST_HALF = (
    one_of("action_type", "Advice", "Telephone", "Email"),
    between("fy_month_no", 1, 6),
)
WOMEN_IN_2024 = (
    between("date", date(2024, 4, 1), date(2025, 3, 31)),
    one_of("gender", FEMALE),
)


def kpi_report(
    spark: SparkSession,
    folder: str,
    measures: Iterable[str] = tuple(catalog.STANDARD_MEASURES),
    by: Sequence[str] = ("fy",),
    where: Sequence[Condition] = (),
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Evaluate measures with the given grouping and filters. Defaults to all 101 by financial year."""
    return evaluate(open_star(spark, folder, options), measures, by, where)


def publish_annual_scorecard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Refresh the model, then publish the seven yearly reports to the same store as one long-format table."""
    store = Store(spark, output_dir)
    refresh_model(spark, source_dir, store.folder, options)
    return store.publish(
        "annual_scorecard", yearly.build_scorecard(open_star(spark, store.folder))
    )


def clients_served_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count clients served per financial year, split into new and returning."""
    return yearly.CLIENTS_SERVED.on(open_star(spark, folder, options))


def client_gender_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count total and new female and male clients served per year, with each gender's share."""
    return yearly.CLIENT_GENDER.on(open_star(spark, folder, options))


def enquiry_volume_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count active, new and returning enquiries by year, with rates per client and month."""
    return yearly.ENQUIRY_VOLUME.on(open_star(spark, folder, options))


def enquiry_status_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report yearly open and closed enquiries and mean days to closure, each using its own date column."""
    return yearly.ENQUIRY_STATUS.on(open_star(spark, folder, options))


def iaa_work_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report the count and share of each year's enquiries and actions that are regulated immigration advice."""
    return yearly.REGULATED_WORK.on(open_star(spark, folder, options))


def action_volume_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report actions and hours by year, with rates per action, month, enquiry and client."""
    return yearly.ACTION_VOLUME.on(open_star(spark, folder, options))


def staff_averages_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report headcount, average yearly workload per staff member, and closures with no staff member recorded."""
    return yearly.STAFF_AVERAGES.on(open_star(spark, folder, options))


def client_growth_by_month(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute year-over-year growth in served, new and returning clients by month."""
    return clients.growth_by_month(open_star(spark, folder, options))


def client_share_by_demographic(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report yearly client counts and shares for each of the 13 demographic fields."""
    return clients.share_by_demographic(open_star(spark, folder, options))


def client_inclusion_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report clients with a disability, of the global majority, or without recourse to public funds, by year."""
    return clients.inclusion_by_year(open_star(spark, folder, options))


def client_diversity_by_authority(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count distinct nationalities, religions and languages per local authority and overall."""
    return clients.diversity_by_authority(open_star(spark, folder, options))


def service_area_by_year(
    spark: SparkSession,
    folder: str,
    region: str = catalog.SERVICE_AREA,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Count clients, enquiries and actions inside and outside the service area by year."""
    return clients.service_area_by_year(open_star(spark, folder, options), region)


def clients_by_local_authority(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count clients by year and local authority, with each authority's regional and overall share."""
    return clients.by_local_authority(open_star(spark, folder, options))


def clients_by_age_band(
    spark: SparkSession,
    folder: str,
    edges: Sequence[int] = AGE_BAND_EDGES,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Count each year's clients by age band at year end."""
    return clients.by_age_band(open_star(spark, folder, options), edges)


def households_served_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count households served and clients with an unknown household by year."""
    return clients.households_by_year(open_star(spark, folder, options))


def rolling_clients_served(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute monthly, year-to-date and rolling 12-month distinct client counts."""
    return clients.rolling_served(open_star(spark, folder, options))


def client_retention_cohorts(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the clients in each registration-year cohort who return in later years."""
    return clients.retention_cohorts(open_star(spark, folder, options))


def new_enquiries_by_month(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count new enquiries per month, with each month's share of the year, to show seasonal demand."""
    return enquiries.new_by_month(open_star(spark, folder, options))


def enquiries_by_type(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count active and new enquiries by year and type, with each type's share of the year."""
    return enquiries.by_type(open_star(spark, folder, options))


def active_enquiries_by_answer(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count active enquiries by year and answer for each of the three intake questions."""
    return enquiries.active_by_answer(open_star(spark, folder, options))


def enquiry_growth_by_quarter(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute year-over-year growth in active, new and returning enquiries by quarter."""
    return enquiries.growth_by_quarter(open_star(spark, folder, options))


def closure_time_bands(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count enquiries of each type in five ordered closure time bands."""
    return enquiries.closure_bands(open_star(spark, folder, options))


def open_caseload_by_month(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count enquiries opened and closed per month, and the backlog still open at month end."""
    return enquiries.open_caseload_by_month(open_star(spark, folder, options))


def overdue_enquiries(
    spark: SparkSession,
    folder: str,
    report_day: date = REPORT_DAY,
    idle_days: int = 90,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """List open enquiries that are past their deadline or inactive, for supervisors to follow up."""
    return enquiries.overdue(open_star(spark, folder, options), report_day, idle_days)


def project_outcomes_by_year(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report the outcomes, clients and hours of each project's closed enquiries, for funders."""
    return enquiries.project_outcomes(open_star(spark, folder, options))


def enquiry_pathways(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count type transitions between a client's consecutive enquiries, with the average gap in days."""
    return enquiries.type_transitions(open_star(spark, folder, options))


def expiring_statuses(
    spark: SparkSession,
    source_dir: str,
    report_day: date = REPORT_DAY,
    notice_days: int = 180,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """List clients whose immigration status expires within ``notice_days``, for advisers to arrange renewals."""
    return renewals.expiring_statuses(
        SourceStar.from_folder(spark, source_dir, options), report_day, notice_days
    )


def referral_rates_by_site(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute each office's rates of referring and signposting clients to other agencies."""
    return actions.referral_rates_by_site(open_star(spark, folder, options))


def actions_by_type(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report actions and hours by year and contact channel."""
    return actions.by_type(open_star(spark, folder, options))


def action_share_of_selection(
    spark: SparkSession,
    folder: str,
    where: Sequence[Condition] = MAIN_CHANNELS_FIRST_HALF,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Compute the share and monthly rate of the filtered actions by office and quarter."""
    return actions.share_of_selection(open_star(spark, folder, options), where)


def action_growth_by_week(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare each week's action count with the same calendar days a year earlier."""
    return actions.growth_by_week(open_star(spark, folder, options))


def top_outbound_agencies(
    spark: SparkSession,
    folder: str,
    places: int = 10,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return each year's top agencies by referrals received and by signposts received."""
    return actions.top_agencies(open_star(spark, folder, options), places)


def staff_workload(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Report each staff member's yearly workload by role: actor, owner, creator and closer."""
    return actions.staff_workload(open_star(spark, folder, options))


def client_dq_summary(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count client records with a missing or invalid demographic field."""
    return quality.client_summary(open_star(spark, folder, options))


def postcode_dq_summary(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Summarise postcode data quality, counting distinct raw values rather than clients."""
    return quality.postcode_summary(open_star(spark, folder, options))


def dq_errors_by_staff(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count demographic and postcode errors by the staff member who registered the client."""
    return quality.errors_by_staff(open_star(spark, folder, options))


def dq_by_field_and_era(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count clean, missing, invalid and unmapped values by field and data entry era."""
    return quality.by_field_and_era(open_star(spark, folder, options))


def clients_needing_correction(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """List client records that need correction, with the affected fields and who registered the client."""
    return quality.needing_correction(open_star(spark, folder, options))


def sliced_kpi_report(
    spark: SparkSession,
    folder: str,
    where: Sequence[Condition] = WOMEN_IN_2024,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build a dashboard page by region and enquiry type, filtering each measure by its applicable slicers."""
    return dashboards.overview_page(open_star(spark, folder, options), where)


def kpi_subtotals(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute exact totals and subtotals for every combination of year, region and enquiry type."""
    return dashboards.subtotals(open_star(spark, folder, options))


def exact_clients_served(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish client bitmaps per month and office, then count distinct clients by year, quarter and office."""
    bitmaps_df = dashboards.monthly_client_bitmaps(open_star(spark, folder, options))
    return dashboards.clients_from_bitmaps(
        Store(spark, output_dir).publish("monthly_client_bitmaps", bitmaps_df)
    )


def release_client_counts(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    minimum: int = 5,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish yearly counts by gender, age and location, pooled so each row has at least ``minimum`` clients."""
    with Store(spark, output_dir).publishing() as draft:
        return disclosure.write_release(
            draft, open_star(spark, folder, options), minimum
        )


def approx_clients_served(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish client sketches per month and office, then estimate distinct clients at each grouping level."""
    sketches_df = estimates.monthly_client_sketches(open_star(spark, folder, options))
    published_df = Store(spark, output_dir).publish(
        "monthly_client_sketches", sketches_df
    )
    return estimates.clients_from_sketches(published_df)


def approx_closure_percentiles(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days to closure for each enquiry type."""
    return estimates.closure_percentiles(open_star(spark, folder, options))


def model_integrity_check(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Check each of the star schema's 13 relationships for null and orphaned foreign keys."""
    return audits.check_relationships(open_star(spark, folder, options))


def contact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report why contacts are excluded from the flat table, and how many rows shared cases add to it."""
    return audits.reconcile_contacts(Extracts.from_folder(spark, source_dir))


def attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find client and case fields with conflicting live values, of which only one is kept."""
    return audits.conflicting_attributes(Extracts.from_folder(spark, source_dir))


def timeline_anomalies(
    spark: SparkSession,
    folder: str,
    records_begin: date = RECORDS_BEGIN,
    report_day: date = REPORT_DAY,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Report actions whose date is missing, out of range, or outside their enquiry's open period."""
    return audits.timeline_anomalies(
        open_star(spark, folder, options), records_begin, report_day
    )


def double_saved_contacts(
    spark: SparkSession, source_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure how much duplicate contacts inflate each year's actions and minutes."""
    return audits.count_duplicate_contacts(
        Extracts.from_folder(spark, source_dir), options.fiscal
    )


def copied_time_enquiries(
    spark: SparkSession,
    source_dir: str,
    least_contacts: int = 3,
    least_minutes: int = 60,
) -> DataFrame:
    """Find enquiries whose total time appears to be copied to each action, and the resulting excess hours."""
    return audits.find_copied_times(
        Extracts.from_folder(spark, source_dir), least_contacts, least_minutes
    )


def staff_account_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staff with live accounts at multiple offices, whose work is attributed to only one."""
    return audits.conflicting_accounts(Extracts.from_folder(spark, source_dir))
