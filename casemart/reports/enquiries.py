"""Enquiry demand, backlog and outcome reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.dates import Grain
from casemart.measures import catalog
from casemart.measures.report import evaluate
from casemart.operators.grouping import share_within
from casemart.operators.sequences import pair_consecutive_rows
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY, ENQUIRY_DATES
from casemart.plans.staging import cast_references_to_string
from casemart.plans.star import Star
from casemart.reports.layout import fill_missing_months, build_yoy_measures

_QUESTIONS = {"q1_answer": "q1", "q2_answer": "q2", "q3_answer": "q3"}
_LONG_OPEN_DAYS = 180
# Many enquiries can share a placeholder date, so each day is also bucketed by ID range to limit skew.
_SECTION_ID_BITS = 20


def new_by_month(star: Star) -> DataFrame:
    """Count enquiries opened per month, with each month's share of the financial year."""
    monthly_df = evaluate(star, ["new_enquiries"], by=["fy", "fy_month_no"])
    return monthly_df.withColumn(
        "pct_new_enquiries_by_month", share_within("new_enquiries", "fy")
    )


def by_type(star: Star) -> DataFrame:
    """Count active and new enquiries by year and type, with each type's share of the year."""
    measures = ["total_enquiries", "new_enquiries"]
    by_type_df = evaluate(star, measures, by=["fy", "enquiry_type"])
    return by_type_df.withColumns(
        {f"pct_{measure}": share_within(measure, "fy") for measure in measures}
    )


def active_by_answer(star: Star) -> DataFrame:
    """Count active enquiries by year, intake question and answer."""
    # Each enquiry has one combination of answers, so counts per combination can be summed per answer.
    answers_df = evaluate(
        star, {"enquiries": "enquiries_by_q_answer"}, by=["fy", *_QUESTIONS]
    )
    return (
        answers_df.withColumnsRenamed(_QUESTIONS)
        .unpivot(["fy", "enquiries"], list(_QUESTIONS.values()), "question", "answer")
        .groupBy("fy", "question", "answer")
        .agg(F.sum("enquiries").alias("enquiries"))
        .withColumn("pct_enquiries", share_within("enquiries", "fy", "question"))
    )


def growth_by_quarter(star: Star) -> DataFrame:
    """Compute year-over-year growth in active, new and returning enquiries by quarter."""
    measures = build_yoy_measures(
        total_enquiries=catalog.active_enquiries,
        new_enquiries=catalog.opened_enquiries,
        returning_enquiries=catalog.returning_enquiries,
    )
    return evaluate(star, measures, by=["fy", "quarter"])


def closure_bands(star: Star) -> DataFrame:
    """Count all enquiries by type and closure time band."""
    group_cols = ["enquiry_type", "closure_time_band", "closure_time_band_sort"]
    bands_df = evaluate(star, {"enquiries": catalog.enquiries_on_file}, by=group_cols)
    return bands_df.withColumn("pct_of_type", share_within("enquiries", "enquiry_type"))


def open_caseload_by_month(star: Star) -> DataFrame:
    """Count enquiries opened and closed per month, and the open and long-open backlogs at month end.

    Each enquiry emits +1 in the month it enters a backlog and -1 in the month it leaves.
    The running sum then covers one row per calendar month, however long enquiries stay open.
    """
    return star.summarised(ENQUIRY_DATES, Grain.YEAR, _compute_open_caseload_by_month)


def _compute_open_caseload_by_month(star: Star) -> DataFrame:
    opened = F.col("enquiry_date")
    closed = F.col("enquiry_closed_date")
    backlogs = {
        "open_at_month_end": opened,
        f"open_over_{_LONG_OPEN_DAYS}_days": F.date_add(opened, _LONG_OPEN_DAYS + 1),
    }

    def build_event(metric: str, event_date: Column, delta: int) -> Column:
        month = star.fiscal.period_start(event_date, Grain.MONTH)
        return F.struct(
            month.alias("month_start"),
            F.lit(metric).alias("count"),
            F.lit(delta).alias("step"),
        )

    events = [build_event("opened", opened, 1), build_event("closed", closed, 1)]
    for backlog, entry_date in backlogs.items():
        enters = closed.isNull() | (closed > entry_date)
        events += [
            build_event(backlog, F.when(enters, entry_date), 1),
            build_event(backlog, F.when(enters, closed), -1),
        ]
    deltas_df = (
        star.enquiries(["enquiry_date", "enquiry_closed_date"])
        .select(F.inline(F.array(*events)))
        .groupBy("month_start")
        .pivot("count", ["opened", "closed", *backlogs])
        .sum("step")
    )
    window = Window.orderBy("month_start")
    return fill_missing_months(star, deltas_df).withColumns(
        {name: F.sum(name).over(window) for name in backlogs}
    )


def overdue(star: Star, report_day: date, idle_days: int) -> DataFrame:
    """Return open enquiries that are past their latest deadline or have no action in the last ``idle_days``."""
    label_cols = [ENQUIRY_KEY, "enquiry_owner", "enquiry_type"]
    date_cols = ["enquiry_closed_date", "latest_deadline_date", "last_action_date"]
    days_since_action = F.datediff(F.lit(report_day), "last_action_date")
    is_past_deadline = F.col("latest_deadline_date") < report_day
    worklist_df = (
        star.enquiries([*label_cols, *date_cols, "last_action_info"])
        .where(F.col("enquiry_closed_date").isNull())
        .select(
            *label_cols,
            F.coalesce(is_past_deadline, F.lit(False)).alias("deadline_passed"),
            F.coalesce(days_since_action > idle_days, F.lit(True)).alias("gone_quiet"),
            days_since_action.alias("days_idle"),
            "last_action_info",
        )
    )
    return cast_references_to_string(worklist_df.where("deadline_passed OR gone_quiet"))


def project_outcomes(star: Star) -> DataFrame:
    """Count enquiries by closure year, project and outcome, with their total clients and action hours."""
    measures = {
        "closed_enquiries": catalog.active_enquiries,
        "clients": catalog.clients_served,
        "total_action_hours": catalog.action_hours,
    }
    closure_measures = {
        name: measure.dated_by("enquiry_closed_date")
        for name, measure in measures.items()
    }
    project_cols = ["fy", "enquiry_project_tag"]
    return evaluate(
        star, closure_measures, by=[*project_cols, "actual_outcome"]
    ).select(
        *project_cols,
        "actual_outcome",
        "closed_enquiries",
        share_within("closed_enquiries", *project_cols).alias("pct_of_project"),
        "clients",
        "total_action_hours",
    )


def type_transitions(star: Star) -> DataFrame:
    """Count transitions between enquiry types, with distinct clients and the average gap in days.

    Each client's dated enquiries are ordered by opening date, then by ID. A shared enquiry counts for
    each of its clients. Pairing is partitioned by day so that the walk-in client, a hot key, is not
    processed in a single task.
    """
    columns = [CLIENT_KEY, ENQUIRY_KEY, "enquiry_date", "enquiry_type"]
    enquiries_df = (
        star.facts(columns).select(*columns).dropna(subset="enquiry_date").distinct()
    )
    pairs_df = pair_consecutive_rows(
        enquiries_df.withColumn(ENQUIRY_KEY, F.col(ENQUIRY_KEY).cast("long")),
        ["enquiry_type", "enquiry_date"],
        by=[CLIENT_KEY],
        section=F.struct("enquiry_date", F.shiftright(ENQUIRY_KEY, _SECTION_ID_BITS)),
        order=[ENQUIRY_KEY],
    )
    type_cols = F.col("earlier.enquiry_type").alias("from_type"), F.col(
        "later.enquiry_type"
    ).alias("to_type")
    transitions_df = pairs_df.groupBy(*type_cols).agg(
        F.count("*").alias("transitions"),
        F.count_distinct(CLIENT_KEY).alias("clients"),
        F.avg(F.datediff("later.enquiry_date", "earlier.enquiry_date")).alias(
            "avg_days_between"
        ),
    )
    share = share_within("transitions", "from_type").alias("pct_of_from_type")
    return transitions_df.select(
        "from_type", "to_type", "transitions", "clients", share, "avg_days_between"
    )
