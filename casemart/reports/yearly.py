"""The seven yearly reports, and the scorecard that combines them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.measures.catalog import MEASURES
from casemart.measures.report import evaluate
from casemart.plans.star import Star


@dataclass(frozen=True)
class YearlyReport:
    """Definition of a report that evaluates measures by financial year.

    Attributes:
        columns: Output columns that follow ``fy``.
        renamed: Maps output columns to catalog measure names where the two differ.
        years_with: The scorecard includes a year if any of these measures is greater than zero.
    """

    columns: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    years_with: tuple[str, ...] = ("total_actions",)

    @property
    def measures(self) -> dict[str, str]:
        return {column: self.renamed.get(column, column) for column in self.columns}

    def on(self, star: Star) -> DataFrame:
        return evaluate(star, self.measures, by=["fy"])


CLIENTS_SERVED = YearlyReport(
    ("total_clients_served", "new_clients_served", "returning_clients")
)
CLIENT_GENDER = YearlyReport(
    (
        "total_clients_served",
        "female_clients",
        "male_clients",
        "new_female_clients",
        "new_male_clients",
        "female_clients_pct",
        "male_clients_pct",
    )
)
ENQUIRY_VOLUME = YearlyReport(
    (
        "total_enquiries",
        "new_enquiries",
        "returning_enquiries",
        "new_enquiries_pct",
        "returning_enquiries_pct",
        "enquiries_per_client",
        "avg_enquiries_per_month",
    ),
    years_with=("total_actions", "new_enquiries"),
)
ENQUIRY_STATUS = YearlyReport(
    (
        "total_enquiries",
        "open_enquiries",
        "closed_enquiries",
        "new_enquiries_closed",
        "open_enquiries_pct",
        "closed_enquiries_pct",
        "avg_days_to_closure",
    ),
    years_with=("total_actions", "new_enquiries", "closed_enquiries"),
)
REGULATED_WORK = YearlyReport(
    (
        "total_enquiries",
        "iaa_enquiries",
        "iaa_enquiries_pct",
        "total_actions",
        "iaa_actions",
        "iaa_actions_pct",
    ),
    renamed={"iaa_actions": "total_iaa_actions"},
)
ACTION_VOLUME = YearlyReport(
    (
        "total_actions",
        "actions_for_new_enquiries",
        "total_action_hours",
        "avg_action_hours",
        "actions_per_month",
        "actions_per_enquiry",
        "actions_per_client",
    ),
    renamed={
        "total_action_hours": "total_action_time_hours",
        "avg_action_hours": "avg_action_time_hours",
    },
    years_with=("total_actions", "new_enquiries"),
)
STAFF_AVERAGES = YearlyReport(
    (
        "total_staff",
        "total_actions",
        "total_enquiries",
        "closed_enquiries",
        "closed_no_staff",
        "avg_actions_per_staff",
        "avg_enquiries_owned_per_staff",
        "avg_enquiries_closed_per_staff",
    ),
    years_with=("total_actions", "closed_enquiries"),
)

SCORECARD = {
    "clients_served_by_year": CLIENTS_SERVED,
    "client_gender_by_year": CLIENT_GENDER,
    "enquiry_volume_by_year": ENQUIRY_VOLUME,
    "enquiry_status_by_year": ENQUIRY_STATUS,
    "iaa_work_by_year": REGULATED_WORK,
    "action_volume_by_year": ACTION_VOLUME,
    "staff_averages_by_year": STAFF_AVERAGES,
}


def build_scorecard(
    star: Star, reports: Mapping[str, YearlyReport] = SCORECARD
) -> DataFrame:
    """Evaluate the given reports and unpivot them into ``(report, fy, measure, value)`` rows.

    All reports are evaluated together, so shared measures are computed only once.
    """
    measures = {
        column: name
        for report in reports.values()
        for column, name in report.measures.items()
    }
    activity_measures = {
        report_name: reduce(add, (MEASURES[name] for name in report.years_with))
        for report_name, report in reports.items()
    }
    row_structs = [
        F.struct(
            F.lit(report_name).alias("report"),
            F.col("fy"),
            F.lit(column).alias("measure"),
            F.col(column).cast("double").alias("value"),
            (F.col(report_name) > 0).alias("present"),
        )
        for report_name, report in reports.items()
        for column in report.columns
    ]
    yearly_df = evaluate(star, measures | activity_measures, by=["fy"])
    return (
        yearly_df.select(F.inline(F.array(*row_structs)))
        .where("present")
        .drop("present")
    )
