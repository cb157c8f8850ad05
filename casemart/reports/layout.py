"""Layout helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.measures.definitions import Measure
from casemart.plans.star import Star


def build_yoy_measures(**measures: Measure) -> dict[str, Measure]:
    """Return the given measures, followed by their ``_last_year`` and then their ``_growth`` variants."""
    last_year = {
        f"{name}_last_year": measure.last_year() for name, measure in measures.items()
    }
    growth = {f"{name}_growth": measure.growth() for name, measure in measures.items()}
    return measures | last_year | growth


def fill_missing_months(star: Star, counts_df: DataFrame) -> DataFrame:
    """Left join the calendar's months to the counts on ``month_start``, filling missing counts with 0."""
    months_df = (
        star.calendar()
        .where(F.dayofmonth("date") == 1)
        .select("date")
        .toDF("month_start")
    )
    return months_df.join(counts_df, "month_start", "left").fillna(0)
