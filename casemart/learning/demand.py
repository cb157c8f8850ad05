"""Forecast a fiscal year's new enquiries by type and month.

Monthly counts per type are small and noisy, so the forecast multiplies three estimates that are each
based on a much larger sample: the annual total, the type's share of it, and the month's share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import FiscalCalendar
from casemart.functions.ratios import safe_ratio
from casemart.operators.joins import splittable_join

# Annual exponential decay factor for weighting the type and month shares.
_DECAY = 0.8
# The annual total uses a linear trend over all years, with faster weight decay and a damped final step.
# The projection is floored at a fraction of the weighted mean to limit steep declines.
_TREND_DECAY = 0.6
_DAMPING = 0.5
_MIN_SHARE_OF_MEAN = 0.5


def forecast_year(monthly_df: DataFrame, fy: int, fiscal: FiscalCalendar) -> DataFrame:
    """Forecast year ``fy`` from earlier ``(enquiry_type, month_start, new_enquiries)`` rows.

    Return twelve rows per previously seen type, with the ``actual`` and ``last_year`` counts for
    evaluating the ``forecast``.
    """
    history_df = monthly_df.withColumn(
        "age", fy - 1 - fiscal.year("month_start")
    ).where("age >= 0")
    weighted_count = F.sum(F.col("new_enquiries") * F.pow(F.lit(_DECAY), "age"))
    share = safe_ratio(weighted_count, history_df.agg(weighted_count).scalar())
    type_shares_df = history_df.groupBy("enquiry_type").agg(share.alias("type_share"))
    month_shares_df = history_df.groupBy(F.month("month_start").alias("month")).agg(
        share.alias("month_share")
    )

    year = F.lit(fy)
    months = F.sequence(
        fiscal.first_day(year), fiscal.last_day(year), F.expr("INTERVAL 1 MONTH")
    )
    grid_df = type_shares_df.withColumn("month_start", F.explode(months))
    grid_df = splittable_join(
        grid_df.withColumn("month", F.month("month_start")),
        month_shares_df,
        "month",
        "left",
    )
    join_keys = ["enquiry_type", "month_start"]
    for col_name, lag_months in (("actual", 0), ("last_year", 12)):
        shifted_df = monthly_df.withColumn(
            "month_start", F.add_months("month_start", lag_months)
        )
        counts_df = shifted_df.withColumnRenamed("new_enquiries", col_name)
        grid_df = splittable_join(
            grid_df, counts_df, join_keys, "left", nulls_match=True
        )

    forecast = (
        _forecast_annual_total(history_df) * F.col("type_share") * F.col("month_share")
    )
    return grid_df.select(
        *join_keys, "actual", "last_year", forecast.alias("forecast")
    ).fillna(0)


def _forecast_annual_total(history_df: DataFrame) -> Column:
    """Project the total by weighted least squares over all years since the first enquiry. Missing years count as 0."""
    years_df = history_df.agg(F.max("age").alias("oldest")).selectExpr(
        "explode(sequence(0, oldest)) AS age"
    )
    totals_df = years_df.join(
        history_df.groupBy("age").agg(F.sum("new_enquiries").alias("total")),
        "age",
        "left",
    )
    age = F.col("age")
    total = F.coalesce("total", F.lit(0))
    weight = F.pow(F.lit(_TREND_DECAY), age)

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = -safe_ratio(
        mean(age * total) - mean(age) * mean(total), mean(age * age) - mean(age) ** 2
    )
    projected = mean(total) + slope * (mean(age) + _DAMPING)
    return totals_df.agg(
        F.greatest(projected, mean(total) * _MIN_SHARE_OF_MEAN)
    ).scalar()
