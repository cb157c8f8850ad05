"""Map calendar dates to reporting periods."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.conditions import Between, Condition, OneOf, all_conditions_hold
from casemart.functions.dates import CALENDAR_ATTRIBUTES, Grain
from casemart.measures.definitions import DateWindow
from casemart.operators.grouping import union_all
from casemart.plans.star import DateRange, Star

# Columns that assign a row to a period: its ``DateWindow`` and that window's first and last dates.
DAYS = "_days"
FIRST_DAY = "_first_day"
LAST_DAY = "_last_day"

_YEAR_ATTRIBUTES = {"fy", "fy_label"}
_MONTH_ATTRIBUTES = {"month", "fy_month_no"}
_YEAR_INVARIANT_ATTRIBUTES = _MONTH_ATTRIBUTES | {"quarter"}
_WEEK_ATTRIBUTES = {"week", "week_start"}


@dataclass(frozen=True)
class InPeriod:
    """Condition that a date is between the first and last dates of the report row's period, including gaps."""

    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def holds(self) -> Column:
        in_range = F.col(self.column).between(F.col(FIRST_DAY), F.col(LAST_DAY))
        return F.coalesce(in_range, F.lit(False))


def shift_to_prior_year(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shift each group's ``date`` values to the same month and day of the prior year.

    29 February maps to the 28th. A group containing both 27 and 28 February also gets the 29th if the
    prior year is a leap year, so a full February maps to a full February.
    """
    prior_year_date = F.add_months("date", -12)
    february_ends_df = (
        days.where((F.month("date") == 2) & F.dayofmonth("date").isin(27, 28))
        .groupBy(*keys, F.last_day(prior_year_date).alias("_moved"))
        .count()
        .where("count = 2")
        .drop("count")
    )
    shifted_df = (
        days.select(*keys, prior_year_date.alias("_moved"))
        .unionByName(february_ends_df)
        .distinct()
    )
    return shifted_df.withColumnRenamed("_moved", "day")


@dataclass(frozen=True)
class Periods:
    """The reporting periods defined by grouping keys and filters on a star schema's calendar attributes.

    ``by_day`` forces daily grain, for measures that reference the date directly.
    """

    star: Star
    keys: tuple[str, ...]
    filters: tuple[Condition, ...]
    by_day: bool = False

    @property
    def grain(self) -> Grain:
        """The coarsest date grain that supports all the keys and filters."""
        if self.by_day:
            return Grain.DAY
        return min(
            [_get_finest_grain(self.keys), *map(self._filter_grain, self.filters)]
        )

    def span(self, date_windows: Collection[DateWindow]) -> DateRange | None:
        """Return the date range to scan, or None if no filter provides bounds."""
        fiscal = self.star.fiscal
        for condition in self.filters:
            match condition:
                case Between("date" | "fy" as column, low, high):
                    pass
                case OneOf("date" | "fy" as column, values) if (
                    values and None not in values
                ):
                    low, high = min(values), max(values)
                case _:
                    continue
            if column == "fy":
                start_date = fiscal.first_day(F.lit(low))
                end_date = fiscal.last_day(F.lit(high))
            else:
                start_date = F.lit(low).cast("date")
                end_date = F.lit(high).cast("date")
            return (
                F.add_months(start_date, -12)
                if DateWindow.YEAR_EARLIER in date_windows
                else start_date
            ), end_date
        return None

    def select(self, df: DataFrame, date_column: str) -> DataFrame:
        """Add calendar attributes from ``date_column`` and apply the filters, dropping rows with a null date."""
        attributes = {
            name: self.star.fiscal.attribute(name, F.col(date_column))
            for name in self.attributes
        }
        return df.withColumns(attributes).where(
            F.col(date_column).isNotNull() & all_conditions_hold(self.filters)
        )

    def needs_calendar(
        self, date_windows: Collection[DateWindow], *, with_bounds: bool
    ) -> bool:
        return set(date_windows) != {DateWindow.OWN} or (
            with_bounds and not self._are_unbroken
        )

    def starts(
        self, date_windows: Collection[DateWindow], *, with_bounds: bool
    ) -> DataFrame:
        """Build a lookup from the first ``day`` of each ``grain`` interval to its periods and date windows."""
        calendar_df = self.star.calendar().select("date")
        days = union_all(
            self._days(calendar_df, date_window).withColumn(
                DAYS, F.lit(date_window.value)
            )
            for date_window in sorted(date_windows)
        )
        if with_bounds:
            window_spec = Window.partitionBy(DAYS, *self.keys)
            bounds = {
                FIRST_DAY: F.min("day").over(window_spec),
                LAST_DAY: F.max("day").over(window_spec),
            }
            days = days.withColumns(bounds)
        return days.where(
            F.col("day").eqNullSafe(
                self.star.fiscal.period_start(F.col("day"), self.grain)
            )
        )

    def calendar(self) -> DataFrame:
        """Return the filtered calendar dates used to count months.

        If the selection is the same for every financial year, a single representative year is used.
        This avoids computing which years the data spans.
        """
        if self.are_alike_every_year:
            first_of_month = F.make_date(F.lit(2000), F.col("id").cast("int"), F.lit(1))
            days = self.star.spark.range(1, 13, numPartitions=1).select(
                first_of_month.alias("date")
            )
            return self.select(days, "date")
        return self.select(self.star.calendar().select("date"), "date")

    @property
    def calendar_keys(self) -> tuple[str, ...]:
        """The grouping keys for the result of ``calendar``."""
        return tuple(
            key
            for key in self.keys
            if not (self.are_alike_every_year and key in _YEAR_ATTRIBUTES)
        )

    @property
    def are_alike_every_year(self) -> bool:
        filter_columns = {
            column for condition in self.filters for column in condition.columns
        }
        return (
            filter_columns <= _YEAR_INVARIANT_ATTRIBUTES
            and set(self.keys) <= _YEAR_INVARIANT_ATTRIBUTES | _YEAR_ATTRIBUTES
        )

    def _filter_grain(self, condition: Condition) -> Grain:
        match condition:
            case Between("date", date() as start_date, date() as end_date):
                return self.star.fiscal.grain_of_range(start_date, end_date)
        return _get_finest_grain(condition.columns)

    @property
    def attributes(self) -> list[str]:
        """The calendar attributes used in grouping keys or filters."""
        return sorted(
            {
                *self.keys,
                *(name for condition in self.filters for name in condition.columns),
            }
        )

    @property
    def _are_unbroken(self) -> bool:
        """Whether each period is exactly one complete day, month, quarter or financial year."""
        keys = set(self.keys)
        return (
            bool(keys - _YEAR_INVARIANT_ATTRIBUTES)
            and not keys & _WEEK_ATTRIBUTES
            and _get_finest_grain(keys) is self.grain
        )

    def _days(self, calendar_df: DataFrame, date_window: DateWindow) -> DataFrame:
        """Return each period's keys paired with every ``day`` in its date window."""
        selected_df = self.select(calendar_df, "date")
        if date_window is DateWindow.YEAR_EARLIER:
            return shift_to_prior_year(selected_df, self.keys)
        if not self.attributes:
            # With no date grouping or filters, rows with a null date are included too.
            return calendar_df.union(
                self.star.spark.sql("SELECT CAST(NULL AS DATE)")
            ).toDF("day")
        if date_window is DateWindow.OWN:
            return selected_df.select(*self.keys, F.col("date").alias("day"))

        non_month_keys = [
            key for key in self.keys if key not in _MONTH_ATTRIBUTES | {"month_start"}
        ]
        non_month_filters = tuple(
            f
            for f in self.filters
            if not set(f.columns) & (_MONTH_ATTRIBUTES | {"month_start"})
        )
        year = self.star.fiscal.year("date").alias("_year")
        all_months_df = Periods(
            self.star, tuple(non_month_keys), non_month_filters
        ).select(calendar_df, "date")
        return (
            selected_df.select(*self.keys, year)
            .distinct()
            .join(
                all_months_df.select(*non_month_keys, year, F.col("date").alias("day")),
                [*non_month_keys, "_year"],
            )
            .drop("_year")
        )


def _get_finest_grain(attributes: Collection[str]) -> Grain:
    return min((CALENDAR_ATTRIBUTES[name] for name in attributes), default=Grain.YEAR)
