"""Date parsing, age calculation and fiscal calendar utilities."""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

INPUT_DATE_FORMATS = ("yyyy-MM-dd", "d/M/yyyy")


class Grain(IntEnum):
    """Time granularity for grouping dates. The value is the period length in whole months."""

    DAY = 0
    MONTH = 1
    QUARTER = 3
    YEAR = 12


# Attributes for grouping and filtering dates, mapped to the coarsest grain at which each is constant.
CALENDAR_ATTRIBUTES = {
    "date": Grain.DAY,
    "week": Grain.DAY,
    "week_start": Grain.DAY,
    "month": Grain.MONTH,
    "month_start": Grain.MONTH,
    "fy_month_no": Grain.MONTH,
    "quarter": Grain.QUARTER,
    "fy": Grain.YEAR,
    "fy_label": Grain.YEAR,
}


def parse_date(text: Column, formats: Sequence[str] = INPUT_DATE_FORMATS) -> Column:
    """Parse a date using the first matching numeric format. Partial and invalid dates return null.

    A regex check runs first because every failed parse incurs the cost of an exception in Spark.
    """
    candidates = [
        F.when(text.rlike(_format_to_regex(fmt)), F.try_to_date(text, fmt))
        for fmt in formats
    ]
    return F.coalesce(*candidates)


def _format_to_regex(date_format: str) -> str:
    token_patterns = {"yyyy": r"(?!0000)\d{4}", "M": r"\d\d?", "d": r"\d\d?"}
    token_patterns |= dict.fromkeys(("yy", "MM", "dd"), r"\d\d")
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    if any(token.isalpha() and token not in token_patterns for token in tokens):
        raise ValueError(
            f"{date_format!r} is not a numeric date format such as 'd/M/yyyy'"
        )
    return (
        r"\A"
        + "".join(token_patterns.get(token) or re.escape(token) for token in tokens)
        + r"\z"
    )


def age_on(as_of_date: Column, date_of_birth: Column) -> Column:
    """Return age in completed years on ``as_of_date``, counting a birthday on that date. Negative before birth."""

    def month_day_key(date_col: Column) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    is_before_birthday = month_day_key(as_of_date) < month_day_key(date_of_birth)
    return F.year(as_of_date) - F.year(date_of_birth) - is_before_birthday.cast("int")


@dataclass(frozen=True)
class FiscalCalendar:
    """A calendar of fiscal years, each identified by the calendar year in which it starts."""

    start_month: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.start_month <= 12:
            raise ValueError(
                f"a financial year cannot start in month {self.start_month}"
            )

    def year(self, date_col: Column | str) -> Column:
        return F.year(date_col) - (F.month(date_col) < self.start_month).cast("int")

    def month_no(self, date_col: Column | str) -> Column:
        """Return the month number within the fiscal year, from 1 to 12."""
        return F.pmod(F.month(date_col) - self.start_month, F.lit(12)) + 1

    def first_day(self, year: Column) -> Column:
        return F.make_date(year, F.lit(self.start_month), F.lit(1))

    def last_day(self, year: Column) -> Column:
        return F.date_sub(self.first_day(year + 1), 1)

    def period_start(self, date_col: Column, grain: Grain) -> Column:
        """Return the first day of the month, quarter or fiscal year containing ``date_col``."""
        if grain is Grain.DAY:
            return date_col
        if grain is Grain.YEAR:
            return self.first_day(self.year(date_col))
        month_start = F.trunc(date_col, "month")
        if grain is Grain.MONTH:
            return month_start
        return F.add_months(month_start, -((self.month_no(date_col) - 1) % 3))

    def period_end(self, date_col: Column, grain: Grain) -> Column:
        """Return the last day of the month, quarter or fiscal year containing ``date_col``."""
        if grain is Grain.DAY:
            return date_col
        return F.date_sub(
            F.add_months(self.period_start(date_col, grain), grain.value), 1
        )

    def grain_of_range(self, start_date: date, end_date: date) -> Grain:
        """Return the coarsest grain whose period boundaries align with the inclusive date range."""
        if (
            start_date.day != 1
            or end_date.day != monthrange(end_date.year, end_date.month)[1]
        ):
            return Grain.DAY
        month_offsets = (
            start_date.month - self.start_month,
            end_date.month + 1 - self.start_month,
        )
        grains = (Grain.YEAR, Grain.QUARTER, Grain.MONTH)
        return next(
            grain
            for grain in grains
            if all(offset % grain == 0 for offset in month_offsets)
        )

    def attribute(self, name: str, date_col: Column) -> Column:
        """Derive one of the ``CALENDAR_ATTRIBUTES`` from ``date_col``."""
        match name:
            case "date":
                return date_col
            case "week":
                return (
                    F.datediff(date_col, self.period_start(date_col, Grain.YEAR)) / 7
                ).cast("int") + 1
            case "week_start":
                return F.trunc(date_col, "week")
            case "month":
                return F.monthname(date_col)
            case "month_start":
                return F.trunc(date_col, "month")
            case "fy_month_no":
                return self.month_no(date_col)
            case "quarter":
                return ((self.month_no(date_col) + 2) / 3).cast("int")
            case "fy":
                return self.year(date_col)
            case "fy_label":
                return self._label(self.year(date_col))
        raise ValueError(f"the calendar has no attribute {name!r}")

    def _label(self, year: Column) -> Column:
        if self.start_month == 1:
            return year.cast("string")
        end_year_suffix = F.lpad(((year + 1) % 100).cast("string"), 2, "0")
        return F.concat(year.cast("string"), F.lit("/"), end_year_suffix)
