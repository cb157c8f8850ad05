"""Banding expressions for age, closure time and record-keeping era."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.vocabulary import UNKNOWN

AGE_BAND_EDGES = (18, 25, 50, 65)

# Closure time bands in display order, and the inclusive upper bounds in days of the first three.
CLOSURE_BANDS = (
    "Under 30 days",
    "31 - 90 days",
    "91 - 180 days",
    "Over 180 days",
    "Open / Not yet closed",
)
CLOSURE_BAND_DAYS = (30, 90, 180)

# When the current casework system went live, and when its fields became dropdowns.
FREE_TEXT_SINCE = date(2019, 1, 1)
DROPDOWNS_SINCE = date(2024, 7, 1)


def age_band(age: Column, edges: Sequence[int] = AGE_BAND_EDGES) -> Column:
    """Return an age band such as "18-24" or "65+". A null or negative age is "Unknown"."""
    bands = list(pairwise((0, *edges)))
    if not bands or any(low >= high for low, high in bands):
        raise ValueError(
            f"age band edges must be positive and rising, not {tuple(edges)}"
        )
    label = F.when(age.isNull() | (age < 0), UNKNOWN)
    for low, high in bands:
        label = label.when(age < high, f"{low}-{high - 1}")
    return label.otherwise(f"{edges[-1]}+")


def closure_time_band_sort(opened_date: Column, closed_date: Column) -> Column:
    """Return the 1-based ``CLOSURE_BANDS`` index. Negative and unknown durations fall in the first band."""
    days = F.coalesce(F.datediff(closed_date, opened_date), F.lit(0))
    sort_order = F.when(closed_date.isNull(), len(CLOSURE_BANDS))
    for band_index, max_days in enumerate(CLOSURE_BAND_DAYS, start=1):
        sort_order = sort_order.when(days <= max_days, band_index)
    return sort_order.otherwise(len(CLOSURE_BAND_DAYS) + 1)


def closure_time_band(opened_date: Column, closed_date: Column) -> Column:
    """Return the ``CLOSURE_BANDS`` label for an enquiry's time to close."""
    return F.element_at(
        F.lit(list(CLOSURE_BANDS)), closure_time_band_sort(opened_date, closed_date)
    )


def record_era(registration_date: Column) -> Column:
    """Return a record's data-entry era, which largely explains its data quality."""
    return (
        F.when(registration_date < FREE_TEXT_SINCE, "migrated")
        .when(registration_date < DROPDOWNS_SINCE, "free_text")
        .when(registration_date.isNotNull(), "dropdown")
        .otherwise("unknown")
    )
