"""Tests for column functions. All names and malformed strings are synthetic."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casemart.functions import bands, conditions, ratios, text
from casemart.functions.dates import FiscalCalendar, Grain, age_on, parse_date
from tests.support import apply_column_function, create_df, collect_by_key


def reference_clean_text(value: str) -> str:
    whitespace = "".join(
        c for c in value if c in "\t\n\v\f\r\x85" or unicodedata.category(c)[0] == "Z"
    )
    return "".join(
        c for c in value.strip(whitespace) if unicodedata.category(c) != "Cc"
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("abÉø1 -'.\t\n\x01\x1c\x85\xa0\u2003\u200b") | st.text("aB -'"),
        min_size=60,
    )
)
def test_text_and_name_cleaning_match_python_reference(spark, values):
    def to_title_case(value: str) -> str:
        return re.sub(r"[^\W\d]+", lambda match: match.group().capitalize(), value)

    actual = apply_column_function(
        spark, lambda value: F.array(text.tidy(value), text.person_name(value)), values
    )
    assert actual == {
        value: [reference_clean_text(value), reference_clean_text(to_title_case(value))]
        for value in values
    }


def test_trims_whitespace_before_removing_control_characters(spark):
    expected = {"\x01 x": " x", "x \x7f": "x ", "\xa0a\nb\r\n": "ab", None: None}
    assert apply_column_function(spark, text.tidy, expected) == expected


def test_cleans_trailing_characters_in_very_long_text(spark):
    long_text = "é\U0001f642" + " " * 300_000 + "a\U0001f642" * 300_000
    assert set(
        apply_column_function(
            spark, text.tidy, [long_text, f"{long_text}\x1a\xa0"]
        ).values()
    ) == {long_text}


def test_names_are_capitalised_after_punctuation(spark):
    expected = {
        "mary-jane O'NEIL ": "Mary-Jane O'Neil",
        "j.é.doe\x1a": "J.É.Doe",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, text.person_name, expected) == expected


def test_parse_date_accepts_only_complete_valid_dates(spark):
    expected = {"2001-02-03": date(2001, 2, 3), "3/2/2001": date(2001, 2, 3)}
    expected |= dict.fromkeys(
        ["2001", "2001-2-3", "31/02/2001", "3.2.01", "0000-01-01", "", None]
    )
    assert apply_column_function(spark, parse_date, expected) == expected


def test_parse_date_supports_custom_numeric_formats(spark):
    parsed = apply_column_function(
        spark, lambda value: parse_date(value, ["d.M.yyyy"]), ["3.2.2001", "3x2x2001"]
    )
    assert parsed == {"3.2.2001": date(2001, 2, 3), "3x2x2001": None}
    with pytest.raises(ValueError, match="numeric date format"):
        parse_date(F.lit(""), ["d MMM yyyy"])


def test_age_increments_on_birthday(spark):
    expected = {
        date(2007, 2, 28): 18,
        date(2007, 3, 1): 17,
        date(2008, 2, 29): 16,
        date(2025, 3, 1): -1,
    }
    as_of_date = F.lit(date(2025, 2, 28))
    assert (
        apply_column_function(
            spark, lambda birth_date: age_on(as_of_date, birth_date), expected, "date"
        )
        == expected
    )


def test_age_bands_use_configured_boundaries(spark):
    expected = {
        None: "Unknown",
        -1: "Unknown",
        0: "0-15",
        15: "0-15",
        16: "16-59",
        60: "60+",
    }
    assert (
        apply_column_function(
            spark, lambda age: bands.age_band(age, (16, 60)), expected, "int"
        )
        == expected
    )
    with pytest.raises(ValueError, match="rising"):
        bands.age_band(F.lit(1), (60, 16))


def test_closure_band_upper_bounds_are_inclusive(spark):
    expected = {
        None: "Open / Not yet closed",
        -4: "Under 30 days",
        30: "Under 30 days",
        31: "31 - 90 days",
        90: "31 - 90 days",
        180: "91 - 180 days",
        181: "Over 180 days",
    }
    opened_date = F.lit(date(2020, 1, 1))

    def get_closure_band(days):
        return bands.closure_time_band(opened_date, F.date_add(opened_date, days))

    assert apply_column_function(spark, get_closure_band, expected, "int") == expected


@pytest.mark.parametrize("start_month", [1, 4, 9])
def test_fiscal_periods_have_no_gaps_or_overlaps(spark, start_month):
    calendar = FiscalCalendar(start_month)
    days_df = create_df(
        spark,
        "day date",
        [(date(2023, start_month, 1) + timedelta(n),) for n in range(731)],
    )
    day = F.col("day")
    for grain, keys in {
        Grain.YEAR: ["fy_label"],
        Grain.QUARTER: ["fy", "quarter"],
        Grain.MONTH: ["fy", "fy_month_no"],
    }.items():
        periods = (
            days_df.groupBy(
                calendar.period_start(day, grain),
                calendar.period_end(day, grain),
                *(calendar.attribute(key, day) for key in keys),
            )
            .agg(F.min(day), F.max(day))
            .collect()
        )
        assert len(periods) == 24 // grain
        assert all(period[:2] == period[-2:] for period in periods)


@pytest.mark.parametrize(
    "first, last, grain",
    [
        (date(2023, 4, 1), date(2025, 3, 31), Grain.YEAR),
        (date(2024, 1, 1), date.max, Grain.QUARTER),
        (date(2023, 4, 1), date(2024, 2, 29), Grain.MONTH),
        (date(2023, 4, 1), date(2024, 2, 28), Grain.DAY),
        (date(2023, 4, 2), date(2024, 3, 31), Grain.DAY),
    ],
)
def test_infers_grain_from_date_range(first, last, grain):
    assert FiscalCalendar().grain_of_range(first, last) is grain


def test_growth_labels_use_half_up_rounding(spark):
    expected = {
        0.0: "0.0%",
        1 / 80: "▲ 1.3%",
        -23 / 80: "▼ 28.8%",
        1 / 3000: "▲ 0.0%",
        12.345: "▲ 1234.5%",
        None: None,
    }
    assert (
        apply_column_function(spark, ratios.format_growth, expected, "double")
        == expected
    )


def test_safe_ratio_falls_back_to_zero(spark):
    actual = apply_column_function(
        spark,
        lambda divisor: ratios.safe_ratio(F.lit(0), divisor),
        [0, None, -2],
        "int",
    )
    assert [str(value) for value in actual.values()] == ["0.0"] * 3


def test_conditions_are_never_null(spark):
    df = create_df(spark, "a string, b string", [("x", None), ("y", "x"), (None, None)])
    predicates = [
        conditions.one_of("a", "x"),
        conditions.one_of("a", "x", None),
        conditions.none_of("a", "x"),
        conditions.none_of("a", None),
        conditions.between("a", "y", "z"),
        conditions.any_column_equals(["a", "b"], "x"),
    ]
    assert collect_by_key(
        df.select("a", *(predicate.holds() for predicate in predicates))
    ) == {
        "x": (True, True, False, True, False, True),
        "y": (False, False, True, True, True, True),
        None: (False, True, True, False, False, False),
    }
