"""Compute all aggregates over a table in a single pass.

Aggregates can need different views of a table: a different date column, a different staff column, or a subset
of the grouping keys and filters. Each row is exploded into one row per view, with that view's date and staff
name, so a single ``groupBy`` computes them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.conditions import Condition, all_conditions_hold, one_of
from casemart.functions.dates import CALENDAR_ATTRIBUTES, Grain
from casemart.measures.definitions import Aggregate, DateWindow, Table
from casemart.measures.periods import DAYS, FIRST_DAY, LAST_DAY, InPeriod, Periods
from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join
from casemart.plans.star import DateRange, Star

# Identifies the report part that an aggregated row belongs to.
PART_COLUMN = "_part"
_VIEW, _DAY, _NAME = "_view", "_day", "_name"


@dataclass(frozen=True)
class AggregateScope:
    """The table, grouping keys, filters and roles that apply to an aggregate in a given report."""

    table: Table
    keys: tuple[str, ...]
    filters: tuple[Condition, ...]
    date_role: str | None
    staff_role: str | None
    by_day: bool

    def periods(self, star: Star) -> Periods:
        return Periods(
            star,
            tuple(key for key in self.keys if key in CALENDAR_ATTRIBUTES),
            tuple(
                condition
                for condition in self.filters
                if set(condition.columns) <= CALENDAR_ATTRIBUTES.keys()
            ),
            self.by_day,
        )

    def result_keys(self, star: Star) -> tuple[str, ...]:
        return (
            self.periods(star).calendar_keys
            if self.table is Table.CALENDAR
            else self.keys
        )


@dataclass(frozen=True)
class AggregateView:
    """Aggregates that share a scope, with their output column names and report part."""

    scope: AggregateScope
    aggregates: Mapping[Aggregate, str]
    part: int

    @property
    def days(self) -> set[DateWindow]:
        return {aggregate.days for aggregate in self.aggregates}

    @property
    def with_bounds(self) -> bool:
        return any(map(needs_bounds, self.aggregates))

    @property
    def columns(self) -> set[str]:
        """The stored columns this view reads. Calendar attributes and ``name`` are derived from its roles."""
        referenced_columns = get_referenced_columns(
            self.scope.keys, self.scope.filters
        ).union(
            *(
                get_referenced_columns(aggregate.reads, aggregate.tests)
                for aggregate in self.aggregates
            )
        )
        role_columns = {
            role for role in (self.scope.date_role, self.scope.staff_role) if role
        }
        return (
            (referenced_columns | role_columns) - CALENDAR_ATTRIBUTES.keys() - {"name"}
        )

    def reads_calendar(self, star: Star) -> bool:
        periods = self.scope.periods(star)
        if self.scope.table is Table.CALENDAR:
            return not periods.are_alike_every_year
        return bool(self.scope.date_role) and periods.needs_calendar(
            self.days, with_bounds=self.with_bounds
        )


def get_referenced_columns(
    keys: Iterable[str], conditions: Iterable[Condition]
) -> set[str]:
    return {
        *keys,
        *(column for condition in conditions for column in condition.columns),
    }


def needs_bounds(aggregate: Aggregate) -> bool:
    return any(isinstance(condition, InPeriod) for condition in aggregate.tests)


def aggregate_views(star: Star, views: Sequence[AggregateView]) -> DataFrame:
    """Aggregate views of one table by ``PART_COLUMN`` and grouping keys. Keys missing from a view are null."""
    if views[0].scope.table is Table.CALENDAR:
        return union_all(_aggregate_calendar(star, view) for view in views)

    shared_filters = _get_shared_filters(views)
    grain = min(view.scope.periods(star).grain for view in views)
    df = _explode_by_period(
        star,
        _in_roles(
            star, _get_filtered_rows(star, views, grain, shared_filters), views, grain
        ),
        views,
    )
    df = df.where(
        _select_by_view(
            [_build_view_predicate(star, view, shared_filters) for view in views]
        )
    )

    flags: dict[tuple[Condition, ...], str] = {}
    agg_exprs = []
    for view_index, view in enumerate(views):
        for aggregate, name in view.aggregates.items():
            window_filters = (
                [one_of(DAYS, aggregate.days.value)] if view.scope.date_role else []
            )
            flag = flags.setdefault(
                (one_of(_VIEW, view_index), *window_filters, *aggregate.tests),
                f"_passes{len(flags)}",
            )
            # FILTER lets distinct counts on the same column share one copy of the rows; CASE does not.
            agg_exprs.append(
                F.expr(f"{aggregate.sql} FILTER (WHERE {flag})").alias(name)
            )
    key_exprs = (
        _select_by_view(
            [F.col(key) if key in view.scope.keys else F.lit(None) for view in views]
        ).alias(key)
        for key in dict.fromkeys(key for view in views for key in view.scope.keys)
    )
    part_expr = _select_by_view([F.lit(view.part) for view in views])
    flagged_df = df.withColumns(
        {
            PART_COLUMN: part_expr,
            **{
                flag: all_conditions_hold(conditions)
                for conditions, flag in flags.items()
            },
        }
    )
    return flagged_df.groupBy(PART_COLUMN, *key_exprs).agg(*agg_exprs)


def get_fact_filters(
    star: Star, views: Sequence[AggregateView]
) -> tuple[DateRange | None, list[Condition]]:
    """Return the date range and filters that can be pushed down to the fact table for all views."""
    fact_views = [view for view in views if view.scope.table is Table.FACTS]
    return (
        (_get_date_range(star, fact_views), _get_shared_filters(fact_views))
        if fact_views
        else (None, [])
    )


def _get_shared_filters(views: Sequence[AggregateView]) -> list[Condition]:
    """Return the filters on stored columns that are common to all the given views of a table."""
    return [
        condition
        for condition in views[0].scope.filters
        if set(condition.columns) <= views[0].columns
        and all(condition in view.scope.filters for view in views)
    ]


def _aggregate_calendar(star: Star, view: AggregateView) -> DataFrame:
    periods = view.scope.periods(star)
    agg_exprs = (
        F.expr(aggregate.sql).alias(name) for aggregate, name in view.aggregates.items()
    )
    return (
        periods.calendar()
        .groupBy(*periods.calendar_keys)
        .agg(*agg_exprs)
        .withColumn(PART_COLUMN, F.lit(view.part))
    )


def _get_filtered_rows(
    star: Star,
    views: Sequence[AggregateView],
    grain: Grain,
    filters: Sequence[Condition],
) -> DataFrame:
    """Return the rows matching the shared filters, with all columns the views require."""
    table = views[0].scope.table
    columns = sorted(set().union(*(view.columns for view in views)))
    if table is Table.FACTS:
        return star.facts(columns, grain, _get_date_range(star, views), filters)
    if table is Table.STAFF:
        return star.staff()
    return (star.enquiries if table is Table.ENQUIRIES else star.clients)(
        columns
    ).where(all_conditions_hold(filters))


def _get_date_range(star: Star, views: Sequence[AggregateView]) -> DateRange | None:
    """Return the ``action_date`` range covering all views, or None if any view is unbounded."""
    date_ranges = [
        view.scope.date_role == "action_date"
        and view.scope.periods(star).span(view.days)
        for view in views
    ]
    if not all(date_ranges):
        return None
    start_dates, end_dates = zip(*date_ranges)
    return F.array_min(F.array(*start_dates)), F.array_max(F.array(*end_dates))


def _in_roles(
    star: Star, df: DataFrame, views: Sequence[AggregateView], grain: Grain
) -> DataFrame:
    """Explode each row into one row per view, adding that view's period start date and staff ``name``."""

    def build_role_columns(view_index: int, scope: AggregateScope) -> list[Column]:
        day = F.col(scope.date_role) if scope.date_role else F.lit(None)
        view_grain = scope.periods(star).grain
        if scope.date_role and (scope.date_role, view_grain) != ("action_date", grain):
            day = star.fiscal.period_start(day, view_grain)
        staff_name = (
            F.col(scope.staff_role) if scope.staff_role else F.lit(None).cast("string")
        )
        return [
            F.lit(view_index).alias(_VIEW),
            day.cast("date").alias(_DAY),
            staff_name.alias(_NAME),
        ]

    view_columns = [
        build_role_columns(view_index, view.scope)
        for view_index, view in enumerate(views)
    ]
    role_columns = (
        view_columns[0]
        if len(view_columns) == 1
        else [F.inline(F.array(*(F.struct(*columns) for columns in view_columns)))]
    )
    return df.select("*", *role_columns).withColumn("name", F.col(_NAME))


def _explode_by_period(
    star: Star, df: DataFrame, views: Sequence[AggregateView]
) -> DataFrame:
    """Explode each row into one row per matching period and ``DateWindow``, adding the period's attributes.

    Usually a date has a single period that can be derived directly. Otherwise the periods are looked up in
    the calendar, and ``DAYS`` is null for dates with no matching period.
    """
    day = F.col(_DAY)
    view_periods = [view.scope.periods(star) for view in views]
    derived_columns = {
        name: star.fiscal.attribute(name, day)
        for periods in view_periods
        for name in periods.attributes
    }
    derived_columns |= {DAYS: F.lit(DateWindow.OWN.value), FIRST_DAY: day}
    if any(view.with_bounds for view in views):
        derived_columns[LAST_DAY] = _select_by_view(
            [star.fiscal.period_end(day, periods.grain) for periods in view_periods]
        )
    lookups_by_view = {
        view_index: periods.starts(view.days, with_bounds=view.with_bounds).withColumn(
            _VIEW, F.lit(view_index)
        )
        for view_index, (view, periods) in enumerate(zip(views, view_periods))
        if view.reads_calendar(star)
    }
    if not lookups_by_view:
        return df.withColumns(derived_columns)

    lookup_df = union_all(lookups_by_view.values())
    period_columns = lookup_df.drop("day", _VIEW).columns
    lookup_df = lookup_df.select(
        F.col("day").alias(_DAY), _VIEW, F.struct(*period_columns).alias("_period")
    )
    uses_lookup = F.col(_VIEW).isin(*lookups_by_view)
    lookup_columns = {
        name: F.when(uses_lookup, F.col("_period")[name]).otherwise(
            derived_columns[name]
        )
        for name in period_columns
    }
    return splittable_join(
        df, lookup_df, [_DAY, _VIEW], "left", nulls_match=True
    ).withColumns(derived_columns | lookup_columns)


def _build_view_predicate(
    star: Star, view: AggregateView, applied_filters: Sequence[Condition]
) -> Column:
    """Build the predicate for a view's remaining filters. Rows with a null date belong to no period."""
    if view.reads_calendar(star):
        applied_filters, has_period = [
            *applied_filters,
            *view.scope.periods(star).filters,
        ], F.col(DAYS).isNotNull()
    else:
        has_period = F.col(_DAY).isNotNull() if view.scope.date_role else F.lit(True)
    return has_period & all_conditions_hold(
        condition
        for condition in view.scope.filters
        if condition not in applied_filters
    )


def _select_by_view(values: Sequence[Column]) -> Column:
    """Build a CASE expression that selects from ``values`` by each row's view index."""
    *branches, case_expr = values
    for view_index, value in enumerate(branches):
        case_expr = F.when(F.col(_VIEW) == view_index, value).otherwise(case_expr)
    return case_expr
