"""Evaluate multiple measures in one report.

Each table is aggregated in a single pass. The results are then joined on the report's grouping keys, and
formulas are evaluated on that small table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.conditions import Condition
from casemart.functions.dates import CALENDAR_ATTRIBUTES
from casemart.measures.catalog import MEASURES, action_count
from casemart.measures.definitions import Aggregate, DateWindow, Measure, Table
from casemart.measures.passes import (
    PART_COLUMN,
    AggregateScope,
    AggregateView,
    get_referenced_columns,
    needs_bounds,
    aggregate_views,
    get_fact_filters,
)
from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join, with_totals
from casemart.plans.columns import CLEAN_AGENCIES, DIM_CLIENT, DIM_ENQUIRY
from casemart.plans.star import Star
from casemart.storage.workspace import materialize

# The source table of each column that a report can be grouped or filtered by.
_TABLE_BY_COLUMN = {
    **dict.fromkeys(
        (
            "action_by",
            "action_type",
            "staff_site",
            *CLEAN_AGENCIES,
            *CLEAN_AGENCIES.values(),
        ),
        Table.FACTS,
    ),
    **dict.fromkeys(DIM_ENQUIRY, Table.ENQUIRIES),
    **dict.fromkeys(DIM_CLIENT, Table.CLIENTS),
    **dict.fromkeys(CALENDAR_ATTRIBUTES, Table.CALENDAR),
    "name": Table.STAFF,
}
_LARGE_TABLES = {Table.FACTS, Table.ENQUIRIES, Table.CLIENTS}


def evaluate(
    star: Star,
    measures: Iterable[str] | Mapping[str, str | Measure],
    by: Sequence[str] = (),
    where: Sequence[Condition] = (),
) -> DataFrame:
    """Return one row per combination of ``by`` values, with a column for each measure.

    Args:
        measures: Catalog measure names, or a mapping of output column names to catalog names or measures.
        by: Dimension columns, fact table text columns, or calendar attributes. ``name``
            groups by staff member, using each measure's staff role.
        where: Filters on the same columns. Each applies only to measures related to its columns.

    A row appears if any aggregate grouped by all of ``by`` has data for it. An aggregate's value repeats
    across keys that do not apply to it. Intermediate tables are cleaned up before returning; at most the
    aggregated results remain in the shared directory.
    """
    resolved_measures = _resolve_measures(measures)
    unknown = sorted(get_referenced_columns(by, where) - _TABLE_BY_COLUMN.keys())
    if unknown:
        raise ValueError(f"a report cannot be grouped or filtered by {unknown}")

    scopes = {
        agg: _build_scope(agg, by, where)
        for measure in resolved_measures.values()
        for agg in measure.aggregates()
    }
    if not any(
        _defines_report_rows(aggregate, scope, by)
        for aggregate, scope in scopes.items()
    ):
        row_source = _get_default_row_source(by)
        scopes[row_source] = _build_scope(row_source, by, where)
    names = {aggregate: f"_{index}" for index, aggregate in enumerate(scopes)}
    views, part_keys = _build_views(star, scopes, names, by)

    aggregate_columns = {
        agg: F.coalesce(name, F.lit(agg.empty)) for agg, name in names.items()
    }
    measure_columns = (
        measure.value(aggregate_columns).alias(name)
        for name, measure in resolved_measures.items()
    )
    return _combine_parts(_compute_aggregates(star, views), views, part_keys).select(
        *by, *measure_columns
    )


def _resolve_measures(
    measures: Iterable[str] | Mapping[str, str | Measure],
) -> dict[str, Measure]:
    measures_by_name = (
        measures if isinstance(measures, Mapping) else {name: name for name in measures}
    )
    unknown = [
        measure
        for measure in measures_by_name.values()
        if isinstance(measure, str) and measure not in MEASURES
    ]
    if unknown:
        raise ValueError(f"the catalog has no measure named {unknown}")
    return {
        name: MEASURES[measure] if isinstance(measure, str) else measure
        for name, measure in measures_by_name.items()
    }


def _build_scope(
    aggregate: Aggregate, by: Sequence[str], where: Sequence[Condition]
) -> AggregateScope:
    roles = {Table.CALENDAR: aggregate.date_role, Table.STAFF: aggregate.staff_role}

    def is_applicable(column: str) -> bool:
        source_table = _TABLE_BY_COLUMN[column]
        related = (
            roles[source_table]
            if source_table in roles
            else aggregate.table in (source_table, Table.FACTS)
        )
        return bool(related) and column not in aggregate.ignores

    keys = tuple(filter(is_applicable, by)) if aggregate.grouped else ()
    filters = tuple(
        condition for condition in where if all(map(is_applicable, condition.columns))
    )
    # Omit unused roles so that more aggregates can share a scope.
    referenced_tables = {
        _TABLE_BY_COLUMN[column] for column in get_referenced_columns(keys, filters)
    }
    needs_date_role = (
        Table.CALENDAR in referenced_tables
        or aggregate.days is DateWindow.YEAR_EARLIER
        or needs_bounds(aggregate)
    )
    return AggregateScope(
        aggregate.table,
        keys,
        filters,
        aggregate.date_role if needs_date_role else None,
        aggregate.staff_role if Table.STAFF in referenced_tables else None,
        "action_date" in get_referenced_columns(aggregate.reads, aggregate.tests),
    )


def _defines_report_rows(
    aggregate: Aggregate, scope: AggregateScope, by: Sequence[str]
) -> bool:
    return aggregate.adds_rows and scope.keys == tuple(by)


def _get_default_row_source(by: Sequence[str]) -> Aggregate:
    """Return a count over the keys' dimension, or over the facts, to supply report rows when no measure does."""
    source_tables = {_TABLE_BY_COLUMN[column] for column in by}
    if source_tables in ({Table.CLIENTS}, {Table.ENQUIRIES}, {Table.STAFF}):
        return Aggregate(source_tables.pop(), "count(1)", staff_role="name")
    return next(action_count.aggregates())


def _build_views(
    star: Star,
    scopes: Mapping[Aggregate, AggregateScope],
    names: Mapping[Aggregate, str],
    by: Sequence[str],
) -> tuple[list[AggregateView], list[tuple[str, ...]]]:
    """Return one view per scope and the grouping keys of each part. Part 0 defines the report's rows."""
    aggregates_by_scope: dict[AggregateScope, dict[Aggregate, str]] = defaultdict(dict)
    for aggregate, scope in scopes.items():
        aggregates_by_scope[scope][aggregate] = names[aggregate]
    part_by_keys: dict[tuple[str, ...], int] = {}

    def assign_part(scope: AggregateScope) -> int:
        if any(
            _defines_report_rows(aggregate, scope, by)
            for aggregate in aggregates_by_scope[scope]
        ):
            return 0
        return part_by_keys.setdefault(scope.result_keys(star), len(part_by_keys) + 1)

    views = [
        AggregateView(scope, aggregates, assign_part(scope))
        for scope, aggregates in aggregates_by_scope.items()
    ]
    return views, [tuple(by), *part_by_keys]


def _compute_aggregates(star: Star, views: Sequence[AggregateView]) -> DataFrame:
    """Compute all aggregates by part and keys. Multi-part results are materialized to avoid recomputation."""
    views_by_table = defaultdict(list)
    for view in views:
        views_by_table[view.scope.table].append(view)
    # When reading from extracts, each of these would require a separate scan of the contacts.
    scan_count = len(views_by_table.keys() & _LARGE_TABLES) + sum(
        view.reads_calendar(star) for view in views
    )
    columns = set().union(*(view.columns for view in views))
    grain = min(view.scope.periods(star).grain for view in views)

    with (
        star.narrowed(columns, grain, *get_fact_filters(star, views))
        if scan_count > 1
        else nullcontext(star)
    ) as source:
        aggregates_df = union_all(
            aggregate_views(source, table_views)
            for table_views in views_by_table.values()
        )
        if len(views_by_table) > 1 or Table.CALENDAR in views_by_table:
            names = _get_aggregate_names(views)
            aggregates_df = _collapse_by_key(
                aggregates_df, aggregates_df.drop(*names).columns, names
            )
        return (
            materialize(aggregates_df, "report")
            if source is not star or any(view.part for view in views)
            else aggregates_df
        )


def _combine_parts(
    aggregates_df: DataFrame,
    views: Sequence[AggregateView],
    part_keys: Sequence[Sequence[str]],
) -> DataFrame:
    """Join all parts to the report's rows, repeating each aggregate across keys that do not apply to it."""

    def select_part(part_index: int) -> DataFrame:
        part_df = aggregates_df.where(F.col(PART_COLUMN) == part_index)
        names = _get_aggregate_names(view for view in views if view.part == part_index)
        # A global aggregation returns one row, even for empty input.
        return (
            part_df.select(*part_keys[part_index], *names)
            if part_keys[part_index]
            else _collapse_by_key(part_df, (), names)
        )

    report_df = select_part(0)
    for part_index, join_keys in enumerate(part_keys[1:], start=1):
        if join_keys:
            report_df = splittable_join(
                report_df, select_part(part_index), join_keys, "left", nulls_match=True
            )
        else:
            report_df = with_totals(report_df, select_part(part_index))
    return report_df


def _get_aggregate_names(views: Iterable[AggregateView]) -> list[str]:
    return [name for view in views for name in view.aggregates.values()]


def _collapse_by_key(
    df: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Merge rows into one per key. Each column in ``names`` must have at most one non-null value per key."""
    return df.groupBy(*keys).agg(*(F.expr(f"max({name}) AS {name}") for name in names))
