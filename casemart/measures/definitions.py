"""Measure definitions: aggregates over one star schema table, and formulas over other measures.

A report's grouping keys and filters apply to an aggregate as follows, and are otherwise ignored:

=========  ===================  ======  =======  ==================  ============
Table      Calendar             Client  Enquiry  Staff name          Fact columns
=========  ===================  ======  =======  ==================  ============
facts      action date          yes     yes      ``action_by``       yes
enquiries  after ``dated_by``   no      yes      ``credited_to``     no
clients    no                   yes     no       ``credited_to``     no
staff      no                   no      no       yes                 no
calendar   yes                  no      no       no                  no
=========  ===================  ======  =======  ==================  ============
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from enum import Enum, StrEnum, auto
from functools import partial

from pyspark.sql import Column

from casemart.functions import ratios
from casemart.functions.conditions import Condition


class Table(Enum):
    FACTS = auto()
    ENQUIRIES = auto()
    CLIENTS = auto()
    STAFF = auto()
    CALENDAR = auto()


class DateWindow(StrEnum):
    """The dates an aggregate covers, relative to the report row's period."""

    OWN = auto()
    YEAR_EARLIER = auto()
    ALL_MONTHS = auto()


class Measure(ABC):
    """A numeric value computed per report row. Measures are immutable: modifiers return a new measure."""

    @abstractmethod
    def aggregates(self) -> Iterator[Aggregate]:
        """Yield the aggregates this measure depends on."""

    @abstractmethod
    def value(self, aggregate_columns: Mapping[Aggregate, Column]) -> Column:
        """Build the measure's column expression from the result columns of its aggregates."""

    @abstractmethod
    def _changed(self, transform: Callable[[Aggregate], Aggregate]) -> Measure:
        """Return a copy of the measure with ``transform`` applied to each of its aggregates."""

    def narrowed(self, condition: Condition) -> Measure:
        """Filter rows by ``condition`` in addition to the report's grouping and filters."""
        return self._changed(lambda agg: replace(agg, tests=(*agg.tests, condition)))

    def ignoring(self, *columns: str) -> Measure:
        """Ignore the report's grouping and filters on these columns."""
        return self._changed(
            lambda agg: replace(agg, ignores=agg.ignores.union(columns))
        )

    def only(self, condition: Condition) -> Measure:
        """Filter rows by ``condition``, overriding the report's grouping and filters on its columns."""
        return self.ignoring(*condition.columns).narrowed(condition)

    def ungrouped(self) -> Measure:
        """Ignore the report's grouping but keep its filters."""
        return self._changed(partial(replace, grouped=False))

    def dated_by(self, column: str) -> Measure:
        """Assign rows to calendar periods using this date column."""
        return self._changed(partial(replace, date_role=column))

    def credited_to(self, column: str) -> Measure:
        """Attribute rows to the staff member named in this column."""
        return self._changed(partial(replace, staff_role=column))

    def last_year(self) -> Measure:
        """Evaluate over each report row's dates shifted back one year."""
        return self._changed(partial(replace, days=DateWindow.YEAR_EARLIER))

    def in_all_months(self) -> Measure:
        """Ignore month grouping and filters, but stay within each report row's financial years."""
        return self._changed(partial(replace, days=DateWindow.ALL_MONTHS))

    def per(self, divisor: Measure, fallback: float | None = 0.0) -> Measure:
        """Divide by another measure, returning ``fallback`` when the divisor is zero."""
        return Formula(partial(ratios.safe_ratio, fallback=fallback), (self, divisor))

    def share_of(self, total: Measure) -> Measure:
        """Divide by ``total``, a broader version of the measure that adds no rows to the report."""
        return self.per(total._changed(partial(replace, adds_rows=False)))

    def growth(self) -> Measure:
        """Return year-over-year growth as a fraction, or 0 when the prior-year value is 0."""
        return Formula(ratios.growth, (self, self.last_year()))

    def __add__(self, other: Measure) -> Measure:
        return Formula(operator.add, (self, other))

    def __sub__(self, other: Measure) -> Measure:
        return Formula(operator.sub, (self, other))


@dataclass(frozen=True)
class Aggregate(Measure):
    """A single Spark SQL aggregate function over one table.

    Attributes:
        sql: The aggregate expression. On facts it may reference the totals ``actions`` and ``minutes``.
        reads: Any other columns the expression references.
        empty: The default value when no rows match.
    """

    table: Table
    sql: str
    reads: tuple[str, ...] = ()
    empty: int | None = 0
    date_role: str | None = None
    staff_role: str | None = None
    tests: tuple[Condition, ...] = ()
    ignores: frozenset[str] = frozenset()
    days: DateWindow = DateWindow.OWN
    grouped: bool = True
    adds_rows: bool = True

    def aggregates(self) -> Iterator[Aggregate]:
        yield self

    def value(self, aggregate_columns: Mapping[Aggregate, Column]) -> Column:
        return aggregate_columns[self]

    def _changed(self, transform: Callable[[Aggregate], Aggregate]) -> Measure:
        return transform(self)


@dataclass(frozen=True)
class Formula(Measure):
    """A measure derived by applying a column function to other measures."""

    function: Callable[..., Column]
    operands: tuple[Measure, ...]

    def aggregates(self) -> Iterator[Aggregate]:
        for operand in self.operands:
            yield from operand.aggregates()

    def value(self, aggregate_columns: Mapping[Aggregate, Column]) -> Column:
        return self.function(
            *(operand.value(aggregate_columns) for operand in self.operands)
        )

    def _changed(self, transform: Callable[[Aggregate], Aggregate]) -> Measure:
        return Formula(
            self.function,
            tuple(operand._changed(transform) for operand in self.operands),
        )


def fact_aggregate(sql: str, *input_columns: str) -> Measure:
    """Create a fact table aggregate, dated by ``action_date`` and attributed to ``action_by``."""
    return Aggregate(
        Table.FACTS, sql, input_columns, date_role="action_date", staff_role="action_by"
    )
