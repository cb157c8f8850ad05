"""Row predicates that expose the columns they reference.

Reports use those columns to decide which filters apply to a measure. Every predicate is true or
false, never null, so it can be negated safely.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Any, Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(Protocol):
    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that the predicate references."""

    def holds(self) -> Column:
        """Return a boolean column that is true for matching rows."""


@dataclass(frozen=True)
class OneOf:
    column: str
    values: tuple[Any, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def holds(self) -> Column:
        value = F.col(self.column)
        is_match = value.isin([v for v in self.values if v is not None])
        return (
            value.isNull() | is_match
            if None in self.values
            else value.isNotNull() & is_match
        )


@dataclass(frozen=True)
class Between:
    column: str
    low: Any
    high: Any

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def holds(self) -> Column:
        value = F.col(self.column)
        return value.isNotNull() & value.between(self.low, self.high)


@dataclass(frozen=True)
class AnyEquals:
    columns: tuple[str, ...]
    value: Any

    def holds(self) -> Column:
        return reduce(
            or_, (F.col(column).eqNullSafe(self.value) for column in self.columns)
        )


@dataclass(frozen=True)
class Not:
    condition: Condition

    @property
    def columns(self) -> tuple[str, ...]:
        return self.condition.columns

    def holds(self) -> Column:
        return ~self.condition.holds()


def one_of(column: str, *values: Any) -> Condition:
    """Match rows where the column is in ``values``. Include ``None`` to match nulls."""
    return OneOf(column, values)


def none_of(column: str, *values: Any) -> Condition:
    """Match rows where the column is not in ``values``. Nulls match unless ``None`` is included."""
    return Not(OneOf(column, values))


def between(column: str, low: Any, high: Any) -> Condition:
    """Match rows where the column is between ``low`` and ``high``, inclusive."""
    return Between(column, low, high)


def any_column_equals(columns: Iterable[str], value: Any) -> Condition:
    """Match rows where at least one of the columns equals ``value``."""
    return AnyEquals(tuple(columns), value)


def all_conditions_hold(conditions: Iterable[Condition]) -> Column:
    """Combine the conditions with AND. The result is true if there are none."""
    return reduce(and_, (condition.holds() for condition in conditions), F.lit(True))
