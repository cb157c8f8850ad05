"""Safe division, growth rates and percentage formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(
    numerator: Column | str, denominator: Column | str, fallback: float | None = 0.0
) -> Column:
    """Divide two columns, returning ``fallback`` if either is null or the denominator is zero."""
    quotient = F.try_divide(numerator, denominator)
    # Adding zero normalises -0.0 (zero divided by a negative number) to 0.0.
    return F.coalesce(quotient + 0.0, F.lit(fallback))


def growth(now: Column, before: Column) -> Column:
    """Return the relative change as a fraction, or 0 if ``before`` is zero or either value is null."""
    return safe_ratio(now - before, before)


def format_growth(change: Column) -> Column:
    """Format a fraction as a percentage, such as "▲ 12.5%", "▼ 3.0%" or "0.0%".

    Casting to decimal ensures that ties round up regardless of their floating-point representation.
    """
    percent = F.round(F.abs(change).cast("decimal(34, 15)") * 100, 1)
    arrow = F.when(change > 0, "▲ ").when(change < 0, "▼ ").otherwise("")
    return F.concat(arrow, percent.cast("string"), F.lit("%"))
