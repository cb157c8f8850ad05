"""Resolve the value in effect on each day from validity periods that may overlap.

Rows are aggregated to one per key and day before any window, so window partitions are bounded by the date range.
No day is compared against every period of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join

# Offset that puts every day number strictly between 0 and 2 * _EPOCH, the sentinels for open-ended periods.
_EPOCH = 1 << 27


def max_rank_by_day(periods_df: DataFrame, key: str) -> DataFrame:
    """Return the maximum ``rank`` in effect from each ``valid_from``, or null if no period is active.

    Periods are half-open intervals ``[valid_from, valid_to)``, and a null bound means unbounded.
    The result has a row for every day on which one of the key's periods starts or ends.

    Each period is assigned to the smallest aligned block of 2 ** n days that contains it, so it spans the
    block's midpoint. The maximum rank covering a day is then a running maximum towards that midpoint.
    """
    first_day = F.coalesce(F.unix_date("valid_from") + _EPOCH, F.lit(0)).alias("first")
    last_day = (
        F.coalesce(F.unix_date("valid_to") + _EPOCH, F.lit(2 * _EPOCH)) - 1
    ).alias("last")
    intervals_df = periods_df.select(key, "rank", first_day, last_day).where(
        "first <= last"
    )
    intervals_df = intervals_df.withColumn(
        "level", F.expr("length(bin(first ^ last)) - 1")
    )
    endpoints_df = intervals_df.selectExpr(
        key, "level", "rank", "explode(array(first, last)) AS day"
    )
    change_days_df = (
        intervals_df.selectExpr(key, "explode(array(first, last + 1)) AS day")
        .where(f"day < {2 * _EPOCH}")
        .distinct()
    )
    probes_df = splittable_join(
        change_days_df, intervals_df.select(key, "level").distinct(), key
    ).withColumn("asked", F.lit(True))
    events_df = (
        union_all([endpoints_df, probes_df])
        .groupBy(key, "level", "day")
        .agg(*(F.max(c).alias(c) for c in ("rank", "asked")))
    )

    half_block = "shiftright(day, level)"
    midpoint_window = Window.partitionBy(key, "level", F.expr(half_block)).orderBy(
        F.expr(f"if({half_block} % 2 = 0, day, -day)")
    )
    level_ranks_df = events_df.withColumn(
        "rank", F.max("rank").over(midpoint_window)
    ).where("asked")
    valid_from = F.when(
        F.col("day") > 0, F.date_from_unix_date(F.col("day") - _EPOCH)
    ).alias("valid_from")
    return level_ranks_df.groupBy(key, valid_from).agg(F.max("rank").alias("rank"))


def merge_consecutive_runs(
    timeline_df: DataFrame, key: str, value_column: str
) -> DataFrame:
    """Merge consecutive rows with equal ``value_column`` into runs, setting ``valid_to`` to the next run's start."""
    window = Window.partitionBy(key).orderBy("valid_from")
    is_run_start = (
        ~F.lag(F.struct(value_column)).over(window).eqNullSafe(F.struct(value_column))
    )
    run_starts_df = timeline_df.withColumn("_is_new", is_run_start).where("_is_new")
    return run_starts_df.select(
        key,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        value_column,
    )


def join_runs_as_of(
    days: DataFrame, runs_df: DataFrame, key: str, as_of_date: Column
) -> DataFrame:
    """Add the ``run`` in effect on ``as_of_date``, or null for a null date. Rows must be unique by key and date."""
    run_starts_df = runs_df.select(
        key,
        F.col("valid_from").alias("_day"),
        F.struct(*runs_df.drop(key).columns).alias("run"),
    )
    window = Window.partitionBy(key).orderBy("_day", F.isnull("run"))
    latest_run = F.when(
        F.col("_day").isNotNull(), F.last("run", ignorenulls=True).over(window)
    )
    combined_df = union_all(
        [days.withColumn("_day", as_of_date), run_starts_df]
    ).withColumn("_latest", latest_run)
    return combined_df.where("run IS NULL").select(
        *days.columns, F.col("_latest").alias("run")
    )
