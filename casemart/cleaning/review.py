"""Rule maintenance: find unmapped values, suggest labels for them and identify obsolete rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.cleaning.categories import CategoryCleaner
from casemart.functions.conditions import none_of
from casemart.functions.text import match_key
from casemart.operators.joins import splittable_join
from casemart.operators.spelling import fuzzy_join
from casemart.vocabulary import SENTINELS


def unmapped_entries(
    df: DataFrame, fields: Sequence[str], cleaner: CategoryCleaner
) -> DataFrame:
    """Unpivot ``fields`` into one ``(field, raw)`` row per unmapped value, keeping the other columns."""
    id_columns = [column for column in df.columns if column not in fields]
    entries = df.unpivot(id_columns, list(fields), "field", "raw").dropna(subset="raw")
    return (
        cleaner.clean_entries(entries, fields)
        .where(F.col("clean").isNull())
        .drop("clean")
    )


def variant_usage(entries: DataFrame, active_rules: DataFrame) -> DataFrame:
    """Return each variant rule with its ``status`` and the count of matching ``(field, raw)`` entries.

    In order of precedence, the status is "repeated" if an earlier rule has the same entry and target;
    "overruled" if that rule has a different target; "dangling" if the target is neither a label nor a
    sentinel; "unused" if no raw value matches; and otherwise "in_use".
    """
    join_keys = ["list_name", "entry"]
    variants = active_rules.where("kind = 'variant'")
    earliest_rules = variants.groupBy(*join_keys).agg(
        F.min(F.struct("entry_id", "target")).alias("earliest")
    )
    labels = active_rules.where("kind = 'label'").selectExpr(
        "list_name", "entry AS target"
    )
    usage_counts = (
        entries.select("field", match_key("raw"))
        .toDF(*join_keys)
        .groupBy(*join_keys)
        .count()
    )
    is_shadowed = F.col("entry_id") > F.col("earliest.entry_id")
    status = (
        F.when(
            is_shadowed & F.col("target").eqNullSafe(F.col("earliest.target")),
            "repeated",
        )
        .when(is_shadowed, "overruled")
        .when(
            F.col("is_label").isNull() & none_of("target", *SENTINELS).holds(),
            "dangling",
        )
        .when(F.col("count").isNull(), "unused")
        .otherwise("in_use")
    )
    return (
        splittable_join(
            variants, earliest_rules.join(usage_counts, join_keys, "left"), join_keys
        )
        .join(
            labels.distinct().withColumn("is_label", F.lit(True)),
            labels.columns,
            "left",
        )
        .select(
            "entry_id",
            *join_keys,
            "target",
            status.alias("status"),
            F.coalesce("count", F.lit(0)).alias("spellings"),
        )
    )


def suggest_labels(
    queue: DataFrame, active_rules: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest a label for each distinct ``(field, raw)`` by fuzzy matching known spellings.

    The edit distance must be at most ``max_edits`` and less than half the text's length; otherwise
    every short fragment would match some short code. Ties go to the earliest rule.
    ``suggestion`` and ``distance`` are null when there is no match.
    """
    known_spellings = active_rules.select(
        F.col("list_name").alias("field"),
        F.lower("entry").alias("spelling"),
        "entry_id",
        F.expr("if(kind = 'label', entry, target)").alias("suggestion"),
    )
    unmapped = queue.select("field", "raw", match_key("raw").alias("typed"))
    candidates = fuzzy_join(
        unmapped, known_spellings, "field", "typed", "spelling", max_edits
    ).where(F.col("distance") * 2 < F.length("typed"))
    ranked = candidates.select(
        "field", "raw", F.struct("distance", "entry_id", "suggestion")
    )
    return (
        ranked.toDF("field", "raw", "best")
        .unionByName(queue.select("field", "raw"), allowMissingColumns=True)
        .groupBy("field", "raw")
        .agg(F.min("best").alias("best"))
        .select("field", "raw", "best.suggestion", "best.distance")
    )
