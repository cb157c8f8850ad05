"""Operators for entity-attribute-value (EAV) tables of ``(entity, field, value)`` rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import source_key


def pivot_attributes(
    attributes_df: DataFrame,
    entity_key: str,
    fields: Mapping[str, str],
    *,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Pivot to one row per entity and one column per field. ``fields`` maps column names to field names.

    Field matching ignores case and trailing spaces. Conflicting values resolve to the maximum.
    Unlisted fields are filtered out before the shuffle unless ``keep_unlisted`` is set, in which case
    entities with only unlisted fields get a row of nulls.
    """
    field_names = [field.lower() for field in fields.values()]
    # Comparing an integer index once per column is cheaper than comparing the field name.
    field_index = F.array_position(F.lit(field_names), source_key("field"))
    indexed_df = attributes_df.select(entity_key, field_index.alias("slot"), "value")
    if not keep_unlisted:
        indexed_df = indexed_df.where("slot > 0")
    agg_exprs = [
        F.expr(f"max(if(slot = {field_names.index(name) + 1}, value, NULL))").alias(
            column
        )
        for column, name in zip(fields, field_names)
    ]
    return indexed_df.groupBy(entity_key).agg(*agg_exprs)


def find_conflicting_values(attributes_df: DataFrame, entity_key: str) -> DataFrame:
    """Return entity fields with multiple distinct non-null values, along with the value the pivot keeps."""
    return (
        attributes_df.dropna(subset="value")
        .select(entity_key, source_key("field").alias("field"), "value")
        .distinct()
        .groupBy(entity_key, "field")
        .agg(F.count("*").alias("distinct_values"), F.max("value").alias("kept_value"))
        .where("distinct_values > 1")
    )
