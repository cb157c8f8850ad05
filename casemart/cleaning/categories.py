"""Map raw category values to controlled lists using table-driven rules."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions import gender
from casemart.functions.text import is_blank, match_key
from casemart.operators.joins import add_lookup_columns
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.vocabulary import INVALID, MISSING, UNDISCLOSED

# Staged columns that have a controlled list of the same name.
CLIENT_CATEGORIES = (
    "gender",
    "nationality",
    "ethnic_origin",
    "spoken_language",
    "employment_status",
    "housing_status",
    "housing_provider",
    "client_immigration_status",
)
ENQUIRY_CATEGORIES = ("enquiry_immigration_status",)
AGENCY_CATEGORIES = ("referral_agency", "signpost_agency")
ACTION_CATEGORIES = ("action_type", *AGENCY_CATEGORIES)
ALL_CATEGORIES = CLIENT_CATEGORIES + ENQUIRY_CATEGORIES + ACTION_CATEGORIES


class _CategoryColumn:
    """A column to clean, where ``list_name`` selects one of ``lists`` for each row.

    The other attributes are temporary column names: the value's match key, that key without
    punctuation, and the rules matching each key.
    """

    def __init__(self, column: str, list_name: Column, lists: Collection[str]):
        self.column = column
        self.list_name = list_name
        self.lists = lists
        self.key = f"_{column}_key"
        self.rule = f"_{column}_rule"
        self.bare = f"_{column}_bare"
        self.bare_rule = f"_{column}_bare_rule"


class CategoryCleaner:
    """Cleans category values using the labels, variants and spellings of each controlled list.

    A value maps to the first of these that applies:

    1. itself, if it is a label;
    2. "Missing entry", if it is null or blank;
    3. the target of the earliest variant rule for its trimmed, lower-case form;
    4. null, which puts it in the review queue.

    There are some exceptions. A blank action type is missing even if listed, and an employment
    status of "none" also counts as missing. A null agency stays null, since most actions involve no
    agency. Gender has its own rule precedence and also uses keyword matching.

    All lists share one lookup table with unique keys, so the join never duplicates rows, and a plan
    that cleans many columns builds the table once.
    """

    def __init__(self, active_rules: DataFrame, options: Options = DEFAULT_OPTIONS):
        """``active_rules`` are the live rows of ``lookup_values``."""
        self._rules = active_rules
        self._options = options

    def clean_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace each column with its clean value, using the controlled list of the same name."""
        categories = [
            _CategoryColumn(column, F.lit(column), [column]) for column in columns
        ]
        cleaned = {category.column: self._clean(category) for category in categories}
        return self._with_rules(df, categories).withColumns(cleaned).select(*df.columns)

    def clean_entries(self, entries: DataFrame, fields: Collection[str]) -> DataFrame:
        """Add a ``clean`` column to ``(field, raw)`` rows. Each ``field`` must be in ``fields``."""
        category = _CategoryColumn("raw", F.col("field"), fields)
        clean = self._clean(category).alias("clean")
        return self._with_rules(entries, [category]).select(*entries.columns, clean)

    def _clean(self, category: _CategoryColumn) -> Column:
        if "gender" not in category.lists:
            return self._by_list(category)
        is_gender = category.list_name == "gender"
        return F.when(is_gender, self._by_wording(category)).otherwise(
            self._by_list(category)
        )

    def _by_list(self, category: _CategoryColumn) -> Column:
        raw = F.col(category.column)
        key = F.col(category.key)
        rule = F.col(category.rule)
        is_missing = key.isNull() | (key == "")
        is_label = F.array_contains(rule["labels"], raw)
        if "action_type" in category.lists:
            is_label &= ~(is_missing & (category.list_name == "action_type"))
        if "employment_status" in category.lists:
            is_missing |= (key == "none") & (category.list_name == "employment_status")
        if set(AGENCY_CATEGORIES) & set(category.lists):
            is_missing &= raw.isNotNull() | ~category.list_name.isin(*AGENCY_CATEGORIES)

        clean = F.when(is_label, raw).when(is_missing, MISSING)
        if self._options.labels_ignore_case:
            clean = clean.when(F.size(rule["labels"]) > 0, F.array_min(rule["labels"]))
        return clean.otherwise(rule["variant"]["target"])

    def _by_wording(self, category: _CategoryColumn) -> Column:
        key = F.col(category.key)
        stripped_key = F.col(category.bare)
        variant = F.col(category.rule)["variant"]
        spelling = F.col(category.bare_rule)["spelling"]
        whole_words = self._options.whole_word_gender_cues
        return (
            F.when(key.isNull() | (key == ""), MISSING)
            .when(gender.is_prefer_not_to_say(key), UNDISCLOSED)
            .when(variant.isNotNull(), variant["target"])
            .when(gender.is_wrong_field_value(key), INVALID)
            .when(spelling.isNotNull(), spelling["target"])
            .otherwise(
                gender.infer_gender_label(stripped_key, whole_word_cues=whole_words)
            )
        )

    def _with_rules(
        self, df: DataFrame, categories: Sequence[_CategoryColumn]
    ) -> DataFrame:
        """Add the temporary match key and rule columns for each category."""
        df = df.withColumns(
            {category.key: match_key(category.column) for category in categories}
        )
        lookup_keys = {
            category.rule: _lookup_key(category.list_name, category.key)
            for category in categories
        }
        for category in categories:
            if "gender" in category.lists:
                stripped_key = F.when(
                    category.list_name == "gender",
                    gender.strip_punctuation(category.key),
                )
                df = df.withColumn(category.bare, stripped_key)
                lookup_keys[category.bare_rule] = _lookup_key(
                    category.list_name, category.bare
                )
        return add_lookup_columns(df, self._table, lookup_keys)

    @cached_property
    def _table(self) -> DataFrame:
        """Lookup table of the matching labels and earliest variant and spelling per list and key."""
        kind, entry = F.col("kind"), F.col("entry")
        key = F.when(kind == "label", match_key(entry)).otherwise(entry)
        earliest_rules = [
            F.min(F.when(kind == name, F.struct("entry_id", "target"))).alias(name)
            for name in ("variant", "spelling")
        ]
        labels = F.collect_set(F.when(kind == "label", entry)).alias("labels")
        return self._rules.groupBy(_lookup_key("list_name", key)).agg(
            F.struct(labels, *earliest_rules)
        )


def _lookup_key(list_name: Column | str, key: Column | str) -> Column:
    # Keys never contain control characters, so one is safe to use as a delimiter.
    return F.concat(list_name, F.lit("\x1f"), key)


def mark_blanks_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace blanks with ``MISSING`` in columns that have no controlled list."""
    return df.withColumns(
        {
            name: F.when(is_blank(F.col(name)), MISSING).otherwise(F.col(name))
            for name in columns
        }
    )


def distinct_raw_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot ``fields`` into distinct ``(field, raw)`` pairs. Nulls are kept, except for agencies."""
    entries = df.unpivot([], list(fields), "field", "raw")
    is_null_agency = F.col("field").isin(*AGENCY_CATEGORIES) & F.col("raw").isNull()
    return entries.where(~is_null_agency).distinct()


def sort_value_map(value_map: DataFrame) -> DataFrame:
    """Sort a value map by field, clean value and raw value, with each field's unmapped values first."""
    return value_map.orderBy(
        *(c for c in ("field", "clean", "raw") if c in value_map.columns)
    )


def apply_value_map(
    df: DataFrame, columns: Sequence[str], value_map: DataFrame
) -> DataFrame:
    """Replace each column's values using a null-safe lookup in a ``(field, raw, clean)`` map."""

    def build_join_key(field: Column, raw_column: str) -> Column:
        return F.concat_ws("\x1f", field, raw_column)

    lookup = value_map.select(build_join_key(F.col("field"), "raw"), "clean")
    joined = add_lookup_columns(
        df,
        lookup,
        {
            f"_{column}_clean": build_join_key(F.lit(column), column)
            for column in columns
        },
    )
    return joined.select(
        *(F.col(f"_{c}_clean").alias(c) if c in columns else c for c in df.columns)
    )
