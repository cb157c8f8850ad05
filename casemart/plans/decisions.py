"""Apply manual mapping decisions for unmapped values to a published model.

A decision maps one staged value of one field, matched exactly, to a clean label or signal. Decisions are
stored with the model, so they persist across refreshes. Applying them requires only the model and its staging tables.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.cleaning.categories import (
    ACTION_CATEGORIES,
    AGENCY_CATEGORIES,
    ALL_CATEGORIES,
    CLIENT_CATEGORIES,
    ENQUIRY_CATEGORIES,
)
from casemart.operators.checks import DataCheckError, require_row_count
from casemart.operators.grouping import union_all
from casemart.operators.selection import KeySet, semi_join_keys
from casemart.parallel import run_parallel
from casemart.plans.columns import CLIENT_KEY, ENQUIRY_KEY, FACT_ACTIONS
from casemart.plans.conform import Conformer
from casemart.plans.records import filter_requested
from casemart.plans.refresh import STAGING_KEYS, conformed, merge_facts, read_staging
from casemart.plans.staging import cast_references_to_string
from casemart.plans.stored_maps import DECISIONS, VALUE_MAPS, read_maps, with_decisions
from casemart.sources.extracts import Extracts
from casemart.sources.schemas import TEXT, SourceTable
from casemart.storage.store import Transaction, Snapshot, Store
from casemart.storage.workspace import ScratchSpace

DECISION_SHEET = SourceTable(DECISIONS, {"field": TEXT, "raw": TEXT, "clean": TEXT})


def apply_decisions(
    spark: SparkSession, store: Store, decisions: DataFrame
) -> DataFrame:
    """Atomically publish ``(field, raw, clean)`` decisions along with the affected value maps and tables.

    Decisions are upserted on ``(field, raw)``. If none are new, nothing is written. Returns ``rows_before``
    and ``rows_after`` for each ``field`` and ``clean`` value, counted from the stored tables.
    """
    previous_snapshot = store.current()
    with ScratchSpace(spark, "decisions") as scratch:
        new = scratch.materialize(
            decisions.select(*DECISION_SHEET.columns).distinct(), "given"
        )
        _validate_decisions(new)
        if previous_snapshot.has(DECISIONS):
            new = new.subtract(previous_snapshot.read(DECISIONS))
        fields = [field for (field,) in new.select("field").distinct().collect()]
        if fields:
            with store.publishing() as model:
                model.merge(DECISIONS, new, new.select("field", "raw"))
                model.replace(VALUE_MAPS, with_decisions(model.read(VALUE_MAPS), model))
                _clean_again(spark, store, model, new, fields, scratch)

    counts = union_all(
        [
            _value_counts(previous_snapshot, "rows_before"),
            _value_counts(store.current(), "rows_after"),
        ]
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    )
    return counts.groupBy("field", "clean").agg(*totals)


def _validate_decisions(decisions: DataFrame) -> None:
    counts = decisions.groupBy("field", "raw").agg(
        F.count("*").alias("given"), F.count("clean").alias("filled")
    )
    is_valid = F.col("field").isin(*ALL_CATEGORIES) & F.expr(
        "raw IS NOT NULL AND given = 1 AND filled = 1"
    )
    for field, raw, *_ in counts.where(~F.coalesce(is_valid, F.lit(False))).take(1):
        raise DataCheckError(
            f"the decision on {field}: {raw!r} needs a cleaned field, a value and one outcome"
        )


def _clean_again(
    spark: SparkSession,
    store: Store,
    model: Transaction,
    new: DataFrame,
    fields: Collection[str],
    scratch: ScratchSpace,
) -> None:
    """Reprocess the staged records that match a new decision and merge them into the model."""
    staging = read_staging(spark, store, model)
    maps = read_maps(model).split(scratch)
    decision_keys = KeySet(new.select("field", "raw"))

    def find_affected_keys(table: str, columns: list[str]) -> DataFrame:
        """Materialize the affected keys, since finding them takes a full scan and a merge reads them repeatedly."""
        keys = list(STAGING_KEYS[table])
        unpivoted = staging[table].unpivot(keys, columns, "field", "raw")
        return scratch.materialize(
            decision_keys.matching(unpivoted).select(*keys).distinct(), "affected"
        )

    def update_dimension(
        name: str, table: str, key: str, categories: Collection[str]
    ) -> None:
        if columns := filter_requested(fields, categories):
            keys = find_affected_keys(table, columns)
            existing = semi_join_keys(
                model.read(name).drop(*columns), cast_references_to_string(keys)
            )
            cleaned = cast_references_to_string(
                maps.clean_columns(
                    semi_join_keys(staging[table].select(key, *columns), keys), columns
                )
            )
            model.merge(
                name, existing.join(cleaned, key), cast_references_to_string(keys)
            )

    def update_facts() -> None:
        if "action_type" in fields:
            case_days = find_affected_keys("interactions", ["action_type"])
            expected_count = model.row_count("fact_actions")
            staged = semi_join_keys(staging["interactions"], case_days)
            conformer = Conformer(Extracts.from_frames({}), maps=maps)
            merge_facts(model, conformed(conformer, staged, FACT_ACTIONS), case_days)
            require_row_count(
                model.row_count("fact_actions"), expected_count, "fact_actions"
            )

    run_parallel(
        spark,
        update_facts,
        lambda: update_dimension(
            "dim_client", "clients", CLIENT_KEY, CLIENT_CATEGORIES
        ),
        lambda: update_dimension(
            "dim_enquiry", "enquiries", ENQUIRY_KEY, ENQUIRY_CATEGORIES
        ),
    )


def _value_counts(model: Snapshot, name: str) -> DataFrame:
    """Count stored rows per field and clean value. Agencies are stored raw, so they are mapped here."""
    categories_by_table = {
        "dim_client": CLIENT_CATEGORIES,
        "dim_enquiry": ENQUIRY_CATEGORIES,
        "fact_actions": ACTION_CATEGORIES,
    }
    unpivoted = union_all(
        model.read(table).unpivot([], list(columns), "field", "raw")
        for table, columns in categories_by_table.items()
    )
    is_agency = F.col("field").isin(*AGENCY_CATEGORIES)
    counts = (
        unpivoted.where(~is_agency | F.col("raw").isNotNull())
        .groupBy("field", "raw")
        .agg(F.count("*").alias(name))
    )
    clean = F.when(is_agency, F.col("clean")).otherwise(F.col("raw")).alias("clean")
    return counts.join(model.read(VALUE_MAPS), ["field", "raw"], "left").select(
        "field", clean, name
    )
