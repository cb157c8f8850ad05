"""Incrementally sync a model with a new full extract.

The source has no created or updated timestamps, so changes are detected by comparing digests. Only cases and
clients with changed digests are reprocessed, and only their changed days are replaced. Each table is then
compared with its expected contents, and only the partitions that contain changes are rewritten.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.cleaning.postcodes import RAW_POSTCODE_COLUMN
from casemart.operators.checks import require_row_count, require_unique_key
from casemart.operators.differences import (
    find_changed_keys,
    count_changes,
    compute_group_digests,
)
from casemart.operators.grouping import union_all
from casemart.operators.selection import KeySet, semi_join_keys
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.parallel import parallel_map, run_parallel
from casemart.plans import flatten, refresh
from casemart.plans.columns import (
    CASE_ID_COLUMNS,
    CLIENT_KEY,
    DIM_CLIENT,
    DIM_ENQUIRY,
    DIMENSION_KEYS,
    ENQUIRY_KEY,
    FACT_ACTIONS,
    CLIENT_ID_COLUMNS,
)
from casemart.plans.conform import Conformer, CleaningMaps, staff_names
from casemart.plans.digests import (
    DIGEST_KEYS,
    DIGEST_KEY_BY_TABLE,
    SOURCE_DIGESTS,
    compute_source_digests,
)
from casemart.plans.refresh import STAGING_KEYS
from casemart.plans.staging import cast_references_to_string
from casemart.plans.stored_maps import (
    LOCATION_MAP,
    VALUE_MAPS,
    read_maps,
    recompute_maps,
)
from casemart.sources.extracts import Extracts
from casemart.storage.store import Transaction, Snapshot, Store, create_empty_df
from casemart.storage.workspace import ScratchSpace

CHANGE_LOG = "model_changes"
# Columns that are updated but excluded from the change log. They depend on the current date or on which of
# several accounts or clients is selected, so they can change without an edit to the source record.
UNLOGGED_COLUMNS = {
    "fact_actions": ("staff_site",),
    "dim_client": ("age_band",),
    "dim_enquiry": (CLIENT_KEY,),
}
ROW_KEYS = {"fact_actions": ENQUIRY_KEY, **DIMENSION_KEYS}

# With at most this many changed keys, the change log reads only the partitions that contain them.
_SMALL_KEY_SET_THRESHOLD = 20_000
_CHANGE_LOG_SCHEMA = "table_name string, row_key string, rows_removed long, rows_added long, rows_after long"


def sync_model(
    spark: SparkSession,
    extracts: Extracts,
    store: Store,
    options: Options = DEFAULT_OPTIONS,
    unlogged_columns: Mapping[str, Collection[str]] = UNLOGGED_COLUMNS,
) -> DataFrame:
    """Update an existing model to match a full refresh of ``extracts``, and publish it with a change log.

    The log has one row per changed ``table_name`` and ``row_key``, with ``rows_removed``, ``rows_added`` and
    the stored ``rows_after``. An update counts as one removal and one addition. Facts are logged by enquiry.
    Readers see the previous model until everything is written and validated. Unchanged tables are not
    rewritten.
    """
    previous = store.current()
    if "staging" not in previous.notes:
        raise FileNotFoundError(
            f"{store.folder} holds no refreshed model to bring up to date"
        )
    refresh.require_same_options(previous, options)
    with ScratchSpace(spark, "sync") as scratch, store.publishing() as txn:
        sync = _SyncRun(
            spark,
            flatten.apply_link_options(extracts, options),
            options,
            previous,
            txn,
            scratch,
        )
        staging = refresh.read_staging(spark, store, previous)
        interactions, days = sync.restage(
            staging["interactions"], sync.changed_records(staging)
        )
        sync.update_star(refresh.read_staging(spark, store, txn), interactions, days)
        logs = [
            sync.log(table, unlogged_columns.get(table, ()))
            for table in ROW_KEYS
            if table in sync.differing
        ]
        return txn.replace(
            CHANGE_LOG,
            union_all(
                [create_empty_df(spark, StructType.fromDDL(_CHANGE_LOG_SCHEMA)), *logs]
            ),
        )


class _SyncRun:
    """The steps of a single sync run. ``differing`` maps each changed table to the keys of its replaced rows."""

    def __init__(
        self,
        spark: SparkSession,
        extracts: Extracts,
        options: Options,
        previous: Snapshot,
        txn: Transaction,
        scratch: ScratchSpace,
    ):
        self._spark = spark
        self._extracts = extracts
        self._options = options
        self._before = previous
        self._model = txn
        self._scratch = scratch
        self.differing: dict[str, DataFrame] = {}

    def changed_records(self, staging: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the new digests and return the keys of the enquiries and clients whose digests changed.

        If the model has no digests, as after a date-based update, every record is treated as changed.
        """
        if self._before.has(SOURCE_DIGESTS):
            old_digests = self._before.read(SOURCE_DIGESTS)
        else:
            staged_keys = (
                staging[name].select(F.lit(name).alias("staged"), key)
                for name, key in DIGEST_KEY_BY_TABLE.items()
            )
            old_digests = union_all(staged_keys).withColumn(
                "digest", F.lit(None).cast("long")
            )
        new_digests = self._model.replace(
            SOURCE_DIGESTS, compute_source_digests(self._extracts)
        )
        changed_keys = self._scratch.materialize(
            find_changed_keys(old_digests, new_digests, DIGEST_KEYS), "changed"
        )
        return {
            name: changed_keys.where(F.col("staged") == name).select(key)
            for name, key in DIGEST_KEY_BY_TABLE.items()
        }

    def restage(
        self, existing_df: DataFrame, keys: Mapping[str, DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Restage the records with the given keys, using only their own source rows.

        Returns the new interactions for the days that differ from ``existing_df``, and the keys of those days.
        """
        case_extracts = self._extracts.referring_to(CASE_ID_COLUMNS, keys["enquiries"])
        client_extracts = self._extracts.referring_to(
            CLIENT_ID_COLUMNS, keys["clients"]
        )

        def build_staging_table(name: str, source: Extracts) -> DataFrame:
            return self._scratch.materialize(
                refresh.get_staging_builders(source, self._options)[name](), name
            )

        def restage_if_changed(
            name: str, df: DataFrame, changed_keys: DataFrame
        ) -> None:
            if not changed_keys.isEmpty():
                refresh.restage(self._model, name, df, changed_keys)

        def restage_interactions() -> tuple[DataFrame, DataFrame]:
            expected_df = build_staging_table("interactions", case_extracts)
            days = self._differing_keys(
                semi_join_keys(existing_df, keys["enquiries"]),
                expected_df,
                STAGING_KEYS["interactions"],
            )
            changed_df = self._scratch.materialize(
                semi_join_keys(expected_df, days), "changed-interactions"
            )
            restage_if_changed("interactions", changed_df, days)
            return changed_df, days

        return run_parallel(
            self._spark,
            restage_interactions,
            lambda: restage_if_changed(
                "enquiries",
                build_staging_table("enquiries", case_extracts),
                keys["enquiries"],
            ),
            lambda: restage_if_changed(
                "clients",
                build_staging_table("clients", client_extracts),
                keys["clients"],
            ),
        )[0]

    def update_star(
        self, staging: Mapping[str, DataFrame], interactions: DataFrame, days: DataFrame
    ) -> None:
        """Reconcile the cleaning maps and the five star tables, given the restaged ``interactions`` for ``days``.

        Dimensions are compared in full, by digest, as a birthday or a new rule can change rows with no source change.
        """
        txn, enquiries = self._model, staging["enquiries"]
        clients = refresh.served_clients(
            staging["clients"], staging["interactions"], self._scratch
        )
        maps = self._update_maps([interactions, clients, enquiries]).split(
            self._scratch
        )
        conform = partial(
            refresh.conformed, Conformer(self._extracts, self._options, maps)
        )

        def sync_facts() -> None:
            affected_df, affected_keys = self._with_relabelled(
                staging["interactions"], interactions, days
            )
            affected_keys = refresh.with_year(
                txn, cast_references_to_string(affected_keys)
            )
            existing_df = semi_join_keys(
                self._before.read_near("fact_actions", affected_keys), affected_keys
            )
            self._reconcile(
                "fact_actions",
                refresh.with_year(txn, conform(affected_df, FACT_ACTIONS)),
                affected_keys.columns,
                existing_df,
            )
            (expected_count,) = txn.read(SOURCE_DIGESTS).agg(F.sum("n_rows")).first()
            require_row_count(
                txn.row_count("fact_actions"), expected_count or 0, "fact_actions"
            )

        def sync_dimension(table: str, expected_df: DataFrame) -> None:
            self._reconcile(table, expected_df, [DIMENSION_KEYS[table]])
            if table in self.differing:
                require_unique_key(
                    txn.read_near(table, self.differing[table]),
                    DIMENSION_KEYS[table],
                    table,
                )

        run_parallel(
            self._spark,
            sync_facts,
            lambda: sync_dimension(
                "dim_client",
                self._scratch.materialize(conform(clients, DIM_CLIENT), "dim_client"),
            ),
            lambda: sync_dimension("dim_enquiry", conform(enquiries, DIM_ENQUIRY)),
            lambda: sync_dimension(
                "dim_staff", staff_names(self._extracts.live_rows("staff"))
            ),
        )
        refresh.align_buckets(txn)
        sync_dimension("dim_date", refresh.build_calendar_from_model(txn))

    def log(self, table: str, unlogged_columns: Collection[str]) -> DataFrame:
        """Count the rows removed and added per key by comparing the stored table before and after the sync."""
        key = ROW_KEYS[table]
        changed_keys = self.differing[table]
        key_set = KeySet(changed_keys)

        def read_for_comparison(snapshot: Snapshot) -> DataFrame:
            """Read the rows to compare. Prefilter false positives cancel out if both snapshots are read in full."""
            if key_set.count <= _SMALL_KEY_SET_THRESHOLD:
                return key_set.matching(snapshot.read_near(table, changed_keys)).drop(
                    *unlogged_columns
                )
            return key_set.split(snapshot.read(table))[0].drop(*unlogged_columns)

        before_df = read_for_comparison(self._before)
        after_df = read_for_comparison(self._model)
        keys = changed_keys.select(key)
        row_counts = (
            KeySet(keys)
            .split(self._model.read_near(table, keys))[0]
            .groupBy(key)
            .count()
        )
        return (
            count_changes(before_df, after_df, key)
            .join(row_counts, key, "left")
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("row_key"),
                "rows_removed",
                "rows_added",
                F.coalesce("count", F.lit(0)).alias("rows_after"),
            )
        )

    def _update_maps(self, staged_dfs: Sequence[DataFrame]) -> CleaningMaps:
        new_maps = recompute_maps(
            self._before, staged_dfs, Conformer(self._extracts, self._options)
        )
        tables = {
            VALUE_MAPS: (new_maps.values, ["field", "raw"]),
            LOCATION_MAP: (new_maps.locations, [RAW_POSTCODE_COLUMN]),
        }

        def sync_map(table: str) -> None:
            df, key_columns = tables[table]
            self._reconcile(table, self._scratch.materialize(df, table), key_columns)

        parallel_map(self._spark, sync_map, tables)
        return read_maps(self._model)

    def _with_relabelled(
        self, staged_df: DataFrame, changed_df: DataFrame, days: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Extend the changed rows and ``days`` to cover days with an action type whose mapping has changed."""
        if VALUE_MAPS not in self.differing:
            return changed_df, days
        old_mappings = semi_join_keys(
            self._before.read(VALUE_MAPS), self.differing[VALUE_MAPS]
        )
        remapped_types = old_mappings.where("field = 'action_type'").select(
            F.col("raw").alias("action_type")
        )
        if remapped_types.isEmpty():
            return changed_df, days
        affected_days = (
            semi_join_keys(staged_df, remapped_types)
            .select(*days.columns)
            .union(days)
            .distinct()
        )
        affected_days = self._scratch.materialize(affected_days, "relabelled-days")
        return (
            self._scratch.materialize(
                semi_join_keys(staged_df, affected_days), "relabelled"
            ),
            affected_days,
        )

    def _reconcile(
        self,
        table: str,
        expected_df: DataFrame,
        key_columns: Sequence[str],
        existing_df: DataFrame | None = None,
    ) -> None:
        """Merge in ``expected_df`` for keys whose rows differ from ``existing_df`` (default: the whole table)."""
        changed_keys = self._differing_keys(
            self._before.read(table) if existing_df is None else existing_df,
            expected_df,
            key_columns,
        )
        if not changed_keys.isEmpty():
            self.differing[table] = changed_keys
            self._model.merge(
                table, semi_join_keys(expected_df, changed_keys), changed_keys
            )

    def _differing_keys(
        self, existing_df: DataFrame, expected_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        digests = (
            compute_group_digests(df.select(*existing_df.columns), key_columns)
            for df in (existing_df, expected_df)
        )
        return self._scratch.materialize(
            find_changed_keys(*digests, key_columns), "differing"
        )
