"""Full refresh: build, validate and publish the star schema from the extracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.functions.dates import FiscalCalendar
from casemart.operators.checks import require_row_count, require_unique_key
from casemart.operators.grouping import union_all
from casemart.operators.joins import can_broadcast
from casemart.operators.selection import anti_join_keys
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.parallel import parallel_map, run_parallel
from casemart.plans import flatten, records
from casemart.plans.columns import (
    CLIENT_KEY,
    DIM_CLIENT,
    DIM_ENQUIRY,
    DIMENSION_KEYS,
    ENQUIRY_KEY,
    FACT_ACTIONS,
)
from casemart.plans.conform import (
    Conformer,
    build_date_dimension,
    staff_names,
    get_required_staged_columns,
)
from casemart.plans.digests import SOURCE_DIGESTS, compute_source_digests
from casemart.plans.staging import (
    cast_references_to_string,
    stage,
    build_staff_name_map,
)
from casemart.plans.stored_maps import write_maps
from casemart.sources.database import Database, extract_database
from casemart.sources.extracts import Extracts
from casemart.sources.schemas import DATABASE_TABLES
from casemart.storage.layout import Buckets, Layout
from casemart.storage.store import Transaction, Snapshot, Store
from casemart.storage.workspace import ScratchSpace

# Staging tables and the merge keys that incremental updates use to replace their rows.
STAGING_KEYS = {
    "interactions": (ENQUIRY_KEY, "action_date"),
    "clients": (CLIENT_KEY,),
    "enquiries": (ENQUIRY_KEY,),
}


def refresh(
    spark: SparkSession,
    extracts: Extracts,
    store: Store,
    options: Options = DEFAULT_OPTIONS,
    input_id: str | None = None,
) -> Snapshot:
    """Rebuild the five star schema tables and publish them atomically, replacing the previous refresh.

    Staging is computed once, stored under ``staging`` and used to build the tables. Each distinct value
    is cleaned once. The resulting maps are published with the tables, along with the digests that
    ``sync_model`` uses for change detection. Readers see the previous model until every table has been
    written and validated.

    ``input_id`` is any string that changes whenever the extracts do. If provided, a retry of an
    incomplete run on the same input reuses that run's staging tables instead of recomputing them.
    """
    extracts = flatten.apply_link_options(extracts, options)
    staging_store = _get_staging_store(spark, store)

    def rebuild(model: Transaction) -> None:
        run_metadata = {
            "input": input_id,
            "options": repr(options),
            "replaces": model.version,
        }
        if input_id is None or staging_store.current().notes != run_metadata:
            with staging_store.publishing() as draft:
                write_staging(spark, draft, extracts, options)
                draft.notes.update(run_metadata)
        staging = staging_store.current()
        model.notes["staging"] = staging.version
        for name in STAGING_KEYS:
            for table in _get_restaged_table_names(name):
                model.drop(table)
        write_star(spark, model, staging, extracts, options)

    with store.publishing() as model:
        run_parallel(
            spark,
            lambda: rebuild(model),
            lambda: model.replace(SOURCE_DIGESTS, compute_source_digests(extracts)),
        )
    return store.current()


def refresh_from_database(
    spark: SparkSession,
    database: Database,
    lookups: Extracts,
    store: Store,
    options: Options = DEFAULT_OPTIONS,
) -> Snapshot:
    """Extract the casework tables once into ``landing``, then refresh from that snapshot and ``lookups``."""
    landing = extract_database(spark, database, Store(spark, f"{store.folder}/landing"))
    tables = {table.name: landing.read(table.name) for table in DATABASE_TABLES}
    return refresh(spark, lookups.replacing(**tables), store, options)


def write_staging(
    spark: SparkSession, draft: Transaction, extracts: Extracts, options: Options
) -> None:
    """Stage the full extracts. Each distinct staff name is normalised once, unless the map is too large to broadcast."""
    with ScratchSpace(spark, "staging") as scratch:
        name_map = scratch.materialize(build_staff_name_map(extracts), "names")
        case_buckets = Buckets(ENQUIRY_KEY, options.rows_per_bucket)
        builders = get_staging_builders(
            extracts,
            options,
            case_buckets,
            name_map if can_broadcast(name_map) else None,
        )
        parallel_map(
            spark, lambda name: draft.replace(name, builders[name]()), builders
        )


def get_staging_builders(
    extracts: Extracts,
    options: Options,
    buckets: Buckets | None = None,
    names: DataFrame | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the three narrow staging tables: interactions, clients and enquiries.

    The tables hold only the columns that the star schema needs. A single wide table would repeat client
    and enquiry attributes on every action, which the dimensions would then have to deduplicate. If the fact
    table's ``buckets`` are provided, the interactions are partitioned by them. ``names`` is passed to ``stage``.
    """
    stage_fn = partial(stage, options=options, names=names)

    def build_enquiries() -> DataFrame:
        raw_df = records.enquiry_records(
            extracts, get_required_staged_columns(DIM_ENQUIRY)
        )
        return stage_fn(flatten.with_activity(extracts, raw_df))

    return {
        "interactions": lambda: flatten.build_flat_table(
            extracts, FACT_ACTIONS, stage_fn, buckets
        ),
        "clients": lambda: stage_fn(
            records.client_records(extracts, get_required_staged_columns(DIM_CLIENT))
        ),
        "enquiries": build_enquiries,
    }


def read_staging(
    spark: SparkSession, store: Store, model: Snapshot
) -> dict[str, DataFrame]:
    """Return the staging tables from a model's full refresh, with later incremental updates applied."""
    base_snapshot = _get_staging_store(spark, store).at(model.notes["staging"])

    def read_with_updates(name: str) -> DataFrame:
        rows_table, keys_table = _get_restaged_table_names(name)
        if not model.has(rows_table):
            return base_snapshot.read(name)
        return anti_join_keys(
            base_snapshot.read(name), model.read(keys_table)
        ).unionByName(model.read(rows_table))

    return {name: read_with_updates(name) for name in STAGING_KEYS}


def restage(model: Transaction, name: str, rows: DataFrame, keys: DataFrame) -> None:
    """Record in the model that ``rows`` supersede the staged rows matching ``keys``."""
    for table, updates_df in zip(_get_restaged_table_names(name), (rows, keys)):
        model.merge(table, updates_df, keys)


def _get_restaged_table_names(name: str) -> tuple[str, str]:
    return f"restaged_{name}", f"restaged_{name}_keys"


def _get_staging_store(spark: SparkSession, store: Store) -> Store:
    return Store(spark, f"{store.folder}/staging")


def write_star(
    spark: SparkSession,
    model: Transaction,
    staging: Snapshot,
    extracts: Extracts,
    options: Options,
) -> None:
    """Write the cleaning maps and the five tables from the staging snapshot and the extracts' lookup tables.

    Facts and enquiries are bucketed identically so that reports can join them without a shuffle. The staged
    interactions already have this partitioning, and keep it unless cleaning ``action_type`` requires a shuffle.
    """
    interactions = staging.read("interactions")
    enquiries = staging.read("enquiries")
    expected_count = staging.row_count("interactions")
    case_buckets = Buckets(ENQUIRY_KEY, options.rows_per_bucket).fitted_to(
        interactions, expected_count
    )
    client_buckets = Buckets(CLIENT_KEY, options.rows_per_bucket).sized_for(
        staging.row_count("clients")
    )

    def write_cleaned_tables(scratch: ScratchSpace) -> None:
        clients = served_clients(staging.read("clients"), interactions, scratch)
        maps = write_maps(
            model, [interactions, clients, enquiries], Conformer(extracts, options)
        ).split(scratch)
        conform = partial(conformed, Conformer(extracts, options, maps))
        is_prepartitioned = can_broadcast(maps.covering("action_type"))
        run_parallel(
            spark,
            lambda: write_facts(
                model,
                conform(interactions, FACT_ACTIONS),
                options,
                case_buckets,
                placed=is_prepartitioned,
            ),
            lambda: write_dimension(
                model, "dim_client", conform(clients, DIM_CLIENT), client_buckets
            ),
            lambda: write_dimension(
                model, "dim_enquiry", conform(enquiries, DIM_ENQUIRY), case_buckets
            ),
        )
        require_row_count(
            model.row_count("fact_actions"), expected_count, "fact_actions"
        )

    with ScratchSpace(spark, "refresh") as scratch:
        run_parallel(
            spark,
            lambda: write_cleaned_tables(scratch),
            lambda: write_dimension(
                model, "dim_staff", staff_names(extracts.live_rows("staff"))
            ),
            lambda: write_dimension(
                model,
                "dim_date",
                build_date_dimension(interactions, enquiries, options.fiscal),
            ),
        )


def served_clients(
    clients: DataFrame, interactions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return staged clients with at least one interaction, comparing keys rather than wide rows."""
    unmatched_keys = clients.select(CLIENT_KEY).join(
        interactions.select(CLIENT_KEY).distinct(), CLIENT_KEY, "left_anti"
    )
    return scratch.materialize(
        anti_join_keys(clients, scratch.materialize(unmatched_keys, "idle-clients")),
        "served-clients",
    )


def conformed(
    conformer: Conformer, staged: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Conform staged records to the published schema."""
    return cast_references_to_string(
        conformer.conform(staged, columns).select(*columns)
    )


def write_dimension(
    draft: Transaction, name: str, rows: DataFrame, buckets: Buckets | None = None
) -> DataFrame:
    """Write a dimension and validate that its key is unique and non-null in the written data."""
    written_df = draft.replace(name, rows, Layout(buckets=buckets))
    require_unique_key(written_df, DIMENSION_KEYS[name], name)
    return written_df


def write_facts(
    draft: Transaction,
    facts: DataFrame,
    options: Options = DEFAULT_OPTIONS,
    buckets: Buckets | None = None,
    *,
    placed: bool = False,
) -> DataFrame:
    """Write the fact table partitioned by fiscal year and case bucket, so reports and merges can prune partitions.

    Without ``buckets``, the facts are first materialized as is and counted, so they are repartitioned only once.
    Set ``placed`` if the facts are already partitioned by bucket, to write them without a shuffle.
    """
    if buckets is None:
        with ScratchSpace(facts.sparkSession, "sizing") as scratch:
            materialized_df = scratch.materialize(facts, "fact_actions")
            case_buckets = Buckets(ENQUIRY_KEY, options.rows_per_bucket).fitted_to(
                materialized_df, materialized_df.count()
            )
            return write_facts(draft, materialized_df, options, case_buckets)
    draft.notes.update(fy_start_month=options.fy_start_month, options=repr(options))
    layout = Layout(("fy",), buckets)
    facts_with_fy = with_year(draft, facts)
    if placed:
        return draft.replace(
            "fact_actions", facts_with_fy.limit(0), layout, facts_with_fy
        ).drop("fy")
    return draft.replace("fact_actions", facts_with_fy, layout).drop("fy")


def align_buckets(model: Transaction) -> None:
    """Rebucket the enquiry dimension to match the fact table, whose bucket count may have grown."""
    model.rebucket("dim_enquiry", model.layout("fact_actions").buckets)


def build_calendar_from_model(model: Snapshot) -> DataFrame:
    """Build the date dimension covering a model's stored facts and enquiries."""
    fiscal = FiscalCalendar(model.notes["fy_start_month"])
    fy_start_dates = model.read("fact_actions").select(
        fiscal.first_day(F.col("fy")).alias("action_date")
    )
    return build_date_dimension(fy_start_dates, model.read("dim_enquiry"), fiscal)


def append_facts(
    draft: Transaction, facts: DataFrame, options: Options = DEFAULT_OPTIONS
) -> None:
    """Append to the fact table, creating it if it does not exist."""
    if draft.has("fact_actions"):
        require_same_options(draft, options)
        draft.append("fact_actions", with_year(draft, facts))
    else:
        write_facts(draft, facts, options)


def merge_facts(draft: Transaction, facts: DataFrame, merge_keys: DataFrame) -> None:
    """Replace the stored facts matching ``merge_keys`` (enquiry and action date) with ``facts``."""
    draft.merge(
        "fact_actions",
        with_year(draft, facts),
        with_year(draft, cast_references_to_string(merge_keys)),
    )


def require_same_options(model: Snapshot, options: Options) -> None:
    """Raise if stored facts were made with other options, since figures of the two kinds do not mix."""
    stored_options = model.notes.get("options", repr(options))
    if stored_options != repr(options):
        raise ValueError(
            f"the stored facts were made with {stored_options}; refresh them to change that"
        )


def with_year(model: Snapshot, facts: DataFrame) -> DataFrame:
    """Add the ``fy`` partition column, the fiscal year of the action date."""
    return facts.withColumn(
        "fy", FiscalCalendar(model.notes["fy_start_month"]).year("action_date")
    )


def describe_model(model: Snapshot) -> DataFrame:
    """Return each table's row count and distinct key count, computed from the stored data."""
    keys_by_table = {
        "fact_actions": (ENQUIRY_KEY, CLIENT_KEY),
        **{t: (key,) for t, key in DIMENSION_KEYS.items()},
    }
    return union_all(
        model.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*key_columns).alias("key_count"),
        )
        for table, key_columns in keys_by_table.items()
    )
