"""The star schema that reports query: one fact table of actions and four dimensions.

``StoredStar`` reads a published model. ``SourceStar`` derives the same rows from the extracts,
computing only the requested columns, so a single report does not have to wait for a full refresh.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.cleaning.categories import (
    AGENCY_CATEGORIES,
    apply_value_map,
    distinct_raw_values,
)
from casemart.functions.conditions import Condition, all_conditions_hold
from casemart.functions.dates import FiscalCalendar, Grain
from casemart.operators.grouping import union_all
from casemart.operators.joins import splittable_join
from casemart.operators.sieve import BloomFilter
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.parallel import parallel_map
from casemart.plans import flatten, records
from casemart.plans.columns import (
    ACTION_COLUMNS,
    CLEAN_AGENCIES,
    CLIENT_KEY,
    DIM_CLIENT,
    DIM_ENQUIRY,
    ENQUIRY_KEY,
    ENQUIRY_DATES,
    FACT_ACTIONS,
)
from casemart.plans.conform import (
    Conformer,
    build_covering_calendar,
    build_date_dimension,
    staff_names,
    get_required_staged_columns,
)
from casemart.plans.flatten import TOTAL_COLUMNS
from casemart.plans.records import filter_requested
from casemart.plans.refresh import require_same_options
from casemart.plans.staging import cast_references_to_string, stage
from casemart.plans.stored_maps import VALUE_MAPS
from casemart.sources.extracts import Extracts
from casemart.storage.store import Snapshot, Store
from casemart.storage.workspace import ScratchSpace, materialize

DateRange = tuple[Column, Column]

# Facts pre-aggregated by client and enquiry, which is sufficient when no action-level column is requested.
_CASE_TOTALS = "case_totals"


class Star(ABC):
    """Column-level access to the model. Reference keys may be numbers or strings; treat them as opaque."""

    spark: SparkSession
    fiscal: FiscalCalendar

    def facts(
        self,
        columns: Sequence[str],
        grain: Grain = Grain.DAY,
        date_range: DateRange | None = None,
        where: Sequence[Condition] = (),
    ) -> DataFrame:
        """Return facts with the requested fact, client and enquiry columns.

        Each row is a partial aggregate of ``actions`` facts totalling ``minutes``; rows may repeat, so sum
        them. ``action_date`` is truncated to the start of its ``grain``, which allows more pre-aggregation
        before any join. ``date_range`` is an inclusive filter on the action date, and ``where`` holds
        filter conditions on ``columns``.
        """
        raw_agency_columns = [
            CLEAN_AGENCIES[name] for name in filter_requested(columns, CLEAN_AGENCIES)
        ]
        facts = self._facts(
            list(dict.fromkeys(CLEAN_AGENCIES.get(c, c) for c in columns)),
            grain,
            date_range,
            where,
        )
        if raw_agency_columns:
            cleaned_df = self._clean_columns(
                facts.withColumns(
                    {f"_{name}": F.col(name) for name in raw_agency_columns}
                ),
                raw_agency_columns,
            )
            source_columns = CLEAN_AGENCIES | {
                name: f"_{name}" for name in raw_agency_columns
            }
            facts = cleaned_df.select(
                *(F.col(source_columns.get(c, c)).alias(c) for c in columns),
                *TOTAL_COLUMNS,
            )
        return facts.where(all_conditions_hold(where)) if where else facts

    def summarised(
        self,
        columns: Collection[str],
        grain: Grain,
        build_report: Callable[[Star], DataFrame],
    ) -> DataFrame:
        """Build a small report that reads the ``narrowed`` star several times. Only the result is kept after the call."""
        with self.narrowed(columns, grain) as star:
            return (
                build_report(star)
                if star is self
                else materialize(build_report(star), "report")
            )

    @abstractmethod
    def _facts(
        self,
        columns: Sequence[str],
        grain: Grain,
        date_range: DateRange | None,
        where: Sequence[Condition],
    ) -> DataFrame:
        """Return ``facts`` without the cleaned agency names. Rows that do not match ``where`` may remain."""

    @abstractmethod
    def _clean_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace staged categories with their clean values."""

    @abstractmethod
    def clients(self, columns: Sequence[str] = DIM_CLIENT) -> DataFrame:
        """Return the client dimension: one row per client with at least one fact."""

    @abstractmethod
    def describe_clients(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join client columns onto a DataFrame derived from ``facts``."""

    @abstractmethod
    def enquiries(self, columns: Sequence[str] = DIM_ENQUIRY) -> DataFrame:
        """Return the enquiry dimension: one row per enquiry with at least one fact."""

    @abstractmethod
    def staff(self) -> DataFrame:
        """Return the staff dimension."""

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension, covering every action, opening and closing date."""

    @abstractmethod
    def narrowed(
        self,
        columns: Collection[str],
        grain: Grain,
        date_range: DateRange | None = None,
        where: Sequence[Condition] = (),
    ) -> AbstractContextManager[Star]:
        """Provide a star optimised for repeated reads, valid only for these columns and grain within the ``with`` block.

        Facts excluded by ``date_range`` and ``where`` may be omitted. The dimensions and calendar are never filtered.
        """

    def _fold(
        self, facts: DataFrame, group_keys: Sequence[str], grain: Grain
    ) -> DataFrame:
        if "action_date" in group_keys:
            period_start = self.fiscal.period_start(
                F.col("action_date").cast("date"), grain
            )
            facts = facts.withColumn("action_date", period_start)
        return flatten.aggregate_actions(facts, group_keys)


class SourceStar(Star):
    """The star schema that a refresh of these extracts would publish, computed on demand."""

    def __init__(
        self,
        spark: SparkSession,
        extracts: Extracts,
        options: Options = DEFAULT_OPTIONS,
    ):
        extracts = flatten.apply_link_options(extracts, options)
        self.spark = spark
        self.fiscal = options.fiscal
        self.extracts = extracts
        self.options = options
        self.conformer = Conformer(extracts, options)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
    ) -> SourceStar:
        return cls(spark, Extracts.from_folder(spark, folder), options)

    def _clean_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return self.conformer.rules.clean_columns(df, columns)

    def _facts(
        self,
        columns: Sequence[str],
        grain: Grain,
        date_range: DateRange | None,
        where: Sequence[Condition],
    ) -> DataFrame:
        parties = self._folded_parties(columns)
        pushdown_filters = _get_applicable_conditions(parties.columns, where)
        if pushdown_filters:
            parties = parties.where(all_conditions_hold(pushdown_filters))
        # A contact references only its case, so client filters are pushed down through the clients' linked cases.
        return self._facts_of(
            parties,
            columns,
            grain,
            date_range,
            cases=parties if pushdown_filters else None,
        )

    def _facts_of(
        self,
        parties: DataFrame,
        columns: Sequence[str],
        grain: Grain,
        date_range: DateRange | None,
        cases: DataFrame | None,
    ) -> DataFrame:
        """Aggregate contacts and join ``parties``. Given ``cases``, a Bloom filter drops most other contacts at the scan."""
        actions = records.action_records(
            self.extracts, {*columns, "action_date", "action_time"}
        )
        if date_range:
            actions = actions.where(
                F.col("action_date").cast("date").between(*date_range)
            )
        if cases is not None:
            actions = BloomFilter.of(cases.select(ENQUIRY_KEY), self._case_count).sift(
                actions, ENQUIRY_KEY
            )
        aggregated_df = self._fold(
            actions, filter_requested({ENQUIRY_KEY, *columns}, actions.columns), grain
        )
        facts = flatten.join_aggregated_interactions(aggregated_df, parties).select(
            *columns, *TOTAL_COLUMNS
        )

        string_columns = [
            name for name, dtype in aggregated_df.dtypes if dtype == "string"
        ]
        if string_columns and not filter_requested(columns, (CLIENT_KEY, ENQUIRY_KEY)):
            # Cardinality is low without the keys, so aggregate first and clean each string once per group.
            facts = flatten.aggregate_actions(facts, columns)
        return self.conformer.conform(
            stage(facts, self.options, only=string_columns), string_columns
        )

    def fact_table(
        self, columns: Sequence[str] = FACT_ACTIONS, parties: DataFrame | None = None
    ) -> DataFrame:
        """Return the unaggregated fact table, with one row per fact.

        ``parties`` is a materialized result of the ``parties`` method, for reuse across small batches. Their
        skewed case keys are not known in advance, so they are left to AQE skew join handling.
        """
        actions = self._finish(records.action_records(self.extracts, columns), columns)
        if parties is None:
            facts = flatten.join_actions(self.extracts, actions, self.parties(columns))
        else:
            facts = splittable_join(actions, parties, ENQUIRY_KEY)
        return cast_references_to_string(facts.select(*columns))

    def parties(self, columns: Sequence[str] = FACT_ACTIONS) -> DataFrame:
        """Return the enquiry and client columns to join onto actions: one row per live link to a live client."""
        enquiries = self._live_enquiries(columns)
        clients = self._live_clients(columns)
        return flatten.join_enquiries_to_clients(self.extracts, enquiries, clients)

    def clients(self, columns: Sequence[str] = DIM_CLIENT) -> DataFrame:
        return flatten.filter_served_clients(
            self.extracts, self._live_clients(columns)
        ).select(*columns)

    def describe_clients(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return splittable_join(
            df, self._live_clients(columns).select(CLIENT_KEY, *columns), CLIENT_KEY
        )

    def enquiries(self, columns: Sequence[str] = DIM_ENQUIRY) -> DataFrame:
        raw_df = records.enquiry_records(
            self.extracts, get_required_staged_columns(columns)
        )
        return (
            self._finish(raw_df, columns)
            .join(self._activity, ENQUIRY_KEY)
            .select(*columns)
        )

    def staff(self) -> DataFrame:
        return staff_names(self.extracts.live_rows("staff"))

    def calendar(self) -> DataFrame:
        date_bounds = (
            records.action_records(self.extracts, ["action_date"])
            .groupBy(ENQUIRY_KEY)
            .agg(
                F.min("action_date").alias("first"), F.max("action_date").alias("last")
            )
        )
        enquiries = records.enquiry_records(self.extracts, ENQUIRY_DATES)
        staged_df = stage(
            enquiries.join(self._link_counts, ENQUIRY_KEY).join(
                date_bounds, ENQUIRY_KEY
            )
        )
        dates_df = staged_df.select(F.explode(F.array("first", "last", *ENQUIRY_DATES)))
        return build_covering_calendar(dates_df, self.fiscal)

    @contextmanager
    def narrowed(
        self,
        columns: Collection[str],
        grain: Grain,
        date_range: DateRange | None = None,
        where: Sequence[Condition] = (),
    ) -> Iterator[Star]:
        with ScratchSpace(self.spark, "facts") as fact_scratch, ScratchSpace(
            self.spark, "star"
        ) as star_scratch:

            def materialize_table(df: DataFrame, name: str) -> DataFrame:
                return (
                    fact_scratch if name == "fact_actions" else star_scratch
                ).materialize(df, name)

            get_table = self._working_tables(
                columns, grain, date_range, where, materialize_table
            )
            yield StoredStar(get_table, self.fiscal, has_case_totals=True)

    def _working_tables(
        self,
        columns: Collection[str],
        grain: Grain,
        date_range: DateRange | None,
        where: Sequence[Condition],
        materialize_table: Callable[[DataFrame, str], DataFrame],
    ) -> Callable[[str], DataFrame]:
        """Return a table loader that aggregates contacts in one scan and derives the other tables from the stored result.

        A filtered report reverses this order. A three-column scan computes per-case totals, which is all the dimensions
        need. The dimension filters then select cases, and only their contacts in ``date_range`` are aggregated in detail.
        """
        staged_columns = {CLEAN_AGENCIES.get(name, name) for name in columns}
        fact_columns = [
            CLIENT_KEY,
            ENQUIRY_KEY,
            *filter_requested({*staged_columns, "action_date"}, ACTION_COLUMNS),
        ]
        client_columns = filter_requested(staged_columns - {CLIENT_KEY}, DIM_CLIENT)
        enquiry_columns = filter_requested(
            staged_columns - {CLIENT_KEY, ENQUIRY_KEY}, DIM_ENQUIRY
        )
        dimension_filters = [
            (dimension, key, conditions)
            for dimension, key, dim_columns in (
                ("dim_client", CLIENT_KEY, client_columns),
                ("dim_enquiry", ENQUIRY_KEY, enquiry_columns),
            )
            if (conditions := _get_applicable_conditions([key, *dim_columns], where))
        ]
        is_filtered = bool(date_range or dimension_filters)

        def build_facts() -> DataFrame:
            cases = get_table(_CASE_TOTALS) if dimension_filters else None
            for dimension, key, conditions in dimension_filters:
                cases = splittable_join(
                    cases,
                    get_table(dimension)
                    .where(all_conditions_hold(conditions))
                    .select(key),
                    key,
                    "left_semi",
                )
            aggregated_df = self._facts_of(
                self._folded_parties(fact_columns),
                fact_columns,
                grain,
                date_range,
                cases,
            )
            return aggregated_df.withColumn("fy", self.fiscal.year("action_date"))

        def build_case_totals() -> DataFrame:
            date_bounds = F.min("action_date").alias("first"), F.max(
                "action_date"
            ).alias("last")
            totals = (F.sum(name).alias(name) for name in TOTAL_COLUMNS)
            return (
                get_table("fact_actions")
                .groupBy(CLIENT_KEY, ENQUIRY_KEY)
                .agg(*totals, *date_bounds)
            )

        def build_clients() -> DataFrame:
            return self._live_clients(client_columns).join(
                get_table(_CASE_TOTALS).select(CLIENT_KEY).distinct(), CLIENT_KEY
            )

        def build_enquiries() -> DataFrame:
            date_bounds = F.array(F.min("first"), F.max("last")).alias("days")
            activity_df = (
                get_table(_CASE_TOTALS)
                .groupBy(ENQUIRY_KEY)
                .agg(F.min(CLIENT_KEY).alias(CLIENT_KEY), date_bounds)
            )
            return self._live_enquiries({*enquiry_columns, *ENQUIRY_DATES}).join(
                activity_df, ENQUIRY_KEY
            )

        def build_calendar() -> DataFrame:
            dates_df = get_table("dim_enquiry").select(
                F.explode("days").alias("action_date")
            )
            return build_date_dimension(dates_df, get_table("dim_enquiry"), self.fiscal)

        def build_agency_map() -> DataFrame:
            agency_columns = filter_requested(fact_columns, AGENCY_CATEGORIES)
            return self.conformer.rules.clean_entries(
                distinct_raw_values(get_table("fact_actions"), agency_columns),
                agency_columns,
            )

        builders = {
            "fact_actions": build_facts,
            _CASE_TOTALS: self._contact_totals if is_filtered else build_case_totals,
            "dim_client": build_clients,
            "dim_enquiry": build_enquiries,
            "dim_date": build_calendar,
            "dim_staff": self.staff,
            VALUE_MAPS: build_agency_map,
        }
        single_use_tables = (
            {"dim_staff"}
            if is_filtered or (client_columns and enquiry_columns)
            else {"dim_staff", _CASE_TOTALS}
        )

        @cache
        def get_table(name: str) -> DataFrame:
            return (
                builders[name]()
                if name in single_use_tables
                else materialize_table(builders[name](), name)
            )

        if client_columns and enquiry_columns:
            get_table(_CASE_TOTALS)
            parallel_map(self.spark, get_table, ["dim_client", "dim_enquiry"])
        return get_table

    def _contact_totals(self) -> DataFrame:
        """Compute totals and first and last action dates per client and enquiry, directly from the contacts."""
        action_date = F.col("action_date").cast("date")
        date_bounds = F.min(action_date).alias("first"), F.max(action_date).alias(
            "last"
        )
        actions = records.action_records(self.extracts, ["action_date", "action_time"])
        totals = F.count("*").alias("actions"), F.sum("action_time").alias("minutes")
        case_totals = actions.groupBy(ENQUIRY_KEY).agg(*totals, *date_bounds)
        joined_df = flatten.join_aggregated_interactions(
            case_totals, self._folded_parties([CLIENT_KEY, ENQUIRY_KEY])
        )
        return joined_df.select(
            CLIENT_KEY, ENQUIRY_KEY, *TOTAL_COLUMNS, "first", "last"
        )

    @cached_property
    def _case_count(self) -> int:
        """Upper bound on the number of cases a filter can match. An exact count would require cleaning them again."""
        return self.extracts.live_rows("cases").count()

    @cached_property
    def _link_counts(self) -> DataFrame:
        return flatten.count_links(self.extracts)

    @cached_property
    def _activity(self) -> DataFrame:
        return stage(
            flatten.compute_link_weighted_activity(self.extracts, self._link_counts),
            self.options,
        )

    def _folded_parties(self, columns: Collection[str]) -> DataFrame:
        enquiries = self._live_enquiries(columns)
        client_columns = filter_requested(columns, DIM_CLIENT)
        if not client_columns:
            return enquiries.join(self._link_counts, ENQUIRY_KEY)
        links = records.get_linked_clients(
            self.extracts, self._live_clients(client_columns)
        )
        aggregated_links = flatten.aggregate_links(
            links.select(ENQUIRY_KEY, *client_columns)
        )
        return splittable_join(aggregated_links, enquiries, ENQUIRY_KEY)

    def _live_clients(self, columns: Collection[str]) -> DataFrame:
        raw_df = records.client_records(
            self.extracts, get_required_staged_columns(columns)
        )
        return self._finish(raw_df, columns)

    def _live_enquiries(self, columns: Collection[str]) -> DataFrame:
        raw_df = flatten.get_enquiry_details(
            self.extracts, get_required_staged_columns(columns)
        )
        return self._finish(raw_df, columns)

    def _finish(self, raw_df: DataFrame, columns: Collection[str]) -> DataFrame:
        return self.conformer.conform(stage(raw_df, self.options), columns)


class StoredStar(Star):
    """A star schema backed by precomputed tables. The facts include the ``fy`` of their action date.

    A fact with no matching client or enquiry dimension row is retained, with nulls for that dimension's columns.
    ``model`` is the published snapshot that the tables belong to, if there is one.
    """

    def __init__(
        self,
        get_table: Callable[[str], DataFrame],
        fiscal: FiscalCalendar,
        model: Snapshot | None = None,
        *,
        has_case_totals: bool = False,
    ):
        self.spark = get_table(
            _CASE_TOTALS if has_case_totals else "fact_actions"
        ).sparkSession
        self.fiscal = fiscal
        self._table = get_table
        self._model = model
        self._has_case_totals = has_case_totals

    @classmethod
    def from_snapshot(cls, model: Snapshot) -> StoredStar:
        """Open a published snapshot of the model, isolated from concurrent refreshes.

        A snapshot with only facts supports reports that need nothing else. Others fail, naming the missing table.
        """
        fiscal = FiscalCalendar(model.notes["fy_start_month"])

        @cache
        def get_table(name: str) -> DataFrame:
            if name == "dim_date" and not model.has(name):
                return build_covering_calendar(
                    get_table("fact_actions").select("action_date"), fiscal
                )
            return model.read(name)

        return cls(get_table, fiscal, model)

    def _clean_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return apply_value_map(df, columns, self._table(VALUE_MAPS))

    def _facts(
        self,
        columns: Sequence[str],
        grain: Grain,
        date_range: DateRange | None,
        where: Sequence[Condition],
    ) -> DataFrame:
        needs_detail = (
            date_range
            or filter_requested(columns, ACTION_COLUMNS)
            or not self._has_case_totals
        )
        facts = self._table("fact_actions" if needs_detail else _CASE_TOTALS)
        missing_columns = set(columns) - set(facts.columns)
        client_columns = filter_requested(missing_columns, DIM_CLIENT)
        enquiry_columns = filter_requested(missing_columns, DIM_ENQUIRY)
        required_columns = {
            *columns,
            *([CLIENT_KEY] if client_columns else []),
            *([ENQUIRY_KEY] if enquiry_columns else []),
        }
        bloom_filters = {
            key: self._sieve(
                dimension, key, _get_applicable_conditions(dim_columns, where)
            )
            for dimension, key, dim_columns in (
                ("dim_client", CLIENT_KEY, client_columns),
                ("dim_enquiry", ENQUIRY_KEY, enquiry_columns),
            )
        }

        def filter_and_aggregate(df: DataFrame) -> DataFrame:
            if date_range:
                fy_filter = F.col("fy").between(*map(self.fiscal.year, date_range))
                df = df.where(fy_filter & F.col("action_date").between(*date_range))
            for key, bloom_filter in bloom_filters.items():
                df = bloom_filter.sift(df, key) if bloom_filter else df
            return self._fold(df, filter_requested(required_columns, df.columns), grain)

        if not enquiry_columns:
            result_df = filter_and_aggregate(facts)
        elif self._shares_buckets:
            result_df = self._joined_in_buckets(
                filter_and_aggregate, [ENQUIRY_KEY, *enquiry_columns]
            )
        else:
            result_df = splittable_join(
                filter_and_aggregate(facts),
                self.enquiries([ENQUIRY_KEY, *enquiry_columns]),
                ENQUIRY_KEY,
                "left",
            )
        if client_columns:
            result_df = self.describe_clients(result_df, client_columns)
        return result_df.select(*columns, *TOTAL_COLUMNS)

    @property
    def _shares_buckets(self) -> bool:
        buckets = self._model and self._model.layout("fact_actions").buckets
        return bool(buckets) and buckets == self._model.layout("dim_enquiry").buckets

    def _joined_in_buckets(
        self, aggregate: Callable[[DataFrame], DataFrame], columns: Sequence[str]
    ) -> DataFrame:
        """Aggregate the facts and join them to enquiries with a bucketed join, avoiding a shuffle.

        Skewed case keys would each cause a straggler task, so only those use a regular join.
        """
        model = self._model
        bucketed_enquiries = model.read_bucketed("dim_enquiry").select(*columns)
        joined_df = aggregate(model.read_bucketed("fact_actions")).join(
            bucketed_enquiries, ENQUIRY_KEY, "left"
        )
        if not model.layout("fact_actions").buckets.crowded:
            return joined_df
        skewed_enquiries = model.read_crowded("dim_enquiry").select(*columns)
        return joined_df.unionByName(
            splittable_join(
                aggregate(model.read_crowded("fact_actions")),
                skewed_enquiries,
                ENQUIRY_KEY,
                "left",
            )
        )

    def _sieve(
        self, dimension: str, key: str, conditions: Sequence[Condition]
    ) -> BloomFilter | None:
        """Build a Bloom filter of the dimension keys matching ``conditions``, if at most half of the rows match.

        Return None if an all-null row matches, since facts without a dimension row must then be retained too.
        """
        if not conditions:
            return None
        dim_df = self._table(dimension)
        predicate = all_conditions_hold(conditions)
        with_null_row = union_all(
            [dim_df, self.spark.range(1, numPartitions=1).select()]
        )
        counts = (
            F.count("*"),
            F.count_if(predicate),
            F.count_if(predicate & F.col(key).isNull()),
        )
        total_count, match_count, null_match_count = with_null_row.agg(*counts).first()
        return (
            None
            if null_match_count or 2 * match_count > total_count
            else BloomFilter.of(dim_df.where(predicate).select(key), match_count)
        )

    def clients(self, columns: Sequence[str] = DIM_CLIENT) -> DataFrame:
        return self._table("dim_client").select(*columns)

    def describe_clients(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return splittable_join(
            df, self.clients([CLIENT_KEY, *columns]), CLIENT_KEY, "left"
        )

    def enquiries(self, columns: Sequence[str] = DIM_ENQUIRY) -> DataFrame:
        return self._table("dim_enquiry").select(*columns)

    def staff(self) -> DataFrame:
        return self._table("dim_staff")

    def calendar(self) -> DataFrame:
        return self._table("dim_date")

    def narrowed(
        self,
        columns: Collection[str],
        grain: Grain,
        date_range: DateRange | None = None,
        where: Sequence[Condition] = (),
    ) -> AbstractContextManager[Star]:
        return nullcontext(self)


def _get_applicable_conditions(
    columns: Collection[str], conditions: Sequence[Condition]
) -> list[Condition]:
    """Return the conditions that reference only the given columns."""
    return [
        condition for condition in conditions if set(condition.columns) <= set(columns)
    ]


def open_star(
    spark: SparkSession, folder: str, options: Options = DEFAULT_OPTIONS
) -> Star:
    """Open the model published in ``folder``, falling back to a star derived from the extracts there.

    A published model keeps the options it was refreshed with; passing different, non-default options is an error.
    """
    snapshot = Store(spark, folder).current()
    if not snapshot.has("fact_actions"):
        return SourceStar.from_folder(spark, folder, options)
    if options != DEFAULT_OPTIONS:
        require_same_options(snapshot, options)
    return StoredStar.from_snapshot(snapshot)
