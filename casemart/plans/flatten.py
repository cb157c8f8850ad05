"""Join actions to their enquiries and clients.

An *interaction* is a live action paired with one live link from its live case to a live client. A
case with three such links therefore repeats each action three times, tripling its counts and minutes.
The ``one_client_per_case`` option disables this fan-out.

Actions are the largest input and are skewed towards a few catch-all cases. Clients and enquiries are
therefore joined first, and actions are joined once, pre-aggregated wherever only totals are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.joins import (
    bucketed_join,
    compute_hot_key_slices,
    salted_join,
    splittable_join,
)
from casemart.options import Options
from casemart.plans.columns import (
    ACTIVITY_COLUMNS,
    CLIENT_KEY,
    ENQUIRY_KEY,
    FLAT_COLUMNS,
    CONTACT_SOURCE_COLUMNS,
    PERSONAL_COLUMNS,
)
from casemart.plans.records import (
    action_records,
    filter_requested,
    get_case_links,
    client_records,
    enquiry_records,
    get_linked_clients,
)
from casemart.sources.extracts import Extracts
from casemart.storage.layout import Buckets

TOTAL_COLUMNS = ("actions", "minutes")
# Maximum tasks per bucket when there are fewer buckets than cores. Each task writes its own files.
_MAX_TASKS_PER_BUCKET = 4


def build_flat_table(
    extracts: Extracts,
    columns: Sequence[str] = FLAT_COLUMNS,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Return one row per interaction, with the requested subset of the 80 flat columns.

    ``preprocess`` is applied to clients, enquiries and actions before the join, so column transformations
    run once per record rather than once per interaction. If the target enquiry ``buckets`` are
    given, the join output is partitioned to match them.
    """
    clients = preprocess(client_records(extracts, columns))
    enquiries = preprocess(get_enquiry_details(extracts, columns))
    actions = preprocess(action_records(extracts, columns))
    enquiry_clients = join_enquiries_to_clients(extracts, enquiries, clients)
    return join_actions(extracts, actions, enquiry_clients, buckets).select(*columns)


def drop_personal_columns(
    flat_df: DataFrame, personal_columns: Iterable[str] = PERSONAL_COLUMNS
) -> DataFrame:
    """Drop personal columns for the analytics view. It is not anonymous: names, birth dates and notes remain."""
    return flat_df.drop(*personal_columns)


def join_enquiries_to_clients(
    extracts: Extracts, enquiries: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return one row per live link between the given enquiries and clients, with the columns of both."""
    links = get_case_links(extracts)
    # AQE splits skewed partitions by the size of the narrow link rows, not of the wide join output.
    hot_key_slices = (
        extracts.salt_slices("case_client_link") if len(clients.columns) > 1 else {}
    )
    return splittable_join(
        enquiries, salted_join(links, clients, CLIENT_KEY, hot_key_slices), ENQUIRY_KEY
    )


def join_actions(
    extracts: Extracts,
    actions: DataFrame,
    case_details: DataFrame,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Join each action to its case's rows, salting skewed catch-all cases across tasks.

    If ``buckets`` is given, the contacts are counted first to choose the number of buckets for the join.
    """
    if buckets is None:
        return salted_join(
            actions, case_details, ENQUIRY_KEY, extracts.salt_slices("contacts")
        )
    action_keys = action_records(extracts)
    num_actions = action_keys.count()
    num_cores = actions.sparkSession.sparkContext.defaultParallelism
    num_tasks = buckets.sized_for(
        max(
            num_actions,
            min(num_actions * _MAX_TASKS_PER_BUCKET, num_cores * buckets.rows_each),
        )
    ).count
    hot_key_slices = (
        compute_hot_key_slices(action_keys, num_actions / num_tasks)
        if num_tasks > 1
        else {}
    )
    return bucketed_join(actions, case_details, ENQUIRY_KEY, hot_key_slices, num_tasks)


def aggregate_actions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``actions`` and ``minutes`` per key. Accepts individual actions or pre-aggregated rows."""
    if "actions" not in df.columns:
        df = df.selectExpr("*", "1 AS actions", "action_time AS minutes")
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in TOTAL_COLUMNS)
    )


def aggregate_links(links: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``links``."""
    return links.groupBy(*links.columns).agg(F.count("*").alias("links"))


def join_aggregated_interactions(actions: DataFrame, links: DataFrame) -> DataFrame:
    """Join aggregated actions to aggregated links. Each output row represents ``actions`` interactions.

    This avoids row explosion for skewed cases and heavily duplicated links.
    """
    weighted_totals = {
        column: F.col(column) * F.col("links") for column in TOTAL_COLUMNS
    }
    return (
        splittable_join(actions, links, ENQUIRY_KEY)
        .withColumns(weighted_totals)
        .drop("links")
    )


def filter_served_clients(extracts: Extracts, clients: DataFrame) -> DataFrame:
    """Filter ``clients`` to those with at least one interaction."""
    cases_with_actions = (
        action_records(extracts).distinct().join(enquiry_records(extracts), ENQUIRY_KEY)
    )
    served_keys = (
        splittable_join(get_case_links(extracts), cases_with_actions, ENQUIRY_KEY)
        .select(CLIENT_KEY)
        .distinct()
    )
    return clients.join(served_keys, CLIENT_KEY)


def get_activity_per_action(extracts: Extracts) -> DataFrame:
    """Return one activity summary per live action, as input for ``combine_activity``."""
    return action_records(extracts, CONTACT_SOURCE_COLUMNS).select(
        ENQUIRY_KEY,
        F.col("action_date").alias("last_action_date"),
        F.col("action_deadline_date").alias("latest_deadline_date"),
        F.col("action_time").alias("enquiry_time"),
        F.col("action_info").alias("last_action_info"),
    )


def combine_activity(summaries: DataFrame) -> DataFrame:
    """Merge activity summaries into one per enquiry. The merge is commutative and associative.

    Notes come from the latest action, even if null. Ties on date are broken by the greatest notes value.
    """
    latest_action = F.max(F.struct("last_action_date", "last_action_info"))
    return summaries.groupBy(ENQUIRY_KEY).agg(
        F.max("last_action_date").alias("last_action_date"),
        F.max("latest_deadline_date").alias("latest_deadline_date"),
        F.sum("enquiry_time").alias("enquiry_time"),
        latest_action["last_action_info"].alias("last_action_info"),
    )


def count_links(extracts: Extracts) -> DataFrame:
    """For each case with a live client, return the number of ``links`` to live clients and the lowest client id."""
    return (
        get_linked_clients(extracts)
        .groupBy(ENQUIRY_KEY)
        .agg(F.count("*").alias("links"), F.min(CLIENT_KEY).alias(CLIENT_KEY))
    )


def compute_link_weighted_activity(
    extracts: Extracts, link_counts: DataFrame
) -> DataFrame:
    """Return the activity of each case in ``link_counts``, with minutes multiplied by its number of links."""
    activity = combine_activity(get_activity_per_action(extracts)).join(
        link_counts, ENQUIRY_KEY
    )
    return activity.withColumn(
        "enquiry_time", F.col("enquiry_time") * F.col("links")
    ).drop("links")


def with_activity(extracts: Extracts, enquiries: DataFrame) -> DataFrame:
    """Add activity columns and the lowest client id to ``enquiries``, dropping those with no interaction."""
    # The join key comes from the left side, so later filters on it are pushed down to contacts, the largest table.
    return compute_link_weighted_activity(extracts, count_links(extracts)).join(
        enquiries, ENQUIRY_KEY
    )


def get_enquiry_details(extracts: Extracts, columns: Collection[str]) -> DataFrame:
    """Return enquiry records to join to actions. Activity is aggregated only if an activity column is requested."""
    enquiries = enquiry_records(extracts, columns)
    if filter_requested(columns, ACTIVITY_COLUMNS):
        return with_activity(extracts, enquiries).drop(CLIENT_KEY)
    return enquiries


def get_lead_clients(extracts: Extracts) -> DataFrame:
    """Return each case's lead client (main applicants first, then lowest id) and its ``linked_clients`` count."""
    links = get_linked_clients(extracts, client_records(extracts, ["is_main_client"]))
    main_applicant = F.min(F.when(F.col("is_main_client"), F.col(CLIENT_KEY)))
    return links.groupBy(ENQUIRY_KEY).agg(
        F.coalesce(main_applicant, F.min(CLIENT_KEY)).alias(CLIENT_KEY),
        F.count_distinct(CLIENT_KEY).alias("linked_clients"),
    )


def apply_link_options(extracts: Extracts, options: Options) -> Extracts:
    """Return the extracts, linking each case only to its lead client if ``one_client_per_case`` is set."""
    if not options.one_client_per_case:
        return extracts
    links = get_lead_clients(extracts).select(
        F.col(ENQUIRY_KEY).alias("link_case_id"),
        F.col(CLIENT_KEY).alias("link_client_id"),
        F.lit(None).cast("timestamp_ntz").alias("link_deleted_at"),
    )
    return extracts.narrowed_to(case_client_link=links)


def actions_with_lead_client(extracts: Extracts) -> DataFrame:
    """Return one row per action, with its case's lead client and total minutes, not weighted by links."""
    actions = action_records(extracts, ["action_date", "action_time"])
    totals = actions.groupBy(ENQUIRY_KEY).agg(
        F.sum("action_time").alias("enquiry_time")
    )
    case_details = (
        enquiry_records(extracts)
        .join(get_lead_clients(extracts), ENQUIRY_KEY)
        .join(totals, ENQUIRY_KEY)
    )
    return join_actions(extracts, actions, case_details).select(
        ENQUIRY_KEY,
        CLIENT_KEY,
        "linked_clients",
        "action_date",
        "action_time",
        "enquiry_time",
    )
