"""Jobs that train on historical casework and generate predictions for later casework.

Fitted models are published to ``output_dir`` and reloaded from there for scoring. The default is a
new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.learning import action_channel, demand, slow_closure
from casemart.learning.model_store import load_model, publish_model
from casemart.measures.report import evaluate
from casemart.options import DEFAULT_OPTIONS, Options
from casemart.plans.star import open_star
from casemart.sources.extracts import Extracts
from casemart.storage.store import Store
from casemart.storage.workspace import materialize


def predict_slow_closure(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 4, 1),
    judged_until: date = date(2026, 3, 31),
) -> DataFrame:
    """Predict the probability that each case opened on or after ``cutoff`` stays open for over 90 days."""
    cases_df = slow_closure.intake_records(
        Extracts.from_folder(spark, source_dir), judged_until
    )
    is_before_cutoff = F.col("opened") < cutoff
    store = Store(spark, output_dir)
    publish_model(
        store, "slow_closure", slow_closure.fit(cases_df.where(is_before_cutoff))
    )
    return slow_closure.score(
        load_model(store, "slow_closure"), cases_df.where(~is_before_cutoff)
    )


def infer_action_channel(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 4, 1),
) -> DataFrame:
    """Predict the channel from the notes of each contact outside the training set."""
    contacts_df = action_channel.get_contacts_with_notes(
        Extracts.from_folder(spark, source_dir)
    )
    is_before_cutoff = F.coalesce(
        F.col("action_date").cast("date") < cutoff, F.lit(False)
    )
    is_training_row = is_before_cutoff & F.col("known_type").isNotNull()
    store = Store(spark, output_dir)
    publish_model(
        store, "action_channel", action_channel.fit(contacts_df.where(is_training_row))
    )
    return action_channel.score(
        load_model(store, "action_channel"), contacts_df.where(~is_training_row)
    )


def forecast_enquiry_demand(
    spark: SparkSession, folder: str, fy: int = 2025, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Forecast a fiscal year's new enquiries by type and month from earlier years."""
    star = open_star(spark, folder, options)
    monthly_df = evaluate(star, ["new_enquiries"], by=["enquiry_type", "month_start"])
    return demand.forecast_year(
        materialize(monthly_df, "monthly-demand"), fy, star.fiscal
    )
