"""Predict which new cases will be slow to close, using only features available at intake."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.text import match_key
from casemart.plans.columns import ENQUIRY_KEY
from casemart.plans.records import enquiry_records
from casemart.plans.staging import stage
from casemart.sources.extracts import Extracts
from casemart.storage.workspace import materialize

SLOW_AFTER_DAYS = 90
INTAKE_FIELDS = (
    "enquiry_type",
    "enquiry_immigration_status",
    "consent_type",
    "q1_answer",
    "q2_answer",
    "q3_answer",
)

# Feature hashing fixes the model size regardless of cardinality and handles unseen values.
_NUM_FEATURES = 2**12
_RIDGE_PENALTY = 1e-3


def intake_records(extracts: Extracts, label_cutoff: date) -> DataFrame:
    """Return each live, dated case with its intake fields, ``opened`` date and ``slow`` label.

    ``slow`` is null for cases opened after ``label_cutoff``, since they may still close in time.
    """
    opened_date = F.col("enquiry_date")
    closed_date = F.col("enquiry_closed_date")
    is_slow = closed_date.isNull() | (
        F.datediff(closed_date, opened_date) > SLOW_AFTER_DAYS
    )
    date_cols = ("enquiry_date", "enquiry_closed_date")
    cases_df = stage(
        enquiry_records(extracts, date_cols + INTAKE_FIELDS),
        only=(*date_cols, "enquiry_type"),
    )
    return cases_df.where(opened_date.isNotNull()).select(
        F.col(ENQUIRY_KEY).alias("case_id"),
        opened_date.alias("opened"),
        F.when(opened_date <= label_cutoff, is_slow).alias("slow"),
        *(match_key(field).alias(field) for field in INTAKE_FIELDS),
    )


def fit(history_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to intake records.

    Cases with identical features and label are aggregated into one weighted row, so each iteration
    scans only distinct combinations. One row with null features per class acts as a prior, which keeps
    the fit well defined when the training data is empty or contains a single class.
    """
    label = F.col("slow").cast("double").alias("label")
    weighted_df = (
        history_df.dropna(subset="slow").groupBy(*INTAKE_FIELDS, label).count()
    )
    prior_df = history_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) label", "1L count"
    )
    stages = [
        FeatureHasher(
            inputCols=list(INTAKE_FIELDS),
            outputCol="features",
            numFeatures=_NUM_FEATURES,
        ),
        LogisticRegression(
            weightCol="count", regParam=_RIDGE_PENALTY, standardization=False, tol=1e-3
        ),
    ]
    train_df = materialize(
        weighted_df.unionByName(prior_df, allowMissingColumns=True), "intake-kinds"
    )
    return Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel, cases_df: DataFrame) -> DataFrame:
    """Return each case's predicted ``probability`` of slow closure alongside its actual label."""
    slow_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(cases_df).select(
        "case_id", "slow", slow_probability.alias("probability")
    )
