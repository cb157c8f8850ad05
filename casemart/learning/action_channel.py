"""Infer the contact channel from action notes when the action type does not specify one."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.cleaning.categories import CategoryCleaner
from casemart.functions.text import tidy
from casemart.sources.extracts import Extracts
from casemart.vocabulary import SENTINELS

# Feature hashing fixes the number of weights per channel, regardless of vocabulary size.
_NUM_FEATURES = 2**15


def get_contacts_with_notes(extracts: Extracts) -> DataFrame:
    """Return live contacts whose notes contain a letter. ``known_type`` is the channel, or null if unknown."""
    contacts_df = extracts.live_rows("contacts").where(
        F.col("action_notes").rlike("[A-Za-z]")
    )
    cleaner = CategoryCleaner(extracts.live_rows("lookup_values"))
    cleaned_df = cleaner.clean_columns(
        contacts_df.withColumn("action_type", tidy("action_type")), ["action_type"]
    )
    channel = F.when(~F.col("action_type").isin(*SENTINELS), F.col("action_type"))
    return cleaned_df.select(
        "action_case_id", "action_date", "action_notes", channel.alias("known_type")
    )


def fit(train_df: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on binary bag-of-words features of the full notes. Return None without training data."""
    label_indexer = StringIndexer(inputCol="known_type", outputCol="label").fit(
        train_df
    )
    if not label_indexer.labels:
        return None
    stages = [
        RegexTokenizer(inputCol="action_notes", outputCol="words", pattern=r"\P{L}+"),
        # Binary term frequencies stop repeated words in long notes from outweighing informative ones.
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def score(model: PipelineModel | None, contacts_df: DataFrame) -> DataFrame:
    """Add a ``predicted_type`` column based only on the notes."""
    if model is None:
        return contacts_df.withColumn("predicted_type", F.lit(None).cast("string"))
    return model.transform(contacts_df).select(*contacts_df.columns, "predicted_type")
