"""Pipeline that converts raw documents into token shards for training. Part of ``casemart.llm``.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, including any extra ones. Every stage returns an empty
DataFrame for empty input; see the underlying operator for how null, long and duplicate rows are handled.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import jobs
from casemart.llm.decontamination import drop_contaminated, find_leaks
from casemart.llm.jaccard_join import drop_near_duplicates
from casemart.llm.language import has_letter, filter_by_language, train_languages
from casemart.storage.files import Folder
from casemart.storage.workspace import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that contain a letter and match a trained language with probability above 0.5.

    Language models are trained on the ``language_samples`` table if it exists, otherwise on the documents' own
    labels. If neither is available, the stage warns and only drops documents that contain no letters.
    """
    has_samples = Folder(spark, sf_dir).has("language_samples.parquet")
    language_models = train_languages(
        jobs.read_table(spark, sf_dir, "language_samples") if has_samples else docs
    )
    if not language_models:
        warnings.warn(
            "no text is labelled, so no language is filtered; add a language_samples table",
            stacklevel=2,
        )
        return docs.where(has_letter())
    return filter_by_language(docs, language_models)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, jobs.read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each epoch that samples it, with the sampled text and its length."""
    mixed_docs = jobs.standard_mix(docs).documents()
    return (
        mixed_docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_docs
    )


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for every row, including duplicates, and return a manifest of the shards."""
    return jobs.export_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
    ("token_shards", write_token_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark, "pipeline") as scratch:
        for name, stage in upstream_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
