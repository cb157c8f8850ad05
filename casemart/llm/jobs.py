"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``benchmark.parquet`` (``item_id``, ``text``), ``pages.parquet`` (``page_id``, ``url``, ``html``) and
``embeddings.parquet`` (``vec_id``, ``embedding``). Each job returns a result for every input row, with long
texts replaced by their hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm.decontamination import flag_contaminated, find_leaks
from casemart.llm.exact_dedup import find_exact_duplicates
from casemart.llm.jaccard_join import near_duplicate_groups
from casemart.llm.language import Automaton, identify_languages, train_languages
from casemart.llm.mixing import Mix, round_robin_weights, mix_sources
from casemart.llm.phrase_dedup import remove_repeated_passages
from casemart.llm.secret_scan import scan_secrets
from casemart.llm.suffix_dedup import remove_repeated_bytes
from casemart.llm.token_store import TokenStore
from casemart.llm.tokenizing import Vocabulary
from casemart.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, rule_table
from casemart.llm.vector_dedup import find_near_duplicate_vectors
from casemart.storage.files import escape_glob_path
from casemart.storage.workspace import make_unique_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{folder}/{name}.parquet"))


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a corpus-sized mix with round-robin source weights of 1, 2 and 3 and at most three epochs."""
    return mix_sources(docs, round_robin_weights(1, 2, 3), share=1.0, max_epochs=3)


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from language training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def train_language_models(docs: DataFrame) -> list[Automaton]:
    return train_languages(docs.where(~is_held_out()))


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write a token store, then read it back and return each document's offset, token count and checksum.

    If ``output`` is omitted, the store is written to the shared checkpoint folder. ``tokenizer_folder``
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    output = output or make_unique_path(docs.sparkSession, "tokens")
    store = TokenStore.write(
        docs, output, Vocabulary(tokenizer_path, end_id=1, drops_white_space=True)
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, along with its source's target."""
    return standard_mix(read_table(spark, folder, "documents")).usage()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy that deduplication retains: the one with the same text and the largest id."""
    duplicates = find_exact_duplicates(read_table(spark, folder, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and summarise the result per document."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents"), window_words=50
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write every document's token ids as searchable shards and return a summary of their contents."""
    return export_tokens(read_table(spark, folder, "documents"), output)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using five-word shingles and a Jaccard threshold of 0.8."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=5, threshold=0.8
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate each document's secrets. ``base_sha256`` hashes only the strong (standalone) findings."""

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda f: f["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("findings", lambda f: f["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the rule that matches its URL, falling back to the URL's aliases."""
    return filter_urls(
        read_table(spark, folder, "pages"), rule_table(spark, URL_RULES)
    ).drop("alias_of")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarise the result per document."""
    deduped = remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_length=50
    )
    n_spans = F.size("removed").cast("long")
    digest = F.sha2("kept", 256)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 80% of the labelled documents and predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, train_language_models(docs)).select(
        "document.doc_id", "lang_pred", "score"
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings at a cosine similarity threshold of 0.95 and identify the one to retain per group."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )
