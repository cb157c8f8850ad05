"""Column expressions for a DataFrame of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    return text().cast("binary").alias("text")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text_bytes(), 256)).alias("digest")


def text_hash() -> Column:
    """Return a cheap hash of the text, sufficient to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text()).alias("text_hash")


def tiebreak(docs: DataFrame) -> Column:
    """Return a deterministic tiebreaker for rows with the same id and text: their other columns as JSON."""
    other_cols = (
        F.col("`{}`".format(name.replace("`", "``")))
        for name in docs.drop("text").columns
    )
    return F.to_json(F.struct(*other_cols, F.isnull("text").alias("text")))


def words() -> Column:
    return F.regexp_extract_all(text(), F.lit(WORD_PATTERN), 0).alias("words")
