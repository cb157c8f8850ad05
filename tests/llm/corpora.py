"""Helpers for building small edge case corpora. All text is synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row",
        "block",
        "shard",
        "key",
        "size",
        "offset",
        "start",
        "words",
        "digest",
        "text_hash",
    ),
    *(
        "document",
        "node",
        "kept",
        "score",
        "lang_pred",
        "component_id",
        "_slice",
        "_left_doc_id",
    ),
)
WHITE_SPACE = (" ", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x0c")


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate words of mixed case and length, some with a no-break space, NUL or four-byte character."""
    suffixes = ("", "", "é", "É,", "\xa0x", "\U0001f642", "\0", "Long-Ending.")
    return [
        f"w{word_id:x}{suffixes[word_id % len(suffixes)]}"
        for word_id in rng.choices(range(vocab_size), k=count)
    ]


def join_with_random_whitespace(rng: random.Random, parts: Iterable[str]) -> str:
    return "".join(part + rng.choice(WHITE_SPACE) for part in parts)


def make_edge_case_rows(
    rng: random.Random, long_word_count: int = 30_000
) -> list[Document]:
    """Generate null, empty, blank and very long texts; null, negative and huge ids; and duplicate ids and rows."""
    text_a = " ".join(words(rng, 70))
    text_b = " ".join(words(rng, 70))
    return [
        *[
            (9001, None),
            (9002, None),
            (9003, ""),
            (9004, " \n\t"),
            (9005, "one"),
            (9006, "ONE "),
        ],
        *[
            (9007, text_a),
            (9007, text_a),
            (9007, text_b),
            (None, text_a),
            (None, None),
            (None, "no id"),
        ],
        *[
            (-5, text_b),
            (2**62 + 1, text_b),
            (9008, " ".join([*words(rng, long_word_count), text_a])),
        ],
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and any ``extra_ddl`` columns, plus ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        create_df(
            spark, f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}", rows
        )
    )


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(folder: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    return connection.sql(query).to_arrow_table()


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0
