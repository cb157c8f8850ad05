"""Sharded on-disk storage for token ids, with lookup, count and search queries.

Documents are sorted by id, tokenised and split into shards. Each shard is a single-row, Zstandard-compressed
Parquet file holding its token ids as a wavelet matrix, along with the document boundaries. A manifest, written
last, records each shard's offset in the global token sequence. Files are written through Spark's commit
protocol, so task retries do not create duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.llm.succinct import BitVector, WaveletMatrix
from casemart.llm.tasks import (
    CHUNK_BITS,
    Columns,
    map_chunks,
    map_rows,
    map_probes_by_key,
)
from casemart.llm.tokenizing import Vocabulary, encoder_for
from casemart.llm.units import binary_column
from casemart.operators.joins import splittable_join
from casemart.operators.offsets import with_offsets
from casemart.storage.files import escape_glob_path
from casemart.storage.workspace import dropping_shuffle_files

_SHARD_SCHEMA = "shard long, size long, doc_ids array<long>, bounds array<long>, alphabet array<long>, planes array<binary>"
_MANIFEST_SCHEMA = "shard long, size long, start long"
_TOKEN_SCHEMA = "position long, doc_id long, token_id long"
# Bin size, in tokens, for the range join that maps positions to shards.
_POSITION_RANGE = 1 << 20


class TokenStore:
    """A folder of token shards. Positions are zero-based token offsets across the whole store."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            escape_glob_path(f"{folder}/shards")
        )
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            escape_glob_path(f"{folder}/manifest")
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        shard_bytes: int = 4 << 20,
    ) -> TokenStore:
        """Tokenise ``docs`` and write them to a new folder, with about ``shard_bytes`` of text per shard.

        The only special token added is the end token. Null or empty text encodes to just that token, and a
        document is never split across shards. Rows with duplicate ids are all written in a deterministic order,
        and null ids sort last. Empty input gives an empty store.
        """
        spark = docs.sparkSession
        sort_keys = [F.asc_nulls_last("doc_id"), F.col("text_hash")]
        texts = docs.select(columns.doc_id(), columns.text_hash(), columns.text_bytes())
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = map_chunks(
            sorted_texts, partial(_build_shard, vocabulary), _SHARD_SCHEMA, shard_bytes
        )
        with dropping_shuffle_files(spark):
            shards.write.options(compression="zstd", maxRecordsPerFile="1").parquet(
                f"{folder}/shards"
            )
        sizes = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(escape_glob_path(f"{folder}/shards"))
            .select("shard", "size")
        )
        manifest = with_offsets(
            sizes,
            "start",
            "size",
            section=F.shiftright("shard", CHUNK_BITS),
            order=["shard"],
        )
        manifest.write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
        return map_rows(
            self._placed(),
            _read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each ``token_id``, using two rank queries per bit plane in each shard."""

        def count_tokens(shard: Columns) -> Columns:
            matrix = _load_wavelet_matrix(shard)
            end = np.array([matrix.size])
            return {
                "token_id": unique_ids,
                "count": [matrix.rank(token_id, end)[0] for token_id in unique_ids],
            }

        unique_ids = sorted(set(token_ids))
        shard_counts = map_rows(
            self._shards.select("size", "alphabet", "planes"),
            count_tokens,
            "token_id long, count long",
        )
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position`` and ``doc_id`` of every occurrence of ``token_id``."""

        def find_occurrences(shard: Columns) -> Columns:
            offsets = _load_wavelet_matrix(shard).occurrences(token_id)
            return _token_columns(shard, offsets, np.full(len(offsets), token_id))

        return map_rows(self._placed(), find_occurrences, _TOKEN_SCHEMA)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` and ``token_id`` at each distinct ``position``, dropping out-of-range positions."""
        bins_expr = f"explode(sequence(start DIV {_POSITION_RANGE}, (start + size - 1) DIV {_POSITION_RANGE}))"
        binned = (
            positions.select("position")
            .distinct()
            .selectExpr("*", f"position DIV {_POSITION_RANGE} AS range")
        )
        candidates = splittable_join(
            binned, self.manifest.withColumn("range", F.expr(bins_expr)), "range"
        )
        offsets = candidates.withColumn("offset", F.expr("position - start")).where(
            "offset BETWEEN 0 AND size - 1"
        )
        load = F.lit(1 / _POSITION_RANGE)
        return map_probes_by_key(
            self._placed(),
            offsets,
            "shard",
            _lookup_tokens,
            _TOKEN_SCHEMA,
            load=load,
            salt=F.col("offset"),
        )

    def _placed(self) -> DataFrame:
        return self._shards.join(self.manifest.select("shard", "start"), "shard")


def _build_shard(vocabulary: Vocabulary, docs: pa.Table, number: int) -> Columns:
    token_ids, bounds = encoder_for(vocabulary).ids_of(docs["text"])
    matrix = WaveletMatrix.of(token_ids)
    return {
        "shard": [number],
        "size": [matrix.size],
        "doc_ids": [docs["doc_id"].to_pylist()],
        "bounds": [bounds],
        "alphabet": [matrix.alphabet],
        "planes": [[plane.packed for plane in matrix.planes]],
    }


def _load_wavelet_matrix(shard: Columns) -> WaveletMatrix:
    planes = [BitVector(packed) for packed in shard["planes"].as_py()]
    return WaveletMatrix(
        shard["size"].as_py(), shard["alphabet"].values.to_numpy(), planes
    )


def _read_documents(shard: Columns) -> Columns:
    bounds = shard["bounds"].values.to_numpy()
    return {
        "doc_id": shard["doc_ids"].values,
        "start": shard["start"].as_py() + bounds[:-1],
        "n_tokens": np.diff(bounds),
        "ids": binary_column(_load_wavelet_matrix(shard).values(), bounds),
    }


def _token_columns(
    shard: Columns, offsets: np.ndarray, token_ids: np.ndarray
) -> Columns:
    doc_idx = np.searchsorted(shard["bounds"].values.to_numpy(), offsets, "right") - 1
    doc_ids = shard["doc_ids"].values.take(doc_idx)
    return {
        "position": shard["start"].as_py() + offsets,
        "doc_id": doc_ids,
        "token_id": token_ids,
    }


def _lookup_tokens(shards: pa.Table, wanted: pa.Table) -> Columns:
    shard = shards.to_struct_array()[0]
    offsets = wanted["offset"].to_numpy()
    return _token_columns(shard, offsets, _load_wavelet_matrix(shard).access(offsets))
