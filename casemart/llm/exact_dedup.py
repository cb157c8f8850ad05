"""Exact deduplication against a persisted index of previously seen texts.

The index is a sharded minimal perfect hash over the distinct SHA-256 digests of a historical corpus. Each
slot stores a full digest and the id of the canonical document for that text. A perfect hash can also map
unknown keys to a slot, so a lookup is a hit only if the stored digest matches, and the canonical text is
then compared byte for byte. Documents that fail either check are deduplicated among themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import columns
from casemart.llm.succinct import BitVector, PerfectHash
from casemart.llm.tasks import (
    Columns,
    map_cogroups,
    map_probes_by_key,
    shuffle_partitions,
)
from casemart.llm.units import flat_bytes
from casemart.operators.joins import broadcast_if_few, splittable_join
from casemart.storage.files import escape_glob_path
from casemart.storage.workspace import ScratchSpace, materialize, make_unique_path

_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, digests binary, winners array<long>, copies array<long>"
_LOOKUP_RESULT_SCHEMA = (
    "row long, doc_id long, digest binary, keep_id long, group_size long"
)
_KEYS_PER_SHARD = 250_000


@dataclass(frozen=True)
class DigestIndex:
    """A persisted perfect hash index of a historical corpus, with one row per shard."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        history: DataFrame,
        path: str | None = None,
        shard_keys: int = _KEYS_PER_SHARD,
    ) -> DigestIndex:
        """Index ``history`` into a new directory, with at most about ``shard_keys`` texts per shard."""
        spark = history.sparkSession
        path = path or make_unique_path(spark, "digest-index")
        _build_index_shards(
            history.select(columns.doc_id(), columns.text_digest()), shard_keys
        ).write.parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DigestIndex:
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(escape_glob_path(path)))


def find_exact_duplicates(
    docs: DataFrame, history: DataFrame | None = None, index: DigestIndex | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row of ``docs``.

    Without a ``history``, ``docs`` is deduplicated against itself. With one, pass its persisted ``index`` to
    avoid rebuilding it. For a text found in the history, ``keep_id`` is its largest id there and
    ``group_size`` is its row count there. For any other text, both come from ``docs``. This includes texts
    whose canonical document was updated or deleted after indexing, so a stale index never causes data loss.

    Texts are compared without truncation or normalization, and null equals empty. A null id is canonical
    only if all ids in its group are null. Rows with the same id and text are each counted, and are kept or
    dropped together. Empty ``docs`` returns no rows, and an empty history matches nothing.
    """
    with ScratchSpace(docs.sparkSession, "exact-copies") as scratch:
        digests = docs.select(
            F.monotonically_increasing_id().alias("row"),
            columns.doc_id(),
            columns.text_digest(),
        )
        digests = scratch.materialize(digests, "digests")
        if index is None:
            history_digests = (
                digests
                if history is None
                else history.select(columns.doc_id(), columns.text_digest())
            )
            index = DigestIndex(
                scratch.materialize(
                    _build_index_shards(history_digests, _KEYS_PER_SHARD), "index"
                )
            )
        elif history is None:
            raise ValueError("an index needs the history that it was built from")
        lookup_results = materialize(_look_up(digests, index), "digest-lookups")

        hits = lookup_results.where("group_size IS NOT NULL")
        if history is None:
            hits = hits.where("NOT doc_id <=> keep_id")
        false_positives = materialize(
            _find_false_positives(hits, docs, docs if history is None else history),
            "refuted-lookups",
        )

    checked = splittable_join(
        lookup_results,
        false_positives.withColumn("refuted", F.lit(True)),
        "digest",
        "left",
    )
    is_match = F.expr("group_size IS NOT NULL AND refuted IS NULL")
    matched = checked.where(is_match).select(
        "doc_id", "digest", "keep_id", "group_size"
    )
    unmatched = checked.where(~is_match).select("doc_id", "digest")
    groups = unmatched.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    result = matched.unionByName(splittable_join(unmatched, groups, "digest"))
    return result.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def _shard_of(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count))


def _build_index_shards(digests: DataFrame, shard_keys: int) -> DataFrame:
    """Build all shards, including empty ones, so that the row count equals the shard count."""
    spark = digests.sparkSession
    shard_count = max(
        shuffle_partitions(spark), math.ceil(digests.count() / shard_keys)
    )
    entries = digests.groupBy("digest").agg(
        F.max("doc_id").alias("winner"), F.count("*").alias("copies")
    )
    sharded_entries = entries.withColumn("shard", _shard_of(shard_count))
    return map_cogroups(
        spark.range(shard_count).toDF("shard"),
        sharded_entries,
        ["shard"],
        _build_shard,
        _SHARD_SCHEMA,
    )


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return flat_bytes(digests)[0].view("<u8").reshape(-1, 4)


def _build_shard(shard: pa.Table, texts: pa.Table) -> Columns:
    keys = _keys(texts["digest"])
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return {
        "shard": shard["shard"],
        "level_sizes": [perfect_hash.level_sizes],
        "bits": [perfect_hash.bits.packed],
        "digests": [keys[slot_order].tobytes()],
        "winners": [texts["winner"].take(slot_order).to_pylist()],
        "copies": [texts["copies"].take(slot_order).to_pylist()],
    }


def _look_up(digests: DataFrame, index: DigestIndex) -> DataFrame:
    """Look up each digest in its shard, salting hot keys to spread their lookups across tasks."""
    shard_count = index.shards.count()
    batch_size = min(2 * (digests.count() // shard_count + 1), 2 * _KEYS_PER_SHARD)
    lookups = digests.withColumn("shard", _shard_of(shard_count))
    return map_probes_by_key(
        index.shards,
        lookups,
        "shard",
        _probe_shard,
        _LOOKUP_RESULT_SCHEMA,
        load=F.lit(1 / batch_size),
        salt=F.col("row"),
    )


def _probe_shard(shard: pa.Table, lookups: pa.Table) -> Columns:
    keys = _keys(lookups["digest"])
    slots = PerfectHash(
        shard["level_sizes"][0].as_py(), BitVector(shard["bits"][0].as_py())
    ).slots(keys)
    is_match = slots >= 0
    is_match[is_match] = (
        _keys(shard["digests"])[slots[is_match]] == keys[is_match]
    ).all(axis=1)
    matched_slots = pa.array(slots, mask=~is_match)
    return {
        **{name: lookups[name] for name in ("row", "doc_id", "digest")},
        "keep_id": shard["winners"][0].values.take(matched_slots),
        "group_size": shard["copies"][0].values.take(matched_slots),
    }


def _find_false_positives(
    hits: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the digests of hits whose text is not byte-identical to their slot's canonical document."""

    def fetch_texts(corpus: DataFrame, id_col: str) -> DataFrame:
        doc_ids = broadcast_if_few(
            hits.select(F.col(id_col).alias("doc_id")).distinct()
        )
        texts = corpus.select(columns.doc_id(), columns.text_bytes())
        fetched = splittable_join(
            texts, doc_ids, "doc_id", "left_semi", nulls_match=True
        )
        return fetched.select("text").distinct()

    unmatched = fetch_texts(docs, "doc_id").join(
        fetch_texts(history, "keep_id"), "text", "left_anti"
    )
    return unmatched.select(columns.text_digest()).distinct()
