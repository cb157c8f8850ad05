"""Compute digests of id lists that may be too large to fit in one task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import mark_run_starts
from casemart.llm.tasks import Columns, map_batches, map_partitions
from casemart.llm.units import list_column
from casemart.operators.joins import splittable_join

_RUN_IDS = 10_000


def list_digests(members: DataFrame) -> DataFrame:
    """Return the ``sha256`` of the sorted id list for each ``key`` in a DataFrame of integer ``(key, id)`` rows.

    Ids are serialised as comma-separated decimals. Rows containing a null are dropped, and duplicates are kept.
    Long lists are sorted and serialised in parallel as sorted runs. Only the hashing, which must be sequential,
    happens in a single task, which streams one run at a time.
    """
    rows = members.toDF("key", "id").dropna()
    hot_keys = (
        rows.groupBy("key").count().where(F.col("count") > _RUN_IDS).select("key")
    )
    serialised_ids = F.concat_ws(
        ",", F.sort_array(F.collect_list("id")).cast("array<string>")
    )
    if hot_keys.isEmpty():
        return rows.groupBy("key").agg(F.sha2(serialised_ids, 256).alias("sha256"))

    short_list_digests = (
        splittable_join(rows, hot_keys, "key", "left_anti")
        .groupBy("key")
        .agg(F.sha2(serialised_ids, 256))
    )
    sorted_rows = splittable_join(rows, hot_keys, "key", "left_semi").orderBy(
        "key", "id"
    )
    runs = map_batches(
        sorted_rows, _serialise_id_runs, "key long, first long, ids string", _RUN_IDS
    )
    sorted_runs = runs.repartition("key").sortWithinPartitions("key", "first")
    return map_partitions(sorted_runs, _hash_runs, "key long, sha256 string").union(
        short_list_digests
    )


def _serialise_id_runs(rows: pa.Table) -> Columns:
    is_run_start = mark_run_starts(rows["key"].to_numpy())
    id_lists = list_column(
        rows["id"].combine_chunks().cast(pa.string()),
        is_run_start.cumsum() - 1,
        is_run_start.sum(),
    )
    return {
        "key": rows["key"].filter(is_run_start),
        "first": rows["id"].filter(is_run_start),
        "ids": pc.binary_join(id_lists, ","),
    }


def _hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    runs = (
        (key.as_py(), ids.as_py())
        for batch in batches
        for key, ids in zip(batch["key"], batch["ids"])
    )
    for key, key_runs in groupby(runs, itemgetter(0)):
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(key_runs):
            digest.update(f",{ids}".encode() if i else ids.encode())
        yield {"key": [key], "sha256": [digest.hexdigest()]}
