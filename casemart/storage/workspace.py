"""Intermediate storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from casemart.session import SHUFFLE_CLEANUP_CONF
from casemart.storage.files import escape_glob_path

_SETTING_LOCK = threading.Lock()
# Number of active writes in each session where shuffle cleanup is temporarily enabled.
_session_ref_counts: Counter[SparkSession] = Counter()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Where none is set, a session on a single machine gets a temporary folder. A cluster gets an
    error, because its executors would each see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="casemart-")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/casemart/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``rows`` as Parquet in the checkpoint directory and read them back to truncate lineage.

    The files are kept because the result may be read at any later time. Use a ``ScratchSpace`` for tables
    that are needed only while a job runs. ``options`` are passed to the Parquet writer.
    """
    return _materialize(rows, make_unique_path(rows.sparkSession, purpose), options)


class ScratchSpace:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = make_unique_path(spark, purpose)

    def materialize(self, rows: DataFrame, purpose: str, **options: str) -> DataFrame:
        return _materialize(
            rows, f"{self._folder}/{purpose}-{uuid.uuid4().hex}", options
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)


def _materialize(rows: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    spark = rows.sparkSession
    with dropping_shuffle_files(spark):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files when a write finishes instead of waiting for garbage collection.

    ``build_session`` enables this permanently. If a session leaves it unset, it is enabled until that
    session's last active write finishes.
    """
    with _SETTING_LOCK:
        is_temporary = (
            spark in _session_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
        )
        if is_temporary:
            _session_ref_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _SETTING_LOCK:
            if is_temporary:
                _session_ref_counts[spark] -= 1
            if is_temporary and not _session_ref_counts[spark]:
                del _session_ref_counts[spark]
                spark.conf.unset(SHUFFLE_CLEANUP_CONF)
