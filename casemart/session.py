"""SparkSession configuration tuned for these jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Joins rely on these two AQE settings (both Spark defaults) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SHUFFLE_CLEANUP_CONF: "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share most of their generated code, but it exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the ``spark-submit`` master is used."""
    builder = SparkSession.builder.appName("casemart").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
