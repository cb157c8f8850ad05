"""Fixture providing corpus job results for the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from casemart.llm import jobs
from casemart.storage.workspace import materialize


class JobResults(dict[str, DataFrame]):
    """Cache of job results keyed by job name, computed lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark, self._folder = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        self[name] = materialize(getattr(jobs, name)(self._spark, self._folder), name)
        return self[name]


@pytest.fixture(scope="session")
def results(spark, sample) -> JobResults:
    return JobResults(spark, sample)
