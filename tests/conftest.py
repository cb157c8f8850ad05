"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from casemart import build_session, refresh_model
from tests.awkward_extracts import make_edge_case_tables
from tests.support import SqlReference, get_sample_folder, write_extracts

_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written as Parquet during the test so its query plan can be inspected."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args):
        written_dfs.append(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.fixture(scope="session")
def workers():
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def computed(request, workers):
    """Submit ``func(**params)`` for all selected cases of this test and return the current case's result.

    On small tables, single-threaded query planning dominates the runtime, so jobs can run concurrently.
    """

    def get_result(func):
        for item in request.session.items:
            if item.function is request.function and _FUTURE_KEY not in item.stash:
                item.stash[_FUTURE_KEY] = workers.submit(func, **item.callspec.params)
        return request.node.stash[_FUTURE_KEY].result()

    return get_result


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def sample_sql(sample) -> SqlReference:
    return SqlReference(sample)


@pytest.fixture(scope="session")
def sample_model(spark, sample, tmp_path_factory) -> str:
    model_dir = str(tmp_path_factory.mktemp("sample-model"))
    refresh_model(spark, sample, model_dir)
    return model_dir


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def awkward_sql(awkward) -> SqlReference:
    return SqlReference(awkward)


@pytest.fixture(scope="session")
def awkward_model(spark, awkward, tmp_path_factory) -> str:
    model_dir = str(tmp_path_factory.mktemp("awkward-model"))
    refresh_model(spark, awkward, model_dir)
    return model_dir
