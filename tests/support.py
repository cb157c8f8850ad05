"""Helpers for building small test inputs and comparing job results with their reference SQL."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart import sql_specs
from casemart.sources.schemas import FLAG, NUMBER, SOURCE_TABLES, TEXT, TIME

_ARROW_TYPES = {
    NUMBER: pa.int64(),
    TEXT: pa.string(),
    FLAG: pa.bool_(),
    TIME: pa.timestamp("us"),
}


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(map(tuple, df.select("value", function(df["value"])).collect()))


def build_source_table(
    table_name: str, rows: Iterable[Mapping[str, object]]
) -> pa.Table:
    """Build a source table in Arrow format. Omitted columns are null, and timestamps may be ISO strings."""
    column_types = SOURCE_TABLES[table_name].columns
    records = [
        {
            name: (
                datetime.fromisoformat(value)
                if column_types[name] == TIME and value
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in column_types.items()
    )
    return pa.Table.from_pylist(records, schema)


def write_extracts(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write every source table as Parquet and return the folder path. Tables are empty by default."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            build_source_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique. A single value column is unwrapped."""
    rows = df.collect()
    result = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), "the first column repeats"
    return result


class SqlReference:
    """Runs reference SQL in DuckDB over a folder of extracts. Each statement is materialised once, on first use."""

    def __init__(self, folder: str):
        self.connection = duckdb.connect()
        self._computed: set[str] = set()
        for name in SOURCE_TABLES:
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def query(self, sql: str) -> pa.Table:
        for name in sql_specs.get_dependencies(sql):
            if name not in self._computed:
                self.connection.execute(
                    f"CREATE TABLE {name} AS {sql_specs.statements()[name]}"
                )
                self._computed.add(name)
        return self.connection.sql(sql).to_arrow_table()

    def of(self, job: str) -> pa.Table:
        return self.query(f"FROM {job}")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows (including duplicates), in any order. Floats are compared to 12 significant digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_counts = _get_row_counts(actual)
    expected_counts = _get_row_counts(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"columns {sorted(actual.column_names)}\n"
        f"{unexpected.total()} unexpected, such as {list(unexpected)[:2]}\n"
        f"{missing.total()} absent, such as {list(missing)[:2]}"
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the final physical plan if the DataFrame has been collected, otherwise the initial plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(dfs: Iterable[DataFrame], path_substring: str) -> list[str]:
    """Return the FileScan lines in the DataFrames' physical plans that contain `path_substring`."""
    lines = (line for df in dfs for line in get_physical_plan(df).splitlines())
    return [line for line in lines if "FileScan" in line and path_substring in line]


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Return the row count of each shuffle that includes `column`. Collect `df` with AQE disabled first."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    shuffles = (
        node
        for node in nodes
        if node.nodeName() == "Exchange" and f"{column}#" in node.output().toString()
    )
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def assert_scalable(df: DataFrame) -> None:
    """Assert that no Python runs on executors and that only single-row tables are cross joined or have broadcast hints."""
    plan = get_physical_plan(df)
    assert not re.search("Python|InPandas|InArrow|Cartesian", plan)
    if (
        "NestedLoop" in plan
        or "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()
    ):
        nodes = [df._jdf.queryExecution().optimizedPlan()]
        for node in nodes:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
            if node.nodeName() == "Join" and (
                "=" not in str(node.condition()) or "broadcast" in str(node.hint())
            ):
                assert str(node.right().maxRows()) == "Some(1)"


def collect_and_assert_scalable(df: DataFrame) -> pa.Table:
    result = df.toArrow()
    assert_scalable(df)
    return result


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _get_row_counts(table: pa.Table) -> Counter:
    def get_column_values(name: str) -> list:
        values = table[name].to_pylist()
        if pa.types.is_floating(table[name].type):
            return [
                None if value is None else float(f"{value:.12g}") for value in values
            ]
        return values

    return Counter(zip(*map(get_column_values, sorted(table.column_names))))
