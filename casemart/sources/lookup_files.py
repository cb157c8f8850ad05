"""Read and write manually maintained lookup tables, stored as files in a shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casemart.operators.checks import DataCheckError
from casemart.sources.schemas import SourceTable
from casemart.storage.files import Folder, escape_glob_path

# RFC 4180 with whitespace preserved. An empty field is null, and a quoted empty field is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_lookup_file(df: DataFrame, folder: str, name: str) -> None:
    """Write a table as CSV to a new path, in a format that round-trips through ``read_lookup_file``."""
    df.write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}")


def read_lookup_file(
    spark: SparkSession, folder: str, name: str, table: SourceTable
) -> DataFrame:
    """Read the CSV or Parquet file ``name`` with the schema of ``table``.

    The name is never treated as a glob. It may also be a directory of part files, which are read in
    parallel. A missing file or mismatched header raises immediately; a malformed row raises when read.
    """
    lookup_dir = Folder(spark, folder)
    if not lookup_dir.has(name):
        raise FileNotFoundError(f"there is no file {name!r} in {lookup_dir.path}")
    path = escape_glob_path(lookup_dir.child(name))
    if name.endswith(".parquet"):
        df = spark.read.parquet(path)
        table.require_columns(df)
        return df.select(*table.columns)
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    if header != list(table.columns):
        raise DataCheckError(
            f"{name} has the header {header}, not {list(table.columns)}"
        )
    strict_options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    # Spark reads nullValue as null even when it is quoted, and it defaults to the empty string. To
    # preserve empty strings, use a Unicode noncharacter, which should not appear in exchanged text.
    return (
        spark.read.schema(table.ddl)
        .options(**_CSV_OPTIONS, **strict_options, nullValue="\uffff")
        .csv(path)
    )
