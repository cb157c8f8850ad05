"""Reference SQL queries that specify each job's output.

Each job has an equivalent DuckDB query in ``sql/<job>.sql`` next to its code, written for clarity
rather than performance. The tests compare the two results. A query references source tables and
other queries by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def statements() -> dict[str, str]:
    """Return all reference queries, keyed by name."""
    sql_dirs = (package / "sql" for package in files("casemart").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def get_dependencies(sql: str) -> list[str]:
    """Return the names of the queries that ``sql`` transitively depends on, in topological order."""
    direct_deps = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in statements()
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in (*get_dependencies(statements()[name]), name)
    )
    return list(dict.fromkeys(ordered_deps))


def build_standalone_sql(sql: str) -> str:
    """Inline a query's dependencies as CTEs so that it needs only the source tables."""
    ctes = [f"{name} AS (\n{statements()[name]})" for name in get_dependencies(sql)]
    return (
        "WITH "
        + ",\n".join([*ctes, f"answer AS (\n{sql}\n)"])
        + "\nSELECT * FROM answer"
    )


def get_job_sql(name: str) -> str:
    """Return a job's reference query as standalone SQL over the source tables."""
    return build_standalone_sql(statements()[name])
