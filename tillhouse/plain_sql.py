"""Reference SQL implementations of the queries, run in DuckDB against the tables of an extract.

Each package has a ``sql`` folder with one file per query. The files favour readability over speed
and share no code with the Spark jobs, so the tests use them as an independent check. A file can
reference other files by name, as if they were tables.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by query name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _resolve_dependencies(name: str, given: Collection[str]) -> list[str]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", definitions()[name])
    upstream_queries = [
        source
        for source in referenced_tables
        if source in definitions() and source not in given
    ]
    return [
        dependency
        for source in upstream_queries
        for dependency in _resolve_dependencies(source, given)
    ] + [name]


def statement(name: str, given: Collection[str] = ()) -> str:
    """Build the SQL for the named query, with dependencies as CTEs. Names in ``given`` are read from existing tables."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{definitions()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name, given))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
