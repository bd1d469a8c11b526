"""DuckDB reference queries over the raw tables, used to test the Spark plans.

Each file in `sql/` contains one SELECT and may reference another file's result by that file's name. The
queries favor clarity over performance and share no code with the plans.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def selects() -> dict[str, str]:
    """Return the contents of each SQL file, keyed by query name."""
    folder = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the names of a query and its transitive dependencies in topological order, dependencies first."""
    direct_deps = (
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", selects()[name])
        if table in selects()
    )
    return list(
        dict.fromkeys(
            [
                *(
                    upstream
                    for dep in direct_deps
                    for upstream in resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{selects()[cte_name]})"
        for cte_name in resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
