"""Reference SQL for validating Spark query results against DuckDB.

Each package stores its statements in its `sql` directory, in files named after the queries. Statements read the
exported tables as views and can reference the shared CTEs in `sources/sql`, such as `decoded_sales`, by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "sources" / "sql"


def load_statements() -> dict[str, str]:
    """Load each query's reference SQL, including the shared CTEs it depends on."""
    paths = (
        path
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: prepend_shared_definitions(path.read_text()) for path in paths}


def prepend_shared_definitions(statement: str) -> str:
    """Prepend the shared CTEs that `statement` depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_shared_definitions()[name]})"
        for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def _load_shared_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in sorted(_SHARED_SQL_DIR.glob("*.sql"))
    }


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of the shared CTEs that `statement` transitively depends on, in topological order."""
    direct_deps = [
        name
        for name in _load_shared_definitions()
        if re.search(rf"\b(FROM|JOIN) {name}\b", statement)
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_shared_definitions()[name]), name)
        )
    )
