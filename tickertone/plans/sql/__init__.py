"""DuckDB SQL reference implementations of the built-in queries, used to verify them in tests.

The statements are deliberately naive and independent of the Spark code. ``<name>.sql`` defines
one query over the input tables. It may reference any view in ``views`` by its file name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_sql_queries(directory: Path = _SQL_DIR) -> dict[str, str]:
    """Load a directory's SQL queries, keyed by name, with required views prepended as CTEs."""
    views = _read(_SQL_DIR / "views")
    return {
        name: _prepend_ctes(statement, views)
        for name, statement in _read(directory).items()
    }


def _read(directory: Path) -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(directory.glob("*.sql"))
    }


def _prepend_ctes(statement: str, views: dict[str, str]) -> str:
    ctes = [
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(statement, views)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _resolve_view_dependencies(statement: str, views: dict[str, str]) -> list[str]:
    """Return a statement's transitive view dependencies in topological order."""
    dependencies = []
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in views:
            dependencies += [*_resolve_view_dependencies(views[name], views), name]
    return list(dict.fromkeys(dependencies))
