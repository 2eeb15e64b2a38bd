"""Load the reference SQL: short, single-node definitions of each query's expected result.

A file can include another as a subquery with ``{{name}}``. Reusable fragments that are not
standalone queries are in ``sql/parts``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _SQL_DIR.iterdir()
        if f.name.endswith(".sql")
    )


def load_query_sql(name: str) -> str:
    """Load a query's DuckDB SQL, expanding includes. It expects views named after input tables."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_query_sql(match[1])})", template
    )
