"""Loader for the reference SQL definitions (DuckDB dialect) stored alongside the queries.

A definition specifies a query's result over views named after the standard tables and is not optimised for scale.
It can include another definition with a ``{{name}}`` placeholder.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement, expanding placeholders recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
