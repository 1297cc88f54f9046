"""Reference implementations of the exact queries in DuckDB SQL.

These statements favour clarity over performance and share no code with the Spark plans; the
tests compare the results of the two. Each file is named after the result it computes, and can
reference another file's result as a table of that name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    paths = (path for path in files(__name__).iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def has_sql(name: str) -> bool:
    return name in _load_statements()


def get_sql(name: str) -> str:
    """Return a self-contained query over the source tables, with its dependencies as CTEs."""
    statements = _load_statements()
    deps = {}
    pending = [name]
    while pending:
        table = pending.pop()
        if table not in deps:
            deps[table] = sorted(
                set(_TABLE_NAME.findall(statements[table])) & set(statements)
            )
            pending += deps[table]
    ordered_tables = TopologicalSorter(deps).static_order()
    ctes = [f"{table} AS (\n{statements[table]})" for table in ordered_tables]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
