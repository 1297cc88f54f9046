"""Helpers for columns of any type."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, from_json, get, lit, transform

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with a literal default."""
    return coalesce(value, lit(default))


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however ``func`` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str | int, object], data_type: str
) -> Column:
    """Look up a key in a small mapping, such as one with an entry per term; null if absent.

    The mapping is passed to Spark as one literal, which is constant-folded before any task runs.
    """
    map_col = from_json(lit(json.dumps(mapping)), f"map<string,{data_type}>")
    return map_col[column(key).cast("string")]
