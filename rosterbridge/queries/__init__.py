"""Catalog of named queries, each a function of ``(spark, source)`` that returns a DataFrame.

``source`` is either the source table directory or a ``Campus`` with its own settings, terms and
tables. Queries that write files also accept ``output_dir``, which defaults to a session-scoped
directory on shared storage.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterbridge.queries import (
    audits,
    backfill,
    changes,
    estimates,
    extracts,
    provisioning,
    reports,
    snapshots,
    streams,
)

_MODULES = (
    extracts,
    snapshots,
    provisioning,
    backfill,
    reports,
    changes,
    audits,
    streams,
    estimates,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
