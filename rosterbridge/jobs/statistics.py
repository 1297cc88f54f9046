"""Row counts from each term's last successful import, used as the shrink guard's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterbridge.campus import Campus
from rosterbridge.operators.reshape import empty_table
from rosterbridge.plans import guards
from rosterbridge.workspace import Workspace

TABLE = "statistics"


def get_previous_row_counts(campus: Campus, workspace: Workspace) -> DataFrame:
    """Return saved ``(term_code, previous_rows)``, falling back to landed statistics files."""
    if campus.tables.has("landed_files"):
        landed_stats = guards.read_latest_statistics(campus["landed_files"])
    else:
        landed_stats = empty_table(
            campus.spark, "term_code string, previous_rows bigint"
        )
    store = workspace.guard_statistics()
    if TABLE not in store.names():
        return landed_stats
    saved_stats = (
        store.read(TABLE).select("term", "enrollment_rows").toDF(*landed_stats.columns)
    )
    return saved_stats.unionByName(
        landed_stats.join(saved_stats, "term_code", "left_anti")
    )


def save(import_stats: DataFrame, workspace: Workspace) -> None:
    """Upsert ``(term, import_id, enrollment_rows)`` by term for successful imports.

    Saving the same import again keeps its original count. Otherwise a rerun could record the count
    of an extract that has since been truncated, which is exactly what the guard must detect.
    """
    store = workspace.guard_statistics()
    if TABLE in store.names():
        saved_stats = store.read(TABLE)
        new_stats = import_stats.join(saved_stats, ["term", "import_id"], "left_anti")
        import_stats = new_stats.unionByName(
            saved_stats.join(new_stats.select("term"), "term", "left_anti")
        )
    store.write(replace={TABLE: import_stats})
