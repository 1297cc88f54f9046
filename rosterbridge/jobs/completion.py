"""Post-import steps that run once the LMS reports the result of an upload."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, unix_micros, when

from rosterbridge.actions import SPARK_FAILURES, collect_per_term
from rosterbridge.campus import Campus
from rosterbridge.errors import JobError
from rosterbridge.functions.columns import map_lookup, fill_null
from rosterbridge.jobs import provision, statistics, tracking
from rosterbridge.plans import polls
from rosterbridge.sinks.scratch import materialize
from rosterbridge.workspace import Workspace

log = logging.getLogger(__name__)


def complete_imports(
    campus: Campus,
    workspace: Workspace,
    skip_backfill: bool = False,
    live_backfill: bool | None = None,
) -> DataFrame:
    """Run the post-import steps for each term's latest import and return a per-term report.

    After a successful import, its enrollment count is saved for the shrink guard before the
    backfill runs, so the statistics survive a backfill failure. ``failed_step`` distinguishes a
    failed import from a successful one that still needs its backfill. ``exit_code`` is 1 in both
    cases, and null while the import is running.
    """
    latest_imports = materialize(polls.get_latest_per_term(campus.import_results))
    succeeded = col("outcome") == "succeeded"
    started_at = fill_null(unix_micros("started_at"), 0)
    start_times = dict(
        collect_per_term(
            latest_imports.filter(succeeded).select("term_code", started_at)
        )
    )
    imported_campus = campus.for_terms(start_times)
    latest_imports = latest_imports.drop("started_at")

    row_count = map_lookup(
        "term_code",
        _get_imported_counts(imported_campus, workspace, start_times),
        "bigint",
    )
    if imported_campus.terms:
        import_stats = latest_imports.select(
            "term_code", "import_id", row_count
        ).filter(row_count.isNotNull())
        statistics.save(
            import_stats.toDF("term", "import_id", "enrollment_rows"), workspace
        )
    backfill_counts = (
        []
        if skip_backfill
        else _try_backfill(imported_campus, workspace, live_backfill)
    )

    def get_backfill_count(table: str) -> Column:
        return map_lookup(
            "term_code", {row.term: row[table] for row in backfill_counts}, "bigint"
        )

    failed_step = when(col("outcome").isin("failed", "timeout"), "import").when(
        succeeded & get_backfill_count("sections").isNull() & lit(not skip_backfill),
        "backfill",
    )
    return latest_imports.join(
        statistics.get_previous_row_counts(campus, workspace), "term_code", "left"
    ).select(
        *latest_imports.columns,
        row_count.isNotNull().alias("stats_saved"),
        col("previous_rows").alias("guard_rows"),
        get_backfill_count("sections").alias("gathered_sections"),
        get_backfill_count("enrollments").alias("gathered_enrollments"),
        when(failed_step.isNotNull(), 1).when(succeeded, 0).alias("exit_code"),
        failed_step.alias("failed_step"),
    )


def _get_imported_counts(
    campus: Campus, workspace: Workspace, start_times: Mapping[str, int]
) -> dict[str, int]:
    """Return the enrollment count of each imported term, omitting terms with no enrollments.

    Counts come from the last upload requested before the import started, because the registrar's
    data and the files may both have changed since. Only terms that were provisioned elsewhere are
    counted from the source tables.
    """
    counts = {
        term: provision.get_requested_enrollment_count(workspace, term, start)
        for term, start in start_times.items()
    }
    fallback_campus = campus.for_terms(
        term for term, count in counts.items() if count is None
    )
    if fallback_campus.terms:
        counts.update(
            collect_per_term(
                fallback_campus.enrollments_import.groupBy("term_code").count()
            )
        )
    return {term: count for term, count in counts.items() if count}


def _try_backfill(campus: Campus, workspace: Workspace, live: bool | None) -> list[Row]:
    """Run the backfill and return its per-term counts, or an empty list if it fails."""
    try:
        known_terms = campus.known_terms
        for term in sorted(set(campus.terms) - set(known_terms)):
            log.error(
                "Term %s was imported, but cannot be backfilled: the LMS lacks it", term
            )
        if not known_terms:
            return []
        report = tracking.run_backfill(campus.for_terms(known_terms), workspace, live)
        return collect_per_term(report.counts)
    except (JobError, *SPARK_FAILURES):
        log.exception(
            "The import succeeded but the backfill failed; run the backfill on its own"
        )
        return []
